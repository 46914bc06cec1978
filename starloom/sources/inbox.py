"""An inbox folder of Parquet change sets, used as the source for the streaming load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.model.specs import Table
from starloom.operators.shapes import conform_to_schema
from starloom.sources import files
from starloom.sources.snapshots import BULK_COMPRESSION


def deliver_batches(feed: DataFrame, inbox_dir: str, table: Table) -> None:
    """Atomically add complete batches to the inbox.

    Batches are written to a hidden folder and then renamed. Otherwise a stream could load a partial
    batch and quarantine the remaining rows.
    """
    name = f"delivery-{uuid.uuid4().hex}"
    writer = conform_to_schema(feed, table).write.option(
        "compression", BULK_COMPRESSION
    )
    writer.parquet(f"{inbox_dir}/_{name}")
    files.rename(feed.sparkSession, f"{inbox_dir}/_{name}", f"{inbox_dir}/{name}")


def stream_inbox(spark: SparkSession, inbox_dir: str, table: Table) -> DataFrame:
    return spark.readStream.schema(table.ddl).parquet(f"{inbox_dir}/delivery-*")
