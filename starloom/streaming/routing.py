"""Validate and route manually entered records as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.model.orders import STAGE
from starloom.model.specs import Table
from starloom.operators.coercion import bad_columns
from starloom.operators.screening import filter_valid_entries
from starloom.streaming.sinks import start


def start_entry_routing(
    entries: DataFrame, output_dir: str, stage: Table = STAGE, every: str | None = None
) -> list[StreamingQuery]:
    """Cast and write valid entries to ``inbox``, and write invalid ones as is to ``quarantine``.

    Quarantined entries list their invalid columns in ``bad_columns``. Validation is stateless and
    Spark's file sink is exactly-once, so each entry is written to exactly one of the two folders
    even if either query restarts. Duplicate keys are rejected later, during staging.
    """
    validated_df = entries.withColumn("bad_columns", bad_columns(entries, stage))
    routes = {
        "inbox": filter_valid_entries(entries, stage),
        "quarantine": validated_df.filter(F.col("bad_columns") != ""),
    }
    return [
        start(
            df.writeStream.format("parquet").option("path", f"{output_dir}/{route}"),
            f"{output_dir}/_progress/{route}",
            every,
        )
        for route, df in routes.items()
    ]
