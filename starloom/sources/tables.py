"""Read tables from a warehouse or a plain folder of Parquet tables."""

from __future__ import annotations

from posixpath import split

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import TableNotFound
from starloom.model.specs import Table
from starloom.sources import files
from starloom.sources.snapshots import Snapshot

_SUFFIX = ".parquet"


def open_tables(spark: SparkSession, location: str) -> Snapshot:
    """Open a location's latest commit or, if it has none, its ``<table>.parquet`` entries."""
    snapshot = Snapshot.open(spark, location)
    if snapshot.version or not files.exists(spark, location):
        return snapshot
    names = [
        name for name in files.list_names(spark, location) if name.endswith(_SUFFIX)
    ]
    return snapshot.preview(
        {name.removesuffix(_SUFFIX): [f"{snapshot.root}/{name}"] for name in names}
    )


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the same snapshot, each with its declared schema."""
    snapshot = open_tables(spark, location)
    return [snapshot.read(table) for table in tables]


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    return open_tables(spark, location).read(table)


def stream_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Stream existing and newly added files from ``<location>/<table>.parquet``."""
    path = f"{location.rstrip('/')}/{table.name}{_SUFFIX}"
    if not files.exists(spark, path):
        raise TableNotFound(f"there is no {path} to follow")
    if files.is_file(spark, path):
        # The file stream source requires a folder or glob, so express a single file as a glob.
        folder, name = split(path)
        path = f"{folder}/{{{name}}}"
    return spark.readStream.schema(table.ddl).parquet(path)
