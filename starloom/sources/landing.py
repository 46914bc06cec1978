"""Read and write CSV change sets in the landing zone: ``<landing_dir>/batch_id=<n>/*.csv``.

Files are UTF-8 with a header, and quotes are doubled as in RFC 4180. Null is an empty field and an
empty string is ``""``. Whitespace and line breaks within values are preserved. Records end in LF;
CRLF-terminated files are also supported, but CRLF within their values is normalized to LF.
Producers should publish each batch folder atomically, as Spark does by writing to a temporary path
and renaming.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.compare import any_of
from starloom.model.specs import Table
from starloom.sources import files

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# Multiline CSV files are not splittable across tasks, so cap their size.
_RECORDS_PER_FILE = 250_000
# Files with fewer records than this (about 1 MB) do not justify the per-task overhead.
_SMALL_FILE_RECORDS = 5_000

_BATCH_FOLDER_PATTERN = re.compile(r"batch_id=(-?[0-9]+)")
_CORRUPT_RECORD_COLUMN = "malformed_record"


def write_to_landing(feed: DataFrame, landing_dir: str, table: Table) -> None:
    """Append the feed's rows to the landing zone, partitioned by batch.

    Each task writes one file per batch in its partition. Rows are rebalanced by batch first only
    if the write would otherwise produce small files.
    """
    df = feed.select(*table.columns)
    file_keys = df.select(F.spark_partition_id().alias("_task"), "batch_id")
    avg_rows_per_file = (
        file_keys.groupBy(*file_keys.columns).count().agg(F.avg("count")).first()[0]
    )
    if (avg_rows_per_file or 0) < _SMALL_FILE_RECORDS:
        df = df.hint("rebalance", "batch_id")
    (
        df.write.mode("append")
        .options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE)
        .partitionBy("batch_id")
        .csv(landing_dir)
    )


def list_batch_folders(spark: SparkSession, landing_dir: str) -> dict[int, str]:
    """Map each batch ID in the landing zone to its folder."""
    matches = (
        _BATCH_FOLDER_PATTERN.fullmatch(name)
        for name in files.list_names(spark, landing_dir)
    )
    return {int(match[1]): f"{landing_dir}/{match[0]}" for match in matches if match}


def landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``batch_id`` of each file without opening it."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    batch_id = F.regexp_extract(
        "path", f"/{_BATCH_FOLDER_PATTERN.pattern}/[^/]+$", 1
    ).try_cast("bigint")
    return listing.select("path", "length", batch_id.alias("batch_id")).dropna()


def read_records(
    spark: SparkSession, landing_dir: str, folders: Sequence[str], table: Table
) -> DataFrame:
    """Parse batch folders with the declared schema.

    Split the result with ``filter_readable`` and ``unreadable``. The read fails if a file's header
    does not list the table's columns in order, rather than loading values into the wrong columns.
    """
    reader = spark.read.schema(f"{table.ddl}, {_CORRUPT_RECORD_COLUMN} string").options(
        **_CSV_OPTIONS,
        basePath=landing_dir,
        multiLine=True,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        # Spark parses an unquoted empty field as this sentinel, then converts the sentinel to null.
        # With the default (an empty string), quoted empty fields would also become null.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(list(folders)).withColumn(
        "source_file", F.col("_metadata.file_path")
    )


def _is_unreadable(table: Table) -> Column:
    is_missing_required = any_of(
        F.col(column).isNull() for column in table.required_columns
    )
    return F.col(_CORRUPT_RECORD_COLUMN).isNotNull() | is_missing_required


def filter_readable(records: DataFrame, table: Table) -> DataFrame:
    return records.filter(~_is_unreadable(table)).select(*table.columns)


def unreadable(records: DataFrame, table: Table) -> DataFrame:
    """Return malformed records as raw text and records missing a required value as JSON."""
    record = F.coalesce(_CORRUPT_RECORD_COLUMN, F.to_json(F.struct(*table.columns)))
    return records.filter(_is_unreadable(table)).select(
        "batch_id", "source_file", record.alias("record")
    )
