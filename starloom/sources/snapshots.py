"""Versioned Parquet tables with atomic multi-table commits.

Spark cannot update a Parquet table in place, and a load changes several tables. Each write
therefore goes to a new folder, and a small versioned JSON manifest lists each table's paths:

    <root>/fact_order/<version>-<random>/part-*.parquet
    <root>/_commits/0000000007.json

Readers use the latest commit and never see uncommitted data. Committed files are never overwritten
or deleted, so earlier versions stay readable. There should be only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from posixpath import basename, dirname
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from starloom.errors import CommitConflict, TableNotFound
from starloom.model.specs import Table
from starloom.operators.joins import lookup
from starloom.operators.shapes import conform_to_schema, empty
from starloom.runtime import estimated_bytes
from starloom.sources import files

FILE = "_file"
BULK_COMPRESSION = "zstd"

# Maximum rows per file for sorted tables, unless the session sets its own limit.
_ROWS_PER_FILE = 2_000_000
# When this many consecutive writes total at most this many bytes, the next write compacts them.
_SMALL_WRITES, _SMALL_BYTES = 32, 1 << 30

# New path lists by table name. The files are written, but not visible until committed.
TableChanges = dict[str, list[str]]


@dataclass(frozen=True)
class Snapshot:
    """The tables under ``root`` as of one commit. Version 0 is the state before any commit.

    ``marks`` are named counters, such as key watermarks, committed along with the tables.
    """

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, Sequence[str]] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str, version: int | None = None) -> Self:
        """Open the given commit, by default the latest."""
        root = files.qualify_path(spark, root)
        version = _find_latest_version(spark, root) if version is None else version
        if version == 0:
            return cls(spark, root)
        if not files.exists(spark, _commit_path(root, version)):
            raise TableNotFound(f"{root} has no version {version}")
        manifest = json.loads(files.read_text(spark, _commit_path(root, version)))
        tables = {
            name: [root + path[1:] if path.startswith("./") else path for path in paths]
            for name, paths in manifest["tables"].items()
        }
        return cls(spark, root, version, tables, manifest["marks"])

    def paths(self, table: Table) -> list[str]:
        """Return the table's file and folder paths, readable by any Parquet reader."""
        if table.name not in self.tables:
            raise TableNotFound(f"{self.root} has no table {table.name}")
        return list(self.tables[table.name])

    def read(self, table: Table, with_file: bool = False) -> DataFrame:
        """Read a table with its declared schema, optionally adding the source file as ``FILE``."""
        return self._scan(table, self.paths(table), with_file)

    def declaring(self, *tables: Table) -> Self:
        """Return a copy of this snapshot with any missing ``tables`` added as empty tables."""
        return replace(
            self, tables={**{table.name: [] for table in tables}, **self.tables}
        )

    def replaced(self, table: Table, df: DataFrame) -> TableChanges:
        """Write ``df`` as a full replacement of the table."""
        return {table.name: self._write(table, df)}

    def appended(
        self, table: Table, df: DataFrame, **partition_by: Column
    ) -> TableChanges:
        """Append ``df`` unless it is empty. Pass ``name=expr`` to partition the new files."""
        existing_paths = list(self.tables.get(table.name, ()))
        new_paths = self._write(table, df, partition_by)
        if partition_by:
            return {table.name: existing_paths + new_paths}
        if self._scan(table, new_paths).isEmpty():
            files.delete_folder(self.spark, *new_paths)
            return {table.name: existing_paths}
        return {table.name: self._gathered(table, existing_paths) + new_paths}

    def without_folders(self, table: Table, partition_names: Collection[str]) -> Self:
        """Return a copy of this snapshot without the table's given ``name=value`` partitions."""
        retained_paths = [
            path for path in self.paths(table) if basename(path) not in partition_names
        ]
        return replace(self, tables={**self.tables, table.name: retained_paths})

    def rewritten(
        self,
        table: Table,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> TableChanges:
        """Rewrite the files listed in ``affected_df[FILE]``, applying ``transform`` to their rows.

        Other files are untouched, so the cost scales with the change rather than the table size.
        Nothing is written if ``affected_df`` is empty. Only file names are collected to the driver.
        """
        affected_urls = [
            row[FILE] for row in affected_df.select(FILE).distinct().collect()
        ]
        if not affected_urls:
            return {}
        stale_files = {files.from_url(url) for url in affected_urls if url is not None}
        affected_dirs = {dirname(path) for path in stale_files}.intersection(
            self.paths(table)
        )
        child_urls = (
            self._scan(table, sorted(affected_dirs)).inputFiles()
            if affected_dirs
            else []
        )
        all_paths = {*self.paths(table), *map(files.from_url, child_urls)}
        if not stale_files <= all_paths:
            raise ValueError(
                f"{min(stale_files - all_paths)} is not among the files of {table.name}"
            )
        retained_paths = self._gathered(
            table, sorted(all_paths - affected_dirs - stale_files)
        )
        return {
            table.name: retained_paths
            + self._write(table, transform(self._scan(table, sorted(stale_files))))
        }

    def upserted(
        self, table: Table, df: DataFrame, keys: Sequence[str] = ()
    ) -> TableChanges:
        """Upsert rows by ``keys``, which defaults to the table's key.

        ``df[FILE]`` is the file containing the row to replace. For inserts it is null or absent.
        """
        if FILE not in df.columns:
            return self.appended(table, df)
        keys = keys or [table.key]
        updated_keys = df.filter(F.col(FILE).isNotNull()).select(*keys)

        def merge_rows(existing_df: DataFrame) -> DataFrame:
            unchanged_df = lookup(
                existing_df, updated_keys, null_safe=keys, how="left_anti"
            )
            return unchanged_df.unionByName(conform_to_schema(df, table))

        return self.rewritten(table, df, merge_rows)

    def preview(
        self, *changes: TableChanges, marks: Mapping[str, int] | None = None
    ) -> Self:
        """Return an uncommitted snapshot with the changes applied. Commit it to publish them."""
        tables = {
            name: paths
            for change in (self.tables, *changes)
            for name, paths in change.items()
        }
        return replace(self, tables=tables, marks={**self.marks, **(marks or {})})

    def commit(
        self, *changes: TableChanges, marks: Mapping[str, int] | None = None
    ) -> Self:
        """Atomically commit the changes as the next version and return its snapshot."""
        updated = replace(self.preview(*changes, marks=marks), version=self.version + 1)
        prefix = f"{self.root}/"
        tables = {
            name: [
                f"./{path[len(prefix):]}" if path.startswith(prefix) else path
                for path in paths
            ]
            for name, paths in updated.tables.items()
        }
        manifest = json.dumps({"tables": tables, "marks": updated.marks}, indent=1)
        if not files.create_text_atomically(
            self.spark, _commit_path(self.root, updated.version), manifest
        ):
            raise CommitConflict(
                f"{self.root} has moved on since version {self.version}"
            )
        return updated

    def _gathered(self, table: Table, paths: Sequence[str]) -> list[str]:
        """Compact recent small writes if enough have accumulated, and return the resulting paths.

        This makes the path list grow with the table size rather than the number of loads.
        """
        prefix = f"{self.root}/{table.name}/"
        write_id_by_path = {
            path: path[len(prefix) :].split("/")[0]
            for path in paths
            if path.startswith(prefix)
        }
        recent_ids = sorted(set(write_id_by_path.values()))[-_SMALL_WRITES:]
        recent_paths = [
            path
            for path, write_id in write_id_by_path.items()
            if write_id in recent_ids
        ]
        if (
            len(recent_ids) < _SMALL_WRITES
            or estimated_bytes(self._scan(table, recent_paths)) > _SMALL_BYTES
        ):
            return list(paths)
        # Merge the file schemas, since a writer may have added columns beyond the declared schema.
        df = self.spark.read.option("mergeSchema", True).parquet(*recent_paths)
        folder = self._new_folder(table)
        _build_writer(df if table.sorted_by else df.hint("rebalance"), table).parquet(
            folder
        )
        return [
            *(path for path in paths if write_id_by_path.get(path) not in recent_ids),
            folder,
        ]

    def _new_folder(self, table: Table) -> str:
        return (
            f"{self.root}/{table.name}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        )

    def _scan(
        self, table: Table, paths: Sequence[str], with_file: bool = False
    ) -> DataFrame:
        if paths:
            df = self.spark.read.schema(table.ddl).parquet(*paths)
            file_path = F.col("_metadata.file_path")
        else:
            df = empty(self.spark, table)
            file_path = F.lit(None).cast("string")
        return df.withColumn(FILE, file_path) if with_file else df

    def _write(
        self,
        table: Table,
        df: DataFrame,
        partition_by: Mapping[str, Column] | None = None,
    ) -> list[str]:
        folder = self._new_folder(table)
        df = conform_to_schema(df, table)
        if not partition_by:
            _build_writer(df, table).parquet(folder)
            return [folder]
        (partition_col,) = partition_by
        df.withColumns(dict(partition_by)).write.partitionBy(partition_col).parquet(
            folder
        )
        children = files.list_names(self.spark, folder)
        return [
            f"{folder}/{child}"
            for child in children
            if child.startswith(f"{partition_col}=")
        ]


def _build_writer(df: DataFrame, table: Table) -> DataFrameWriter:
    options = {"compression": BULK_COMPRESSION} if table.bulky else {}
    if table.sorted_by is None:
        return df.write.options(**options)
    # Range partitioning cannot split equal values, so break ties in non-unique sort keys by hash.
    tiebreaker = [] if table.sorted_by == table.key else [F.hash(*table.columns)]
    session_limit = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    rows_per_file = session_limit if session_limit > 0 else _ROWS_PER_FILE
    sorted_df = df.orderBy(table.sorted_by, *tiebreaker)
    return sorted_df.write.options(**options, maxRecordsPerFile=rows_per_file)


def _commit_path(root: str, version: int) -> str:
    return f"{root}/_commits/{version:010d}.json"


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Find the latest version by exponential search.

    Versions are contiguous, so there is no need to list every commit.
    """

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _commit_path(root, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)
