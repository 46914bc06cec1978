"""A persisted star schema with its staging table and audit log."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import CommitConflict, TableNotFound
from starloom.functions.keys import register_unknown_key
from starloom.model.orders import ORDER_STAR
from starloom.model.side_tables import INGESTION_TABLES, side_tables
from starloom.model.specs import BATCH_AUDIT, CHANGE_AUDIT, UNKNOWN_KEY, Star, Table
from starloom.operators.dimensions import unknown_member
from starloom.operators.facts import Members
from starloom.operators.shapes import empty, union_all
from starloom.runtime import run_concurrently
from starloom.sources.files import has_partition_folders
from starloom.sources.snapshots import TableChanges, Snapshot

# Keys in ``marks`` for the version of the last reset and the last audit time in microseconds.
GENERATION = "generation"
LAST_AUDIT_TIME = "last_audit_time"


def key_watermark_name(table: Table) -> str:
    """Return the name of the watermark that tracks the last key assigned for a table."""
    return f"last_key_of_{table.name}"


@dataclass(frozen=True)
class Warehouse(Snapshot):
    """A snapshot of a warehouse at one commit.

    Instances are immutable: operations that modify the warehouse return a new snapshot, and the
    original continues to read its own version.
    """

    star: Star = ORDER_STAR

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        version: int | None = None,
        star: Star = ORDER_STAR,
    ) -> Self:
        """Open an existing warehouse, by default at its latest commit."""
        warehouse = cls.over(Snapshot.open(spark, root, version), star)
        if not warehouse.version:
            raise TableNotFound(f"there is no warehouse at {root}")
        return warehouse

    @classmethod
    def over(cls, snapshot: Snapshot, star: Star = ORDER_STAR) -> Self:
        """Wrap any snapshot as a warehouse with the given star schema."""
        return cls(
            snapshot.spark,
            snapshot.root,
            snapshot.version,
            snapshot.tables,
            snapshot.marks,
            star,
        )

    @classmethod
    def create(cls, spark: SparkSession, root: str, star: Star = ORDER_STAR) -> Self:
        """Initialize a warehouse with empty typed tables and each dimension's unknown member.

        Existing star schema tables are dropped, along with their key watermarks, quarantine tables
        and load history, and a new ``generation`` begins. Other tables are preserved, and the
        dropped tables' files remain readable through earlier commits.
        """
        current = cls.over(Snapshot.open(spark, root), star)
        marks = {
            key_watermark_name(table): UNKNOWN_KEY for table in star.numbered_tables
        }
        marks[GENERATION] = current.version + 1
        truncated_tables = {table.name: [] for table in side_tables(star)}
        return current.commit(
            *current._fresh(star.tables), truncated_tables, marks=marks
        )

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, root: str, star: Star = ORDER_STAR
    ) -> Self:
        current = cls.over(Snapshot.open(spark, root), star)
        return current if current.version else cls.create(spark, root, star)

    @classmethod
    def clone(
        cls,
        source: Snapshot,
        root: str,
        star: Star = ORDER_STAR,
        without: Iterable[Table] = (),
        copy: bool = False,
    ) -> Self:
        """Shallow-clone existing tables into a new warehouse at an unused ``root``.

        The clone references the source's files and never modifies them. A table is copied only if
        ``copy`` is set or it uses Hive-style partitioning, where files lack the partition columns.
        Tables in ``without`` are initialized as in a new warehouse. Constraints are not validated.
        """
        spark, without = source.spark, list(without)
        clone = cls.over(Snapshot.open(spark, root), star)
        if clone.version:
            raise CommitConflict(f"{root} is in use already")

        def clone_table(table: Table) -> TableChanges:
            paths = source.paths(table)
            if (
                copy
                or not source.version
                and any(has_partition_folders(spark, p) for p in paths)
            ):
                return clone.replaced(table, source.read(table))
            return {table.name: paths}

        pending = clone.preview(
            *(clone_table(table) for table in star.tables if table not in without)
        )
        new_tables, max_keys = run_concurrently(
            spark, partial(clone._fresh, without), pending.keys_in_use
        )
        marks = {
            name: max(max_key, source.marks.get(name, max_key))
            for name, max_key in max_keys.items()
        }
        marks[LAST_AUDIT_TIME] = source.marks.get(LAST_AUDIT_TIME, 0)
        ingestion_paths = {
            table.name: list(source.tables.get(table.name, ()))
            for table in INGESTION_TABLES
        }
        return pending.declaring(*side_tables(star)).commit(
            ingestion_paths, *new_tables, marks=marks
        )

    @property
    def generation(self) -> int:
        """An ID that changes on each reset, after which consumers must restart from scratch."""
        return self.marks.get(GENERATION, 0)

    @property
    def fingerprint(self) -> int:
        """A hash of the dimension and fact table paths. Staging changes do not affect it."""
        paths = sorted(
            path for target in self.star.targets for path in self.paths(target.table)
        )
        return int.from_bytes(
            blake2b("\n".join(paths).encode(), digest_size=8).digest()
        )

    def members(self) -> Members:
        return {
            dimension.key: self.read(dimension.table)
            for dimension in self.star.dimensions
        }

    def last_key(self, table: Table) -> int:
        """Return the last assigned surrogate key or audit sequence number without a table scan."""
        return self.marks[key_watermark_name(table)]

    def logged_since(self, earlier: Warehouse) -> DataFrame:
        """Return the batch audit entries added after an earlier version."""
        return self.read(BATCH_AUDIT).filter(
            f"audit_seq > {earlier.last_key(BATCH_AUDIT)}"
        )

    def keys_in_use(self) -> dict[str, int]:
        """Compute the key watermarks for externally written tables.

        A key counts as used if a fact or the audit log references it, even if its dimension row was
        deleted. Reusing it would link those rows to an unrelated dimension member.
        """
        key_exprs = {
            table: {key_watermark_name(table): table.key}
            for table in self.star.numbered_tables
        }
        for dimension in self.star.dimensions:
            mark = key_watermark_name(dimension.table)
            key_exprs[CHANGE_AUDIT][
                mark
            ] = f"if(table_name = '{dimension.audit_name}', row_key, NULL)"
            if self.star.fact is not None:
                key_exprs.setdefault(self.star.fact.table, {})[mark] = dimension.key
        snapshot = self.declaring(*key_exprs)
        keys_df = union_all(
            snapshot.read(table).selectExpr(
                *(f"{expr} AS {mark}" for mark, expr in exprs.items())
            )
            for table, exprs in key_exprs.items()
        )
        max_exprs = (
            f"greatest(max({mark}), {UNKNOWN_KEY}) AS {mark}"
            for mark in keys_df.columns
        )
        return keys_df.selectExpr(*max_exprs).first().asDict()

    def register_views(self) -> None:
        """Register this version's tables as temporary SQL views, along with ``unknown_key()``."""
        register_unknown_key(self.spark)
        for table in self.star.tables:
            if table.name in self.tables:
                self.read(table).createOrReplaceTempView(table.name)

    def _fresh(self, tables: Iterable[Table]) -> list[TableChanges]:
        dimensions = {dimension.table: dimension for dimension in self.star.dimensions}

        def initialize_table(table: Table) -> TableChanges:
            if table in dimensions:
                return self.replaced(
                    table, unknown_member(self.spark, dimensions[table])
                )
            return self.replaced(table, empty(self.spark, table))

        return run_concurrently(
            self.spark, *(partial(initialize_table, table) for table in tables)
        )
