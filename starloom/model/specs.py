"""Declarative specs that drive the loader. They are plain values and need no Spark session."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

UNKNOWN_KEY = 0
MONEY_TYPE = "decimal(19,4)"
MONEY_TOTAL_TYPE = "decimal(29,4)"


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``width`` is the maximum string length in code points, excluding trailing spaces. ``default`` is
    stored when a writer omits the column. ``whole_minutes`` marks a timestamp that is rounded to
    the minute on ingestion.
    """

    name: str
    type: str
    required: bool = False
    width: int | None = None
    default: int | None = None
    whole_minutes: bool = False


@dataclass(frozen=True)
class Table:
    """A table's name, columns and primary key. Tables are always read with this schema.

    If ``sorted_by`` is set, files are range-partitioned on that column. This co-locates rows that
    change together and lets scans skip other files using Parquet statistics.
    A ``bulky`` table has at least one row per fact and uses stronger compression.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    sorted_by: str | None = None
    bulky: bool = False

    def __post_init__(self) -> None:
        if len(set(self.columns)) != len(self.columns):
            raise ValueError(f"{self.name} declares a column twice")
        if not all(
            name.isascii() and name.isidentifier()
            for name in (self.name, *self.columns)
        ):
            raise ValueError(
                f"{self.name} has a name that SQL could not use without quotes"
            )
        self.require(*filter(None, (self.key, self.sorted_by)))

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [
            column.name
            for column in self.fields
            if column.required or column.name == self.key
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)

    def __getitem__(self, column: str) -> Field:
        self.require(column)
        return self.fields[self.columns.index(column)]

    def require(self, *columns: str) -> None:
        """Raise ``ValueError`` if any of ``columns`` is missing from the table."""
        missing = [column for column in columns if column not in self.columns]
        if missing:
            raise ValueError(f"{self.name} has no column {', '.join(missing)}")

    def extended(self, *fields: Field, name: str | None = None) -> Table:
        """Return a copy of this table with ``fields`` appended, optionally renamed to ``name``."""
        return replace(self, name=name or self.name, fields=self.fields + fields)


def plain_table(
    name: str, key: str | None = None, sorted_by: str | None = None, **dtypes: str
) -> Table:
    """Define a table from column names and data types, with no other column options."""
    return Table(
        name,
        tuple(Field(column, dtype) for column, dtype in dtypes.items()),
        key,
        sorted_by,
    )


@dataclass(frozen=True, kw_only=True)
class Dimension:
    """A slowly changing dimension (SCD). The primary key of ``table`` is its surrogate key.

    A member is identified by its *version*: the natural key plus the version columns. There are
    no effective dates, so reverting to earlier values reuses the earlier member.

    Attributes:
        natural_id: The natural key from the source system. Rows without one create no member.
        version_columns: SCD Type 2 attributes. A new value inserts a member.
        overwrite_columns: SCD Type 1 attributes. A new value updates the matched member in place.
        trigger_columns: The overwrite columns whose changes trigger an update; all by default.
            An empty tuple makes the dimension insert-only.
        sources: SQL expression over a staging row for each attribute not staged under its own name.
        derived: SQL expression over a member's other attributes for each computed attribute.
        ignore_case: Ignore case and trailing spaces when comparing strings.
        audit_name: The table's name in the audit log.
        audit_tag: The XML element that holds the natural key in the audit log.
    """

    name: str
    table: Table
    natural_id: str
    version_columns: tuple[str, ...] = ()
    overwrite_columns: tuple[str, ...] = ()
    trigger_columns: tuple[str, ...] | None = None
    sources: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    ignore_case: bool = False
    audit_name: str
    audit_tag: str

    def __post_init__(self) -> None:
        declared_columns = [self.key, *self.attributes, *self.derived]
        if self.key is None or sorted(declared_columns) != sorted(self.table.columns):
            raise ValueError(
                f"each column of {self.table.name} must be exactly one of: the key, the natural "
                "id, a version column, an overwrite column, a derived column"
            )
        if not set(self.trigger_columns or ()) <= set(self.overwrite_columns):
            raise ValueError("trigger columns must be overwrite columns")
        self.table.require(*self.sources)

    @classmethod
    def from_stage(
        cls,
        stage: Table,
        name: str,
        *,
        natural_id: Mapping[str, str],
        version_columns: Mapping[str, str] | None = None,
        overwrite_columns: Mapping[str, str] | None = None,
    ) -> Dimension:
        """Define ``dim_<name>`` by mapping each of its columns to a staging column.

        Types and widths come from the staging table, and the surrogate key is ``<name>_key``. The
        audit name and tag are the table name and natural key column in PascalCase.
        """
        (id_column,) = natural_id
        key_field = Field(f"{name}_key", "bigint")
        sources = {**natural_id, **(version_columns or {}), **(overwrite_columns or {})}
        attributes = (
            replace(stage[source], name=column) for column, source in sources.items()
        )
        return cls(
            name=name,
            table=Table(f"dim_{name}", (key_field, *attributes), key_field.name),
            natural_id=id_column,
            version_columns=tuple(version_columns or ()),
            overwrite_columns=tuple(overwrite_columns or ()),
            sources=sources,
            audit_name=f"dim_{name}".title().replace("_", ""),
            audit_tag=id_column.title().replace("_", ""),
        )

    @property
    def key(self) -> str:
        return self.table.key

    @property
    def version(self) -> tuple[str, ...]:
        return (self.natural_id, *self.version_columns)

    @property
    def attributes(self) -> tuple[str, ...]:
        """The columns sourced from the staging table."""
        return (*self.version, *self.overwrite_columns)

    def source(self, column: str) -> str:
        return self.sources.get(column, column)


@dataclass(frozen=True, kw_only=True)
class Fact:
    """A fact table with one row per key.

    Each foreign key has the same name as its dimension's surrogate key. ``measures`` maps the other
    loaded columns to SQL expressions over a staging row. Loads leave remaining columns unchanged.
    """

    table: Table
    measures: Mapping[str, str]
    audit_name: str
    audit_tag: str

    def __post_init__(self) -> None:
        self.table.require(*self.measures)

    @property
    def key(self) -> str:
        return self.table.key


CHANGE_AUDIT = Table(
    "change_audit",
    key="audit_seq",
    bulky=True,
    fields=(
        Field("audit_seq", "bigint"),
        Field("audit_time", "timestamp_ntz", required=True),
        Field("change_type", "string", width=32),
        Field("table_name", "string", width=128),
        Field("row_key", "bigint"),
        Field("row_data", "string"),
    ),
)

# Loads also record each entry's batch ID. It reads as null for entries without a batch.
BATCH_AUDIT = CHANGE_AUDIT.extended(Field("batch_id", "bigint"))

# The audit log's ``change_type`` values for inserts and updates.
INSERT_LABEL = "Type 2 (Add Row)"
UPDATE_LABEL = "Type 1 (Overwrite)"


@dataclass(frozen=True)
class Star:
    """A star schema and its staging table. Without a fact table, only dimensions are loaded."""

    stage: Table
    dimensions: tuple[Dimension, ...]
    fact: Fact | None = None

    def __post_init__(self) -> None:
        if self.stage.key is None:
            raise ValueError("the stage needs a key")
        if self.fact is not None:
            self.fact.table.require(*(dimension.key for dimension in self.dimensions))
            if self.fact.key != self.stage.key:
                raise ValueError("the stage and the fact must have the same key")

    @property
    def targets(self) -> tuple[Dimension | Fact, ...]:
        """The dimensions and fact that a load writes to, in audit log order."""
        return (*self.dimensions, self.fact) if self.fact else self.dimensions

    @property
    def tables(self) -> tuple[Table, ...]:
        return (*(target.table for target in self.targets), self.stage, CHANGE_AUDIT)

    @property
    def numbered_tables(self) -> tuple[Table, ...]:
        """The tables whose keys are generated by the loader."""
        return (*(dimension.table for dimension in self.dimensions), CHANGE_AUDIT)

    @property
    def feed(self) -> Table:
        """The change feed of unvalidated staging rows. Rows sharing a ``feed_seq`` are duplicates."""
        metadata_fields = (
            Field("feed_seq", "bigint", required=True),
            Field("batch_id", "bigint", required=True),
            Field("received_at", "timestamp_ntz", required=True),
        )
        return Table("change_feed", metadata_fields + self.stage.fields)

    @property
    def entries(self) -> Table:
        """Manually entered staging rows, with a sequential ID and every value as a string."""
        string_fields = tuple(Field(column, "string") for column in self.stage.columns)
        return Table(
            "order_entries",
            (Field("entry_id", "bigint"), *string_fields),
            key="entry_id",
        )
