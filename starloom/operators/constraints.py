"""Queries that find constraint violations, since Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.errors import ConstraintViolation
from starloom.functions.compare import any_of
from starloom.functions.text import exceeds_max_length
from starloom.model.specs import Dimension, Fact, Star, Table
from starloom.operators.coercion import domain_errors
from starloom.operators.facts import Members
from starloom.operators.joins import salted_lookup
from starloom.operators.shapes import conform_to_schema, explode_variants, union_all
from starloom.runtime import materialize

_MAX_ERROR_EXAMPLES = 3


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate non-null ``key_value`` with its ``row_count`` and ``distinct_rows``."""
    row_counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_n"))
    )
    key_counts = row_counts.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("_n").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return key_counts.filter(F.col("row_count") > 1)


def find_duplicate_versions(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return versions stored more than once. Nulls compare equal, including in the natural key."""
    version_counts = members.groupBy(*dimension.version).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(dimension.key).alias("distinct_keys"),
        F.min(dimension.key).alias("lowest_key"),
    )
    return version_counts.filter(F.col("row_count") > 1)


def with_dangling_keys(facts: DataFrame, members: Members) -> DataFrame:
    """Add ``dangling``: the ``column_name`` and ``missing_key`` of each unmatched foreign key.

    Null keys are not reported, and duplicate dimension members do not fan out the fact rows.
    """
    joined = facts
    salt_columns = ", ".join(facts.columns)
    for key, dimension_df in members.items():
        known_keys = (
            dimension_df.select(key).distinct().withColumn(f"_has_{key}", F.lit(True))
        )
        joined = salted_lookup(
            joined, known_keys, key, keys_from=facts, spread_by=salt_columns
        )
    dangling = [
        F.when(
            F.col(key).isNotNull() & F.col(f"_has_{key}").isNull(),
            F.struct(F.lit(key).alias("column_name"), F.col(key).alias("missing_key")),
        )
        for key in members
    ]
    return joined.select(
        *facts.columns, F.array_compact(F.array(*dangling)).alias("dangling")
    )


def has_any_null(columns: Sequence[str]) -> Column:
    return any_of(F.col(column).isNull() for column in columns)


def exceeds_any_width(table: Table) -> Column:
    return any_of(
        exceeds_max_length(field.name, field.width)
        for field in table.fields
        if field.width
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``null_rows`` for each column in a single scan."""
    column_stats = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(column).isNull()).alias("null_rows"),
        )
        for column in columns
    )
    return df.agg(F.array(*column_stats).alias("counts")).select(F.inline("counts"))


def domain_violations(df: DataFrame, table: Table, *keep: str) -> DataFrame:
    """Return one row per value that is too long or fails to cast, with ``keep`` columns first."""
    column_checks = (
        {
            "column_name": F.lit(name),
            "problem": error,
            "raw_value": F.col(name).cast("string"),
        }
        for name, error in domain_errors(df, table).items()
        if name in df.columns
    )
    return df.select(*keep, explode_variants(*column_checks)).filter(
        F.col("problem").isNotNull()
    )


def key_violations(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the null or duplicate values that violate a primary key on ``key_columns``."""
    key_counts = df.groupBy(*key_columns).agg(F.count("*").alias("row_count"))
    return key_counts.filter(has_any_null(key_columns) | (F.col("row_count") > 1))


def count_violations(star: Star, read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Return ``table_name``, ``rule`` and ``violations`` for each table and constraint type.

    Each duplicate key or version counts once; the other rules count every violating row.
    """
    violations = {}
    for table in star.tables:
        df = read_table(table)
        violations[table, "primary_key"] = key_violations(df, table.key)
        violations[table, "required"] = df.filter(has_any_null(table.required_columns))
        if any(field.width for field in table.fields):
            violations[table, "width"] = df.filter(exceeds_any_width(table))
    for dim in star.dimensions:
        violations[dim.table, "version_key"] = find_duplicate_versions(
            read_table(dim.table), dim
        )
    if star.fact is not None:
        members = {dim.key: read_table(dim.table) for dim in star.dimensions}
        checked = with_dangling_keys(read_table(star.fact.table), members)
        violations[star.fact.table, "foreign_keys"] = checked.filter(
            F.size("dangling") > 0
        )
    return union_all(
        df.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.count("*").alias("violations"),
        )
        for (table, rule), df in violations.items()
    )


def flag_violations(
    df: DataFrame, target: Dimension | Fact, members: Members
) -> DataFrame:
    """Return a boolean violation flag per constraint type for each dimension or fact row."""
    table, checked = target.table, df
    unique_keys = {"primary_key": [table.key]}
    rules = {
        "required": has_any_null(table.required_columns),
        "width": exceeds_any_width(table),
    }
    if isinstance(target, Dimension):
        unique_keys["version_key"] = list(target.version)
    else:
        checked = with_dangling_keys(df, members)
        rules["foreign_keys"] = F.size("dangling") > 0
    for rule, columns in unique_keys.items():
        duplicates = (
            df.groupBy(*columns).agg((F.count("*") > 1).alias(rule)).filter(rule)
        )
        salt_options = {"keys_from": df, "spread_by": ", ".join(df.columns)}
        checked = salted_lookup(
            checked, materialize(duplicates), (), columns, **salt_options
        )
        rules[rule] = F.col(rule)
    return checked.select(
        *(violated.alias(rule) for rule, violated in rules.items())
    ).fillna(False)


def select_declared_columns(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns. Raise ``ConstraintViolation`` if one is missing or mistyped."""
    source_types = dict(df.dtypes)
    mismatches = [
        f"{f.name} {f.type}" for f in table.fields if source_types.get(f.name) != f.type
    ]
    if mismatches:
        raise ConstraintViolation(
            f"rows for {table.name} need the columns {', '.join(mismatches)}"
        )
    return conform_to_schema(df, table)


def assert_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintViolation`` with a few example rows if there are any violations."""
    examples = violations.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintViolation(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
