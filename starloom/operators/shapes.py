"""Conform DataFrames to a declared table schema."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model.specs import Field, Table


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns in schema order. Missing columns get their defaults."""
    input_dtypes = df.dtypes
    if input_dtypes == [(field.name, field.type) for field in table.fields]:
        return df

    def get_source_expr(field: Field) -> str | int:
        if field.name in dict(input_dtypes):
            return field.name
        return "NULL" if field.default is None else field.default

    return df.selectExpr(
        *(f"CAST({get_source_expr(f)} AS {f.type}) AS {f.name}" for f in table.fields)
    )


def fill_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Like ``conform_to_schema``, but also fill nulls, for writers that use null for "omitted"."""
    defaults = {
        field.name: field.default for field in table.fields if field.default is not None
    }
    return conform_to_schema(df, table).fillna(defaults)


def empty(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame for the table, built so the optimizer can eliminate joins to it."""
    return conform_to_schema(spark.range(0), table).filter("false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_variants(*variants: dict[str, Column]) -> Column:
    """Explode a row into one row per variant. All variants must have the same column names."""
    structs = [
        F.struct(*(value.alias(name) for name, value in row.items()))
        for row in variants
    ]
    return F.inline(F.array(*structs))
