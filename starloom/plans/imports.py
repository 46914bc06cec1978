"""Import facts that already have surrogate keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.model.orders import CUSTOMER, FACT_ORDER, PRODUCT
from starloom.model.side_tables import fact_quarantine
from starloom.model.specs import Dimension
from starloom.operators.changes import as_changes
from starloom.operators.constraints import with_dangling_keys
from starloom.operators.facts import join_members
from starloom.operators.joins import lookup, prefilter_by_keys
from starloom.operators.shapes import conform_to_schema, fill_defaults
from starloom.plans.load import Load, apply_changes, apply_fact_changes
from starloom.plans.warehouse import Warehouse
from starloom.runtime import materialize


def insert_facts(warehouse: Warehouse, facts: DataFrame) -> Load:
    """Insert facts that use this warehouse's surrogate keys, and quarantine invalid rows.

    Missing or null foreign keys default to the unknown member, then identical rows are
    deduplicated. A row is rejected if it lacks a required value, references a nonexistent member,
    or shares its key with an existing fact or another otherwise valid row.
    """
    star = warehouse.star
    table = star.fact.table
    checked = with_dangling_keys(
        fill_defaults(facts, table).distinct(), warehouse.members()
    )
    reason = F.coalesce(
        *(
            F.when(F.col(name).isNull(), f"missing_{name}")
            for name in table.required_columns
        ),
        F.concat(F.lit("unknown_"), F.get("dangling", 0)["column_name"]),
    )
    validated = _reject_duplicate_keys(
        warehouse, checked.withColumn("reason", reason).drop("dangling")
    )
    valid, rejected = _split_valid_and_rejected(validated)
    return apply_fact_changes(
        warehouse,
        as_changes(valid, new=True),
        also=[lambda: warehouse.appended(fact_quarantine(star), rejected)],
    )


def consolidate_mart(
    warehouse: Warehouse, facts: DataFrame, customers: DataFrame, products: DataFrame
) -> Load:
    """Import orders from another mart that has its own customer and product surrogate keys.

    The mart's keys are resolved to natural keys and attributes, then the orders go through the
    standard load. The load is insert-only: existing orders and members are never overwritten.
    Orders that are already loaded, lack an order number or have conflicting rows are quarantined.
    """
    star = warehouse.star
    reason = F.when(F.col("order_number").isNull(), "missing_order_number")
    deduplicated = conform_to_schema(facts.distinct(), FACT_ORDER).withColumn(
        "reason", reason
    )
    valid, rejected = _split_valid_and_rejected(
        _reject_duplicate_keys(warehouse, deduplicated)
    )
    members = {
        CUSTOMER.key: _staged_values(customers, CUSTOMER),
        PRODUCT.key: _staged_values(products, PRODUCT),
    }
    denormalized = join_members(valid, members, "order_number").withColumnsRenamed(
        {"datetime_utc": "order_datetime_utc", "amount": "order_amount"}
    )
    insert_only_dimensions = tuple(
        replace(dimension, trigger_columns=()) for dimension in star.dimensions
    )
    load = apply_changes(
        replace(warehouse, star=replace(star, dimensions=insert_only_dimensions)),
        materialize(conform_to_schema(denormalized, star.stage)),
        also=[lambda: warehouse.appended(fact_quarantine(star), rejected)],
    )
    return replace(load, before=warehouse, after=replace(load.after, star=star))


def _reject_duplicate_keys(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Set ``reason`` on otherwise valid rows whose key is already loaded or duplicated."""
    table = warehouse.star.fact.table
    df = materialize(df)
    incoming_keys = df.filter(F.col("reason").isNull()).select(table.key)
    existing = prefilter_by_keys(
        warehouse.read(table), incoming_keys, table.key, clustered=True
    )
    all_keys = incoming_keys.withColumn("_stored", F.lit(False)).unionByName(
        existing.select(table.key, F.lit(True).alias("_stored"))
    )
    reason = F.when(F.max("_stored"), "already_loaded").otherwise("conflicting_rows")
    conflicts = (
        all_keys.groupBy(table.key)
        .agg(F.when(F.count("*") > 1, reason).alias("_clash"))
        .dropna()
    )
    validated = lookup(df, conflicts, table.key).withColumn(
        "reason", F.coalesce("reason", "_clash")
    )
    return materialize(validated.drop("_clash"))


def _split_valid_and_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_valid = F.col("reason").isNull()
    return validated.filter(is_valid).drop("reason"), validated.filter(~is_valid)


def _staged_values(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each key with exactly one identified version to its values, using staging column names.

    Each attribute takes its minimum across all members of that version, regardless of their key.
    """
    version = F.struct(*dimension.version)
    unambiguous_keys = (
        members.groupBy(dimension.key)
        .agg(F.min(version).alias("least"), F.max(version).alias("greatest"))
        .filter(F.col("least") == F.col("greatest"))
        .select(dimension.key, "least.*")
    )
    attributes = members.groupBy(*dimension.version).agg(
        *(F.min(column).alias(column) for column in dimension.overwrite_columns)
    )
    with_attributes = lookup(
        unambiguous_keys,
        attributes,
        dimension.natural_id,
        dimension.version_columns,
        how="inner",
    )
    stage_columns = (
        F.col(column).alias(dimension.source(column)) for column in dimension.attributes
    )
    return with_attributes.select(dimension.key, *stage_columns)
