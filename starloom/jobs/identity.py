"""Customer identity resolution: spelling variants, duplicates, households and record linkage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.compare import all_of
from starloom.functions.money import coalesce_zero, total
from starloom.functions.text import fold_spelling
from starloom.jobs.common import clone_warehouse
from starloom.learning.linkage import link_records
from starloom.model.orders import (
    CHANGE_FEED,
    CUSTOMER,
    DIM_CUSTOMER,
    FACT_ORDER,
    LEGACY_CUSTOMER,
    ORDERS,
    STAGE,
)
from starloom.model.side_tables import removed_members
from starloom.model.specs import CHANGE_AUDIT, Star
from starloom.operators.components import connected_components
from starloom.operators.dimensions import project_attributes
from starloom.operators.joins import lookup
from starloom.operators.shapes import union_all
from starloom.operators.similarity import find_similar_pairs
from starloom.plans.upkeep import merge_spelling_variants, erase_members
from starloom.plans.views import join_order_dimensions
from starloom.plans.warehouse import Warehouse
from starloom.runtime import checkpoint, materialize
from starloom.sources.tables import open_tables, read_table, read_tables

_ADDRESS = ["address_line1", "postal_code"]
_NAME_AND_ADDRESS = ["full_name", *_ADDRESS]


def _normalize_columns(columns: list[str]) -> list[Column]:
    return [fold_spelling(column).alias(column) for column in columns]


def _get_normalized_customers(members: DataFrame, columns: list[str]) -> DataFrame:
    """Return distinct rows of customer id and normalized ``columns`` with no null or empty value."""
    is_complete = F.col("customer_id").isNotNull() & all_of(
        F.col(column) != "" for column in columns
    )
    return (
        members.select("customer_id", *_normalize_columns(columns))
        .filter(is_complete)
        .distinct()
    )


def collapse_spelling_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge customer versions that differ only in case or spacing, and reassign their orders.

    Returns each removed key with its surviving key and the number of reassigned orders.
    """
    star = Star(STAGE, (CUSTOMER,), ORDERS)
    warehouse = clone_warehouse(
        spark, data_dir, output_dir, star, without=[STAGE, CHANGE_AUDIT]
    )
    return merge_spelling_variants(warehouse, CUSTOMER).after.read(
        removed_members(CUSTOMER)
    )


def duplicate_customer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer ids with the same address and names within edit distance 2.

    Names are matched by ``find_similar_pairs`` to avoid an all-pairs comparison at addresses with
    many customers. Only id pairs that belong in the result are generated.
    """
    members = read_table(spark, data_dir, DIM_CUSTOMER)
    customers = checkpoint(_get_normalized_customers(members, _NAME_AND_ADDRESS))
    has_multiple_ids = (F.min("customer_id") < F.max("customer_id")).alias("shared")
    shared_addresses = (
        customers.groupBy(*_ADDRESS).agg(has_multiple_ids).filter("shared")
    )
    candidates = materialize(
        lookup(customers, shared_addresses, _ADDRESS, how="left_semi")
    )

    exact_matches = (
        candidates.groupBy(*_NAME_AND_ADDRESS).agg(has_multiple_ids).filter("shared")
    )
    name_pairs = find_similar_pairs(candidates, _ADDRESS, "full_name").unionByName(
        exact_matches.select(
            *_ADDRESS,
            F.col("full_name").alias("one"),
            F.col("full_name").alias("other"),
            F.lit(0).alias("distance"),
        )
    )
    for side in ("one", "other"):
        id_lookup = candidates.withColumnsRenamed(
            {"full_name": side, "customer_id": f"{side}_id"}
        )
        name_pairs = lookup(name_pairs, id_lookup, [*_ADDRESS, side], how="inner")
    id_columns = "one_id", "other_id"
    return (
        name_pairs.filter(F.col("one_id") != F.col("other_id"))
        .groupBy(
            F.least(*id_columns).alias("lower_id"),
            F.greatest(*id_columns).alias("higher_id"),
        )
        .agg(
            F.min("distance").alias("name_distance"),
            F.count_distinct(*_ADDRESS).alias("shared_addresses"),
        )
    )


def match_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a customer match for feed rows that have a name and an address but no customer id.

    A match is proposed only if exactly one customer has that name and address.
    """
    feed, members = read_tables(spark, data_dir, CHANGE_FEED, DIM_CUSTOMER)
    has_required_fields = all_of(
        F.col(column).isNotNull() for column in ("order_number", *_NAME_AND_ADDRESS)
    )
    unidentified_rows = (
        project_attributes(feed, CUSTOMER, "feed_seq", "order_number")
        .filter(F.col("customer_id").isNull() & has_required_fields)
        .select("feed_seq", "order_number", *_normalize_columns(_NAME_AND_ADDRESS))
        .distinct()
    )
    is_unique_match = F.count_distinct("customer_id") == 1
    customer_lookup = (
        members.filter(F.col("customer_id").isNotNull())
        .groupBy(*_normalize_columns(_NAME_AND_ADDRESS))
        .agg(
            F.count_distinct("customer_id").alias("candidates"),
            F.when(is_unique_match, F.min("customer_id")).alias("proposed_id"),
            F.when(is_unique_match, F.min("customer_key")).alias("proposed_key"),
        )
    )
    candidate_count = coalesce_zero("candidates").alias("candidates")
    return lookup(unidentified_rows, customer_lookup, _NAME_AND_ADDRESS).select(
        "feed_seq", "order_number", candidate_count, "proposed_id", "proposed_key"
    )


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked directly or transitively by a shared current or past address."""
    members, facts = read_tables(spark, data_dir, DIM_CUSTOMER, FACT_ORDER)
    customer_addresses = checkpoint(_get_normalized_customers(members, _ADDRESS))
    # Link each customer to the lowest id at the address to avoid generating all pairwise edges.
    min_ids = customer_addresses.groupBy(*_ADDRESS).agg(
        F.min("customer_id").alias("first_id")
    )
    components = connected_components(
        lookup(customer_addresses, min_ids, _ADDRESS), "customer_id", "first_id"
    )

    revenue_by_key = facts.groupBy("customer_key").agg(total("amount").alias("revenue"))
    customers = checkpoint(
        members.filter(F.col("customer_id").isNotNull())
        .join(revenue_by_key, "customer_key", "left")
        .groupBy("customer_id")
        .agg(total("revenue").alias("revenue"))
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .withColumn("household_id", F.coalesce("component", "customer_id"))
    )
    households = customers.groupBy("household_id").agg(
        F.count("*").alias("household_size"),
        total("revenue").alias("household_revenue"),
    )
    return lookup(
        customers.select("customer_id", "household_id"), households, "household_id"
    )


def link_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customer records in the warehouse and the legacy mart that refer to the same person.

    Returns each distinct record that has an id or a name, with its ``person_id``. See
    ``learning.linkage`` for how typos and changes of id, name or address are handled.
    """
    tables = open_tables(spark, data_dir)
    records = union_all(
        tables.read(table).withColumn("source_table", F.lit(table.name))
        for table in (DIM_CUSTOMER, LEGACY_CUSTOMER)
    ).select("source_table", "customer_key", "customer_id", *_NAME_AND_ADDRESS)
    return link_records(
        records.dropna(how="all", subset=["customer_id", "full_name"]).distinct()
    )


def erase_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_days: int = 180,
) -> DataFrame:
    """Erase the names and addresses of customers with no recent or staged orders.

    Recent means within ``retention_days`` of the warehouse's latest order. All orders are retained.
    Returns each member's outcome and the number of facts that reference it before and after.
    """
    warehouse_before = clone_warehouse(spark, data_dir, output_dir)
    key = CUSTOMER.key
    lapsed_ids = materialize(_find_lapsed_customers(warehouse_before, retention_days))
    warehouse_after = erase_members(warehouse_before, CUSTOMER, lapsed_ids).after

    def count_facts_by_key(warehouse: Warehouse, alias: str) -> DataFrame:
        return warehouse.read(FACT_ORDER).groupBy(key).agg(F.count("*").alias(alias))

    removals = warehouse_after.read(removed_members(CUSTOMER)).withColumnRenamed(
        "removed_key", key
    )
    final_members = (
        warehouse_after.read(DIM_CUSTOMER)
        .drop("customer_id")
        .withColumnRenamed(key, "final_key")
    )
    outcome = F.when(F.col("surviving_key").isNotNull(), "removed").when(
        F.col("lapsed"), "erased"
    )
    members = warehouse_before.read(DIM_CUSTOMER).select(key, "customer_id")
    return (
        lookup(members, lapsed_ids.withColumn("lapsed", F.lit(True)), "customer_id")
        .join(removals.select(key, "surviving_key"), key, "left")
        .join(count_facts_by_key(warehouse_before, "facts_before"), key, "left")
        .join(count_facts_by_key(warehouse_after, "facts_after"), key, "left")
        .withColumn("final_key", F.coalesce("surviving_key", key))
        .transform(lookup, final_members, "final_key")
        .select(
            *(
                key,
                "customer_id",
                outcome.otherwise("kept").alias("outcome"),
                *final_members.columns,
            ),
            *(
                coalesce_zero(name).alias(name)
                for name in ("facts_before", "facts_after")
            ),
        )
    )


def _find_lapsed_customers(warehouse: Warehouse, retention_days: int) -> DataFrame:
    """Return the ids of lapsed customers. The result is empty if no order has a timestamp."""
    customer_ids = warehouse.read(DIM_CUSTOMER).select("customer_id").dropna()
    latest_order_time = (
        warehouse.read(FACT_ORDER).agg(F.max("datetime_utc").cast("string")).first()[0]
    )
    if latest_order_time is None:
        return customer_ids.filter("false")
    cutoff = F.lit(latest_order_time).cast("timestamp_ntz") - F.make_dt_interval(
        F.lit(retention_days)
    )
    recent_orders = join_order_dimensions(warehouse, CUSTOMER).filter(
        F.col("datetime_utc") >= cutoff
    )
    active_ids = union_all(
        df.select("customer_id") for df in (recent_orders, warehouse.read(STAGE))
    )
    return customer_ids.distinct().join(
        active_ids.distinct(), "customer_id", "left_anti"
    )
