"""Pre-load diagnostics for matching incoming rows to dimension members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import coalesce_unknown_key
from starloom.functions.money import coalesce_zero
from starloom.jobs.common import VERSION_COLUMNS, with_natural_id
from starloom.model.orders import (
    CHANGE_FEED,
    CUSTOMER,
    DIM_CUSTOMER,
    ORDER_STAR,
    PRODUCT,
    STAGE,
)
from starloom.model.specs import Dimension
from starloom.operators.coercion import coerce_to_schema
from starloom.operators.dimensions import (
    project_identified_rows,
    lookup_versions,
    version_keys,
)
from starloom.operators.joins import lookup, salted_lookup
from starloom.operators.screening import sent_rows
from starloom.operators.shapes import union_all
from starloom.plans.warehouse import Warehouse
from starloom.sources.tables import open_tables, read_table, read_tables


def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up surrogate keys in the current dimensions for each deduplicated feed row.

    When a row falls back to the unknown member, the ``_match`` columns give the reason: ``no_id``
    (null natural key), ``new_version`` (new version of an existing natural key) or ``new_id``.
    """
    tables = open_tables(spark, data_dir)
    members = Warehouse.over(tables).members()
    scd1_cols = (
        dim.source(c) for dim in ORDER_STAR.dimensions for c in dim.overwrite_columns
    )
    feed = coerce_to_schema(tables.read(CHANGE_FEED), STAGE).drop(
        "batch_id", "received_at", *scd1_cols
    )
    versions = (
        (dim, version_keys(members[dim.key], dim)) for dim in ORDER_STAR.dimensions
    )
    df = lookup_versions(sent_rows(feed), versions, "feed_seq", keys_from=feed)
    match_cols = []
    for dimension in (CUSTOMER, PRODUCT):
        natural_id = dimension.natural_id
        flag_col = f"{dimension.name}_is_known"
        ids = (
            members[dimension.key]
            .select(natural_id)
            .distinct()
            .withColumn(flag_col, F.lit(True))
        )
        df = salted_lookup(df, ids, natural_id, keys_from=feed, spread_by="feed_seq")
        match_cols.append(
            F.when(F.col(natural_id).isNull(), "no_id")
            .when(F.col(dimension.key).isNotNull(), "found")
            .when(F.col(flag_col), "new_version")
            .otherwise("new_id")
            .alias(f"{dimension.name}_match")
        )
    key_cols = (
        coalesce_unknown_key(dim.key).alias(dim.key) for dim in ORDER_STAR.dimensions
    )
    return df.select(
        "feed_seq",
        *key_cols,
        *match_cols,
        coalesce_zero("order_amount").alias("amount"),
    )


def ambiguous_customer_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged orders that match multiple versions on customer ID and address line alone.

    These ambiguous matches are why the load also includes the postal code in the join key.
    """
    staged, members = read_tables(spark, data_dir, STAGE, DIM_CUSTOMER)
    orders = project_identified_rows(staged, CUSTOMER, "order_number")
    versions = (
        union_all([members.withColumn("loaded", F.lit(1)), orders])
        .groupBy(*CUSTOMER.version)
        .agg(F.max("loaded").alias("loaded"))
    )
    join_keys = ["customer_id", "address_line1"]
    ambiguous_keys = (
        versions.groupBy(*join_keys)
        .agg(F.count("*").alias("matches"), F.count("loaded").alias("loaded_matches"))
        .filter(F.col("matches") > 1)
    )
    return lookup(orders, ambiguous_keys, join_keys, how="inner").select(
        "order_number", *CUSTOMER.version, "matches", "loaded_matches"
    )


def conflicting_member_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report member attributes with conflicting staged values and the value the load would keep."""
    staged = read_table(spark, data_dir, STAGE)

    def unpivot_attributes(dimension: Dimension) -> DataFrame:
        unpivoted = project_identified_rows(staged, dimension).unpivot(
            list(dimension.version),
            list(dimension.overwrite_columns),
            "column_name",
            "value",
        )
        return with_natural_id(unpivoted.dropna(subset="value"), dimension)

    group_cols = ["dimension", *VERSION_COLUMNS, "column_name"]
    value_counts = (
        union_all(map(unpivot_attributes, (CUSTOMER, PRODUCT)))
        .groupBy(*group_cols, "value")
        .count()
    )
    min_value_count = F.min_by("count", "value")
    return (
        value_counts.groupBy(*group_cols)
        .agg(
            F.count("*").alias("distinct_values"),
            F.min("value").alias("kept_value"),
            min_value_count.alias("kept_rows"),
            (F.sum("count") - min_value_count).alias("other_rows"),
        )
        .filter(F.col("distinct_values") > 1)
    )
