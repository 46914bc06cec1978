"""Single-table merge jobs, their audit trail and alternative dimension configurations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.compare import is_distinct_from
from starloom.functions.text import fold_case
from starloom.jobs.common import create_warehouse, clone_warehouse
from starloom.model.orders import (
    CHANGE_FEED,
    CUSTOMER,
    DATE,
    DIM_CUSTOMER,
    FACT_ORDER,
    ORDER_STAR,
    ORDERS,
    PRODUCT,
    STAGE,
)
from starloom.model.specs import CHANGE_AUDIT, UNKNOWN_KEY, Dimension, Fact, Star
from starloom.operators.changes import changed_rows, outcome, update_count
from starloom.operators.dimensions import (
    assign_keys,
    get_max_key,
    member_changes,
    dimension_merge_rule,
    build_member_images,
    staged_value,
)
from starloom.operators.joins import lookup, prefilter_by_keys
from starloom.operators.picks import latest
from starloom.operators.screening import screen_accepted_images
from starloom.operators.shapes import empty, explode_variants, union_all
from starloom.plans.backlog import load_feed
from starloom.plans.load import Load, process_stage
from starloom.plans.views import members_with_history
from starloom.runtime import checkpoint
from starloom.sources.tables import open_tables, read_table, read_tables

PLACE = Dimension.from_stage(
    STAGE,
    "place",
    natural_id={"postal_code": "customer_postal_code"},
    version_columns={"city": "customer_city"},
    overwrite_columns={"state_province": "customer_state_province"},
)


def merge_dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge staged customers and return every member with its ``outcome``.

    An address change adds a version (SCD Type 2). Name, city and state are overwritten (Type 1).
    """
    return _merge_single_dimension(spark, data_dir, output_dir, CUSTOMER)


def merge_dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new staged order dates and return every member with its ``outcome``."""
    return _merge_single_dimension(spark, data_dir, output_dir, DATE)


def merge_dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge staged products and return every member with its ``outcome``.

    A price change adds a version (SCD Type 2). The description is overwritten (Type 1).
    """
    return _merge_single_dimension(spark, data_dir, output_dir, PRODUCT)


def _merge_single_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None, dimension: Dimension
) -> DataFrame:
    star = Star(STAGE, (dimension,))
    warehouse = clone_warehouse(
        spark, data_dir, output_dir, star, without=[CHANGE_AUDIT]
    )
    return _read_with_merge_outcome(process_stage(warehouse), dimension)


def _read_with_merge_outcome(load: Load, target: Dimension | Fact) -> DataFrame:
    changes = load.changes(target).select(target.key, "is_new", "changed_in")
    joined_df = load.after.read(target.table).join(changes, target.key, "left")
    return joined_df.select(*target.table.columns, outcome().alias("outcome"))


def merge_fact_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert staged orders and return every fact with its ``outcome``.

    Each ``known_`` column holds the dimension key, or null if this load inserted the member.
    """
    load = process_stage(
        clone_warehouse(spark, data_dir, output_dir, without=[CHANGE_AUDIT])
    )
    return _read_with_merge_outcome(load, ORDERS).select(
        *(column for column in FACT_ORDER.columns if column != "partition_info"),
        *(
            load.known_key(dim).alias(f"known_{dim.key}")
            for dim in ORDER_STAR.dimensions
        ),
        "outcome",
    )


def audit_change_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the staged change set and return the new audit log entries."""
    load = process_stage(clone_warehouse(spark, data_dir, output_dir))
    return load.audit_entries().select(*CHANGE_AUDIT.columns)


def late_arriving_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the staged change set and return the backfilled unknown keys, by order and dimension.

    ``new_key`` is the fact's updated key. ``known_key`` is the same, or null if the member is new.
    """
    load = process_stage(
        clone_warehouse(spark, data_dir, output_dir, without=[CHANGE_AUDIT])
    )
    previous_keys = F.struct(*(dim.key for dim in ORDER_STAR.dimensions)).alias(
        "previous"
    )
    staged, join_key = load.staged, FACT_ORDER.key
    before, after = (
        prefilter_by_keys(snapshot.read(FACT_ORDER), staged, join_key, clustered=True)
        for snapshot in (load.before, load.after)
    )
    matched_df = staged.join(before.select(join_key, previous_keys), join_key).join(
        after, join_key
    )

    def build_backfill_columns(dimension: Dimension) -> dict[str, Column]:
        staged_id = staged_value(dimension, dimension.natural_id)
        return {
            "dimension": F.lit(dimension.name),
            "natural_id": (
                F.lit(None).cast("bigint") if dimension is DATE else staged_id
            ),
            "calendar_date": (
                staged_id if dimension is DATE else F.lit(None).cast("date")
            ),
            "known_key": load.known_key(dimension),
            "new_key": F.col(dimension.key),
            "repaired": (F.col(f"previous.{dimension.key}") == UNKNOWN_KEY)
            & staged_id.isNotNull(),
        }

    exploded_df = matched_df.select(
        "order_number",
        explode_variants(*map(build_backfill_columns, ORDER_STAR.dimensions)),
    )
    return exploded_df.filter("repaired").drop("repaired")


def preview_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attribute that the staged change set would overwrite, without writing anything.

    The audit log records that a member was overwritten, but not its previous values.
    """
    tables = open_tables(spark, data_dir)

    def get_overwrites(dimension: Dimension) -> DataFrame:
        changes = member_changes(
            tables.read(dimension.table), tables.read(STAGE), dimension
        )
        column_diffs = (
            {
                "column_name": F.lit(column),
                "old_value": F.col(f"previous.{column}"),
                "new_value": F.col(column),
            }
            for column in dimension.overwrite_columns
        )
        return changes.filter(~F.col("is_new")).select(
            F.lit(dimension.table.name).alias("table_name"),
            F.col(dimension.key).alias("row_key"),
            explode_variants(*column_diffs),
        )

    overwrites = union_all(map(get_overwrites, (CUSTOMER, PRODUCT)))
    return overwrites.filter(is_distinct_from(F.col("old_value"), F.col("new_value")))


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic surrogate keys to the feed's new customer versions."""
    feed, members = read_tables(spark, data_dir, CHANGE_FEED, DIM_CUSTOMER)
    insert_only_dim = replace(CUSTOMER, trigger_columns=())
    new_versions = member_changes(
        members, screen_accepted_images(feed), insert_only_dim
    ).select(CUSTOMER.key, *CUSTOMER.version, "is_new", "changed_in")
    keyed_df = assign_keys(
        new_versions, CUSTOMER, after=get_max_key(members, CUSTOMER.key)
    ).rows
    first_batch = F.get("changed_in", 0).alias("first_batch_id")
    return keyed_df.select(CUSTOMER.key, *CUSTOMER.version, first_batch)


def merge_customer_name_city_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the feed, overwriting only when the name or city changes.

    State-only changes are not applied. ``state_lost`` flags members left with a stale state.
    """
    dimension = replace(CUSTOMER, trigger_columns=("full_name", "city"))
    valid_df = screen_accepted_images(read_table(spark, data_dir, CHANGE_FEED))
    source_df = checkpoint(build_member_images(valid_df, dimension))
    members = changed_rows(
        empty(spark, DIM_CUSTOMER), source_df, dimension_merge_rule(dimension)
    )
    latest_states = latest(source_df, dimension.version, "batch_id").select(
        *dimension.version, F.col("state_province").alias("last_offered_state")
    )
    return lookup(members, latest_states, null_safe=dimension.version).select(
        *dimension.attributes,
        update_count().alias("overwrites"),
        "last_offered_state",
        is_distinct_from(F.col("state_province"), F.col("last_offered_state")).alias(
            "state_lost"
        ),
    )


def merge_customer_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the feed using case-insensitive comparison.

    Differences in case or trailing spaces do not trigger new versions or overwrites. Members keep
    original source values, which are returned alongside the normalized values used for comparison.
    """
    valid_df = screen_accepted_images(read_table(spark, data_dir, CHANGE_FEED))
    dimension = replace(CUSTOMER, ignore_case=True)
    return member_changes(empty(spark, DIM_CUSTOMER), valid_df, dimension).select(
        "customer_id",
        fold_case("address_line1").alias("address_folded"),
        fold_case("postal_code").alias("postal_folded"),
        fold_case("full_name").alias("name_folded"),
        fold_case("city").alias("city_folded"),
        fold_case("state_province").alias("state_folded"),
        update_count().alias("overwrites"),
        "address_line1",
        "full_name",
    )


def load_configured_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimension: Dimension = PLACE,
) -> DataFrame:
    """Load an additional dimension (``PLACE`` by default) from the feed using configuration alone.

    Define its natural key, version and overwrite columns with ``Dimension.from_stage``. Returns
    each member with the batch that inserted it and its overwrite count.
    """
    warehouse = create_warehouse(spark, output_dir, Star(STAGE, (dimension,)))
    loaded = load_feed(warehouse, read_table(spark, data_dir, CHANGE_FEED))
    return members_with_history(loaded, dimension).select(
        *dimension.table.columns,
        "first_batch_id",
        F.col("logged_overwrites").alias("overwrites"),
    )
