"""Tests for the physical plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starloom.jobs import feed_history, reports, timelines
from starloom.model.orders import CHANGE_FEED, FACT_ORDER, ORDER_STAR, STAGE
from starloom.operators.facts import fact_changes
from starloom.operators.joins import (
    key_ranges,
    lookup,
    prefilter_by_keys,
    salted_lookup,
)
from starloom.operators.screening import screen_accepted_rows
from starloom.plans.backlog import load_feed
from starloom.plans.load import process_stage
from starloom.plans.staging import stage_rows
from starloom.plans.warehouse import Warehouse
from starloom.sources.tables import open_tables, read_table
from tests.helpers import (
    assert_scalable_plan,
    to_multiset,
    get_final_plan,
    create_df,
    settings,
    collect_tuples,
)

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 1, F.col("id") % 5000)
    df = spark.range(0, 90_000, numPartitions=8).select(
        key.alias("key"), F.rand(1).alias("x")
    )
    lookup_df = df.groupBy("key").agg(F.max("x").alias("top"))
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        totals_df = lookup(df, lookup_df, "key", how=how).groupBy("key").sum()
        assert "skew=true" in get_final_plan(totals_df)


@pytest.mark.parametrize("hot_key", [0, None])
def test_salting_spreads_hot_key_without_aqe(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 5000)
    df = spark.range(0, 30_000, numPartitions=4).withColumn("key", key)
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS label")
    no_aqe_or_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_aqe_or_broadcast_conf):
        salted_df = salted_lookup(df, lookup_df, "key", keys_from=df, spread_by="id")
        partition_sizes = dict(
            salted_df.groupBy(F.spark_partition_id()).count().collect()
        )
        assert max(partition_sizes.values()) < 30_000 / 5
        assert to_multiset(salted_df) == to_multiset(lookup(df, lookup_df, "key"))


def test_prefilter_uses_key_blocks_when_keys_exceed_broadcast_threshold(spark):
    stored_df = spark.range(-5000, 500_000)
    keys_df = spark.range(490_000, 510_000).union(spark.range(-3, -1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        filtered_df = prefilter_by_keys(stored_df, keys_df, "id", clustered=True)
        assert "Exchange hashpartitioning" not in get_final_plan(filtered_df)
    retained_ids = {row.id for row in filtered_df.collect()}
    assert (
        retained_ids >= {-3, -2, *range(490_000, 500_000)}
        and len(retained_ids) < 13_000
    )


def test_screening_partially_deduplicates_before_shuffle(spark, small_dir):
    plan = get_final_plan(
        screen_accepted_rows(read_table(spark, small_dir, CHANGE_FEED))
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_top_products_applies_group_limit_before_shuffle(spark, small_dir):
    plan = get_final_plan(reports.top_products_by_quarter(spark, small_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_small_change_set_prefilters_stored_tables_with_broadcast_semi_join(
    spark, medium_dir
):
    warehouse = Warehouse.over(open_tables(spark, medium_dir))
    staged = create_df(spark, STAGE, collect_tuples(warehouse.read(STAGE))[::30])

    def compute_changes():
        return fact_changes(
            warehouse.read(FACT_ORDER), staged, warehouse.members(), ORDER_STAR
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        prefiltered_changes = compute_changes()
        plan = get_final_plan(prefiltered_changes)
    for key in ("order_number", "customer_id", "product_id"):
        assert re.search(rf"BroadcastHashJoin \[{key}.*LeftSemi", plan)
    assert to_multiset(prefiltered_changes) == to_multiset(compute_changes())


def test_updating_contiguous_orders_reads_and_rewrites_only_affected_files(
    spark, new_shop
):
    def make_orders(ids_df, amount):
        return ids_df.selectExpr("id AS order_number", f"{amount} AS order_amount")

    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
        before = process_stage(
            stage_rows(new_shop, make_orders(spark.range(20_000), 1))
        ).after
        staged = stage_rows(before, make_orders(spark.range(12_950, 13_050), 2))
        after = process_stage(staged).after
    old_files, new_files = (
        set(warehouse.read(FACT_ORDER).inputFiles()) for warehouse in (before, after)
    )
    assert len(old_files) >= 16 and len(old_files - new_files) <= 2
    assert after.read(FACT_ORDER).agg(F.count("*"), F.sum("amount")).first() == (
        20_000,
        20_100,
    )

    changes = fact_changes(
        before.read(FACT_ORDER), staged.read(STAGE), before.members(), ORDER_STAR
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        pushed_filters = " ".join(
            re.findall(r"PushedFilters: \[(.*?)\]", get_final_plan(changes))
        )
    assert (
        "GreaterThanOrEqual(order_number,12950), LessThanOrEqual(order_number,13049)"
        in pushed_filters
    )


def test_key_ranges_are_capped_and_cover_sparse_and_extreme_keys(spark):
    keys_df = spark.range(10_000).selectExpr("xxhash64(id) AS id")
    keys_df = keys_df.union(spark.sql(f"VALUES ({-(2**63)}L), ({2**63 - 1}L), (NULL)"))
    assert len(key_ranges(keys_df, "id")) <= 32
    assert prefilter_by_keys(keys_df, keys_df, "id", clustered=True).count() == 10_002
    assert prefilter_by_keys(
        keys_df, keys_df.filter("false"), "id", clustered=True
    ).isEmpty()


def test_all_load_writes_have_scalable_plans(spark, shop, small_dir, monkeypatch):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    load_feed(shop, read_table(spark, small_dir, CHANGE_FEED))
    assert len(written_dfs) > len(ORDER_STAR.targets)
    for df in written_dfs:
        assert_scalable_plan(df)


def test_scans_prune_unused_columns(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plans = [
            get_final_plan(job(spark, small_dir))
            for job in (reports.customer_cohort_retention, feed_history.product_swaps)
        ]
    cohort_schemas, swap_schemas = (
        " ".join(re.findall(r"ReadSchema: (\S+)", plan)) for plan in plans
    )
    assert (
        "customer_id" in cohort_schemas
        and "full_name" not in cohort_schemas
        and "product_key" not in cohort_schemas
    )
    assert (
        "product_id" in swap_schemas
        and "received_at" not in swap_schemas
        and "product_price" not in swap_schemas
    )


def test_version_numbers_and_periods_share_one_scan(spark, bookshop_dir):
    periods_df = timelines.customer_version_periods(spark, bookshop_dir)
    plan = periods_df._jdf.queryExecution().executedPlan().toString()
    # The sorted rows are read once for the windows and once for the carry-over between slices.
    assert plan.count("Scan ExistingRDD") == 2 and plan.count("BroadcastHashJoin") == 1
