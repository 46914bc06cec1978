"""Reporting jobs that query the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.money import coalesce_zero, total
from starloom.functions.times import month_start, calendar_months_between
from starloom.jobs.common import (
    order_sort_key,
    order_revenue_aggs,
    order_revenue_rollup_aggs,
)
from starloom.model.orders import (
    CUSTOMER,
    DATE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    PRODUCT,
)
from starloom.model.specs import CHANGE_AUDIT, MONEY_TOTAL_TYPE
from starloom.operators.joins import lookup
from starloom.operators.ordered import number_rows, ordered_groups
from starloom.operators.shapes import explode_variants
from starloom.plans.views import (
    REPORT_ORDER,
    dated_customer_orders,
    join_order_dimensions,
    star_report_rows,
)
from starloom.runtime import checkpoint
from starloom.sources.tables import open_tables, read_table, read_tables

TRAILING_DAYS = 28


def star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its date, customer and product, sorted by time and numbered."""
    return number_rows(
        star_report_rows(open_tables(spark, data_dir)), REPORT_ORDER, "line_number"
    ).rows


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full audit log, sorted by table and time, with line numbers."""
    entries = read_table(spark, data_dir, CHANGE_AUDIT)
    return number_rows(
        entries, ["table_name", "audit_time", "audit_seq"], "line_number"
    ).rows


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and distinct customers by month, quarter, year and overall.

    ``grain`` distinguishes subtotal rows from the group of orders with an unknown date.
    """
    grain = (
        F.when(F.grouping("calendar_year") == 1, "total")
        .when(F.grouping("calendar_quarter") == 1, "year")
        .when(F.grouping("calendar_month") == 1, "quarter")
        .otherwise("month")
    )
    calendar_cols = ["calendar_year", "calendar_quarter", "calendar_month"]
    # Pre-aggregate facts by customer, because a rollup replicates its input once per level.
    customer_totals = (
        join_order_dimensions(open_tables(spark, data_dir), CUSTOMER, DATE)
        .groupBy(*calendar_cols, "customer_id")
        .agg(*order_revenue_aggs())
    )
    rollup_df = customer_totals.rollup(*calendar_cols).agg(
        grain.alias("grain"),
        *order_revenue_rollup_aggs(),
        F.count_distinct("customer_id").alias("customers"),
    )
    return rollup_df.select("grain", *calendar_cols, "orders", "revenue", "customers")


def revenue_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue per city, with its share of state revenue and prior-year revenue."""
    city_totals = checkpoint(
        join_order_dimensions(open_tables(spark, data_dir), CUSTOMER, DATE)
        .groupBy("calendar_year", "state_province", "city")
        .agg(*order_revenue_aggs())
    )
    state_keys = ["calendar_year", "state_province"]
    state_totals = city_totals.groupBy(*state_keys).agg(
        F.sum("revenue").cast("double").alias("state_revenue")
    )
    city_window = Window.partitionBy("state_province", "city").orderBy("calendar_year")
    has_prior_year = (
        F.lag("calendar_year").over(city_window) == F.col("calendar_year") - 1
    )
    return lookup(city_totals, state_totals, null_safe=state_keys).select(
        *city_totals.columns,
        F.try_divide(F.col("revenue").cast("double"), "state_revenue").alias(
            "state_share"
        ),
        F.when(has_prior_year, F.lag("revenue").over(city_window)).alias(
            "previous_revenue"
        ),
    )


def revenue_as_was_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue by customer state at order time (as-was) and on the latest order (as-is)."""
    facts, members = read_tables(spark, data_dir, FACT_ORDER, DIM_CUSTOMER)
    version_totals = (
        facts.groupBy("customer_key")
        .agg(*order_revenue_aggs(), F.max(order_sort_key()).alias("last_order"))
        .join(members, "customer_key", "left")
    )
    # Versions are grouped by "owner" and take the state from the group's latest order. The as-is
    # view groups by customer; in the as-was view, or with a null customer id, each version is its
    # own group.
    by_version = F.struct(
        F.lit(False).alias("is_customer"), F.col("customer_key").alias("id")
    )
    by_customer = F.struct(
        F.lit(True).alias("is_customer"), F.col("customer_id").alias("id")
    )
    as_is_key = F.when(F.col("customer_id").isNull(), by_version).otherwise(by_customer)
    views = explode_variants(
        {"view": F.lit("as_was"), "owner": by_version},
        {"view": F.lit("as_is"), "owner": as_is_key},
    )
    latest_state = F.max_by("state_province", "last_order").alias("state_province")
    group_totals = (
        version_totals.select("*", views)
        .groupBy("owner.id", "owner.is_customer", "view")
        .agg(latest_state, *order_revenue_rollup_aggs())
    )
    aggs = []
    for view in ("as_was", "as_is"):
        in_view = F.col("view") == view
        aggs.append(
            coalesce_zero(F.sum(F.when(in_view, F.col("orders")))).alias(
                f"orders_{view}"
            )
        )
        aggs.append(total(F.when(in_view, F.col("revenue"))).alias(f"revenue_{view}"))
    return group_totals.groupBy("state_province").agg(*aggs)


def top_products_by_quarter(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Rank each quarter's top products by revenue, aggregated across their price versions."""
    tables = open_tables(spark, data_dir)
    quarter_cols = ["calendar_year", "calendar_quarter"]
    version_totals = (
        join_order_dimensions(tables, DATE)
        .groupBy(*quarter_cols, "product_key")
        .agg(*order_revenue_aggs())
    )
    product_totals = (
        version_totals.join(tables.read(DIM_PRODUCT), "product_key")
        .dropna(subset=[*quarter_cols, "product_id"])
        .groupBy(*quarter_cols, "product_id")
        .agg(
            F.max_by("description", "product_key").alias("description"),
            *order_revenue_rollup_aggs(),
            F.count("*").alias("price_versions"),
        )
    )
    # Spark also applies the rank limit before the shuffle, so each quarter's task gets few rows.
    rank_window = Window.partitionBy(*quarter_cols).orderBy(
        F.desc("revenue"), "product_id"
    )
    ranked = product_totals.withColumn("revenue_rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("revenue_rank") <= top).select(
        *quarter_cols,
        "revenue_rank",
        "product_id",
        "description",
        "orders",
        "revenue",
        "price_versions",
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's orders across all addresses, and rank customers by revenue."""
    customer_totals = (
        join_order_dimensions(open_tables(spark, data_dir), CUSTOMER, PRODUCT)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            *order_revenue_aggs(),
            F.min("datetime_utc").alias("first_order_at"),
            F.max("datetime_utc").alias("last_order_at"),
            F.count_distinct("customer_key").alias("versions_used"),
            F.count_distinct("product_id").alias("products"),
        )
    )
    ranked = ordered_groups(
        customer_totals, [], [F.desc("revenue"), "customer_id"]
    ).running_sum(revenue_rank=F.lit(1), running_revenue=F.col("revenue"))
    return ranked.rows.withColumn(
        "running_revenue", F.col("running_revenue").cast(MONEY_TOTAL_TYPE)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention by first-order cohort, tracking customers across address changes.

    Both windows run over monthly aggregates, so partition size is bounded by the number of months.
    """
    monthly_activity = (
        dated_customer_orders(open_tables(spark, data_dir))
        .groupBy("customer_id", month_start("datetime_utc").alias("month"))
        .agg(total("amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = monthly_activity.groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    ).agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    with_size = cohorts.withColumn(
        "cohort_size", F.first("active_customers").over(cohort_window)
    )
    return with_size.withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with trailing and year-to-date sums, zero-filling missing days."""
    daily_sales = checkpoint(
        read_table(spark, data_dir, FACT_ORDER)
        .filter(F.col("datetime_utc").isNotNull())
        .groupBy(F.to_date("datetime_utc").alias("calendar_date"))
        .agg(*order_revenue_aggs())
    )
    epoch_day = F.unix_date("calendar_date")
    day_range = daily_sales.agg(
        F.sequence(F.min(epoch_day), F.max(epoch_day)).alias("days")
    )
    date_spine = day_range.select(F.explode("days").alias("day")).select(
        F.date_from_unix_date("day").alias("calendar_date")
    )
    filled_sales = date_spine.join(daily_sales, "calendar_date", "left").withColumns(
        {"orders": coalesce_zero("orders"), "revenue": coalesce_zero("revenue")}
    )
    # Partition by year. Each partition also gets the prior year's last days for the trailing sum.
    calendar_year = F.year("calendar_date")
    overlap_year = F.year(F.date_add("calendar_date", TRAILING_DAYS - 1))
    in_year = F.col("year") == calendar_year
    year_window = Window.partitionBy("year").orderBy("calendar_date")
    trailing_revenue = F.sum("revenue").over(
        year_window.rowsBetween(1 - TRAILING_DAYS, 0)
    )
    ytd_revenue = F.sum(F.when(in_year, F.col("revenue"))).over(year_window)
    return (
        filled_sales.withColumn(
            "year", F.explode(F.sequence(calendar_year, overlap_year))
        )
        .withColumn("revenue_28_days", trailing_revenue.cast(MONEY_TOTAL_TYPE))
        .withColumn("revenue_year_to_date", ytd_revenue.cast(MONEY_TOTAL_TYPE))
        .filter(in_year)
        .drop("year")
    )
