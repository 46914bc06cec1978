"""Jobs that incrementally refresh materialized results after a load, avoiding a full rebuild."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import coalesce_zero, total
from starloom.jobs.common import resolve_output_path, clone_warehouse
from starloom.model.orders import CUSTOMER, FACT_ORDER, ORDERS, STAGE
from starloom.model.specs import CHANGE_AUDIT, Star
from starloom.operators.shapes import union_all
from starloom.plans import followers
from starloom.plans.load import process_stage
from starloom.runtime import run_concurrently
from starloom.sources.snapshots import Snapshot

# The subset of the order star schema needed to compute revenue by state.
_SALES_COLUMNS = ("order_number", "customer_key", "datetime_utc", "amount")
_SALES = replace(
    FACT_ORDER, fields=tuple(FACT_ORDER[column] for column in _SALES_COLUMNS)
)
CUSTOMER_SALES = Star(STAGE, (CUSTOMER,), replace(ORDERS, table=_SALES))


def refresh_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize revenue by month and state, load staged changes, and refresh it incrementally.

    Returns each group's totals before and after the load. Restated orders move between groups, as
    do all orders of a customer version whose state was overwritten. The load runs on a warehouse
    clone that has only the ``CUSTOMER_SALES`` columns.
    """
    root = resolve_output_path(spark, output_dir)
    warehouse = clone_warehouse(
        spark, data_dir, f"{root}/warehouse", CUSTOMER_SALES, [CHANGE_AUDIT]
    )
    before, load = run_concurrently(
        spark,
        lambda: followers.summarize_revenue(
            Snapshot.open(spark, f"{root}/summary"), warehouse
        ),
        lambda: process_stage(warehouse),
    )
    snapshots = {"before": before, "after": followers.refresh_revenue(before, load)}
    summaries, aggs = [], []
    for label, snapshot in snapshots.items():
        orders_col = f"orders_{label}"
        revenue_col = f"revenue_{label}"
        summary = snapshot.read(followers.MONTHLY_REVENUE)
        summaries.append(
            summary.withColumnsRenamed({"orders": orders_col, "revenue": revenue_col})
        )
        aggs += [
            coalesce_zero(F.sum(orders_col)).alias(orders_col),
            total(revenue_col).alias(revenue_col),
        ]
    return union_all(summaries).groupBy("order_month", "state_province").agg(*aggs)


def refresh_star_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema by month, load staged changes, and rewrite only the affected months.

    Returns a change log for downstream consumers: which orders changed, how, and in which months.
    """
    root = resolve_output_path(spark, output_dir)
    warehouse = clone_warehouse(
        spark, data_dir, f"{root}/warehouse", without=[CHANGE_AUDIT]
    )
    export, load = run_concurrently(
        spark,
        lambda: followers.export_star(
            Snapshot.open(spark, f"{root}/export"), warehouse
        ),
        lambda: process_stage(warehouse),
    )
    return followers.refresh_export(export, load).read(followers.EXPORT_CHANGES)
