"""Tests that jobs match their reference SQL on both typical and edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from starloom.jobs.catalog import discover_jobs
from tests.helpers import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    assert_scalable_plan,
    every_stored_step_scalable,
)

JOBS = discover_jobs()

# Jobs that produce estimates, include the run timestamp in their output, or read non-table
# input. Each is covered by dedicated tests.
JOBS_WITHOUT_SQL = {
    "approx_amount_quantiles",
    "approx_distinct_buyers",
    "approx_feed_profile",
    "approx_hot_keys",
    "audit_change_set",
    "build_order_history",
    "customer_segments",
    "estimate_missing_amounts",
    "forecast_product_demand",
    "link_customer_records",
    "load_landed_files",
    "load_order_product_bridge",
    "predict_order_resend",
    "stream_inbox_deliveries",
}
JOBS_WITH_SQL = [name for name in JOBS if name not in JOBS_WITHOUT_SQL]


def get_reference_sql(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def test_only_exempt_jobs_lack_reference_sql():
    assert {
        name for name in JOBS if get_reference_sql(name) is None
    } == JOBS_WITHOUT_SQL


def compare(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    assert_scalable_plan(result_df)
    assert_matches_sql(result_df, data_dir, get_reference_sql(name))


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_dir, awkward_dir):
    """Run the selected comparisons concurrently, as one job on small tables leaves cores idle."""
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        cluster_like_session.conf.set(key, value)
    inputs = {
        "typical": (spark, medium_dir),
        "awkward": (cluster_like_session, awkward_dir),
    }
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    with every_stored_step_scalable(spark):
        yield {
            (dataset, name): pool.submit(compare, *inputs[dataset], name)
            for dataset, name in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_job_matches_sql(comparisons, tables, name):
    comparisons[tables, name].result()
