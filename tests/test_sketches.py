"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starloom.jobs import sketches
from starloom.jobs.common_sql import STAR_CTE
from starloom.model.orders import DIM_CUSTOMER, FACT_ORDER, STAGE
from tests import awkward_tables
from tests.helpers import run_sql, collect_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(estimates_df, exact_rows):
    """Assert that the last column is within tolerance and all other columns match exactly."""
    actual, exact = (
        {row[:-1]: row[-1] for row in rows}
        for rows in (collect_tuples(estimates_df), exact_rows)
    )
    assert actual.keys() == exact.keys()
    assert all(
        abs(actual[key] - count) <= max(2, 0.05 * count) for key, count in exact.items()
    )


def test_distinct_buyers(spark, data_dir):
    periods_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', {start}::DATE, count(*), count(DISTINCT customer_id) FROM star
            WHERE customer_id IS NOT NULL AND datetime_utc IS NOT NULL GROUP BY ALL"""
        for grain, start in {
            "month": "date_trunc('month', datetime_utc)",
            "year": "date_trunc('year', datetime_utc)",
            "total": "NULL",
        }.items()
    )
    exact = run_sql(data_dir, f"WITH {STAR_CTE} {periods_sql}").fetchall()
    assert_counts_close(sketches.approx_distinct_buyers(spark, data_dir), exact)


def test_feed_profile(spark, data_dir):
    profiles_sql = " UNION ALL ".join(
        f"""SELECT batch_id, '{field.name}', count(*), count(*) - count({field.name}),
                   {f"max(length(rtrim({field.name}, ' ')))" if field.width else "NULL"},
                   count(DISTINCT {field.name}) FROM change_feed GROUP BY batch_id"""
        for field in STAGE.fields
    )
    exact = run_sql(data_dir, profiles_sql).fetchall()
    assert_counts_close(sketches.approx_feed_profile(spark, data_dir), exact)


def test_amount_quantiles(spark, data_dir):
    by_state_sql = (
        f"WITH {STAR_CTE} SELECT state_province, list(amount) FROM star GROUP BY ALL"
    )
    amounts = dict(run_sql(data_dir, by_state_sql).fetchall())
    actual = collect_tuples(sketches.approx_amount_quantiles(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (state, len(values)) for state, values in amounts.items()
    }
    for state, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts[state]
            assert (
                sum(amount < estimate for amount in amounts[state])
                <= (quantile + 0.005) * count
            )
            assert (
                sum(amount <= estimate for amount in amounts[state])
                >= (quantile - 0.005) * count
            )


def test_amount_quantiles_preserve_decimal_precision(spark, tmp_path):
    amounts = [Decimal(9 * 10**14) + Decimal(step).scaleb(-4) for step in range(1, 201)]
    facts = [
        {"order_number": n, "customer_key": 0, "amount": a}
        for n, a in enumerate(amounts)
    ]
    input_dir = awkward_tables.write(tmp_path, {FACT_ORDER: facts, DIM_CUSTOMER: []})
    expected = None, 200, amounts[99], amounts[179], amounts[197]
    assert collect_tuples(sketches.approx_amount_quantiles(spark, input_dir)) == [
        expected
    ]


def test_hot_keys(spark, data_dir):
    counts_sql = " UNION ALL ".join(
        f"""SELECT batch_id, '{name}', {name}_id, count(*),
                   sum(count(*)) OVER (PARTITION BY batch_id)
            FROM change_feed GROUP BY 1, 3 QUALIFY {name}_id IS NOT NULL"""
        for name in ("customer", "product")
    )
    exact = {row[:3]: row[3:] for row in run_sql(data_dir, counts_sql).fetchall()}
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(sketches.approx_hot_keys(spark, data_dir))
    }
    assert {
        key
        for key, (row_count, batch_size) in exact.items()
        if row_count >= 0.01 * batch_size
    } <= actual.keys()
    for key, (estimate, reported_batch_size) in actual.items():
        row_count, batch_size = exact[key]
        assert reported_batch_size == batch_size and row_count >= 0.005 * batch_size
        assert abs(estimate - row_count) <= 0.005 * batch_size
