"""Tests that evaluate the ML models on held-out data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from starloom.jobs import predictions
from starloom.jobs.common_sql import FROM_FEED
from starloom.jobs.identity import link_customer_records
from starloom.learning.demand import forecast_orders
from starloom.model.orders import CHANGE_FEED, DIM_CUSTOMER, LEGACY_CUSTOMER, PRODUCT
from starloom.model.specs import MONEY_TYPE
from starloom.plans.views import join_order_dimensions
from starloom.sources.tables import open_tables
from tests import awkward_tables
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    create_df_from_types,
    collect_tuples,
)

CUTOFF_BATCH_SQL = "(SELECT quantile_disc(DISTINCT batch_id, 0.5) FROM change_feed)"


def test_amount_estimates_outperform_unit_price_baseline(spark, medium_dir):
    estimates_df = predictions.estimate_missing_amounts(spark, medium_dir)
    holdout_clause = (
        f"FROM change_feed WHERE product_price > 0 AND batch_id > {CUTOFF_BATCH_SQL}"
    )
    expected_sql = f"SELECT DISTINCT feed_seq, order_amount {holdout_clause}"
    assert_matches_sql(estimates_df.drop("estimated_amount"), medium_dir, expected_sql)

    feed_df = open_tables(spark, medium_dir).read(CHANGE_FEED)
    prices = dict(collect_tuples(feed_df.select("feed_seq", "product_price")))
    rows = [
        (amount, estimate, prices[seq])
        for seq, amount, estimate in collect_tuples(estimates_df.dropna())
    ]
    amount, estimate, price = np.array(rows, dtype=float).T
    assert np.median(abs(estimate - amount)) < 0.1 * np.median(abs(price - amount))


def test_holdout_amounts_do_not_leak_into_estimates(spark, tmp_path):
    rows = awkward_tables.generate_tables(seed=1)[CHANGE_FEED]
    altered_rows = [
        row | {"order_amount": Decimal(5)} if row["batch_id"] > 1 else row
        for row in rows
    ]
    original_df, altered_df = (
        predictions.estimate_missing_amounts(
            spark, awkward_tables.write(tmp_path / name, {CHANGE_FEED: feed_rows})
        ).drop("order_amount")
        for name, feed_rows in {"given": rows, "altered": altered_rows[::-1]}.items()
    )
    assert to_multiset(original_df) == to_multiset(altered_df)
    assert np.isfinite([row.estimated_amount for row in original_df.collect()]).all()


def test_resend_scores_rank_resent_orders_higher(spark, medium_dir):
    scored_df = predictions.predict_order_resend(spark, medium_dir)
    expected_sql = f"""WITH {FROM_FEED}
        SELECT order_number, min(batch_id) AS first_batch_id, count(*) > 1 AS resent
        FROM accepted GROUP BY ALL HAVING first_batch_id > {CUTOFF_BATCH_SQL}"""
    assert_matches_sql(scored_df.drop("score"), medium_dir, expected_sql)

    _, first_batch_id, resent, score = np.array(
        collect_tuples(scored_df), dtype=float
    ).T
    has_later_batch = first_batch_id < first_batch_id.max()
    score_diffs = np.subtract.outer(
        *(score[has_later_batch & (resent == label)] for label in (1, 0))
    )
    assert np.mean(score_diffs > 0) + np.mean(score_diffs == 0) / 2 >= 0.6
    assert ((score >= 0) & (score <= 1)).all()


def test_customer_clusters_are_compact_and_converged(spark, medium_dir):
    segments_df = predictions.customer_segments(spark, medium_dir)
    expected_sql = """
        SELECT customer_id, (max(max(day)) OVER () - max(day))::INT AS recency_days,
               count(*) AS orders, sum(amount)::DECIMAL(29,4) AS revenue
        FROM (SELECT *, datetime_utc::DATE AS day FROM fact_order)
        JOIN dim_customer USING (customer_key)
        WHERE customer_id IS NOT NULL AND datetime_utc IS NOT NULL GROUP BY customer_id"""
    assert_matches_sql(segments_df.drop("segment"), medium_dir, expected_sql)

    data = np.array(collect_tuples(segments_df), dtype=float)
    log_features = np.log1p(data[:, 1:4].clip(min=0))
    labels = data[:, 4].astype(int)
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled_features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.45 * (scaled_features**2).sum()
    )


def test_forecast_outperforms_naive_last_month_baseline(spark, medium_dir):
    sales_df = join_order_dimensions(open_tables(spark, medium_dir), PRODUCT)
    dated_sales = collect_tuples(sales_df.select("product_id", "datetime_utc").dropna())
    monthly_orders = Counter(
        (product_id, timestamp.date().replace(day=1))
        for product_id, timestamp in dated_sales
    )
    forecast = forecast_orders(
        sales_df.filter("to_date(datetime_utc) < '2023-10-01'"), 3
    ).collect()
    assert {row.forecast_month for row in forecast} == {
        date(2023, m, 1) for m in (10, 11, 12)
    }

    actual = np.array(
        [monthly_orders[row.product_id, row.forecast_month] for row in forecast]
    )
    predicted = np.array([row.expected_orders for row in forecast])
    baseline = np.array(
        [monthly_orders[row.product_id, date(2023, 9, 1)] for row in forecast]
    )
    assert ((predicted - actual) ** 2).sum() < 0.85 * ((baseline - actual) ** 2).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


def create_sales_df(spark, sales):
    rows = [(*sale, order_number) for order_number, sale in enumerate(sales)]
    column_types = {
        "price": MONEY_TYPE,
        "datetime_utc": "timestamp_ntz",
        "order_number": "bigint",
    }
    return create_df_from_types(spark, rows, product_id="bigint", **column_types)


def test_early_sales_spike_does_not_truncate_training_history(spark):
    spike_sales = [(1, Decimal(5), datetime(2023, 1, 9))] * 5000
    steady_sales = [
        (2, Decimal(5), datetime(2023, month, 28)) for month in range(2, 13)
    ] * 200
    forecast = forecast_orders(
        create_sales_df(spark, spike_sales + steady_sales), 1
    ).collect()
    assert {row.forecast_month for row in forecast} == {date(2024, 1, 1)}
    predicted = {row.product_id: row.expected_orders for row in forecast}
    assert predicted == pytest.approx({1: 0, 2: 200}, abs=10)


def test_partial_month_does_not_lower_forecast(spark, medium_dir):
    sales_df = join_order_dimensions(open_tables(spark, medium_dir), PRODUCT)

    def forecast_november_orders(as_of):
        rows = forecast_orders(
            sales_df.filter(f"to_date(datetime_utc) <= '{as_of}'"), 2
        ).collect()
        return sum(
            row.expected_orders for row in rows if row.forecast_month.month == 11
        )

    assert forecast_november_orders("2023-10-05") == pytest.approx(
        forecast_november_orders("2023-09-30"), rel=0.1
    )


def test_forecast_learns_price_elasticity(spark):
    """Each product's price doubles in a different month, after which its order volume halves."""
    sales = [
        (
            product_id,
            Decimal(10 if month < product_id else 20),
            datetime(2023, month, 9),
        )
        for product_id in range(2, 14)
        for month in range(1, 13)
        for _ in range(40 if month < product_id else 20)
    ]
    sales.append((2, Decimal(20), datetime(2033, 1, 1)))
    forecast = forecast_orders(
        create_sales_df(spark, sales), 1, as_of=date(2023, 12, 31)
    ).collect()
    predicted = {row.product_id: row.expected_orders for row in forecast}
    assert {row.forecast_month for row in forecast} == {date(2024, 1, 1)}
    assert predicted[12] / predicted[13] == pytest.approx(0.5, abs=0.1)


def test_record_linkage_matches_duplicates_but_not_on_address_or_name_alone(
    spark, tmp_path
):
    # All names and addresses are synthetic; names are generated from random letters.
    rng = random.Random(6)
    name_pool = ["".join(rng.choices("abcdefghiklmnoprstuv", k=6)) for _ in range(900)]
    warehouse_rows = []
    legacy_rows = []
    true_person_ids = {}

    def add_record(rows, person_id, customer_id, name, house_number):
        true_person_ids[len(true_person_ids)] = person_id
        rows.append(
            (
                len(true_person_ids) - 1,
                customer_id,
                name,
                f"{house_number} Rd",
                None,
                f"{house_number % 40}",
            )
        )

    for person_id in range(600):
        first_name, last_name, house_number = (
            rng.choice(name_pool[:150]),
            rng.choice(name_pool[150:]),
            person_id // 2,
        )
        add_record(
            warehouse_rows,
            person_id,
            person_id,
            f"{first_name} {last_name}",
            house_number,
        )
        variants = [
            (1000 + person_id, f"{first_name} {last_name[:-1]}", house_number),
            (1000 + person_id, f"{last_name}, {first_name}".upper(), house_number),
            (1000 + person_id, f"{first_name} {last_name}", house_number + 4000),
            (None, f"{first_name}  {last_name} c/o depot", house_number),
            (person_id, f"{first_name} {rng.choice(name_pool)}", house_number + 5001),
        ]
        if person_id % 4 == 0:
            add_record(legacy_rows, person_id, *variants[person_id % 5])
    for person_id in range(2000, 2150):
        add_record(warehouse_rows, person_id, person_id, "Guest", person_id)
    short_name_key = len(true_person_ids)
    add_record(warehouse_rows, 3000, 3000, "li wang", 3000)
    add_record(legacy_rows, 3000, 3001, "li wamg", 3000)

    data_dir = awkward_tables.write(
        tmp_path, {DIM_CUSTOMER: warehouse_rows, LEGACY_CUSTOMER: legacy_rows}
    )
    predicted_ids = dict(
        collect_tuples(
            link_customer_records(spark, data_dir).select("customer_key", "person_id")
        )
    )
    assert predicted_ids.keys() == true_person_ids.keys()
    assert predicted_ids[short_name_key] == predicted_ids[short_name_key + 1]

    def get_pairs(person_id_by_key):
        keys_by_person = defaultdict(list)
        for customer_key, person_id in sorted(person_id_by_key.items()):
            keys_by_person[person_id].append(customer_key)
        return {
            pair for keys in keys_by_person.values() for pair in combinations(keys, 2)
        }

    true_positives = len(get_pairs(predicted_ids) & get_pairs(true_person_ids))
    assert true_positives >= 0.95 * len(
        get_pairs(predicted_ids)
    ) and true_positives >= 0.95 * len(get_pairs(true_person_ids))


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "result"),
    [
        (predictions.estimate_missing_amounts, "estimated_amount"),
        (predictions.predict_order_resend, "score"),
        (predictions.customer_segments, "segment"),
        (predictions.forecast_product_demand, "expected_orders"),
        (link_customer_records, "person_id"),
    ],
)
def test_predictions_are_finite_on_edge_case_and_empty_data(
    spark, request, tables, job, result
):
    values = [
        row[result] for row in job(spark, request.getfixturevalue(tables)).collect()
    ]
    assert np.isfinite(values).all()
    assert bool(values) == (tables == "awkward_dir")
