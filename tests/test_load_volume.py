"""Tests for the shuffle and write volume of a load when tables are too large to broadcast."""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starloom import load_feed, undo_batches
from starloom.model.orders import (
    CHANGE_FEED,
    CUSTOMER,
    DIM_CUSTOMER,
    FACT_ORDER,
    ORDER_STAR,
)
from starloom.model.specs import CHANGE_AUDIT
from starloom.operators import dimensions, facts, screening
from starloom.operators.changes import changed_rows
from starloom.operators.shapes import conform_to_schema, empty
from starloom.plans.history import (
    account_for_rows,
    load_and_reconcile,
    store_fact_history,
)
from starloom.plans.views import order_details
from starloom.sources import inbox, landing
from tests import awkward_tables
from tests.bookshop import BATCHES, ELM_ADDRESS, build_change_feed, order
from tests.helpers import to_multiset, list_files, create_df, collect_tuples


class Write(NamedTuple):
    columns: list[str]
    rows: int
    shuffles: list[set[str]]


def shuffles(df) -> list[set[str]]:
    """Return the input columns of each shuffle in the physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def read_parquet_footers(directory) -> list[pq.FileMetaData]:
    paths = list_files(str(directory).removeprefix("file:"))
    return [pq.read_metadata(path) for path in paths if path.suffix == ".parquet"]


def get_compression_codecs(*directories) -> set[str]:
    non_empty_footers = (
        footer
        for directory in directories
        for footer in read_parquet_footers(directory)
        if footer.num_rows
    )
    return {footer.row_group(0).column(0).compression for footer in non_empty_footers}


@pytest.fixture
def writes(monkeypatch):
    """Record every Parquet write made during the test, including scratch writes."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        original_write(writer, path)
        row_count = sum(footer.num_rows for footer in read_parquet_footers(path))
        recorded_writes.append(
            Write(writer._df.columns, row_count, shuffles(writer._df))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


@pytest.fixture
def feed(spark):
    """Synthetic feed: 200 orders (one sent twice), then an update to one order and its customer."""

    def make_order(number, name="Name A", amount="1"):
        customer = (number % 50, name, *ELM_ADDRESS)
        product = (number % 7, "Book P", "9.95")
        return order(number, customer, "2013-01-01 01:02:03", amount, product)

    batches = {
        1: [*map(make_order, range(200)), make_order(7, amount="2")],
        2: [make_order(3, "Name B", "5")],
    }
    return create_df(spark, CHANGE_FEED, build_change_feed(batches))


@pytest.fixture
def long_feed(spark):
    """Synthetic feed: 1,000 orders, so none is a hot key, then a batch updating the first ten."""
    exprs = "id DIV 1000 AS batch_id", "id % 1000 AS order_number", "id AS order_amount"
    return conform_to_schema(
        spark.range(1010).selectExpr("id AS feed_seq", *exprs), CHANGE_FEED
    )


@pytest.fixture
def awkward_feed(spark):
    return create_df(
        spark, CHANGE_FEED, awkward_tables.generate_tables(seed=1)[CHANGE_FEED]
    )


def test_load_and_undo_do_not_write_copy_of_feed(
    new_shop, like_a_cluster, feed, writes
):
    rolled_back = undo_batches(load_feed(new_shop, feed), feed, 1)
    assert max(write.rows for write in writes if "customer_city" in write.columns) == 2
    assert rolled_back.read(FACT_ORDER).filter("amount = 1").count() == 200
    assert rolled_back.read(DIM_CUSTOMER).filter("full_name = 'Name A'").count() == 50


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_false_positives_do_not_change_screening_result(
    like_a_cluster, awkward_feed, monkeypatch, words
):
    monkeypatch.setattr(screening, "_MARK_WORDS", words)
    assert to_multiset(screening.screen_for_reuse(awkward_feed)) == to_multiset(
        screening.screen(awkward_feed)
    )


def test_fact_history_does_not_shuffle_text_columns(new_shop, feed, request, writes):
    loaded = load_feed(new_shop, feed)
    request.getfixturevalue("like_a_cluster")
    store_fact_history(loaded, feed)
    (history_write,) = (write for write in writes if "revision" in write.columns)
    assert history_write.rows == 201
    assert not {"row_data", "_version_address_line1"} & set().union(
        *history_write.shuffles
    )


@pytest.mark.parametrize("codes_clash", [False, True])
def test_version_hash_lookup_matches_version_key_lookup(
    spark, shop, like_a_cluster, monkeypatch, codes_clash
):
    if codes_clash:
        for module in (dimensions, facts):
            monkeypatch.setattr(
                module, "version_code", lambda dim: F.hash(dim.natural_id) % 1
            )
    duplicate_df = create_df(spark, DIM_CUSTOMER, [(9, 101, "Other", *ELM_ADDRESS)])
    members = shop.preview(shop.appended(DIM_CUSTOMER, duplicate_df)).members()
    staged = screening.screen_images_for_reuse(
        create_df(spark, CHANGE_FEED, build_change_feed(BATCHES))
    )
    expected = facts.resolve(staged, members, ORDER_STAR)
    actual = facts.resolve_batches(staged, members, ORDER_STAR)
    assert to_multiset(actual.select(expected.columns)) == to_multiset(expected)


def test_order_details_does_not_shuffle_customer_attributes_per_order(
    shop, like_a_cluster
):
    order_shuffles = [
        columns
        for columns in shuffles(order_details(shop))
        if "order_number" in columns
    ]
    assert order_shuffles and not any(
        "full_name" in columns for columns in order_shuffles
    )


def test_changed_rows_joins_stored_facts_without_extra_shuffle(shop, like_a_cluster):
    stored = shop.read(FACT_ORDER)
    images = stored.withColumn("batch_id", F.col("date_key"))
    assert (
        len(shuffles(changed_rows(stored, images, facts.fact_merge_rule(ORDER_STAR))))
        == 2
    )


def test_non_skewed_versions_are_shuffled_once(spark, like_a_cluster, feed):
    ids = F.explode(F.sequence(F.lit(1), F.lit(2000)))
    staged = feed.filter("order_number = 3").withColumn("customer_id", ids)
    members = empty(spark, DIM_CUSTOMER)
    changes = dimensions.member_changes(members, staged, CUSTOMER, from_storage=True)
    assert len(shuffles(changes)) == 1
    assert (
        changes.filter("full_name = 'Name B' AND changed_in = array(1L, 2L)").count()
        == 2000
    )


def test_backlog_images_match_member_images_on_skewed_data(
    like_a_cluster, awkward_feed
):
    ids = F.explode(F.sequence(F.lit(-20), F.lit(-1)))
    staged = awkward_feed.unionByName(awkward_feed.withColumn("customer_id", ids))
    for dim in ORDER_STAR.dimensions:
        assert to_multiset(dimensions.build_backlog_images(staged, dim)) == to_multiset(
            dimensions.build_member_images(staged, dim)
        )


def test_fact_and_audit_tables_use_zstd_and_dimensions_use_snappy(new_shop, feed):
    loaded = load_feed(new_shop, feed)
    assert get_compression_codecs(
        *loaded.paths(FACT_ORDER), *loaded.paths(CHANGE_AUDIT)
    ) == {"ZSTD"}
    assert get_compression_codecs(*loaded.paths(DIM_CUSTOMER)) == {"SNAPPY"}


@pytest.mark.parametrize(("batch", "shuffled"), [("id DIV 20000", 0), ("id % 10", 1)])
def test_landing_write_shuffles_only_unclustered_batches(
    spark, tmp_path, monkeypatch, batch, shuffled
):
    written_dfs = []
    monkeypatch.setattr(
        DataFrameWriter, "csv", lambda writer, _: written_dfs.append(writer._df)
    )
    df = spark.range(0, 40_000, 1, 4).selectExpr(
        "id AS feed_seq", f"{batch} AS batch_id"
    )
    landing.write_to_landing(
        conform_to_schema(df, CHANGE_FEED), str(tmp_path), CHANGE_FEED
    )
    assert len(shuffles(*written_dfs)) == shuffled


def test_inbox_deliveries_use_zstd(feed, tmp_path):
    inbox.deliver_batches(feed, str(tmp_path), CHANGE_FEED)
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_backlog_measures_are_shuffled_once(spark, shop, like_a_cluster):
    staged = create_df(spark, CHANGE_FEED, build_change_feed(BATCHES))
    changes = facts.fact_changes(
        empty(spark, FACT_ORDER), staged, shop.members(), ORDER_STAR
    )
    measures = {"order_amount", "amount", "_image"}
    assert sum(bool(measures & columns) for columns in shuffles(changes)) == 1


def test_reconciliation_joins_rejection_reasons_and_facts_in_one_shuffle(
    new_shop, long_feed, request
):
    loaded = load_feed(new_shop, long_feed)
    request.getfixturevalue("like_a_cluster")
    writes = request.getfixturevalue("writes")
    outcomes = account_for_rows(loaded, long_feed).select(
        "feed_seq", "outcome", "amount"
    )
    assert sum(write.rows for write in writes) == 0
    # The other shuffle joins the list of loaded batches, which this session cannot broadcast.
    assert sum("feed_seq" in columns for columns in shuffles(outcomes)) == 2
    expected = [
        (n, "superseded", None) if n < 10 else (n, "current", n) for n in range(1010)
    ]
    assert to_multiset(outcomes) == to_multiset(expected)


def test_load_and_reconcile_deduplicates_overlapping_deliveries(
    new_shop, long_feed, monkeypatch
):
    monkeypatch.setattr("starloom.plans.history.account_for_rows", lambda _, feed: feed)
    predicates = "feed_seq < 500", "feed_seq BETWEEN 400 AND 700", "feed_seq >= 100"
    actual = load_and_reconcile(
        new_shop, [long_feed.filter(predicate) for predicate in predicates]
    )
    assert to_multiset(actual) == to_multiset(long_feed)


def test_reconciliation_spreads_hot_keys_across_partitions(
    spark, new_shop, long_feed, request
):
    def make_feed(feed_seqs, batch_id, order_number):
        values = {"batch_id": batch_id, "order_number": order_number}
        return create_df(
            spark, CHANGE_FEED, [{"feed_seq": n, **values} for n in feed_seqs]
        )

    duplicates_df = make_feed(range(2000, 3000), 1, 20)
    null_keys_df = make_feed(range(3000, 4000), 1, None)
    feed = (
        long_feed.union(duplicates_df)
        .union(null_keys_df)
        .union(make_feed([4000] * 1000, 1, 30))
    )
    late_df = make_feed([4001], 1, 40)
    pending_df = make_feed([4002], 2, 50)
    loaded = load_feed(load_feed(new_shop, feed), late_df)
    request.getfixturevalue("like_a_cluster")
    outcomes = account_for_rows(
        loaded, feed.union(late_df).union(pending_df).filter("feed_seq != 3999")
    )
    actual = collect_tuples(
        outcomes.select("feed_seq", "outcome", "amount", F.spark_partition_id())
    )
    superseded = [*range(10), 20, 30]
    expected = [
        *(
            (n, "superseded", None) if n in superseded else (n, "current", n)
            for n in range(1010)
        ),
        *((n, "current", 0) for n in (2000, 4000)),
        *((n, "duplicate_order", None) for n in range(2001, 3000)),
        *((n, "missing_order_number", None) for n in range(3000, 3999)),
        (4001, "batch_closed", None),
    ]
    assert to_multiset([row[:3] for row in actual]) == to_multiset(expected)
    assert max(to_multiset([row[3] for row in actual]).values()) < 999
