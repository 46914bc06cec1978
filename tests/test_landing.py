"""Tests for ingesting change sets from CSV files in the landing directory."""

from __future__ import annotations

from datetime import datetime

import pytest

from starloom import Warehouse
from starloom.jobs.loads import load_landed_files
from starloom.model.orders import CHANGE_FEED, ORDER_STAR
from starloom.model.side_tables import UNREADABLE_RECORDS, feed_quarantine
from starloom.model.specs import CHANGE_AUDIT
from starloom.runtime import checkpoint
from starloom.sources import landing
from tests import awkward_tables, bookshop
from tests.helpers import to_multiset, create_df, collect_tuples

# Synthetic values that exercise CSV parsing edge cases.
CSV_EDGE_CASES = [
    "",
    " ",
    " a ",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "a\\",
    ",",
    '",',
    "\\N",
    "null",
    "#x",
]
CSV_EDGE_CASES += [
    "\n",
    "\r",
    "a\r\nb",
    '"\n"',
    "\t",
    "\x00",
    "\x85",
    "😀",
    "x" * 5000,
    None,
]
HEADER = ",".join(column for column in CHANGE_FEED.columns if column != "batch_id")


def read_landing_records(spark, landing_dir):
    batch_dirs = list(landing.list_batch_folders(spark, str(landing_dir)).values())
    return checkpoint(
        landing.read_records(spark, str(landing_dir), batch_dirs, CHANGE_FEED)
    )


def write_batch_csv(landing_dir, batch_id, *lines, line_end="\n"):
    (landing_dir / f"batch_id={batch_id}").mkdir(parents=True, exist_ok=True)
    text = "".join(line + line_end for line in lines)
    (landing_dir / f"batch_id={batch_id}" / "typed.csv").write_bytes(text.encode())


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    rows = awkward_tables.generate_tables(seed=1)[CHANGE_FEED]
    extreme_timestamps = {
        "received_at": datetime(1, 1, 1, 0, 0, 0, 1),
        "order_datetime_utc": datetime.max,
    }
    rows += [
        rows[0] | extreme_timestamps | {"customer_city": text}
        for text in CSV_EDGE_CASES
    ]
    feed_df = create_df(spark, CHANGE_FEED, rows)
    landing.write_to_landing(feed_df, str(tmp_path), CHANGE_FEED)
    assert (
        sorted(landing.list_batch_folders(spark, str(tmp_path)))
        == awkward_tables.BATCH_IDS
    )
    assert to_multiset(
        landing.filter_readable(read_landing_records(spark, tmp_path), CHANGE_FEED)
    ) == to_multiset(feed_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_records_are_separated_from_valid_records(spark, tmp_path, line_end):
    # All records after the first are intentionally malformed.
    valid_record = "1,2024-01-01T00:00:00,7" + "," * 11
    invalid_order_number = "2,2024-01-01T00:00:00,x" + "," * 11
    missing_feed_seq = ",2024-01-01T00:00:00.5,8" + "," * 11
    write_batch_csv(
        tmp_path,
        3,
        HEADER,
        valid_record,
        invalid_order_number,
        "3,cut",
        missing_feed_seq,
        line_end=line_end,
    )
    records_df = read_landing_records(spark, tmp_path)
    valid_df = landing.filter_readable(records_df, CHANGE_FEED)
    assert collect_tuples(
        valid_df.select("batch_id", "order_number", "product_price")
    ) == [(3, 7, None)]
    malformed_records = [
        row.record.strip()
        for row in landing.unreadable(records_df, CHANGE_FEED).collect()
    ]
    assert malformed_records[:2] == [invalid_order_number, "3,cut"]
    assert '"order_number":8' in malformed_records[2]


def test_read_fails_on_header_mismatch(spark, tmp_path):
    swapped_header = HEADER.replace(
        "order_number,customer_id", "customer_id,order_number"
    )
    write_batch_csv(tmp_path, 1, swapped_header, "1,2024-01-01T00:00:00,7" + "," * 11)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_landing_records(spark, tmp_path)


def test_incremental_load_reads_only_partitions_with_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_dir = str(tmp_path / "warehouse")
    feed_df = create_df(
        spark, CHANGE_FEED, bookshop.build_change_feed(bookshop.BATCHES)
    )
    landing.write_to_landing(
        feed_df.filter("batch_id <= 2"), str(landing_dir), CHANGE_FEED
    )
    load_landed_files(spark, str(landing_dir), warehouse_dir)

    # Corrupt a loaded file without changing its size, so any attempt to reread it would fail.
    (loaded_file,) = landing_dir.glob("batch_id=1/*.csv")
    loaded_file.write_bytes(b"x" * loaded_file.stat().st_size)
    write_batch_csv(landing_dir, 2, HEADER, "77,2024-01-01T00:00:00,7" + "," * 11)
    write_batch_csv(landing_dir, 5, HEADER, "damaged")
    landing.write_to_landing(
        feed_df.filter("batch_id > 2"), str(landing_dir), CHANGE_FEED
    )
    sales_df = load_landed_files(spark, str(landing_dir), warehouse_dir)

    warehouse = Warehouse.open(spark, warehouse_dir)
    expected_without_audit = {
        table: rows
        for table, rows in bookshop.EXPECTED.items()
        if table != CHANGE_AUDIT
    }
    bookshop.assert_tables_equal(warehouse, expected_without_audit)
    malformed_df = warehouse.read(UNREADABLE_RECORDS)
    assert collect_tuples(malformed_df.select("batch_id", "record")) == [(5, "damaged")]
    late_records_df = warehouse.read(feed_quarantine(ORDER_STAR)).select(
        "feed_seq", "batch_id", "reason"
    )
    assert collect_tuples(late_records_df) == [(77, 2, "batch_closed")]
    expected_order_counts = [(301, 0), (302, 1), (302, 1), (310, 2), (410, 1)]
    assert to_multiset(sales_df.select("product_id", "orders")) == to_multiset(
        expected_order_counts
    )
