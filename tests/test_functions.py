"""Tests for column expressions against hand-computed values and the Python standard library."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import parsing, text, times
from starloom.functions.money import to_money
from tests import awkward_tables as awkward
from tests.helpers import create_df_from_types

# Limit the number of examples, since each one runs a Spark job over a whole list of values.
FEW_EXAMPLES = settings(max_examples=8, deadline=None, database=None, derandomize=True)
DATETIMES = st.datetimes(datetime(1, 1, 2), datetime(9999, 12, 30))


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df_from_types(spark, [(value,) for value in values], value=data_type)
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_parse_integer_handles_edge_cases_and_invalid_input(spark):
    assert apply_column_function(
        spark, parsing.parse_integer, awkward.EDGE_CASE_INTEGERS
    ) == [7, 7, 0, 1, -(2**63)]
    assert set(
        apply_column_function(
            spark, parsing.parse_integer, [*awkward.INVALID_INTEGERS, None]
        )
    ) == {None}


def test_parse_money_rounds_half_away_from_zero(spark):
    expected = ["1.0001", "-1.0001", "1", "9.95", "999999999999999.9999", "1"]
    actual = apply_column_function(
        spark, parsing.parse_money, [*awkward.EDGE_CASE_MONEY, "1.00004" + "9" * 60]
    )
    assert actual == list(map(Decimal, expected))
    assert set(
        apply_column_function(
            spark, parsing.parse_money, [*awkward.INVALID_MONEY, None]
        )
    ) == {None}


def test_to_money_uses_shortest_decimal_representation_of_doubles(spark):
    actual = apply_column_function(
        spark, to_money, [1.00005, -2.67505, 1e15, float("nan")], "double"
    )
    assert actual == [Decimal("1.0001"), Decimal("-2.6751"), None, None]


def test_parse_time_uses_month_first_format(spark):
    assert apply_column_function(
        spark, parsing.parse_time, awkward.EDGE_CASE_TIMESTAMPS
    ) == [
        datetime(2079, 12, 31, 23, 59, 30),
        datetime(1900, 1, 1),
        datetime(2023, 3, 12, 2, 30, 29),
    ]
    assert set(
        apply_column_function(
            spark, parsing.parse_time, [*awkward.INVALID_TIMESTAMPS, None]
        )
    ) == {None}


@FEW_EXAMPLES
@given(st.lists(DATETIMES, min_size=30))
def test_timestamps_round_to_nearest_minute(spark, timestamps):
    timestamps += [
        minute + offset
        for minute in awkward.MINUTE_TIMESTAMPS
        for offset in awkward.SECOND_OFFSETS
    ]
    expected = [
        (t + timedelta(seconds=30)).replace(second=0, microsecond=0) for t in timestamps
    ]
    assert (
        apply_column_function(spark, times.round_to_minute, timestamps, "timestamp_ntz")
        == expected
    )


@FEW_EXAMPLES
@given(DATETIMES, st.lists(DATETIMES, min_size=30))
def test_seconds_between_rounds_down(spark, start, ends):
    def seconds_since_start(end):
        return times.seconds_between(
            times.from_epoch_micros(F.lit(times.epoch_micros(start))), end
        )

    expected = [(end - start) // timedelta(seconds=1) for end in ends]
    assert (
        apply_column_function(spark, seconds_since_start, ends, "timestamp_ntz")
        == expected
    )


def test_instant_to_utc_handles_dst_overlap(spark):
    instants = ["2023-11-05 01:30:00.000001-04:00", "2023-11-05 01:30:00-05:00"]
    actual = apply_column_function(
        spark, lambda value: times.instant_to_utc(value.cast("timestamp")), instants
    )
    assert actual == [datetime(2023, 11, 5, 5, 30, 0, 1), datetime(2023, 11, 5, 6, 30)]


def test_max_length_counts_code_points_and_ignores_only_trailing_spaces(spark):
    values = ["😀😀", "ab   ", " ab", "ab\t", "e\N{COMBINING ACUTE ACCENT}a", None]
    actual = apply_column_function(
        spark, lambda value: text.exceeds_max_length(value, 2), values
    )
    assert actual == [False, False, True, True, True, None]


def test_fold_spelling_preserves_accents_and_tabs(spark):
    assert apply_column_function(spark, text.fold_spelling, ["  É  Ж \tb ", None]) == [
        "é ж \tb",
        None,
    ]


@FEW_EXAMPLES
@given(st.lists(st.text(), min_size=30))
def test_xml_element_is_well_formed_for_any_text(spark, values):
    elements = apply_column_function(
        spark, lambda value: text.xml_element("Id", value, "string"), values
    )
    for value, element in zip(values, elements):
        parsed = ElementTree.fromstring(element).text or ""
        assert len(parsed) == len(value)
        assert parsed == value or not value.isprintable()
