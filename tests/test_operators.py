"""Tests comparing distributed operators with brute-force results on multi-partition data."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, product
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.changes import MergeRule, changed_rows
from starloom.operators.components import connected_components
from starloom.operators.ordered import (
    Scan,
    as_of_join,
    exact_quantiles,
    number_rows,
    ordered_groups,
)
from starloom.operators.similarity import find_candidate_pairs, find_similar_pairs
from tests.helpers import to_multiset, create_df_from_types, collect_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def readings(spark):
    """Skewed data with one hot key. Most values are null, so some slices contain only nulls."""
    rng = random.Random(1)
    keys = rng.choices([None, 1, 2, 3, 4], weights=[1, 1, 30, 1, 8], k=300)
    values = [
        rng.randrange(9) if at % 7 == 0 and not 40 < at < 260 else None
        for at in range(300)
    ]
    rows = list(zip(keys, range(300), values))
    rng.shuffle(rows)
    return create_df_from_types(spark, rows, key="bigint", at="bigint", value="bigint")


@pytest.mark.parametrize("folded", [frozenset(), frozenset({"version", "a", "b"})])
@pytest.mark.parametrize("triggers", [("a", "b"), ("a",), ()])
def test_multi_batch_merge_matches_sequential_merges(spark, triggers, folded):
    def comparison_key(row, *columns):
        values = ((row[column], column in folded) for column in columns)
        return tuple(
            v.rstrip(" ").lower() if v and normalize else v for v, normalize in values
        )

    def generate_distinct_rows():
        texts = (
            dict(zip(["version", "a", "b"], rng.choices(value_pool, k=3)))
            for _ in range(40)
        )
        rows = ({"id": rng.randrange(20), **values} for values in texts)
        return {comparison_key(row, "id", "version"): row for row in rows}

    rng = random.Random(7)
    value_pool = ["x", "X ", "y", None]
    stored = generate_distinct_rows()
    batches = [generate_distinct_rows() for _ in range(5)]
    current = dict(stored)
    changed_in = defaultdict(list)
    for batch_id, images in enumerate(batches):
        for merge_key, image in images.items():
            old = current.get(merge_key)
            if old is None or comparison_key(old, *triggers) != comparison_key(
                image, *triggers
            ):
                current[merge_key] = (old or image) | {"a": image["a"], "b": image["b"]}
                changed_in[merge_key].append(batch_id)

    types = {"id": "bigint", "version": "string", "a": "string", "b": "string"}
    source_rows = [
        row | {"batch_id": n}
        for n, images in enumerate(batches)
        for row in images.values()
    ]
    actual = changed_rows(
        create_df_from_types(spark, stored.values(), **types),
        create_df_from_types(spark, source_rows, batch_id="bigint", **types),
        MergeRule(("id", "version"), ("a", "b"), triggers, folded),
    )
    expected = [
        (*current[key].values(), key not in stored, batch_ids)
        for key, batch_ids in changed_in.items()
    ]
    assert to_multiset(actual.drop("previous")) == to_multiset(expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_number_rows_is_independent_of_partitioning(readings, partitions):
    numbered_df, last_number = number_rows(
        readings.repartition(partitions), [F.desc("at")], "n", after=2**60
    )
    assert collect_tuples(numbered_df.select("at", "n")) == [
        (299 - i, 2**60 + i + 1) for i in range(300)
    ]
    assert last_number == 2**60 + 300


def test_number_rows_does_not_advance_offset_on_empty_input(readings):
    numbered_df, last_number = number_rows(
        readings.filter("at < 0"), ["at"], "n", after=5
    )
    assert (numbered_df.count(), last_number) == (0, 5)


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_window_functions(readings, keys):
    value = F.col("value")
    row = F.struct("at", "value")
    groups = ordered_groups(readings, keys, ["at"])
    chained_scans = (
        groups.running_sum(sum=value)
        .preceding(known=value, before=row)
        .following(after=row)
    )
    single_scan = groups.scan(
        sum=Scan.running_sum(value),
        known=Scan.preceding(value),
        before=Scan.preceding(row),
        after=Scan.following(row),
    )
    window = Window.partitionBy(F.lit(0), *keys).orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = readings.select(
        "*",
        F.coalesce(F.sum(value).over(window), F.lit(0)),
        F.last(value, ignorenulls=True).over(preceding_window),
        F.lag(row).over(window),
        F.lead(row).over(window),
    )
    assert (
        to_multiset(chained_scans.rows)
        == to_multiset(single_scan.rows)
        == to_multiset(expected)
    )


def test_large_group_is_split_into_slices(readings):
    slice_sizes = (
        ordered_groups(readings, ["key"], ["at"])
        .slices.groupBy("_slice", "key")
        .count()
    )
    assert (
        max(row["count"] for row in slice_sizes.collect())
        < readings.filter("key = 2").count() / 2
    )


def test_as_of_join(spark, readings):
    rng = random.Random(2)
    keys, times = [None, 1, 2, 2], [None, 20, 21, 250]
    states = [(rng.choice(keys), rng.choice(times), n) for n in range(30)]
    states_df = create_df_from_types(
        spark, states, key="bigint", since="bigint", n="bigint"
    )

    def get_state_as_of(key, at):
        candidates = [
            s[1:] for s in states if key and s[0] == key and s[1] and s[1] <= at
        ]
        return max(candidates, default=(None, None))

    actual = as_of_join(
        readings, states_df, "key", at="at", since="since", tie_break="n"
    )
    assert to_multiset(actual) == to_multiset(
        [(*row, *get_state_as_of(*row[:2])) for row in collect_tuples(readings)]
    )


def test_exact_quantiles(readings):
    weighted_df = readings.withColumn("weight", F.col("at") % 4 + 1)
    expected = []
    for key in (None, 1, 2, 3, 4):
        values = sorted(
            at
            for k, at, _, weight in collect_tuples(weighted_df)
            if k == key
            for _ in range(weight)
        )
        quantiles = (
            values[ceil(len(values) * percent / 100) - 1] for percent in (7, 50, 100)
        )
        expected.append((key, len(values), *quantiles))
    actual = exact_quantiles(
        weighted_df, ["key"], "at", "weight", low=0.07, middle=0.5, top=1.0
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_connected_components_of_chain_star_and_isolated_pairs(spark):
    chain = random.Random(3).sample(range(-50, 150), 200)
    edges = [*zip(chain, chain[1:]), *((1500, leaf) for leaf in range(1000, 1400))]
    edges += [(2001, 2000), (2000, 2001), (3000, 3000), (None, 4000)]
    expected = [(node, -50) for node in chain] + [(2000, 2000), (2001, 2000)]
    expected += [(node, 1000) for node in (1500, *range(1000, 1400))]
    actual = connected_components(
        create_df_from_types(spark, edges, x="bigint", y="bigint"), "x", "y"
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_connected_components_of_empty_graph(spark):
    assert connected_components(
        create_df_from_types(spark, [], x="bigint", y="bigint"), "x", "y"
    ).isEmpty()


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def text_with_typos(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "x", "😀"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("crowd", [8, 10_000])
def test_similar_pairs_match_brute_force_with_either_filter(spark, crowd):
    rng = random.Random(4)
    originals = ["".join(rng.choices("abcdefé", k=length)) for length in range(1, 30)]
    blocks = [
        {text_with_typos(rng, original) for _ in range(12)} for original in originals
    ]
    blocks.append(
        {"".join(word) for size in range(7) for word in product("ab", repeat=size)}
    )
    blocks.append(
        {text_with_typos(rng, f"customer {rng.randrange(2000)}") for _ in range(150)}
    )
    for length in (48, 49, 96, 97):
        original = "".join(rng.choices("abcdefgh", k=length - 2))
        variants = {f"{original}{suffix:02d}" for suffix in range(40)}
        blocks.append(variants | {original, original + "007", "x" + original + "001"})
    expected = [
        (block, left, right, distance)
        for block, texts in enumerate(blocks)
        for left, right in combinations(sorted(texts), 2)
        if (distance := edit_distance(left, right)) <= 2
    ]
    rows = [
        (block, text)
        for block, texts in enumerate(blocks)
        for text in [*texts, *texts, None]
    ]
    actual = find_similar_pairs(
        create_df_from_types(spark, rows, block="int", text="string"),
        ["block"],
        "text",
        crowd,
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_long_common_suffix_does_not_generate_all_candidate_pairs(spark):
    rng = random.Random(5)
    suffix = " c/o " + "".join(rng.choices("abcdefgh ", k=98))
    names = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(1000)
    ]
    near_duplicate = names[0] + suffix[:40] + suffix[41:] + "x"
    df = create_df_from_types(
        spark, [(near_duplicate,), *((name + suffix,) for name in names)], text="string"
    )
    candidates = collect_tuples(find_candidate_pairs(df, [], "text", crowd=256))
    assert len(candidates) < 100 * len(names)
    assert {near_duplicate, names[0] + suffix} in map(set, candidates)
