from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm.sharding import assign_shards, write_shards
from tests.helpers import to_multiset, get_final_plan, settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def collect_shards(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    return shards


def test_shards_are_balanced_when_a_third_of_rows_are_duplicates(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 30)) for _ in range(4000)] + [
        generate_text(rng, 15)
    ] * 2000
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        shards = collect_shards(assign_shards(documents(spark, texts), 7, tolerance=0))
    shard_sizes = [sum(row.size for row in shards[shard]) for shard in range(7)]
    assert sum(shard_sizes) == sum(len(text) + 1 for text in texts)
    assert all(
        abs(size - sum(shard_sizes) / 7) <= max(map(len, texts)) + 1
        for size in shard_sizes
    )


def test_assignment_is_independent_of_partitioning_and_duplicates_are_adjacent(spark):
    rng = random.Random(2)
    docs = documents(spark, [generate_text(rng, 9) for _ in range(100)] * 3)
    sharded_df = assign_shards(docs, 4)
    assert to_multiset(sharded_df) == to_multiset(
        assign_shards(docs.repartition(5, "text"), 4)
    )
    ordered_texts = [
        row.text
        for _, rows in sorted(collect_shards(sharded_df).items())
        for row in rows
    ]
    assert ordered_texts[::3] == ordered_texts[1::3] == ordered_texts[2::3]


def test_assigns_a_slot_to_every_edge_case_and_duplicate_row(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "é" * 500_000]),
        (1, ""),
        (1, ""),
        (None, None),
        (None, None),
    ]
    shards = collect_shards(assign_shards(documents(spark, rows), 16))
    assert shards.keys() <= set(range(16))
    actual = [
        (row.doc_id, row.size) for shard_rows in shards.values() for row in shard_rows
    ]
    assert to_multiset(actual) == to_multiset(
        [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    )


def test_rows_are_shuffled_once_without_python_udfs_and_written_by_shard(
    spark, tmp_path
):
    docs = spark.range(200).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    sharded_df = assign_shards(docs, 3)
    plan = get_final_plan(sharded_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    ) == to_multiset(sharded_df)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="shards"):
        assign_shards(documents(spark, []), 0)
