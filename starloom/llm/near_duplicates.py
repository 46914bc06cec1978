"""Cluster near-duplicate documents with an inverted-index join on MinHash signatures.

Each document is added to the posting list of every (coordinate, value) in its signature. Two
documents are compared exactly only if they share at least ``min_matches`` posting lists.

1. Prune documents with too many singleton lists to reach that threshold. This removes most of them.
2. Deduplicate the rest by shingle set, and sort each one's posting lists by ascending size. Any
   pair with enough matches shares one of the first few lists of both, their *prefixes*.
3. Assign each document to a *hub*, the most representative document in any list of its prefix,
   instead of enumerating all pairs in a list. The lists are merged in tiles of bounded size around
   each hub, so a cluster of near duplicates is linked in linear time regardless of its size.
4. Compare the remaining candidates in a second round of tiles so that no link is missed. These
   share a posting list, but were neither in the same tile nor both linked to the same hub.

Each tile emits only the clusters it merged, never the matching pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starloom.llm.batches import apply_arrow_udf, sanitize_text
from starloom.llm.frames import (
    filter_by_keys,
    join_materialized,
    short_lived_shuffles,
    unpack_rows,
    pack_rows,
)
from starloom.llm.minhash import SKETCH_SCHEMA, MinHash
from starloom.operators.components import connected_components
from starloom.runtime import materialize, materialize_result, shuffle_partitions

# Min and max shingles per tile side. The target is the average count per shuffle partition.
_SIDE_SHINGLES = (1 << 15, 1 << 19)


def group_near_duplicates(
    docs: DataFrame,
    rule: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document to a connected component of near duplicates under ``rule``. Adds:

    - ``n_shingles``: the number of distinct shingles in the document.
    - ``component_id``: the smallest id in its component.
    - ``kept``: whether the document's id equals ``component_id``.

    Null texts and texts without words match nothing. Rows with the same id and text count as one
    document and get the same result, while different texts with the same id are separate documents.
    Null ids sort last. Texts are compared in full, without truncation.
    """
    packed, groups = _with_groups(docs, rule, id_column, text_column)
    return unpack_rows(
        join_materialized(
            packed, groups.select("node", "n_shingles", "lowest", "kept"), ["node"]
        ),
        n_shingles=F.col("n_shingles"),
        component_id=F.col("lowest"),
        kept=F.col("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group found by ``group_near_duplicates``.

    Ties are broken by the lowest row hash.
    """
    packed, groups = _with_groups(docs, rule, id_column, text_column)
    excluded_nodes = groups.filter("tied OR NOT kept").select("node")
    kept_rows = filter_by_keys(packed, excluded_nodes, "left_anti").select("row")
    tied_nodes = groups.filter("tied AND kept").select("node", "class")
    if tied_nodes.isEmpty():
        return unpack_rows(kept_rows)
    tied_rows = join_materialized(
        filter_by_keys(packed, tied_nodes.select("node")), tied_nodes, ["node"]
    )
    first_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    return unpack_rows(
        kept_rows.unionByName(tied_rows.groupBy("class").agg(first_row).select("row"))
    )


def _with_groups(
    docs: DataFrame, rule: MinHash, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the packed rows keyed by ``node``, and the result of ``_find_duplicate_groups``."""
    spark = docs.sparkSession
    packed = pack_rows(
        docs, node=_node_id(docs, id_column, text_column), id=F.col(id_column)
    )
    texts = packed.select(
        "node", "id", sanitize_text(f"row.{text_column}").alias("text")
    )
    with short_lived_shuffles(spark):
        return packed, materialize_result(
            spark, lambda: _find_duplicate_groups(texts, rule)
        )


def _node_id(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a 64-bit surrogate key, hashing the text too unless ids are unique non-null integers.

    Hashing a single integer is a bijection, so unique ids never collide at any scale, and results
    can be joined back to the rows without reading the text.
    """
    ids = docs.select(F.col(id_column).alias("id"))
    ambiguous_ids = ids.groupBy("id").count().filter("id IS NULL OR count > 1")
    if (
        isinstance(ids.schema["id"].dataType, IntegralType)
        and ambiguous_ids.count() == 0
    ):
        return F.xxhash64(F.col(id_column).cast("long"))
    return F.xxhash64(id_column, F.isnull(id_column), text_column)


def _find_duplicate_groups(texts: DataFrame, rule: MinHash) -> DataFrame:
    """Return each node's ``n_shingles``, its cluster (``class``) and the cluster's ``lowest`` id.

    ``kept`` is true if the node has that id, and ``tied`` if several rows in the cluster have it.
    """
    sketched = texts.withColumn(
        "sketch", apply_arrow_udf(rule.sketch, SKETCH_SCHEMA, F.col("text"))
    )
    sketches = materialize(sketched.select("node", "id", "sketch.*"))
    clusters = _cluster_sets(
        materialize(_find_candidate_sets(sketches, rule)), texts, rule
    )

    members = join_materialized(
        sketches.drop("signature"), clusters, ["fingerprint"], "left", "node"
    )
    members = members.withColumn("class", F.coalesce("class", "node"))
    sort_key = F.struct(F.isnull("id"), "id", (F.col("count") > 1).alias("tied"))
    first_per_cluster = (
        members.groupBy("class", "id")
        .count()
        .groupBy("class")
        .agg(F.min(sort_key).alias("first"))
    )
    min_ids = materialize(
        first_per_cluster.select(
            "class", F.col("first.id").alias("lowest"), "first.tied"
        )
    )
    with_min_id = join_materialized(members, min_ids, ["class"], spread_by="node")
    is_kept = F.col("lowest").eqNullSafe(F.col("id")).alias("kept")
    return with_min_id.select(
        "node", "n_shingles", "class", "lowest", is_kept, "tied"
    ).distinct()


def _explode_postings(
    df: DataFrame, array_column: str, *extra_columns: Column | str
) -> DataFrame:
    return df.select("node", *extra_columns, F.explode(array_column).alias("list"))


def _find_candidate_sets(sketches: DataFrame, rule: MinHash) -> DataFrame:
    """Return one sketch per shingle set that has at least ``min_matches`` shared posting lists."""
    posting_lists = _explode_postings(sketches, "signature").groupBy("list")
    singletons = posting_lists.agg(
        F.count("*").alias("size"), F.min("node").alias("node")
    ).filter("size = 1")
    singleton_flags = singletons.select("node", F.lit(1).alias("alone")).unionByName(
        sketches.filter("n_shingles > 0").select("node", F.lit(0).alias("alone"))
    )
    singleton_counts = singleton_flags.groupBy("node").agg(
        F.sum("alone").alias("alone")
    )
    candidates = singleton_counts.filter(
        F.col("alone") <= rule.coordinates - rule.min_matches
    ).select("node")
    return (
        filter_by_keys(sketches, candidates)
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("node").alias("node"), F.first("signature").alias("signature"))
    )


def _compute_prefixes(candidates: DataFrame, rule: MinHash) -> DataFrame:
    """Compute each set's ``prefix``, hub score (``typical``) and size within a tile (``weight``)."""
    weight = (F.col("n_shingles") + rule.coordinates).alias("weight")
    postings = _explode_postings(candidates, "signature", weight)
    list_sizes = materialize(
        postings.groupBy("list").agg(F.count("*").alias("size")).filter("size > 1")
    )
    ranked = (
        join_materialized(postings, list_sizes, ["list"], spread_by="node")
        .groupBy("node", "weight")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "list"))).alias("lists"),
            F.sum(F.floor(16 * F.log2("size"))).alias("typical"),
        )
    )
    prefix_length = F.size("lists") - rule.min_matches + 1
    prefix = F.slice("lists.list", 1, prefix_length).alias("prefix")
    return ranked.filter(prefix_length > 0).select("node", "weight", "typical", prefix)


def _assign_hubs(prefixes: DataFrame) -> DataFrame:
    """Assign a ``hub`` to each set whose prefix overlaps another, keeping only the shared lists."""
    postings = _explode_postings(
        prefixes, "prefix", "weight", F.struct("typical", "node").alias("rank")
    )
    list_stats = postings.groupBy("list").agg(
        F.max("rank").alias("best"), F.count("*").alias("size")
    )
    shared_lists = materialize(list_stats.filter("size > 1").drop("size"))
    initial_hubs = materialize(
        join_materialized(postings, shared_lists, ["list"], spread_by="node")
        .groupBy("node", "weight")
        .agg(
            F.max("best")["node"].alias("best"), F.collect_list("list").alias("prefix")
        )
    )
    # Follow one more hop so that a cluster's peripheral nodes are assigned to its main hub.
    next_hops = initial_hubs.select(
        F.col("best").alias("hub"), F.col("node").alias("best")
    )
    return join_materialized(initial_hubs, next_hops, ["best"], spread_by="node").drop(
        "best"
    )


def _cluster_sets(candidates: DataFrame, texts: DataFrame, rule: MinHash) -> DataFrame:
    """Map each ``fingerprint`` to a cluster id (``class``) shared by all connected sets."""
    assignments = materialize(
        _assign_hubs(materialize(_compute_prefixes(candidates, rule)))
    )
    min_weight, max_weight = _SIDE_SHINGLES
    partition_weight = (
        assignments.agg(F.sum("weight")).first()[0] or 0
    ) // shuffle_partitions(candidates.sparkSession)
    n_parts = F.ceil(
        F.sum("weight") / min(max(partition_weight, min_weight), max_weight)
    ).alias("parts")

    texts = materialize(
        filter_by_keys(texts.drop("id"), assignments.select("node")).distinct()
    )
    hub_parts = materialize(assignments.groupBy("hub").agg(n_parts))
    labels = materialize(_link_within_hubs(assignments, hub_parts, texts, rule))
    labelled = materialize(join_materialized(assignments, labels, ["node"]))

    # A hub's node id labels the cluster around it, but the hub itself may have a different label.
    hub_labels = join_materialized(
        labels, hub_parts.select(F.col("hub").alias("node")), ["node"], "left_semi"
    )
    merge_edges = _link_across_tiles(labelled, n_parts, texts, rule).unionByName(
        hub_labels.select(F.col("node").alias("merged"), "label")
    )
    components = materialize(
        connected_components(merge_edges, "merged", "label").withColumnRenamed(
            "node", "label"
        )
    )
    set_labels = join_materialized(
        candidates.select("fingerprint", "node"), labels, ["node"], "left"
    )
    set_labels = set_labels.withColumn("label", F.coalesce("label", "node"))
    resolved = join_materialized(
        set_labels, components, ["label"], "left", spread_by="node"
    )
    return materialize(
        resolved.selectExpr("fingerprint", "coalesce(component, label) AS class")
    )


def _partition_id(n_parts: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_parts)


def _link_within_hubs(
    members: DataFrame, hub_parts: DataFrame, texts: DataFrame, rule: MinHash
) -> DataFrame:
    """Give each ``node`` a cluster ``label`` within its tile, which is the hub if they are linked.

    ``split`` is true if the hub's documents span several tiles. The hub is replicated to each tile.
    """
    member_rows = join_materialized(
        members, hub_parts, ["hub"], spread_by="node"
    ).withColumns({"part": _partition_id(F.col("parts")), "visits": F.lit(False)})
    hubs = join_materialized(
        members.withColumn("hub", F.col("node")), hub_parts, ["hub"]
    )
    hub_replicas = hubs.withColumns(
        {
            "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)),
            "visits": F.lit(True),
        }
    )

    def label_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("visits", "descending"), ("node", "ascending")])
        labels = _link_tile(tile, rule, tile["node"].to_numpy(), len(tile))
        columns = {
            "node": tile["node"],
            "label": labels,
            "split": tile["parts"].to_numpy() > 1,
        }
        return pa.table(columns).slice(1)

    tiles = join_materialized(
        member_rows.unionByName(hub_replicas), texts, ["node"]
    ).groupBy("hub", "part")
    return tiles.applyInArrow(label_tile, "node long, label long, split boolean")


def _link_across_tiles(
    labelled: DataFrame, n_parts: Column, texts: DataFrame, rule: MinHash
) -> DataFrame:
    """Return (``merged``, ``label``) edges between clusters linked across first-round tiles.

    Each hub's documents form two *blocks*: those linked to the hub, and the rest (``loose``). A
    document is compared against another block only if they share a posting list.
    """
    block_keys = ["hub", "loose"]
    labelled = labelled.withColumn("loose", F.col("label") != F.col("hub"))
    block_parts = materialize(labelled.groupBy(*block_keys).agg(n_parts))
    with_block = join_materialized(labelled, block_parts, block_keys, spread_by="node")
    with_block = with_block.withColumn("own", F.struct(*block_keys, "parts"))

    postings = _explode_postings(with_block, "prefix", "own", "split")
    list_blocks = materialize(
        postings.select("list", F.col("own").alias("other")).distinct()
    )
    needs_comparison = "own.hub != other.hub OR split AND (own.loose OR other.loose)"
    target_blocks = join_materialized(
        postings, list_blocks, ["list"], spread_by="node"
    ).filter(needs_comparison)
    target_blocks = materialize(target_blocks.select("node", "other").distinct())
    replicas = join_materialized(
        join_materialized(with_block, target_blocks, ["node"]), texts, ["node"]
    )

    replicas = replicas.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("other.parts") - 1))
    )
    source_key = F.xxhash64("own", _partition_id(F.col("own.parts")))
    target_key = F.xxhash64("other", "part")
    tiles = replicas.select(
        F.least(source_key, target_key).alias("left"),
        F.greatest(source_key, target_key).alias("right"),
        (source_key <= target_key).alias("probes"),
        *("label", "prefix", "text"),
    )

    def merge_labels(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("probes", "descending")])
        old_labels = tile["label"].to_numpy()
        new_labels = _link_tile(
            tile, rule, old_labels, int(np.sum(tile["probes"].to_numpy()))
        )
        unique_labels, indices = np.unique(old_labels, return_index=True)
        return pa.table({"merged": unique_labels, "label": new_labels[indices]}).filter(
            unique_labels != new_labels[indices]
        )

    return tiles.groupBy("left", "right").applyInArrow(
        merge_labels, "merged long, label long"
    )


def _link_tile(
    tile: pa.Table, rule: MinHash, labels: np.ndarray, n_probes: int
) -> np.ndarray:
    return rule.link(
        tile["text"].combine_chunks(), tile["prefix"].combine_chunks(), labels, n_probes
    )
