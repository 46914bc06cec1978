"""Fact tables: resolve surrogate keys, detect changes and join facts to their dimensions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import coalesce_unknown_key
from starloom.model.specs import UNKNOWN_KEY, Dimension, Star
from starloom.operators.changes import BATCH_ID, MergeRule, changed_rows
from starloom.operators.dimensions import (
    CODE,
    hashed_version_keys,
    lookup_versions,
    prefilter_members,
    project_attributes,
    version_code,
    version_keys,
)
from starloom.operators.joins import prefilter_by_keys, salted_lookup
from starloom.operators.shapes import union_all
from starloom.runtime import fits_broadcast, run_concurrently

# Dimension DataFrames, keyed by surrogate key column name.
Members = Mapping[str, DataFrame]


def fact_merge_rule(star: Star) -> MergeRule:
    """Build a merge rule that overwrites the whole fact if any foreign key or measure differs."""
    value_columns = (
        *(dimension.key for dimension in star.dimensions),
        *star.fact.measures,
    )
    return MergeRule(
        identity=(star.fact.key,), overwrite=value_columns, triggers=value_columns
    )


def lookup_keys(
    staged: DataFrame, members: Members, dimensions: Iterable[Dimension], row_id: str
) -> DataFrame:
    """Add each dimension's surrogate key to the staged rows; null where no version matches."""
    key_tables = ((dim, version_keys(members[dim.key], dim)) for dim in dimensions)
    return lookup_versions(staged, key_tables, row_id)


def resolve(staged: DataFrame, members: Members, star: Star) -> DataFrame:
    """Convert staged rows to fact images, preserving the batch id if present.

    Rows with no matching member reference the unknown member. This supports late-arriving
    dimensions: the fact loads first, and its key is updated when the complete row is resent.
    """
    table = star.fact.table
    measures = star.fact.measures
    return lookup_keys(staged, members, star.dimensions, table.key).selectExpr(
        *([BATCH_ID] if BATCH_ID in staged.columns else []),
        table.key,
        *(
            f"coalesce({dim.key}, {UNKNOWN_KEY}) AS {dim.key}"
            for dim in star.dimensions
        ),
        *(
            f"CAST({sql} AS {table[name].type}) AS {name}"
            for name, sql in measures.items()
        ),
    )


def resolve_batches(
    staged: DataFrame, members: Members, star: Star, *further: DataFrame
) -> DataFrame:
    """Like ``resolve`` for stored rows, one per key and batch, whose members are already merged.

    Each large dimension lookup shuffles a version hash instead of full rows. The resulting
    surrogate keys are joined to the measures in a single shuffle on the fact key. That shuffle also
    inner-joins the ``further`` DataFrames, which must have at most one row per key and batch.
    """
    key = star.fact.key
    small_dims = tuple(
        dim for dim in star.dimensions if fits_broadcast(members[dim.key])
    )
    large_dims = (dim for dim in star.dimensions if dim not in small_dims)
    lookups = (
        partial(_lookup_batch_keys, staged, members, dim, key) for dim in large_dims
    )
    join_inputs = [*run_concurrently(staged.sparkSession, *lookups), *further]
    images = resolve(staged, members, replace(star, dimensions=small_dims))
    return (
        _join_on_key_and_batch([images, *join_inputs], key) if join_inputs else images
    )


def _lookup_batch_keys(
    staged: DataFrame, members: Members, dimension: Dimension, key: str
) -> DataFrame:
    """Look up surrogate keys by version hash, falling back to the version columns on a collision.

    Every staged version is already stored, so hashes only need to be unique among stored versions.
    """
    if (key_table := hashed_version_keys(members[dimension.key], dimension)) is None:
        resolved = lookup_keys(staged, members, [dimension], key)
    else:
        hashed = project_attributes(
            staged, dimension, BATCH_ID, f"{key} AS _row"
        ).select(
            BATCH_ID, F.col("_row").alias(key), version_code(dimension).alias(CODE)
        )
        resolved = salted_lookup(
            hashed, key_table, CODE, keys_from=hashed, spread_by=key
        )
    return resolved.select(
        BATCH_ID, key, coalesce_unknown_key(dimension.key).alias(dimension.key)
    )


def _join_on_key_and_batch(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner-join DataFrames with one row per key and batch. The result is partitioned by key."""
    unioned = union_all(dfs).repartition(key)
    value_columns = [
        column for column in unioned.columns if column not in (BATCH_ID, key)
    ]
    joined = unioned.groupBy(BATCH_ID, key).agg(
        F.count("*").alias("_parts"),
        *(F.first(c, ignorenulls=True).alias(c) for c in value_columns),
    )
    return joined.filter(F.col("_parts") == len(dfs)).drop("_parts")


def fact_changes(
    facts: DataFrame, staged: DataFrame, members: Members, star: Star
) -> DataFrame:
    """Return the facts that the staged rows insert or update. Dimensions must be merged first.

    See ``changes.classify`` for the columns. The stored tables are prefiltered, because a left
    join from the change set would otherwise shuffle all of their rows.
    """
    return diff_existing_facts(
        find_existing_facts(facts, staged, star), staged, members, star
    )


def find_existing_facts(facts: DataFrame, staged: DataFrame, star: Star) -> DataFrame:
    """Prefilter facts by staged key. This first step of ``fact_changes`` needs no dimensions."""
    return prefilter_by_keys(facts, staged, star.fact.key, clustered=True)


def diff_existing_facts(
    existing: DataFrame, staged: DataFrame, members: Members, star: Star
) -> DataFrame:
    candidates = {
        dim.key: prefilter_members(members[dim.key], staged, dim)
        for dim in star.dimensions
    }
    build_images = resolve_batches if BATCH_ID in staged.columns else resolve
    return changed_rows(
        existing, build_images(staged, candidates, star), fact_merge_rule(star)
    )


def join_members(
    facts: DataFrame, members: Members, row_id: str, how: str = "left"
) -> DataFrame:
    """Join stored facts to their dimension members. ``row_id`` distinguishes facts for salting."""
    joined = facts
    for key, dimension_df in members.items():
        joined = salted_lookup(
            joined, dimension_df, key, how=how, keys_from=facts, spread_by=row_id
        )
    return joined
