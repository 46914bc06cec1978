"""Validate and deduplicate raw input for staging, splitting it into accepted and rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.model.orders import STAGE
from starloom.model.specs import Table
from starloom.operators.changes import BATCH_ID
from starloom.operators.coercion import (
    bad_columns,
    coerce_to_schema,
    format_validation_errors,
)
from starloom.operators.constraints import exceeds_any_width
from starloom.operators.joins import lookup
from starloom.operators.picks import get_earliest_rows
from starloom.operators.shapes import union_all
from starloom.runtime import fits_broadcast, materialize

DUPLICATE = "duplicate_order"

# Maximum number of rows per batch and key that ``screen`` keeps in its single pass.
_RIVALS_PER_PASS = 32
# Maximum size, in 64-bit words, of the broadcast bitmap that flags duplicate keys.
_MARK_WORDS = 1 << 19


def sent_rows(feed: DataFrame) -> DataFrame:
    """Return one row per ``feed_seq``, with its delivery count in ``deliveries``."""
    return feed.groupBy(*feed.columns).agg(F.count("*").alias("deliveries"))


def screen(feed: DataFrame, stage: Table = STAGE) -> DataFrame:
    """Validate the feed and rank the valid rows of each batch and key by ``feed_seq``.

    The result is the input to ``get_accepted_rows`` and ``get_rejected_rows``. Spark applies the
    rank limit on both sides of the shuffle, so a task emits only a few rows per key, however many
    duplicates there are. ``get_rejected_rows`` rereads the feed for the rest.
    """
    window = Window.partitionBy(*_dedup_columns(stage)).orderBy("feed_seq")
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _with_rejection_reason(feed, stage)
        .withColumn("_rank", F.row_number().over(window))
        .filter(f"_rank <= {_RIVALS_PER_PASS}")
        .withColumn("_first_seq", F.first("feed_seq").over(frame))
    )


def screen_for_reuse(feed: DataFrame, stage: Table = STAGE) -> DataFrame:
    """Like ``screen``, but optimized for repeated reads. The feed should come from storage.

    A row with a unique batch and key ranks first in any partition. For a large feed, only rows
    whose hash matches a duplicate key are shuffled and materialized; the rest are read in place.
    """
    if fits_broadcast(feed):
        return materialize(screen(feed, stage))
    key_hash = f"xxhash64({stage.key}, {BATCH_ID})"
    word = f"pmod(shiftright({key_hash}, 6), {_MARK_WORDS})"
    bit = f"shiftleft(1L, int({key_hash} & 63))"
    duplicate_keys = (
        feed.groupBy(stage.key, BATCH_ID)
        .agg(F.count("*").alias("_sent"))
        .filter("_sent > 1")
    )
    words = duplicate_keys.groupBy(F.expr(f"{word} AS _word")).agg(
        F.expr(f"bit_or({bit}) AS _marks")
    )
    bitmap = F.broadcast(materialize(words))
    maybe_duplicate = F.expr(f"{word} = _word AND _marks & {bit} != 0")
    ranked_df = materialize(
        screen(feed.join(bitmap, maybe_duplicate, "left_semi"), stage)
    )
    unique_df = _with_rejection_reason(
        feed.join(bitmap, maybe_duplicate, "left_anti"), stage
    )
    return unique_df.selectExpr(
        "*", "1 AS _rank", "feed_seq AS _first_seq"
    ).unionByName(ranked_df)


def get_accepted_rows(screened: DataFrame) -> DataFrame:
    """Return the rows to stage: the first valid row per batch and key, with its original values."""
    accepted_df = screened.filter("_rank = 1 AND _fault IS NULL")
    return accepted_df.drop("_rank", "_first_seq", "_fault", "_faulty_seq")


def get_rejected_rows(
    screened: DataFrame, feed: DataFrame, stage: Table = STAGE
) -> DataFrame:
    """Return each distinct rejected row in full, with ``reason``, ``kept_seq`` and ``deliveries``.

    The feed is reread only if a key reached the rank limit in ``screen``.
    """
    keys, df = _dedup_columns(stage), screened
    capped_keys = screened.filter(f"_rank = {_RIVALS_PER_PASS}").select(
        *keys, "_first_seq"
    )
    if not capped_keys.isEmpty():
        capped_keys = materialize(capped_keys)
        reread_df = lookup(
            _with_rejection_reason(feed, stage),
            capped_keys,
            null_safe=keys,
            how="inner",
        )
        df = union_all(
            [lookup(screened, capped_keys, null_safe=keys, how="left_anti"), reread_df]
        )
    rejected_df = df.filter("_fault IS NOT NULL OR feed_seq > _first_seq").selectExpr(
        *feed.columns,
        f"coalesce(_fault, '{DUPLICATE}') AS reason",
        "if(_fault IS NULL, _first_seq, NULL) AS kept_seq",
    )
    return sent_rows(rejected_df)


def screen_accepted_rows(feed: DataFrame, stage: Table = STAGE) -> DataFrame:
    """Screen the feed for accepted rows only, which lets Spark keep just one row per key."""
    return get_accepted_rows(screen(feed, stage))


def screen_accepted_images(feed: DataFrame, stage: Table = STAGE) -> DataFrame:
    """Return the accepted rows coerced to the staging schema, with times in whole minutes."""
    return coerce_to_schema(screen_accepted_rows(feed, stage), stage)


def screen_images_for_reuse(feed: DataFrame, stage: Table = STAGE) -> DataFrame:
    """Like ``screen_accepted_images``, but for repeated reads. See ``screen_for_reuse``."""
    return coerce_to_schema(get_accepted_rows(screen_for_reuse(feed, stage)), stage)


def _with_rejection_reason(feed: DataFrame, stage: Table) -> DataFrame:
    """Add ``_fault``: the row-level validation error, or null if the row is valid."""
    null_checks = (
        F.when(F.col(name).isNull(), f"missing_{name}")
        for name in stage.required_columns
    )
    reason = F.coalesce(*null_checks, F.when(exceeds_any_width(stage), "too_long"))
    return feed.withColumn("_fault", reason).selectExpr(
        "*", "nvl2(_fault, feed_seq, NULL) AS _faulty_seq"
    )


def _dedup_columns(stage: Table) -> list[str]:
    """Return columns that group valid rows by batch and key, and invalid rows only with copies."""
    return [stage.key, BATCH_ID, "_faulty_seq"]


def filter_valid_entries(entries: DataFrame, stage: Table = STAGE) -> DataFrame:
    """Return the manual entries with no invalid columns, coerced to the staging schema."""
    return coerce_to_schema(entries.filter(bad_columns(entries, stage) == ""), stage)


def deduplicate_entries(entries: DataFrame, stage: Table = STAGE) -> DataFrame:
    """Keep the first valid entry per key. Keys are coerced first, so ``+07`` duplicates ``7``."""
    return get_earliest_rows(
        filter_valid_entries(entries, stage), [stage.key], "entry_id"
    )


def get_rejected_entries(
    entries: DataFrame, kept: DataFrame, stage: Table = STAGE
) -> DataFrame:
    """Return the entries not in ``kept``, with their original text and a rejection ``reason``."""
    errors = F.nullif(format_validation_errors(entries, stage), F.lit(""))
    rejected_df = entries.join(kept.select("entry_id"), "entry_id", "left_anti")
    return rejected_df.withColumn("reason", F.coalesce(errors, F.lit(DUPLICATE)))
