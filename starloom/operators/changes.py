"""Change detection between incoming row images and a stored table, for dimensions and facts.

Multiple batches are merged in one pass. A batch's effect on a row depends only on the row's
previous image, taken from the most recent earlier batch or else from the stored table. Loading a
backlog therefore produces the same tables and audit trail as loading its batches sequentially,
while the stored table is read and rewritten once instead of once per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import fold_case_sql

BATCH_ID = "batch_id"

_NULL_BATCH_ARRAY = "array(CAST(NULL AS bigint))"


@dataclass(frozen=True)
class MergeRule:
    """Match and update rules for merging row images into a table. Methods return SQL expressions.

    Attributes:
        identity: The merge key columns. The first must be non-null to match; the others use
            null-safe equality.
        overwrite: The columns replaced on update. Images are full rows, so nulls overwrite too.
        triggers: The overwrite columns in which a difference triggers an update.
        folded: String columns that are compared ignoring case and trailing spaces.
    """

    identity: tuple[str, ...]
    overwrite: tuple[str, ...]
    triggers: tuple[str, ...]
    folded: frozenset[str] = frozenset()

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.identity, *self.overwrite)

    def compared(self, column: str, expr: str | None = None) -> str:
        """Normalize the column, or an ``expr`` used in its place, for comparison."""
        expr = expr or column
        return fold_case_sql(expr) if column in self.folded else expr

    def same_row(self, left: str, right: str) -> str:
        """Build the join condition for two aliased DataFrames. Spark plans it as an equi-join."""
        first_key, *other_keys = self.identity
        comparisons = [(first_key, "="), *((column, "<=>") for column in other_keys)]
        return " AND ".join(
            self._test(column, left, op, right) for column, op in comparisons
        )

    def is_update(self, old: str, new: str) -> str:
        """Build a null-safe check for whether any trigger column differs between two aliases."""
        conditions = (
            self._test(column, old, "IS DISTINCT FROM", new) for column in self.triggers
        )
        return f"({' OR '.join(conditions) or 'false'})"

    def _test(self, column: str, left: str, operator: str, right: str) -> str:
        operands = (
            self.compared(column, f"{alias}.{column}") for alias in (left, right)
        )
        return f" {operator} ".join(operands)


def classify(target: DataFrame, images: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the final state and change metadata of each row referenced by ``images``.

    ``images`` contains the identity and overwrite columns, with one row per merge key, or one per
    key and batch if it has a ``batch_id`` column. The result has the columns of ``target`` (those
    missing from ``images`` are null in new rows), plus:

    - ``is_new``: whether the row is absent from ``target``.
    - ``changed_in``: the batches that insert or update the row, ascending; empty if unchanged.
      Unbatched images are treated as a single batch with a null id.
    - ``previous``: the stored identity and overwrite values, or null for a new row.
    """
    histories = (
        _aggregate_image_history(images, rule)
        if BATCH_ID in images.columns
        else _as_single_image_history(images, rule)
    )
    joined = histories.alias("image").join(
        target.selectExpr("*", "true AS _stored").alias("stored"),
        F.expr(rule.same_row("image", "stored")),
        "left",
    )
    first_is_change = f"_stored IS NULL OR {rule.is_update('stored', 'image')}"
    classified = joined.selectExpr(
        "*",
        "_stored IS NULL AS is_new",
        f"if({first_is_change}, _batches, slice(_batches, 2, size(_batches))) AS changed_in",
    )

    def merge_column(column: str) -> str:
        if column in rule.overwrite:
            return (
                f"if(size(changed_in) > 0, _last.{column}, stored.{column}) AS {column}"
            )
        if column in rule.identity:
            return f"if(is_new, image.{column}, stored.{column}) AS {column}"
        return f"stored.{column} AS {column}"

    stored_values = ", ".join(f"stored.{column}" for column in rule.columns)
    previous = f"if(is_new, NULL, struct({stored_values})) AS previous"
    return classified.selectExpr(
        *map(merge_column, target.columns), "is_new", "changed_in", previous
    )


def changed_rows(target: DataFrame, images: DataFrame, rule: MergeRule) -> DataFrame:
    """Return only the inserted and updated rows from ``classify``."""
    return classify(target, images, rule).filter("size(changed_in) > 0")


def as_changes(df: DataFrame, *, new: bool) -> DataFrame:
    """Add ``classify`` metadata, marking rows as inserts or as stored rows pending an update."""
    previous = f"if({new}, NULL, struct(*)) AS previous"
    return df.selectExpr(
        "*", f"{new} AS is_new", f"{_NULL_BATCH_ARRAY} AS changed_in", previous
    )


def outcome() -> Column:
    """Label a ``classify`` row ``inserted``, ``updated`` or ``unchanged`` (also when null)."""
    return (
        F.when(F.col("is_new"), "inserted")
        .when(F.size("changed_in") > 0, "updated")
        .otherwise("unchanged")
    )


def update_count() -> Column:
    """Count the batches that update a ``classify`` row, excluding its insert."""
    return F.size("changed_in") - F.col("is_new").cast("bigint")


def _as_single_image_history(images: DataFrame, rule: MergeRule) -> DataFrame:
    image = f"struct({', '.join(rule.columns)})"
    return images.selectExpr(
        "*", f"{_NULL_BATCH_ARRAY} AS _batches", f"{image} AS _last"
    )


def _aggregate_image_history(images: DataFrame, rule: MergeRule) -> DataFrame:
    """Return each key's first image, the ``_batches`` that change it, and its ``_last`` change.

    A window partition has at most one image per batch, regardless of the number of staged rows.
    Identity columns that need no case folding stay outside the image struct, so they are shuffled
    only once and Spark can infer that the result is still partitioned by them.
    """
    keys = {f"_identity_{column}": rule.compared(column) for column in rule.identity}
    batch_window = f"PARTITION BY {', '.join(keys)} ORDER BY {BATCH_ID}"
    full_window = (
        f"{batch_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    exact_keys = [column for column in rule.identity if column not in rule.folded]
    payload_columns = [column for column in rule.columns if column not in exact_keys]
    packed = images.selectExpr(
        BATCH_ID,
        *(f"{expr} AS {name}" for name, expr in keys.items()),
        f"struct({', '.join(payload_columns or exact_keys)}) AS _image",
    )
    changes = packed.selectExpr(
        "*", f"lag(_image) OVER ({batch_window}) AS _before"
    ).filter(f"_before IS NULL OR {rule.is_update('_before', '_image')}")
    histories = changes.selectExpr(
        BATCH_ID,
        *keys,
        "_image",
        f"collect_list({BATCH_ID}) OVER ({full_window}) AS _batches",
        f"last(_image) OVER ({full_window}) AS _last",
    )
    return histories.filter(f"{BATCH_ID} = _batches[0]").selectExpr(
        *(f"_identity_{column} AS {column}" for column in exact_keys),
        *(f"_image.{column}" for column in payload_columns),
        "_batches",
        "_last",
    )
