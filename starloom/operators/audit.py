"""The audit log: one sequenced, timestamped entry per insert and per update that changes a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import xml_element
from starloom.functions.times import from_epoch_micros
from starloom.model.specs import (
    BATCH_AUDIT,
    INSERT_LABEL,
    UPDATE_LABEL,
    Dimension,
    Fact,
)
from starloom.operators.changes import BATCH_ID
from starloom.operators.ordered import NumberedRows, number_rows
from starloom.operators.shapes import conform_to_schema, union_all

# Minimum interval between the audit timestamps of consecutive batches, in microseconds.
TICK = 1000


def change_label(is_insert: Column) -> Column:
    """Return the change type label, or null if ``is_insert`` is null.

    All inserts are labelled Type 2, including first versions of members and fact rows.
    """
    return F.when(is_insert, INSERT_LABEL).when(~is_insert, UPDATE_LABEL)


def is_insert_entry() -> Column:
    return F.col("change_type") == INSERT_LABEL


def is_update_entry() -> Column:
    return F.col("change_type") == UPDATE_LABEL


def build_payload(target: Dimension | Fact) -> Column:
    """Build the XML element that identifies a row by its dimension natural key or fact key."""
    key_column = target.natural_id if isinstance(target, Dimension) else target.key
    return xml_element(
        target.audit_tag, F.col(key_column), target.table[key_column].type
    )


def entries(changes_df: DataFrame, target: Dimension | Fact) -> DataFrame:
    """Build one audit entry per changed row and batch, without a sequence number or timestamp.

    A dimension member's surrogate key is logged as ``row_key``. A fact's key is logged only in the
    payload, and is retained as ``_fact_key`` for sorting.
    """
    if isinstance(target, Dimension):
        key_exprs = [f"{target.key} AS row_key"]
    else:
        key_exprs = ["CAST(NULL AS bigint) AS row_key", f"{target.key} AS _fact_key"]
    exploded_df = changes_df.withColumn("row_data", build_payload(target)).selectExpr(
        *key_exprs,
        "row_data",
        "is_new",
        f"posexplode(changed_in) AS (nth_change, {BATCH_ID})",
    )
    audit_columns = {
        "change_type": change_label(F.expr("is_new AND nth_change = 0")),
        "table_name": F.lit(target.audit_name),
    }
    return exploded_df.withColumns(audit_columns).drop("is_new", "nth_change")


def sequence_entries(
    table_entries: Sequence[DataFrame],
    after: int,
    start_micros: int = 0,
    batch_ids: Sequence[int] = (),
) -> NumberedRows:
    """Assign sequence numbers greater than ``after`` and UTC timestamps to one load's entries.

    Entries are ordered by batch, then by table in the order given, then by row key. ``batch_ids``
    must be ascending. The first batch and any entries without a batch get the timestamp
    ``start_micros``, in microseconds since the Unix epoch. Each later batch adds one ``TICK``.
    """
    entries_df = union_all(
        df.withColumn("_step", F.lit(table_idx))
        for table_idx, df in enumerate(table_entries)
    )
    sort_columns = [
        name
        for name in (BATCH_ID, "_step", "row_key", "_fact_key")
        if name in entries_df.columns
    ]
    numbered_df, last_seq = number_rows(entries_df, sort_columns, "audit_seq", after)
    batch_ids_sql = f"CAST(array({', '.join(f'{batch_id}L' for batch_id in batch_ids)}) AS array<bigint>)"
    batch_idx = F.expr(f"coalesce(array_position({batch_ids_sql}, {BATCH_ID}) - 1, 0)")
    timestamped_df = numbered_df.withColumn(
        "audit_time", from_epoch_micros(start_micros + TICK * batch_idx)
    )
    return NumberedRows(conform_to_schema(timestamped_df, BATCH_AUDIT), last_seq)
