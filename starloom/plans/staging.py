"""Append rows to the staging table. Multiple calls can build up a single change set."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.model.side_tables import entry_quarantine
from starloom.model.specs import Field, Star, Table
from starloom.operators.coercion import coerce_to_schema, format_validation_errors
from starloom.operators.constraints import assert_no_violations, key_violations
from starloom.operators.screening import deduplicate_entries, get_rejected_entries
from starloom.plans.warehouse import Warehouse


def stage_rows(
    warehouse: Warehouse, df: DataFrame, *, check_widths: bool = True
) -> Warehouse:
    """Cast rows to the staging schema and append them atomically. Missing columns are set to null.

    Raises ``ConstraintViolation`` if a value is too long or cannot be cast, or if a key is null,
    duplicated or already staged. The input is evaluated only once: it is written first, then
    validated from storage before the commit.
    """
    stage = warehouse.star.stage
    if not check_widths:
        stage = replace(
            stage, fields=tuple(replace(field, width=None) for field in stage.fields)
        )
    validation_table = stage.extended(Field("problems", "string"))
    edit = warehouse.appended(
        validation_table,
        coerce_to_schema(
            df.withColumn("problems", format_validation_errors(df, stage)), stage
        ),
    )
    staged = warehouse.preview(edit).read(validation_table)
    assert_no_violations(
        staged.filter(F.col("problems") != ""), f"rows do not fit {stage.name}"
    )
    assert_no_violations(
        key_violations(staged, stage.key), f"{stage.name} would repeat a {stage.key}"
    )
    return warehouse.commit(edit)


def staged_entries(star: Star) -> Table:
    """Return the staging table spec with ``entry_id``, which is null except for manual entries."""
    return star.stage.extended(Field("entry_id", "bigint"))


def stage_entries(warehouse: Warehouse, entries: DataFrame) -> Warehouse:
    """Stage valid manual entries and quarantine the rest with their rejection reasons.

    The first valid entry for each key is kept, unless that key is already staged.
    Each entry is written to exactly one of the two tables.
    """
    star = warehouse.star
    stage = staged_entries(star)
    staged_keys = warehouse.read(stage).select(stage.key)
    accepted = deduplicate_entries(entries, star.stage).join(
        staged_keys, stage.key, "left_anti"
    )
    draft = warehouse.preview(warehouse.replaced(stage, accepted))
    rejected = get_rejected_entries(entries, draft.read(stage), star.stage)
    stage_edit = {stage.name: warehouse.paths(stage) + draft.paths(stage)}
    return warehouse.commit(
        stage_edit, warehouse.appended(entry_quarantine(star), rejected)
    )
