"""Dimension maintenance between loads: merge spelling variants and erase personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.compare import any_of
from starloom.functions.money import coalesce_zero
from starloom.functions.text import fold_spelling
from starloom.model.side_tables import removed_members
from starloom.model.specs import Dimension
from starloom.operators.changes import as_changes
from starloom.operators.facts import join_members
from starloom.operators.joins import lookup
from starloom.operators.shapes import conform_to_schema
from starloom.plans.load import Load, apply_fact_changes
from starloom.plans.warehouse import Warehouse
from starloom.runtime import materialize
from starloom.sources.snapshots import FILE


def merge_spelling_variants(warehouse: Warehouse, dimension: Dimension) -> Load:
    """Deduplicate an ID's versions that differ only in case or whitespace, keeping the lowest key.

    Facts are remapped to the surviving member and audited as updates. Each removal is recorded in
    ``removed_members(dimension)``, and removed surrogate keys are never reused.
    """
    members = warehouse.read(dimension.table, with_file=True)
    duplicates = materialize(_find_spelling_variants(members, dimension))
    return _retire_members(
        warehouse, dimension, duplicates, as_changes(members.filter("false"), new=False)
    )


def erase_members(
    warehouse: Warehouse, dimension: Dimension, natural_ids: DataFrame
) -> Load:
    """Erase all attributes for the given natural IDs while preserving their facts.

    For each ID, the member with the lowest key retains only its key and ID. The other members would
    become duplicates, so they are deleted and their facts remapped. The operation is idempotent.
    Earlier warehouse versions still contain the erased values until their files are expired.
    """
    key = dimension.key
    natural_id = dimension.natural_id
    members = warehouse.read(dimension.table, with_file=True)
    min_keys = members.groupBy(natural_id).agg(F.min(key).alias("surviving_key"))
    surviving_keys = materialize(min_keys.join(natural_ids, natural_id, "left_semi"))
    matched = materialize(
        join_members(members, {natural_id: surviving_keys}, key, "inner")
    )

    is_survivor = F.col(key) == F.col("surviving_key")
    pii_fields = [
        field for field in dimension.table.fields if field.name not in (key, natural_id)
    ]
    to_erase = matched.filter(
        is_survivor & any_of(F.col(field.name).isNotNull() for field in pii_fields)
    )
    erased = as_changes(to_erase.drop("surviving_key"), new=False).withColumns(
        {field.name: F.lit(None).cast(field.type) for field in pii_fields}
    )
    return _retire_members(warehouse, dimension, matched.filter(~is_survivor), erased)


def _retire_members(
    warehouse: Warehouse, dimension: Dimension, removed: DataFrame, updates: DataFrame
) -> Load:
    """Delete ``removed`` members, remap their facts to ``surviving_key`` and apply ``updates``."""
    key = dimension.key
    table = dimension.table
    fact = warehouse.star.fact
    facts = warehouse.read(fact.table, with_file=True)
    affected_facts = join_members(
        facts, {key: removed.select(key, "surviving_key")}, fact.key, "inner"
    )
    remapped = as_changes(affected_facts, new=False).withColumn(
        key, F.col("surviving_key")
    )
    fact_changes = materialize(remapped.drop("surviving_key"))
    fact_counts = fact_changes.groupBy(F.col(f"previous.{key}").alias(key)).count()
    removal_log = removed.join(fact_counts, key, "left").withColumns(
        {"removed_key": F.col(key), "moved_facts": coalesce_zero("count")}
    )
    affected_members = removed.select(key, FILE).unionByName(updates.select(key, FILE))

    def rewrite(existing: DataFrame) -> DataFrame:
        return existing.join(affected_members, key, "left_anti").unionByName(
            conform_to_schema(updates, table)
        )

    side_writes = [
        lambda: warehouse.rewritten(table, affected_members, rewrite),
        lambda: warehouse.appended(removed_members(dimension), removal_log),
    ]
    return apply_fact_changes(
        warehouse, fact_changes, members={table.name: updates}, also=side_writes
    )


def _find_spelling_variants(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return members that are duplicates after normalization, each with its ``surviving_key``."""
    normalized_columns = {
        f"_folded_{column}": (
            fold_spelling(column)
            if dimension.table[column].type == "string"
            else F.col(column)
        )
        for column in dimension.version_columns
    }
    members = members.withColumns(normalized_columns)
    groups = members.groupBy(dimension.natural_id, *normalized_columns).agg(
        F.min(dimension.key).alias("surviving_key"), F.count("*").alias("_members")
    )
    duplicate_groups = groups.filter(F.col("_members") > 1)
    matched = lookup(
        members,
        duplicate_groups,
        dimension.natural_id,
        null_safe=list(normalized_columns),
        how="inner",
    )
    return matched.filter(F.col(dimension.key) != F.col("surviving_key")).select(
        dimension.key, "surviving_key", dimension.natural_id, FILE
    )
