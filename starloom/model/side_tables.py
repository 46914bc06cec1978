"""Auxiliary tables that loads maintain alongside a star schema. A reset drops these as well."""

from __future__ import annotations

from starloom.model.specs import Dimension, Field, Star, Table, plain_table

LOADED_BATCHES = plain_table(
    "loaded_batches", key="batch_id", batch_id="bigint", warehouse_version="bigint"
)

# Bitmap of loaded or quarantined feed rows: one bit per ``feed_seq``, 64 bits per block.
SEEN_ROWS = plain_table("seen_rows", batch_id="bigint", block="bigint", bits="bigint")

# Files already ingested from the landing zone, and their records that failed to parse.
LANDED_FILES = plain_table("landed_files", path="string", length="bigint")
UNREADABLE_RECORDS = plain_table(
    "unreadable_records", batch_id="bigint", source_file="string", record="string"
)

# Ingestion state that tracks which input a warehouse has processed. Clones inherit these tables.
INGESTION_TABLES = (LOADED_BATCHES, SEEN_ROWS, LANDED_FILES)

_REASON_FIELD = Field("reason", "string")


def feed_quarantine(star: Star) -> Table:
    rejection_fields = (
        _REASON_FIELD,
        Field("kept_seq", "bigint"),
        Field("deliveries", "bigint"),
    )
    return star.feed.extended(*rejection_fields, name="feed_quarantine")


def entry_quarantine(star: Star) -> Table:
    return star.entries.extended(_REASON_FIELD, name="entry_quarantine")


def fact_quarantine(star: Star) -> Table:
    return Table("fact_quarantine", (*star.fact.table.fields, _REASON_FIELD))


def fact_history(star: Star) -> Table:
    """Define the table of all fact revisions, with the batch and time range each was valid for."""
    validity_fields = (
        *(Field(name, "bigint") for name in ("revision", "batch_id", "next_batch_id")),
        *(Field(name, "timestamp_ntz") for name in ("valid_from", "valid_to")),
    )
    return Table(
        f"{star.fact.table.name}_history",
        (*star.fact.table.fields, *validity_fields),
        bulky=True,
    )


def removed_members(dimension: Dimension) -> Table:
    """Define the table that maps each removed surrogate key to its surviving key."""
    fields = (
        Field("removed_key", "bigint"),
        Field("surviving_key", "bigint"),
        dimension.table[dimension.natural_id],
        Field("moved_facts", "bigint"),
    )
    return Table(f"{dimension.table.name}_removed", fields, key="removed_key")


def side_tables(star: Star) -> list[Table]:
    return [
        *INGESTION_TABLES,
        UNREADABLE_RECORDS,
        feed_quarantine(star),
        entry_quarantine(star),
        *map(removed_members, star.dimensions),
        *([fact_quarantine(star), fact_history(star)] if star.fact else []),
    ]
