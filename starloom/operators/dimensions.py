"""Slowly changing dimensions: detect member changes in staged rows and assign surrogate keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import unknown_key
from starloom.model.specs import UNKNOWN_KEY, Dimension
from starloom.operators.changes import BATCH_ID, MergeRule, changed_rows
from starloom.operators.joins import is_hot_key, prefilter_by_keys, salted_lookup
from starloom.operators.ordered import NumberedRows, number_rows
from starloom.operators.shapes import conform_to_schema
from starloom.runtime import fits_broadcast, materialize

CODE = "_version_code"


def dimension_merge_rule(dimension: Dimension) -> MergeRule:
    triggers = dimension.trigger_columns
    string_columns = (
        column
        for column in dimension.attributes
        if dimension.table[column].type == "string"
    )
    return MergeRule(
        identity=dimension.version,
        overwrite=dimension.overwrite_columns,
        triggers=dimension.overwrite_columns if triggers is None else triggers,
        folded=frozenset(string_columns if dimension.ignore_case else ()),
    )


def unknown_member(spark: SparkSession, dimension: Dimension) -> DataFrame:
    """Build the unknown member: a single row with the unknown key and no attribute values."""
    member = spark.range(1, numPartitions=1).select(unknown_key().alias(dimension.key))
    return conform_to_schema(member, dimension.table)


def with_unknown_member(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the unknown member if it is not already present."""
    unknown_count = (
        members.filter(F.col(dimension.key) == UNKNOWN_KEY).groupBy().count()
    )
    seed_row = unknown_count.filter("count = 0").select(
        unknown_key().alias(dimension.key)
    )
    return members.unionByName(conform_to_schema(seed_row, dimension.table))


def staged_value(dimension: Dimension, column: str) -> Column:
    """Return the expression that computes a dimension attribute from a staged row."""
    return F.expr(_staged_sql(dimension, column))


def _staged_sql(dimension: Dimension, column: str) -> str:
    return f"CAST({dimension.source(column)} AS {dimension.table[column].type})"


def project_attributes(
    staged: DataFrame, dimension: Dimension, *keep: str
) -> DataFrame:
    """Select the ``keep`` columns, then the staged values mapped to the dimension's attributes."""
    exprs = (
        f"{_staged_sql(dimension, column)} AS {column}"
        for column in dimension.attributes
    )
    return staged.selectExpr(*keep, *exprs)


def project_identified_rows(
    staged: DataFrame, dimension: Dimension, *keep: str
) -> DataFrame:
    """Apply ``project_attributes`` and drop rows with a null natural key, which yield no member."""
    return project_attributes(staged, dimension, *keep).filter(
        f"{dimension.natural_id} IS NOT NULL"
    )


def build_member_images(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate staged rows to one image per version, and per batch if they are batched.

    Conflicts resolve to the minimum non-null value of each overwrite column, so the result does
    not depend on row order. Partial aggregation runs before the shuffle, so a customer with many
    orders does not cause skew.
    """
    rule = dimension_merge_rule(dimension)
    batch_columns = [BATCH_ID] if BATCH_ID in staged.columns else []

    def build_min_expr(column: str) -> Column:
        if column not in rule.folded:
            return F.expr(f"min({column}) AS {column}")
        sort_key = f"nvl2({column}, struct({rule.compared(column)}, {column}), NULL)"
        return F.expr(f"min_by({column}, {sort_key}) AS {column}")

    projected = project_identified_rows(staged, dimension, *batch_columns)
    agg_columns = [
        c for c in dimension.attributes if c in rule.folded or c in rule.overwrite
    ]
    if not agg_columns:
        return projected.distinct()
    version = (F.expr(rule.compared(column)) for column in dimension.version)
    images = projected.groupBy(*version, *batch_columns).agg(
        *map(build_min_expr, agg_columns)
    )
    return images.selectExpr(*batch_columns, *dimension.attributes)


def build_backlog_images(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Like ``build_member_images`` for stored rows; the shuffle co-locates a version's batches.

    Only hot versions are pre-aggregated. The remaining rows are sorted within partitions so that
    their duplicates compress well in the shuffle.
    """
    rule = dimension_merge_rule(dimension)
    if (
        BATCH_ID not in staged.columns
        or rule.folded
        or not rule.overwrite
        or fits_broadcast(staged)
    ):
        return build_member_images(staged, dimension)

    def aggregate_images(df: DataFrame) -> DataFrame:
        # Equivalent to min, but with min Spark would optimize away the preceding sort.
        min_exprs = (
            F.min_by(column, column).alias(column) for column in rule.overwrite
        )
        return df.groupBy(*dimension.version, BATCH_ID).agg(*min_exprs)

    projected = project_identified_rows(staged, dimension, BATCH_ID)
    is_hot = is_hot_key(projected, dimension.version)
    non_skewed = projected.filter(~is_hot).sortWithinPartitions(
        *dimension.version, BATCH_ID
    )
    repartitioned = non_skewed.unionByName(
        aggregate_images(projected.filter(is_hot))
    ).repartition(*dimension.version)
    return aggregate_images(repartitioned).select(BATCH_ID, *dimension.attributes)


def prefilter_members(
    members: DataFrame, staged: DataFrame, dimension: Dimension
) -> DataFrame:
    """Filter members to the staged natural keys where that is cheap. Other members may remain."""
    if dimension.natural_id in dimension_merge_rule(dimension).folded:
        return members
    return prefilter_by_keys(
        members, project_attributes(staged, dimension), dimension.natural_id
    )


def member_changes(
    members: DataFrame,
    staged: DataFrame,
    dimension: Dimension,
    *,
    from_storage: bool = False,
) -> DataFrame:
    """Return the members that the staged rows insert or update. New members have no key yet.

    See ``changes.classify`` for the columns. An overwrite affects only the matched version: a
    customer's versions at other addresses keep their existing name. With ``from_storage``, the
    staged rows are read multiple times to avoid a shuffle.
    """
    images = (
        build_backlog_images(staged, dimension)
        if from_storage
        else build_member_images(staged, dimension)
    )
    changes = changed_rows(members, images, dimension_merge_rule(dimension))
    return with_derived_attributes(changes, dimension)


def with_derived_attributes(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Compute each member's derived attributes from its other attributes."""
    return members.withColumns(
        {column: F.expr(sql) for column, sql in dimension.derived.items()}
    )


def get_max_key(members: DataFrame, key: str) -> int:
    """Return the high-water mark for new keys: the largest key, and at least the unknown key."""
    return members.agg(F.greatest(F.max(key), unknown_key())).first()[0]


def assign_keys(changes: DataFrame, dimension: Dimension, after: int) -> NumberedRows:
    """Assign consecutive surrogate keys above ``after`` to the new members in ``changes``.

    Keys are ordered by first batch and then by version, so they are deterministic regardless of
    how the batches are grouped into loads.
    """
    order_by = [F.get("changed_in", 0), *dimension.version]
    return number_rows(changes, order_by, dimension.key, after, only="is_new")


def lookup_versions(
    staged: DataFrame,
    tables: Iterable[tuple[Dimension, DataFrame]],
    row_id: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join staged rows to each dimension's table by version, adding its remaining columns.

    Each table must have its dimension's version columns and one row per version. ``row_id`` is a
    column that distinguishes staged rows. If ``staged`` is expensive to compute, pass its stored
    source as ``keys_from`` to scan that for hot keys instead.
    """
    joined = staged
    keys_from = staged if keys_from is None else keys_from
    for dimension, table in tables:
        rule = dimension_merge_rule(dimension)
        aliases = {column: f"_version_{column}" for column in dimension.version}
        key_exprs = [
            f"{rule.compared(c, _staged_sql(dimension, c))} AS {aliases[c]}"
            for c in aliases
        ]
        table_exprs = (
            f"{rule.compared(c)} AS {aliases[c]}" if c in aliases else c
            for c in table.columns
        )
        natural_id, *null_safe_keys = aliases.values()
        joined = salted_lookup(
            joined.selectExpr("*", *key_exprs),
            table.selectExpr(*table_exprs),
            natural_id,
            null_safe_keys,
            keys_from=keys_from.selectExpr(*key_exprs),
            spread_by=row_id,
        ).drop(*aliases.values())
    return joined


def version_keys(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each version to its surrogate key, using the lowest for duplicates to avoid fan-out."""
    rule = dimension_merge_rule(dimension)
    version = (
        F.expr(f"{rule.compared(column)} AS {column}") for column in dimension.version
    )
    return members.groupBy(*version).agg(
        F.expr(f"min({dimension.key}) AS {dimension.key}")
    )


def version_code(dimension: Dimension) -> Column:
    """Compute a 64-bit hash of the version, including null flags because xxhash64 skips nulls."""
    exprs = map(dimension_merge_rule(dimension).compared, dimension.version)
    return F.expr(f"xxhash64({', '.join(f'{expr}, isnull({expr})' for expr in exprs)})")


def hashed_version_keys(members: DataFrame, dimension: Dimension) -> DataFrame | None:
    """Return ``version_keys`` keyed by version hash (``CODE``), or None on a hash collision."""
    known_members = members.filter(f"{dimension.natural_id} IS NOT NULL")
    hashed = known_members.withColumn(CODE, version_code(dimension))
    min_key = F.min(dimension.key).alias(dimension.key)
    is_duplicate = F.expr("count(*) > 1 AS _twice")
    keys = materialize(hashed.groupBy(CODE).agg(min_key, is_duplicate))
    if not (duplicate_hashes := keys.filter("_twice").select(CODE)).isEmpty():
        versions = version_keys(
            hashed.join(materialize(duplicate_hashes), CODE, "left_semi"), dimension
        )
        if versions.count() > duplicate_hashes.count():
            return None
    return keys.drop("_twice")
