"""Initialize a warehouse from an external star schema that satisfies all declared constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from starloom.errors import AdoptionRefused
from starloom.functions.compare import any_of
from starloom.model.orders import ORDER_STAR
from starloom.model.specs import CHANGE_AUDIT, Dimension, Fact, Star
from starloom.operators.constraints import flag_violations
from starloom.plans.warehouse import Warehouse
from starloom.runtime import run_concurrently, temporary_scratch
from starloom.sources.snapshots import Snapshot


def adopt_strictly(source: Snapshot, root: str, star: Star = ORDER_STAR) -> Warehouse:
    """Copy the source's dimension and fact tables unchanged, with empty staging and audit tables.

    The whole star schema is validated first. If any row violates a constraint, nothing is written
    and ``AdoptionRefused`` is raised with the violation count for each constraint.
    """
    members = Warehouse.over(source, star).members()

    def count_violations(target: Dimension | Fact) -> dict[str, int]:
        flags = flag_violations(source.read(target.table), target, members)
        invalid_count = F.count_if(any_of(map(F.col, flags.columns))).alias(
            AdoptionRefused.ANY_RULE
        )
        rule_counts = (F.count_if(rule).alias(rule) for rule in flags.columns)
        return flags.agg(invalid_count, *rule_counts).first().asDict()

    with temporary_scratch(source.spark):
        violations = run_concurrently(
            source.spark,
            *(partial(count_violations, target) for target in star.targets),
        )
    if any(counts[AdoptionRefused.ANY_RULE] for counts in violations):
        raise AdoptionRefused(
            {
                target.table.name: counts
                for target, counts in zip(star.targets, violations)
            }
        )
    return Warehouse.clone(
        source, root, star, without=[star.stage, CHANGE_AUDIT], copy=True
    )
