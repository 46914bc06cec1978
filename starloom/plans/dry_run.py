"""Preview the result of loading the staging table without modifying the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starloom.model.orders import ORDER_STAR
from starloom.model.specs import Dimension, Fact, Star
from starloom.operators import audit
from starloom.operators.dimensions import assign_keys, member_changes
from starloom.operators.facts import Members, fact_changes
from starloom.operators.shapes import conform_to_schema
from starloom.plans.warehouse import Warehouse
from starloom.runtime import run_concurrently
from starloom.sources.snapshots import Snapshot


class DryRun:
    """The changes, keys and audit entries that ``process_stage`` would produce on these tables."""

    def __init__(self, tables: Snapshot, star: Star = ORDER_STAR) -> None:
        warehouse = Warehouse.over(tables, star)
        self.warehouse = warehouse.preview(
            marks=warehouse.marks or warehouse.keys_in_use()
        )
        self._staged = warehouse.read(star.stage)
        self._keyed: dict[str, DataFrame] = {}

    def changes(self, target: Dimension | Fact) -> DataFrame:
        """Return the rows that would be upserted, in the same format as ``Load.changes``."""
        if isinstance(target, Dimension):
            return self._member_changes(target)[0]
        facts = self.warehouse.read(target.table)
        return fact_changes(facts, self._staged, self.members(), self.warehouse.star)

    def members(self) -> Members:
        """Return the dimension tables as they would be after the load."""
        dimensions = self.warehouse.star.dimensions
        return {
            dim.key: self.warehouse.read(dim.table)
            .join(changes, dim.key, "left_anti")
            .unionByName(conform_to_schema(changes, dim.table))
            for dim, changes in zip(dimensions, self._member_changes(*dimensions))
        }

    def entries(self, *targets: Dimension | Fact) -> list[DataFrame]:
        """Return each target's audit entries, not yet numbered."""
        self._member_changes(
            *(target for target in targets if isinstance(target, Dimension))
        )
        return [audit.entries(self.changes(target), target) for target in targets]

    def _member_changes(self, *dimensions: Dimension) -> list[DataFrame]:
        def compute_changes(dim: Dimension) -> None:
            changes = member_changes(self.warehouse.read(dim.table), self._staged, dim)
            last_key = self.warehouse.last_key(dim.table)
            self._keyed[dim.name] = assign_keys(changes, dim, last_key).rows

        uncached = (dim for dim in dimensions if dim.name not in self._keyed)
        run_concurrently(
            self.warehouse.spark, *(partial(compute_changes, dim) for dim in uncached)
        )
        return [self._keyed[dim.name] for dim in dimensions]
