"""Load and query star-schema warehouses with Spark."""

from starloom.errors import (
    AdoptionRefused,
    CommitConflict,
    ConstraintViolation,
    TableNotFound,
)
from starloom.model.orders import ORDER_STAR
from starloom.model.specs import UNKNOWN_KEY, Dimension, Fact, Field, Star, Table
from starloom.plans.adoption import adopt_strictly
from starloom.plans.backlog import load_feed, load_landed
from starloom.plans.history import undo_batches
from starloom.plans.load import Load, process_stage
from starloom.plans.staging import stage_entries, stage_rows
from starloom.plans.warehouse import Warehouse
from starloom.runtime import build_session
from starloom.streaming.loader import start_load

__all__ = [
    "ORDER_STAR",
    "UNKNOWN_KEY",
    "AdoptionRefused",
    "CommitConflict",
    "ConstraintViolation",
    "Dimension",
    "Fact",
    "Field",
    "Load",
    "Star",
    "Table",
    "TableNotFound",
    "Warehouse",
    "adopt_strictly",
    "build_session",
    "load_feed",
    "load_landed",
    "process_stage",
    "stage_entries",
    "stage_rows",
    "start_load",
    "undo_batches",
]
