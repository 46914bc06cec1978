"""Job discovery for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.jobs import (
    checks,
    conversions,
    feed_history,
    identity,
    loads,
    lookups,
    marts,
    merges,
    predictions,
    recovery,
    refreshes,
    reports,
    sketches,
    steps,
    streams,
    timelines,
)

JOB_MODULES = (
    loads,
    recovery,
    merges,
    marts,
    streams,
    refreshes,
    reports,
    feed_history,
    timelines,
    checks,
    lookups,
    identity,
    sketches,
    predictions,
    steps,
    conversions,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in job modules, keyed by name, in definition order."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
