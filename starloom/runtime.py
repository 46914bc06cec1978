"""Utilities for Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_FOLDER_SETTING = "spark.starloom.output.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A load generates more classes than the default codegen cache holds; later loads reuse them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Most load steps are small, so zeroing 64 MB memory pages and building verbose plan
    # descriptions would dominate their run time.
    "spark.buffer.pageSize": "2m",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The folders written so far in the innermost ``temporary_scratch`` block.
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with skew handling enabled. Unset options use cluster defaults."""
    builder = SparkSession.builder.appName("starloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it as the checkpoint directory if unset.

    A cluster must configure it in ``spark.checkpoint.dir``. The setting is optional only in local
    mode, where a temporary folder is visible to all tasks.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="starloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession) -> str:
    """Return a unique path for results that must outlive the shared folder's scratch files.

    The path is under ``spark.starloom.output.dir``. If that is unset, it falls back to the SQL
    warehouse directory on a cluster, or a temporary directory in local mode.
    """
    folder = spark.conf.get(OUTPUT_FOLDER_SETTING, None)
    if not folder and _is_local(spark):
        return tempfile.mkdtemp(prefix="starloom-output-")
    folder = (
        folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/starloom"
    )
    return f"{folder.rstrip('/')}/output-{uuid.uuid4().hex}"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{ensure_shared_folder(spark)}/starloom/{purpose}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files that ``checkpoint`` and ``materialize`` wrote inside the block.

    DataFrames created in the block must not be read after it exits.
    """
    folders: list[str] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            files.delete_folder(spark, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving partitioning and order."""
    ensure_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    folder = checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    if folder.isDefined():
        _scratch_folders.get([]).append(folder.get())
    return checkpointed_df


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and read it back.

    Prefer this to ``checkpoint`` for rows that are later joined or projected: Spark can then prune
    columns and choose join strategies from the actual table size instead of an estimate. Dictionary
    encoding is disabled, which is faster and keeps the file size close to the in-memory size.
    """
    return _write_scratch(rows, _new_scratch_folder(rows.sparkSession))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate tables."""
    folder = _new_scratch_folder(spark)
    with temporary_scratch(spark):
        return _write_scratch(build(), folder)


def _new_scratch_folder(spark: SparkSession) -> str:
    folder = scratch_path(spark, "rows")
    _scratch_folders.get([]).append(folder)
    return folder


def _write_scratch(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.option("parquet.enable.dictionary", False).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group, so cancelling it cancels them. If one fails, the
    error is raised after the others have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
