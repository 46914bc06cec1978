"""Apply NumPy and Arrow functions to a text column in slices of bounded byte size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.runtime import scratch_path
from starloom.sources import files

Columns = Mapping[str, Any]

# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 18
_ROW_BYTES = 256

# Spark buffers each batch several times when sending it to Python, so the default batch size would
# use hundreds of megabytes of executor memory. This limit applies unless the session sets its own.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def sanitize_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def apply_arrow_udf(
    func: Callable[..., Columns],
    ddl: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``inputs`` as Arrow arrays and return a struct column with schema ``ddl``.

    Batches are sliced by the size of the first input, which must be a text or list column. Only
    ``inputs`` are sent to Python; all other columns stay in the JVM.
    """
    _prepare_session(SparkSession.active())
    return_type = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(return_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slices(pa.RecordBatch.from_struct_array(batch), 0, slice_bytes):
                yield to_record_batch(
                    func(*part.columns), arrow_schema
                ).to_struct_array()

    # Marked non-deterministic only to stop a filter on the result from evaluating the UDF twice.
    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return udf(
        F.struct(*(column.alias(f"input{i}") for i, column in enumerate(inputs)))
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``, producing any number of rows with schema ``ddl``."""
    return map_partitions(
        df, lambda parts: map(func, parts), ddl, sized_by, slice_bytes
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_slices``, but ``func`` iterates over a partition's slices and can keep state."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part for batch in batches for part in slices(batch, sized_by, slice_bytes)
        )
        return (to_record_batch(columns, arrow_schema) for columns in func(parts))

    return df.mapInArrow(apply, ddl)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was already loaded from an archive."""
    sc = spark.sparkContext
    if sc in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = scratch_path(spark, "library") + ".zip"
    files.create_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_library.add(sc)


def slices(
    batch: pa.RecordBatch, column: str | int = 0, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of about ``slice_bytes`` bytes.

    Each row adds a fixed overhead, which bounds the row count even when texts are empty.
    """
    length_func = (
        pc.list_value_length
        if pa.types.is_list(batch[column].type)
        else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_func(batch[column]).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    slice_starts = np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1))
    for start, end in pairwise([*slice_starts, len(batch)]):
        yield batch.slice(start, end - start)
