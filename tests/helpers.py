"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from starloom.model.specs import MONEY_TYPE, MONEY_TOTAL_TYPE, Field, Table

# Force small tables to use the same plans as large ones: shuffle joins and multiple partitions.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(19, 4),
    MONEY_TOTAL_TYPE: pa.decimal128(29, 4),
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_arrow_table(table: Table, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Missing values become null."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, table: Table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def create_df_from_types(spark, rows, **column_types):
    return create_df(
        spark, Table("rows", tuple(Field(*item) for item in column_types.items())), rows
    )


def write_table(data_dir: Path, table: Table, rows, files: int = 1) -> None:
    """Append ``files`` Parquet files to ``<data_dir>/<table>.parquet``."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    existing_file_count = len(list(table_dir.iterdir()))
    for index in range(files):
        part = create_arrow_table(table, rows[index::files])
        pq.write_table(part, table_dir / f"part-{existing_file_count + index}.parquet")


def collect_tuples(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset for order-insensitive comparison."""
    return Counter(
        map(_normalize_value, rows if isinstance(rows, list) else rows.collect())
    )


def _normalize_value(value):
    if isinstance(value, tuple | list):
        return tuple(map(_normalize_value, value))
    return f"{value + 0.0:.9e}" if isinstance(value, float) else value


def run_sql(data_dir: str, sql: str):
    """Run SQL in DuckDB, with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection.sql(sql)


def assert_matches_sql(actual_df, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows (including duplicates) match the DuckDB result."""
    expected = run_sql(data_dir, sql).to_arrow_table()
    assert {name: _ARROW_TYPES[dtype] for name, dtype in actual_df.dtypes} == {
        field.name: field.type for field in expected.schema
    }
    expected_rows = to_multiset(
        [tuple(row.values()) for row in expected.select(actual_df.columns).to_pylist()]
    )
    actual_rows = to_multiset(actual_df)
    missing = list(expected_rows - actual_rows)
    unexpected = list(actual_rows - expected_rows)
    assert (
        not missing and not unexpected
    ), f"missing {missing[:3]}, unexpected {unexpected[:3]}"


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable_plan(df) -> None:
    """Assert the plan has no nested loop or Cartesian joins, single-partition sorts or Python UDFs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    unscalable_pattern = r"NestedLoop|Cartesian|EvalPython|InPandas|Sort \[.*\n.*Exchange SinglePartition"
    assert not re.findall(unscalable_pattern, plan)


@contextmanager
def every_stored_step_scalable(spark):
    """Run ``assert_scalable_plan`` on every Parquet write and checkpoint, as both truncate lineage."""
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def checked_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def checked_checkpoint(df):
        assert_scalable_plan(df)
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        patch.setattr(df_class, "checkpoint", checked_checkpoint)
        yield


def list_files(directory) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}
