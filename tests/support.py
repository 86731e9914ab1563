"""Shared test helpers for building meter readings and comparing results."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadprint.storage import create_small_dataframe

MONDAY = datetime(2024, 1, 1)
READINGS_SCHEMA = "seq bigint, unique_id string, ts timestamp_ntz, y double"


def make_regular_rows(meter_id, values, step_minutes=60, start=MONDAY):
    """Return (meter ID, timestamp, value) rows at a fixed interval."""
    return [
        (meter_id, start + timedelta(minutes=step_minutes * i), y)
        for i, y in enumerate(values)
    ]


def create_readings_df(spark: SparkSession, rows) -> DataFrame:
    """Create a readings DataFrame from (meter ID, timestamp, value) rows, using input order as arrival order."""
    return create_small_dataframe(
        spark, [(seq, *row) for seq, row in enumerate(rows)], READINGS_SCHEMA
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values, sorted by the ``order_by`` columns or, by default, the column itself."""
    rows = df.toArrow().to_pylist()
    return [
        row[name]
        for row in sorted(
            rows, key=lambda row: [row[key] for key in order_by or [name]]
        )
    ]


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows as dicts indexed by the ``keys`` columns, which must form a unique key."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counting_rows(spark: SparkSession):
    """Yield a counter populated on exit with the number of rows the block's jobs ``read`` from files and ``shuffled``."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        counts.update(
            read=metrics.inputRecords(), shuffled=metrics.shuffleWriteRecords()
        )


def approx_equal(left, right, tolerance: float = 1e-9) -> bool:
    """Compare values with a relative or absolute tolerance for floats, recursing into lists and tuples."""
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            approx_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    The non-float, non-nested columns are used to align rows and must form a unique key.
    """
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        f.name
        for f in actual.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_keys])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for row_index, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert approx_equal(actual_value, expected_value, tolerance), (
                    name,
                    expected_value,
                    actual.take([row_index]).to_pylist(),
                )


def _columns(table: pa.Table) -> list:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]
