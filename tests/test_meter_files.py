"""Tests for per-meter file overhead and the output of failed or retried tasks. The edge-case IDs are synthetic."""

import threading
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from loadprint.operators.daily import daily_features
from loadprint.operators.grid import build_daily_slot_arrays
from loadprint.plans.daily import process_pending_meters
from loadprint.sources import feature_files
from loadprint.sources.feature_files import read_feature_files, write_feature_files
from loadprint.sources.meter_store import CsvMeterStore
from loadprint.sources.mounted_files import write_mounted_files
from loadprint.storage import (
    MAX_CONCURRENT_PARTS,
    materialize,
    materialize_parts,
    create_small_dataframe,
)
from tests.support import (
    assert_same_rows,
    column,
    get_physical_plan,
    create_readings_df,
    make_regular_rows,
)
from tests.test_daily_job import EDGE_CASE_IDS, SETTINGS, THREE_DAYS

METERS = [*EDGE_CASE_IDS, *(f"m{i}" for i in range(1000))]


@pytest.fixture(scope="module")
def readings(spark):
    return create_readings_df(
        spark,
        [row for meter in METERS for row in make_regular_rows(meter, THREE_DAYS, 180)],
    )


@pytest.fixture(scope="module")
def features(readings):
    return materialize(daily_features(readings, SETTINGS), "test")


def read_part_files(directory):
    return {
        path.parent.relative_to(directory): path.read_bytes()
        for path in directory.rglob("part-*")
    }


def estimate_processes_started(spark) -> int:
    """Return an upper bound on the JVM's subprocess count on Linux, where each spawn causes over 50 page faults."""
    proc_stat = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/stat").read_text()
    return int(proc_stat.rpartition(")")[2].split()[8]) // 50


def test_write_does_not_spawn_process_per_meter(spark, readings, features, tmp_path):
    processes_before = estimate_processes_started(spark)
    stored_df = process_pending_meters(
        readings, CsvMeterStore(spark, str(tmp_path)), SETTINGS
    )
    assert (
        0
        < estimate_processes_started(spark) - processes_before
        < len(read_part_files(tmp_path))
        == len(METERS)
    )
    assert_same_rows(stored_df.drop("row_index", "run_no"), features)


def test_output_is_byte_identical_across_file_systems(
    spark, features, tmp_path, monkeypatch
):
    edge_df = features.filter(col("unique_id").isin(EDGE_CASE_IDS))
    write_feature_files(edge_df, f"file://{tmp_path}/a mount")
    monkeypatch.setattr(feature_files, "_MOUNTED", "none:")
    write_feature_files(edge_df, f"{tmp_path}/other")
    assert read_part_files(tmp_path / "a mount") == read_part_files(tmp_path / "other")
    assert_same_rows(
        read_feature_files(spark, f"{tmp_path}/other", edge_df.schema).select(
            *edge_df.columns
        ),
        edge_df,
        tolerance=0,
    )


def test_task_retry_is_idempotent_and_failed_task_commits_nothing(spark, tmp_path):
    lines_df = create_small_dataframe(
        spark, [("b/x", "1"), ("b/x", "2"), ("c/y", "3")], "folder string, line string"
    )
    failing_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "'z' AS folder", "string(1 / (49999 - id)) AS line"
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        write_mounted_files(failing_df, str(tmp_path), "h")
    assert not list(tmp_path.glob("group=*"))

    for _attempt in range(2):
        write_mounted_files(lines_df, str(tmp_path), "h")
    assert read_part_files(tmp_path) == {
        Path("group=0/b/x"): b"h\n1\n2\n",
        Path("group=0/c/y"): b"h\n3\n",
    }


def test_buckets_are_read_concurrently(spark, features, tmp_path, monkeypatch):
    monkeypatch.setattr(feature_files, "BUCKET_ROWS", 3)
    monkeypatch.setattr(feature_files, "BUCKETS_PER_READ", 1)
    df = features.filter("unique_id IN ('a', 'A')")
    barrier = threading.Barrier(2)
    original_parse = feature_files._parse_files

    def parse_after_barrier(*args):
        barrier.wait(timeout=10)
        return original_parse(*args)

    monkeypatch.setattr(feature_files, "_parse_files", parse_after_barrier)
    write_feature_files(df, str(tmp_path / "meters"))
    assert_same_rows(
        read_feature_files(spark, str(tmp_path / "meters"), df.schema).select(
            *df.columns
        ),
        df,
    )


def test_buckets_share_one_meter_listing_job(spark, features, tmp_path, monkeypatch):
    monkeypatch.setattr(feature_files, "BUCKET_ROWS", 240)
    write_feature_files(features, output_dir := str(tmp_path / "meters"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", output_dir)
    try:
        loaded_df = read_feature_files(
            spark, output_dir, features.schema, skip_damaged=True
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert loaded_df.count() == 3 * len(METERS)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(output_dir)) == 2


def test_resume_does_not_spawn_process_per_meter(spark, readings, features, tmp_path):
    store = CsvMeterStore(spark, str(tmp_path))
    store.add(features.filter(col("unique_id").isin(EDGE_CASE_IDS)))
    processes_before = estimate_processes_started(spark)
    resumed_df = process_pending_meters(readings, store, SETTINGS)
    assert 0 < estimate_processes_started(spark) - processes_before < len(METERS)
    assert_same_rows(resumed_df.drop("row_index", "run_no"), features)


def test_many_small_files_are_read_by_one_task_per_core(spark, features, tmp_path):
    write_feature_files(features, str(tmp_path / "meters"))
    loaded_df = read_feature_files(
        spark, str(tmp_path / "meters"), features.schema, skip_damaged=True
    )
    assert len(loaded_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert_same_rows(loaded_df.select(*features.columns), features, tolerance=0)


def test_slow_merge_part_does_not_block_other_parts(spark):
    parts = range(2 * MAX_CONCURRENT_PARTS)
    last_part_started = threading.Event()

    def build_part(part):
        if part == parts[0]:
            assert last_part_started.wait(timeout=60)
        if part == parts[-1]:
            last_part_started.set()
        return spark.range(part, part + 1, 1, 1)

    assert column(materialize_parts(spark, build_part, parts, "test"), "id") == list(
        parts
    )


def test_quoted_and_unquoted_csv_files_parse_identically(spark, features, tmp_path):
    header = "unique_id,date,peak_times_h"
    csv_contents = [
        f"{header}\na,2024-01-01,[6.0 16.5]\na,2024-01-02,\n",
        f"{header}\r\n\r\na,2024-01-01,[ 6.   16.5]\r\n\na,2024-01-02,\r\n",
        f'{header}\n"a",2024-01-01,"[6.0, 16.5]"\na,2024-01-02,""\n',
    ]
    for i, content in enumerate(csv_contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    loaded_df = read_feature_files(spark, str(tmp_path), features.schema, "*.csv")
    assert column(loaded_df, "peak_times_h", "path", "date") == [[6.0, 16.5], None] * 3
    assert column(loaded_df, "row_index", "path", "date") == [0, 1] * 3


def test_write_sorts_once_and_emits_each_meter_folder_once(
    features, tmp_path, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        feature_files,
        "write_mounted_files",
        lambda lines_df, *_: captured_dfs.append(lines_df),
    )
    write_feature_files(features, str(tmp_path))
    (lines_df,) = captured_dfs
    assert get_physical_plan(lines_df).count("Sort [") == 1
    assert lines_df.toArrow()["folder"].is_valid().to_pylist() == [
        True,
        False,
        False,
    ] * len(METERS)


def test_output_file_can_span_multiple_batches(spark, tmp_path):
    ids_df = spark.range(0, 50_000, 1, 1)
    lines_df = ids_df.selectExpr(
        "if(id % 25000 = 0, concat('b/', id), NULL) AS folder", "string(id) AS line"
    )
    write_mounted_files(lines_df, str(tmp_path), "h")
    assert read_part_files(tmp_path) == {
        Path(f"group=0/b/{start}"): "".join(
            f"{line}\n" for line in ["h", *range(start, start + 25_000)]
        ).encode()
        for start in (0, 25_000)
    }


def test_resume_resolves_run_number_without_path_regex(
    spark, readings, features, tmp_path
):
    store = CsvMeterStore(spark, f"{tmp_path}/run_no=7/meters")
    store.add(features.filter("unique_id = 'a'"))
    resumed_df = process_pending_meters(
        readings.filter("unique_id IN ('a', 'a/b')"), store, SETTINGS
    )
    assert column(resumed_df, "run_no", "unique_id") == [1, 1, 1, 2, 2, 2]
    assert "regexp" not in get_physical_plan(resumed_df)


def test_daily_slot_arrays_avoid_interpreted_lambdas(readings):
    days_df = build_daily_slot_arrays(readings, 30)
    # An aggregate's result expressions only appear in the logical plan.
    assert (
        "lambdafunction"
        not in days_df._jdf.queryExecution().optimizedPlan().toString()
        + get_physical_plan(days_df)
    )
