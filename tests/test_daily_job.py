"""Tests for the daily job's output: per-meter files, merging and resuming. The edge-case meter IDs are synthetic."""

import csv
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from loadprint.operators.daily import DaySettings, daily_features
from loadprint.plans import daily, daily_sql
from loadprint.sources import feature_files
from loadprint.sources.feature_files import CorruptFileError, write_feature_files
from loadprint.sources.layouts import QUARTER
from loadprint.sources.meter_store import METER_STORES, CsvMeterStore
from loadprint.storage import materialize
from tests.support import (
    assert_same_rows,
    column,
    create_readings_df,
    make_regular_rows,
    run_sql,
)

SETTINGS = DaySettings(180)
PATH_EDGE_CASE_IDS = ["a", "A", "a ", " a", "", "a/b", "..", "é" * 300]
CSV_EDGE_CASE_IDS = [
    "a,b",
    'say "hi"',
    '""',
    "1\n2",
    "1\r\n2",
    "end\r",
    "\\",
    "#",
    "\0",
]
EDGE_CASE_IDS = PATH_EDGE_CASE_IDS + CSV_EDGE_CASE_IDS
THREE_DAYS = [1, 1, 9, 1, 2, 9, 9, 1 / 3] + [2] * 8 + [1e-7, 3e9] * 4


@pytest.fixture(scope="module")
def readings(spark):
    return create_readings_df(
        spark,
        [
            row
            for meter_id in EDGE_CASE_IDS
            for row in make_regular_rows(meter_id, THREE_DAYS, 180)
        ],
    )


@pytest.fixture(scope="module")
def features(readings):
    return materialize(daily_features(readings, SETTINGS), "test")


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def test_feature_file_round_trip_is_lossless(spark, features, tmp_path):
    write_feature_files(features, f"{tmp_path}/meters")
    assert len(get_data_file_mtimes(tmp_path)) == len(EDGE_CASE_IDS)
    for directory in next(iter(get_data_file_mtimes(tmp_path))).parents[1:4]:
        for filename in ("notes.csv", "part-00000.csv"):
            (directory / filename).write_text("a,b\n1,2\n")

    merged_df = daily.run_merge_job(spark, f"{tmp_path}/meters", f"{tmp_path}/merged")
    assert_same_rows(
        merged_df,
        features.withColumn("row_index", expr("bigint(day(date) - 1)")),
        tolerance=0,
    )


def test_merge_unions_files_by_column_name(spark, features, tmp_path):
    subset_df = features.filter("unique_id IN ('a', 'a,b')")
    write_feature_files(subset_df, f"{tmp_path}/meters")
    (tmp_path / "foreign").mkdir()
    for i, source_path in enumerate(get_data_file_mtimes(tmp_path)):
        target_path = tmp_path / "foreign" / f"site_{i}.csv"
        with source_path.open() as source, target_path.open(
            "w", encoding="utf-8-sig"
        ) as target:
            rows = list(csv.DictReader(source))
            fieldnames = sorted({*rows[0], "remark"} - {"load_std"}, reverse=bool(i))
            writer = csv.DictWriter(target, fieldnames, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(rows)

    merged_df = daily.run_merge_job(
        spark, f"{tmp_path}/foreign", f"{tmp_path}/merged", pattern="site_*.csv"
    )
    assert_same_rows(
        merged_df.drop("row_index"),
        subset_df.withColumn("load_std", expr("double(NULL)")),
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            'unique_id,date\n"a,2024-01-01\nb,2024-01-01\n',
            "ends within a row or an open quote",
        ),
        ("unique_id,date,load_mean\na,2024-01-01,7.1", "ends within a row"),
        ("", "is empty"),
        ("a,b\n1,2\n", "has no header with unique_id and date"),
        ("unique_id,date,load_mean\na,2024-01-01\n", "has a row that does not fit"),
    ],
)
def test_merge_rejects_corrupt_file(spark, tmp_path, content, complaint):
    (tmp_path / "site.csv").write_text(content)
    with pytest.raises(CorruptFileError, match=f"site.csv {complaint}"):
        daily.run_merge_job(spark, str(tmp_path), f"{tmp_path}/merged", pattern="*.csv")
    assert not (tmp_path / "merged").exists()


def test_merge_fails_on_truncated_file_until_job_is_resumed(
    spark, readings, features, tmp_path
):
    store = CsvMeterStore(spark, f"{tmp_path}/meters")
    store.add(features)
    truncated_path = next(
        path
        for path in get_data_file_mtimes(tmp_path)
        if path.read_bytes().count(b"\n") == 4
    )
    truncated_path.write_bytes(
        b"".join(line + b"\n" for line in truncated_path.read_bytes().split(b"\n")[:2])
    )
    with pytest.raises(CorruptFileError, match="has 1 rows instead of 3"):
        daily.run_merge_job(spark, store.folder, f"{tmp_path}/merged")

    daily.process_pending_meters(readings, store, SETTINGS)
    assert_same_rows(
        daily.run_merge_job(spark, store.folder, f"{tmp_path}/merged").drop(
            "row_index"
        ),
        features,
    )


def test_resume_reads_each_file_once_in_bounded_batches(
    spark, readings, features, tmp_path, monkeypatch
):
    monkeypatch.setattr(feature_files, "BUCKET_ROWS", 9)
    monkeypatch.setattr(feature_files, "BUCKETS_PER_READ", 2)
    file_batches = []
    original_parse_files = feature_files._parse_files

    def spy_parse_files(*args):
        file_batches.append((parsed_df := original_parse_files(*args)).inputFiles())
        return parsed_df

    monkeypatch.setattr(feature_files, "_parse_files", spy_parse_files)
    store = CsvMeterStore(spark, str(tmp_path))
    store.add(features.filter("unique_id != 'a'"))
    resumed_df = daily.process_pending_meters(readings, store, SETTINGS)

    assert_same_rows(resumed_df.drop("row_index", "run_no"), features)
    assert not any(path.endswith(".csv") for path in resumed_df.inputFiles())
    assert max(map(len, file_batches)) == 6
    assert (
        sum(map(len, file_batches))
        == len(get_data_file_mtimes(tmp_path))
        == len(EDGE_CASE_IDS)
    )


def test_file_truncated_at_any_byte_is_treated_as_incomplete(
    spark, features, tmp_path, monkeypatch
):
    monkeypatch.setattr(feature_files, "BUCKETS_PER_READ", 10_000)
    write_feature_files(
        features.filter(col("unique_id") == "1\n2"), f"{tmp_path}/whole"
    )
    (original_path,) = get_data_file_mtimes(tmp_path)
    content = original_path.read_bytes()
    for length in range(len(content) + 1):
        partition_dir = (
            tmp_path / "store" / f"run_no={length}" / original_path.parent.name
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / original_path.name).write_bytes(content[:length])
    assert (
        column(
            CsvMeterStore(spark, f"{tmp_path}/store").read(features.schema), "run_no"
        )
        == [len(content)] * 3
    )


@pytest.mark.parametrize("kind", METER_STORES)
def test_partial_failure_preserves_completed_meters(
    spark, readings, features, tmp_path, kind
):
    # No shuffle follows the repartition, so the error is raised in the last write task.
    store = METER_STORES[kind](spark, str(tmp_path / "meters"))
    num_partitions = 8 * spark.sparkContext.defaultParallelism
    partitioned_df = features.repartition(num_partitions, "unique_id")
    last_partition_id = partitioned_df.agg(
        F.max(pmod(F.hash("unique_id"), lit(num_partitions)))
    ).first()[0]
    failing_expr = expr(
        f"if(spark_partition_id() = {last_partition_id}, raise_error('lost'), load_mean)"
    )
    with pytest.raises(PySparkException, match="lost"):
        store.add(partitioned_df.withColumn("load_mean", failing_expr))
    committed_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(tmp_path).items()
        if "_temporary" not in path.parts
    }

    resumed_df = daily.process_pending_meters(readings, store, SETTINGS)

    assert_same_rows(resumed_df.drop("row_index", "run_no"), features)
    assert set(column(resumed_df, "run_no")) == {1, 2}
    assert committed_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    assert_same_rows(
        daily.process_pending_meters(readings, store, SETTINGS), resumed_df
    )


@pytest.mark.parametrize("kind", METER_STORES)
def test_resume_skips_completed_meters_and_retries_those_without_a_full_day(
    spark, tmp_path, kind
):
    store = METER_STORES[kind](spark, str(tmp_path))
    for reading_counts in ({"a": 3}, {"a": 8, "b": 3}, {"a": 24, "b": 24}):
        rows = [
            row
            for meter_id, count in reading_counts.items()
            for row in make_regular_rows(meter_id, THREE_DAYS[:count], 180)
        ]
        stored_df = daily.process_pending_meters(
            create_readings_df(spark, rows), store, SETTINGS
        )
    assert sorted(stored_df.select("unique_id", "row_index", "run_no").collect()) == [
        ("a", 0, 2),
        *[("b", index, 3) for index in range(3)],
    ]


def test_daily_job_is_idempotent(spark, tiny_dir, tmp_path):
    sql = f"SELECT * FROM ({daily_sql.ALL_FEATURE_TABLES}) WHERE dataset IN ('coded', 'building')"
    for _run in range(2):
        features_df = daily.daily_features_all_datasets(
            spark, tiny_dir, str(tmp_path), ["Coded", "BUILDING"]
        )
        assert_same_rows(features_df, run_sql(tiny_dir, sql))
    assert {
        path.parents[3].name
        for path in get_data_file_mtimes(tmp_path / "coded" / "meters")
    } == {"run_no=1"}


def test_completed_meters_are_reprocessed_when_settings_change(
    spark, tiny_dir, tmp_path
):
    run_job = partial(
        daily.run_daily_job,
        spark,
        tiny_dir,
        str(tmp_path),
        QUARTER,
        meter_files="parquet",
    )
    run_job()
    reprocessed_df = run_job(
        business_hours=(8, 18), alphabet_size=5, legacy_peak_gap=True
    )
    assert_same_rows(
        reprocessed_df.drop("row_index"),
        run_sql(tiny_dir, daily_sql.CUSTOM_DAILY_FEATURES),
    )
