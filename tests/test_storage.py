"""Tests for shared storage, session helpers and CLI job output."""

from types import SimpleNamespace

import pytest

from loadprint import cli
from loadprint.plans import daily_sql
from loadprint.session import RECOMMENDED_SETTINGS, build_session, map_concurrently
from loadprint.storage import (
    fits_size_limit,
    glob_paths,
    materialize,
    scratch_tables,
    get_shared_folder,
)
from tests.support import assert_same_rows, column, run_sql


def make_stub_session(spark, master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=settings, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_shared_folder_does_not_fall_back_to_local_disk_on_cluster(spark):
    assert (
        get_shared_folder(
            make_stub_session(
                spark, "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
            )
        )
        == "hdfs:///shared"
    )
    assert get_shared_folder(make_stub_session(spark, "local[2]", {})).startswith(
        "file:/"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(spark, "yarn", {}))


def test_scratch_scope_deletes_intermediate_tables_and_retains_results(spark):
    def files_exist(table_files):
        return all(glob_paths(spark, path) for path in table_files)

    with scratch_tables(spark):
        with scratch_tables(spark) as retain_result:
            step_dfs = map_concurrently(
                spark,
                lambda num_rows: materialize(spark.range(num_rows), "step"),
                [3, 4],
            )
            step_files = [step_df.inputFiles() for step_df in step_dfs]
            result_df = retain_result(step_dfs[0].union(step_dfs[1]), "result")
        assert not any(map(files_exist, step_files))
        assert result_df.count() == 7
    assert not files_exist(result_df.inputFiles())


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(1000), "test")
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )
    assert fits_size_limit(df, 1 << 20) and not fits_size_limit(df, 100)


def test_user_settings_override_recommended_settings(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(config_key, "7m")
    try:
        assert build_session().conf.get(config_key) == "7m"
    finally:
        spark.conf.unset(config_key)
    assert build_session().conf.get(config_key) == RECOMMENDED_SETTINGS[config_key]


def test_map_concurrently_propagates_failure_after_other_jobs_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, lambda divisor: finished.append(6 // divisor), [1, 0, 2]
        )
    assert sorted(finished) == [3, 6]


@pytest.mark.parametrize(
    ("arguments", "table", "columns"),
    [
        ("ingest --datasets Plant home", "readings", 10),
        ("clean --datasets tariff --min-span-days 1", "tariff/clean_readings", 5),
        (
            "daily --datasets quarter --meter-files parquet --business-hours 8 18",
            "quarter/daily_features",
            24,
        ),
        (
            "series --datasets building --no-clean --families length tiles",
            "building/series_features",
            4,
        ),
    ],
)
def test_cli_jobs_write_expected_tables(
    spark, tiny_dir, tmp_path, arguments, table, columns
):
    cli.main([*arguments.split(), "--input", tiny_dir, "--output", str(tmp_path)])
    output_df = spark.read.parquet(f"{tmp_path}/{table}")
    assert len(output_df.columns) == columns and output_df.count() > 0


def test_cli_accepts_file_step_and_period_overrides(spark, tiny_dir, tmp_path):
    def run_job(job):
        source_args = f"--datasets home --files {tiny_dir}/quarter_readings.parquet --step-minutes 15 --period 8"
        cli.main(f"{job} {source_args} --input elsewhere --output {tmp_path}".split())

    run_job("series --no-clean --families decomposition")
    assert set(
        column(
            spark.read.parquet(f"{tmp_path}/home/series_features"), "seasonal_period"
        )
    ) == {8}
    run_job("daily")
    daily_df = spark.read.parquet(f"{tmp_path}/home/daily_features")
    assert_same_rows(daily_df, run_sql(tiny_dir, daily_sql.QUARTER_FEATURE_TABLE))


@pytest.mark.parametrize("job", ["ingest", "clean", "daily", "series --families acf"])
def test_cli_jobs_clean_up_scratch_tables(spark, tiny_dir, tmp_path, job):
    paths_before = glob_paths(spark, f"{get_shared_folder(spark)}/*/*")
    cli.main(
        [
            *job.split(),
            "--datasets",
            "plant",
            "--input",
            tiny_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert glob_paths(spark, f"{get_shared_folder(spark)}/*/*") == paths_before
