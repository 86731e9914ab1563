"""Build daily and series feature tables from user-supplied files, which need not be a known dataset."""

from pyspark.sql import DataFrame, SparkSession

from loadprint.operators.daily import DaySettings, daily_features
from loadprint.plans.ingest import load_table
from loadprint.plans.series import write_series_features
from loadprint.session import run_concurrently
from loadprint.sources.layouts import ANY_SOURCE, BUILDING
from loadprint.sources.scans import scan_parquet
from loadprint.storage import resolve_output_folder, overwrite_table, scratch_tables

HOURS_PER_WEEK = 168


def run_features_job(
    spark: SparkSession,
    input_path: str,
    step_minutes: int,
    period: int | None,
    daily_output: str,
    series_output: str,
    report_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Write daily and series features for the Parquet files at ``input_path``, and return the series features.

    The ID, timestamp and value columns are matched by the names in :data:`loadprint.sources.layouts.ANY_SOURCE`;
    input missing any of them is rejected. ``period`` is the seasonal period in samples, or None for one day.
    Cleaning is applied for the series features only. Quality reports are written to ``report_dir``.
    """
    layout = ANY_SOURCE.adapted(step_minutes=step_minutes, period=period)
    with scratch_tables(spark):
        readings = load_table(
            scan_parquet(spark, input_path), layout, report_dir, strict
        )
        _, series_features = run_concurrently(
            spark,
            lambda: overwrite_table(
                daily_features(readings, DaySettings(step_minutes)), daily_output
            ),
            lambda: write_series_features(
                readings, layout.period, series_output, report_dir
            ),
        )
    return series_features


def features_job_any_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the features job on the building dataset with a weekly seasonal period."""
    input_path = f"{data_dir}/{BUILDING.table}.parquet"
    job_dir = resolve_output_folder(spark, output_dir, "features")
    return run_features_job(
        spark,
        input_path,
        BUILDING.step_minutes,
        HOURS_PER_WEEK,
        daily_output=f"{job_dir}/daily_features",
        series_output=f"{job_dir}/series_features",
        report_dir=job_dir,
    )
