"""Queries for resampling readings to a time grid: deduplication, gap detection, gap filling and daily profiles."""

from pyspark.sql import DataFrame, SparkSession

from loadprint.operators import grid, profiles
from loadprint.sources.layouts import BUILDING, HOME, TARIFF, Layout
from loadprint.sources.scans import read_readings


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by household and timestamp, keeping the first to arrive."""
    return grid.dedup_keep_first(read_readings(spark, data_dir, HOME))


def sample_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each household's sampling interval to detect meters that do not match the slot length."""
    return grid.infer_sampling_interval(
        read_readings(spark, data_dir, HOME), HOME.step_minutes
    )


def regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample household readings to a half-hourly grid, with nulls for missing slots."""
    return grid.resample_to_grid(
        read_readings(spark, data_dir, HOME), HOME.step_minutes
    )


def interpolate_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample household readings and interpolate the first slot of each gap."""
    return grid.interpolate_limited(
        read_readings(spark, data_dir, HOME), HOME.step_minutes
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample household readings and forward-fill missing values within each day."""
    return grid.forward_fill(read_readings(spark, data_dir, HOME), HOME.step_minutes)


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run of missing slots in the tariff trial to identify outages and clock resets."""
    return grid.gap_report(read_readings(spark, data_dir, TARIFF), TARIFF.step_minutes)


def daily_profiles(
    spark: SparkSession, data_dir: str, layout: Layout = HOME
) -> DataFrame:
    """Build one load profile per meter and complete day for ``layout`` (households by default)."""
    return profiles.daily_profiles(
        read_readings(spark, data_dir, layout), layout.step_minutes
    )


def daily_profile_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete daily building profiles in wide format, with one column per hour."""
    return profiles.profile_matrix(
        daily_profiles(spark, data_dir, BUILDING), BUILDING.step_minutes
    )


def day_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each household's days that qualify for daily features, and its excluded days by reason."""
    return profiles.day_yield_report(
        read_readings(spark, data_dir, HOME), HOME.step_minutes
    )


def typical_week_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's median load by weekday and half-hour slot."""
    return profiles.typical_week_profiles(daily_profiles(spark, data_dir))
