"""The daily job, which builds a table of 21 features per meter-day from raw readings, and its individual steps."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType

from loadprint.operators import daily, sax
from loadprint.operators.cleaning import clean_readings
from loadprint.operators.daily import DaySettings
from loadprint.operators.skew import skew_aware_lookup_join
from loadprint.plans.grid import daily_profiles
from loadprint.plans.ingest import load_dataset, union_datasets
from loadprint.session import map_concurrently
from loadprint.sources.feature_files import read_feature_files
from loadprint.sources.layouts import (
    BUILDING,
    CODED,
    DAILY_DATASETS,
    HOME,
    PLANT,
    QUARTER,
    TARIFF,
    Layout,
    resolve_layouts,
)
from loadprint.sources.meter_store import METER_STORES, MeterStore
from loadprint.sources.scans import read_readings
from loadprint.storage import (
    materialize,
    resolve_output_folder,
    overwrite_table,
    scratch_tables,
)

HOME_DAY_SETTINGS = DaySettings(HOME.step_minutes)


def process_pending_meters(
    readings: DataFrame, store: MeterStore, settings: DaySettings
) -> DataFrame:
    """Write daily features for unprocessed meters to ``store``, and return all stored features.

    Processed meters are skipped even if they have new readings. For incremental updates, see
    :class:`loadprint.streaming.daily_table.DailyFeatureTable`.
    """
    schema = daily.feature_schema(readings.schema["unique_id"].dataType)
    if not store.last_run():
        return store.read(schema, store.add(daily.daily_features(readings, settings)))
    existing_features = store.read(schema)
    processed_meters = materialize(
        existing_features.filter("row_index = 0").select("unique_id"), "finished"
    )
    pending_readings = skew_aware_lookup_join(
        readings, processed_meters, ["unique_id"], ["seq"], "left_anti"
    )
    return existing_features.union(
        store.read(schema, store.add(daily.daily_features(pending_readings, settings)))
    )


def run_daily_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    layout: Layout,
    meter_files: str = "csv",
    strict: bool = False,
    **day_settings,
) -> DataFrame:
    """Run or resume the daily job for one dataset, and return its merged table.

    Writes a ``meters`` store of type ``meter_files`` to the dataset's output directory, then merges it
    into the Parquet table ``daily_features``. ``day_settings`` are passed to :class:`DaySettings`; a meter
    counts as processed only for the settings it was written with.
    """
    settings = DaySettings(layout.step_minutes, **day_settings)
    dataset_dir = f"{resolve_output_folder(spark, output_dir, 'daily')}/{layout.name}"
    store = METER_STORES[meter_files](
        spark, f"{dataset_dir}/meters/{meter_files}-{settings.label}"
    )
    with scratch_tables(spark):
        features = process_pending_meters(
            load_dataset(spark, input_dir, layout, dataset_dir, strict), store, settings
        )
        return overwrite_table(features.drop("run_no"), f"{dataset_dir}/daily_features")


def daily_features_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    datasets: Sequence[str | Layout] = DAILY_DATASETS,
    **options,
) -> DataFrame:
    """Run the daily job for several datasets concurrently, passing ``options`` to :func:`run_daily_job`."""
    layouts = resolve_layouts(datasets)
    output_dir = resolve_output_folder(spark, output_dir, "daily")
    run_job = partial(run_daily_job, spark, data_dir, output_dir, **options)
    return union_datasets(layouts, map_concurrently(spark, run_job, layouts))


def daily_features_job_home(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job for half-hourly household net load."""
    return run_daily_job(spark, data_dir, output_dir, HOME)


def daily_features_job_tariff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job for the half-hourly tariff trial."""
    return run_daily_job(spark, data_dir, output_dir, TARIFF)


def daily_features_job_coded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job for text readings with timestamps encoded as day and slot."""
    return run_daily_job(spark, data_dir, output_dir, CODED)


def daily_features_job_building(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job for hourly building meters."""
    return run_daily_job(spark, data_dir, output_dir, BUILDING)


def daily_features_job_plant(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job for hourly plant output."""
    return run_daily_job(spark, data_dir, output_dir, PLANT)


def daily_features_job_quarter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job for quarter-hourly grid connection readings."""
    return run_daily_job(spark, data_dir, output_dir, QUARTER)


def run_merge_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    id_type: DataType = StringType(),
    pattern: str | None = None,
) -> DataFrame:
    """Merge per-meter feature files into the typed table ``daily_features``, adding a per-file row index.

    A corrupt file fails the job before the existing table is modified. Use ``pattern`` to match external files.
    """
    with scratch_tables(spark):
        features = read_feature_files(
            spark, input_dir, daily.feature_schema(id_type), pattern
        )
        return overwrite_table(features.drop("path"), f"{output_dir}/daily_features")


def daily_features(
    spark: SparkSession, data_dir: str, layout: Layout = HOME
) -> DataFrame:
    """Compute all 21 features per meter-day for ``layout`` (households by default) without writing them."""
    return daily.daily_features(
        read_readings(spark, data_dir, layout), DaySettings(layout.step_minutes)
    )


def daily_features_custom_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily grid connection features with five SAX levels, longer business hours and the legacy peak gap."""
    settings = DaySettings(
        QUARTER.step_minutes,
        business_hours=(8, 18),
        alphabet_size=5,
        legacy_peak_gap=True,
    )
    return daily.daily_features(read_readings(spark, data_dir, QUARTER), settings)


def daily_features_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily household features from cleaned readings, treating imputed values as observed."""
    return daily.daily_features(
        clean_readings(read_readings(spark, data_dir, HOME)), HOME_DAY_SETTINGS
    )


def sax_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-scores, SAX levels, SAX word and first differences for each household-day."""
    return sax.sax_transform(daily_profiles(spark, data_dir))


def global_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13 whole-day features for each household-day."""
    return daily.global_features(daily_profiles(spark, data_dir), HOME_DAY_SETTINGS)


def peak_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 8 peak features for each household-day."""
    return daily.peak_features(daily_profiles(spark, data_dir), HOME_DAY_SETTINGS)


def peak_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all peak periods for each household-day."""
    return daily.peak_segments(daily_profiles(spark, data_dir), HOME_DAY_SETTINGS)


def run_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run lengths of above-mean load and of increasing load for each household-day."""
    return daily.day_run_lengths(daily_profiles(spark, data_dir), HOME_DAY_SETTINGS)
