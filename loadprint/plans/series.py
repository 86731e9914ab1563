"""The series job, which writes 42 features per meter from raw readings, and queries for its individual steps."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadprint.operators import series
from loadprint.operators.cleaning import apply_cleaning, plan_cleaning
from loadprint.operators.quality import QualityGate, evaluate_quality
from loadprint.plans.cleaning import write_quality_reports
from loadprint.plans.ingest import load_dataset, union_datasets
from loadprint.session import map_concurrently, run_concurrently
from loadprint.sources.layouts import (
    BUILDING,
    EXPORT,
    HOME,
    PLANT,
    SERIES_DATASETS,
    TARIFF,
    Layout,
    resolve_layouts,
)
from loadprint.sources.scans import read_readings
from loadprint.storage import (
    materialize,
    resolve_output_folder,
    overwrite_table,
    scratch_tables,
)


def run_series_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    layout: Layout,
    clean: bool = True,
    gate: QualityGate = QualityGate(),
    families: Sequence[str] = tuple(series.FAMILIES),
    strict: bool = False,
) -> DataFrame:
    """Report a dataset's quality, clean it, and write ``series_features`` to the dataset's output folder.

    With ``clean=False``, quality reports are still written, but features are computed on the raw series.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'series')}/{layout.name}"
    with scratch_tables(spark):
        readings = load_dataset(spark, input_dir, layout, folder, strict)
        path = f"{folder}/series_features"
        return write_series_features(
            readings, layout.period, path, folder, clean, gate, families
        )


def write_series_features(
    readings: DataFrame,
    period: int,
    path: str,
    report_dir: str,
    clean: bool = True,
    gate: QualityGate = QualityGate(),
    families: Sequence[str] = tuple(series.FAMILIES),
) -> DataFrame:
    """Run the post-load steps of :func:`run_series_job`, writing reports to ``report_dir`` and features to ``path``."""
    if clean:
        meter_quality = plan_cleaning(readings, gate)
        readings = apply_cleaning(readings, meter_quality)
    else:
        meter_quality = materialize(evaluate_quality(readings, gate), "quality")

    def write_features() -> DataFrame:
        return overwrite_table(
            series.series_features(readings, period, families, sizes=meter_quality),
            path,
        )

    write_reports = partial(write_quality_reports, meter_quality, report_dir)
    _, features = run_concurrently(readings.sparkSession, write_reports, write_features)
    return features


def series_features_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    datasets: Sequence[str | Layout] = SERIES_DATASETS,
    **options,
) -> DataFrame:
    """Run the series job for several datasets concurrently, passing ``options`` to :func:`run_series_job`."""
    layouts = resolve_layouts(datasets)
    output_dir = resolve_output_folder(spark, output_dir, "series")
    job = partial(run_series_job, spark, data_dir, output_dir, **options)
    return union_datasets(layouts, map_concurrently(spark, job, layouts))


def series_features_job_home(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the series job on half-hourly household net load."""
    return run_series_job(spark, data_dir, output_dir, HOME)


def series_features_job_tariff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the series job on half-hourly tariff trial readings."""
    return run_series_job(spark, data_dir, output_dir, TARIFF)


def series_features_job_building(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the series job on hourly building readings."""
    return run_series_job(spark, data_dir, output_dir, BUILDING)


def series_features_job_plant(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the series job on hourly plant output."""
    return run_series_job(spark, data_dir, output_dir, PLANT)


def series_features_job_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the series job on the quarter-hourly export files."""
    return run_series_job(spark, data_dir, output_dir, EXPORT)


def series_features_uncleaned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the series job on building readings with cleaning disabled."""
    return run_series_job(spark, data_dir, output_dir, BUILDING, clean=False)


def raw_series_features(
    spark: SparkSession, data_dir: str, layout: Layout, *families: str
) -> DataFrame:
    """Compute the given feature families on a dataset's uncleaned series."""
    return series.series_features(
        read_readings(spark, data_dir, layout), layout.period, families, fit_errors=True
    )


def series_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the series index and z-score of each household reading."""
    return series.series_scale(read_readings(spark, data_dir, HOME))


def acf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's autocorrelation for the original and differenced series, and at the daily lag."""
    return raw_series_features(spark, data_dir, HOME, "acf")


def pacf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's PACF for the original and differenced series, and at the daily lag."""
    return raw_series_features(spark, data_dir, HOME, "pacf")


def crossings_and_flat_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's median crossing count and longest run within one of ten equal-width bins."""
    return raw_series_features(spark, data_dir, HOME, "crossings")


def lumpiness_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's variance of variances and variance of means over day-long tumbling windows."""
    return raw_series_features(spark, data_dir, HOME, "tiles")


def unitroot_kpss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's KPSS test statistic for level stationarity."""
    return raw_series_features(spark, data_dir, HOME, "kpss")


def unitroot_pp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's Phillips-Perron unit root test statistic."""
    return raw_series_features(spark, data_dir, HOME, "phillips_perron")


def nonlinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each household's nonlinearity as the improvement of a cubic over a linear lag-1 autoregression."""
    return raw_series_features(spark, data_dir, HOME, "nonlinearity")


def arch_lm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's ARCH LM statistic by regressing squared deviations on their lags."""
    return raw_series_features(spark, data_dir, HOME, "arch_lm")


def spectral_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's spectral entropy, which measures how evenly power is spread across frequencies."""
    return raw_series_features(spark, data_dir, HOME, "entropy")


def hurst_exponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each household's Hurst exponent (long-range dependence) using rescaled range analysis."""
    return raw_series_features(spark, data_dir, HOME, "hurst")


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each building reading into trend, daily seasonal and remainder components."""
    return series.seasonal_decomposition(
        read_readings(spark, data_dir, BUILDING), BUILDING.period
    )


def decomposition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strength and shape of each building's trend and daily seasonality."""
    return raw_series_features(spark, data_dir, BUILDING, "decomposition")


def holt_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Holt's linear trend per building by least squares and return the smoothing parameters and ``sse``."""
    return raw_series_features(
        spark, data_dir, BUILDING, "length", "holt"
    ).withColumnRenamed("holt_sse", "sse")


def holt_winters_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit additive Holt-Winters per building by least squares and return the smoothing parameters and ``sse``."""
    return raw_series_features(
        spark, data_dir, BUILDING, "length", "holt_winters"
    ).withColumnRenamed("hw_sse", "sse")


def heterogeneity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure volatility clustering in each building's pre-whitened series before and after a GARCH(1,1) fit."""
    return raw_series_features(spark, data_dir, BUILDING, "heterogeneity")
