"""The cleaning job and data quality queries for household readings."""

from pyspark.sql import DataFrame, SparkSession

from loadprint.operators import cleaning, quality
from loadprint.operators.quality import QUALITY_COLUMNS, QualityGate
from loadprint.plans.ingest import load_dataset, union_datasets
from loadprint.session import map_concurrently, run_concurrently
from loadprint.sources.layouts import HOME, SERIES_DATASETS, Layout, resolve_layouts
from loadprint.sources.scans import read_readings, scan_dataset
from loadprint.storage import (
    materialize,
    resolve_output_folder,
    overwrite_table,
    scratch_tables,
)


def write_quality_reports(report: DataFrame, output_dir: str) -> None:
    """Write ``quality_report`` and ``quality_rankings``, which lists the worst meters by each of three metrics."""
    saved_report = overwrite_table(
        report.select(*QUALITY_COLUMNS), f"{output_dir}/quality_report"
    )
    overwrite_table(
        quality.quality_rankings(saved_report), f"{output_dir}/quality_rankings"
    )


def run_cleaning_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    layout: Layout,
    quality_gate: QualityGate = QualityGate(),
    strict: bool = False,
) -> DataFrame:
    """Clean a dataset and write its quality reports and ``clean_readings`` to its output directory."""
    dataset_dir = (
        f"{resolve_output_folder(spark, output_dir, 'cleaning')}/{layout.name}"
    )
    with scratch_tables(spark):
        readings = load_dataset(spark, input_dir, layout, dataset_dir, strict)
        plan = cleaning.plan_cleaning(readings, quality_gate)
        _, cleaned_readings = run_concurrently(
            spark,
            lambda: write_quality_reports(plan, dataset_dir),
            lambda: overwrite_table(
                cleaning.apply_cleaning(readings, plan), f"{dataset_dir}/clean_readings"
            ),
        )
    return cleaned_readings


def clean_readings_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the cleaning job on the household dataset."""
    return run_cleaning_job(spark, data_dir, output_dir, HOME)


def dataset_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the data dropped or imputed by each cleaning step for every dataset in the series job."""

    def summarise_dataset(layout: Layout) -> DataFrame:
        raw = scan_dataset(spark, data_dir, layout)
        readings = (
            materialize(layout.readings(raw), "readings")
            if layout.needs_parsing(raw)
            else layout.readings(raw)
        )
        return cleaning.cleaning_summary(cleaning.plan_cleaning(readings))

    layouts = resolve_layouts(SERIES_DATASETS)
    return union_datasets(layouts, map_concurrently(spark, summarise_dataset, layouts))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's percentage of missing values, percentage of zeros and observed time span."""
    return quality.quality_report(read_readings(spark, data_dir, HOME))


def quality_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 25 worst households for each metric: missing percentage, zero percentage and shortest span."""
    return quality.quality_rankings(quality_report(spark, data_dir))


def rejected_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the households that fail the quality gate, with all rejection reasons."""
    return quality.rejected_series(quality_report(spark, data_dir))


def drop_bad_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings for the households that pass the quality gate."""
    return cleaning.drop_bad_series(read_readings(spark, data_dir, HOME))


def impute_weekday_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing household readings with the exact median for their meter and weekday."""
    return cleaning.impute_weekday_median(read_readings(spark, data_dir, HOME))


def approx_weekday_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians per household and weekday for imputation."""
    return cleaning.approx_weekday_medians(read_readings(spark, data_dir, HOME))


def constant_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a household's meter reported exactly one distinct value."""
    return quality.constant_days(read_readings(spark, data_dir, HOME))


def constant_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the household readings that fall on a constant day."""
    return cleaning.get_constant_day_readings(read_readings(spark, data_dir, HOME))


def drop_constant_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the household readings that fall on a constant day."""
    return cleaning.drop_constant_days(read_readings(spark, data_dir, HOME))


def stuck_meter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a household's meter reported the same constant value."""
    return quality.stuck_meter_episodes(read_readings(spark, data_dir, HOME))
