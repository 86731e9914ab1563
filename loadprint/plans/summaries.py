"""Reporting queries that aggregate daily features and load shapes."""

from pyspark.sql import DataFrame, SparkSession

from loadprint.operators import summaries
from loadprint.plans.daily import daily_features
from loadprint.plans.grid import daily_profiles
from loadprint.plans.ingest import union_datasets
from loadprint.session import map_concurrently
from loadprint.sources.layouts import (
    BUILDING,
    DAILY_DATASETS,
    HOME,
    Layout,
    resolve_layouts,
)
from loadprint.storage import materialize


def monthly_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each household's energy consumption, business-hour usage and peaks by month."""
    return summaries.monthly_feature_summary(daily_features(spark, data_dir))


def dataset_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every daily feature in each dataset of the daily job."""

    def materialize_features(layout: Layout) -> DataFrame:
        return materialize(daily_features(spark, data_dir, layout), "features")

    layouts = resolve_layouts(DAILY_DATASETS)
    tables = map_concurrently(spark, materialize_features, layouts)
    return summaries.feature_distributions(union_datasets(layouts, tables), "dataset")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of every daily feature over all household days."""
    return summaries.approx_feature_quantiles(daily_features(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between daily household features to identify redundant ones."""
    return summaries.feature_correlations(daily_features(spark, data_dir))


def peak_coincidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total load and the number of households at peak for each half-hour slot."""
    return summaries.peak_coincidence(daily_profiles(spark, data_dir))


def sax_word_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily load shapes (SAX words) that recur across buildings and days."""
    return summaries.sax_word_motifs(daily_profiles(spark, data_dir, BUILDING))


def approx_distinct_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct daily building load shapes, per month and overall."""
    return summaries.approx_distinct_shapes(daily_profiles(spark, data_dir, BUILDING))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three days per household that deviate most from its mean load shape."""
    return summaries.unusual_days(daily_profiles(spark, data_dir), HOME.step_minutes)
