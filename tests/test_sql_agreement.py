"""Check each query that has a SQL equivalent against that SQL, run by DuckDB on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadprint.plans import (
    cleaning,
    cleaning_sql,
    daily,
    daily_sql,
    grid,
    grid_sql,
    ingest,
    ingest_sql,
    series,
    series_sql,
    summaries,
    summaries_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    ingest.decode_time_codes: ingest_sql.CODED_READINGS,
    ingest.decode_epoch_readings: ingest_sql.PLANT_READINGS,
    ingest.parse_export_lines: ingest_sql.EXPORT_READINGS,
    ingest.canonical_readings: ingest_sql.CANONICAL_READINGS,
    cleaning.clean_readings_job: cleaning_sql.CLEAN_READINGS,
    cleaning.quality_report: cleaning_sql.QUALITY_REPORT,
    cleaning.quality_rankings: cleaning_sql.QUALITY_RANKINGS,
    cleaning.rejected_series: cleaning_sql.REJECTED_SERIES,
    cleaning.impute_weekday_median: cleaning_sql.IMPUTED_READINGS,
    cleaning.constant_days: cleaning_sql.CONSTANT_DAYS,
    cleaning.dataset_cleaning_summary: cleaning_sql.DATASET_CLEANING_SUMMARY,
    cleaning.stuck_meter_episodes: cleaning_sql.STUCK_METER_EPISODES,
    cleaning.drop_bad_series: cleaning_sql.ACCEPTED_READINGS,
    cleaning.constant_day_rows: cleaning_sql.CONSTANT_DAY_ROWS,
    cleaning.drop_constant_days: cleaning_sql.VARYING_DAY_ROWS,
    grid.sample_interval: grid_sql.SAMPLE_INTERVAL,
    grid.dedup_keep_first: grid_sql.FIRST_READINGS,
    grid.regular_grid: grid_sql.REGULAR_GRID,
    grid.interpolate_limited: grid_sql.INTERPOLATED_GRID,
    grid.forward_fill: grid_sql.FORWARD_FILLED_GRID,
    grid.daily_profiles: grid_sql.DAILY_PROFILES,
    grid.daily_profile_matrix: grid_sql.DAILY_PROFILE_MATRIX,
    grid.day_yield_report: grid_sql.DAY_YIELD_REPORT,
    grid.gap_report: grid_sql.GAP_REPORT,
    grid.typical_week_profiles: grid_sql.TYPICAL_WEEK_PROFILES,
    daily.daily_features_job_home: daily_sql.HOME_FEATURE_TABLE,
    daily.daily_features_job_tariff: daily_sql.TARIFF_FEATURE_TABLE,
    daily.daily_features_job_coded: daily_sql.CODED_FEATURE_TABLE,
    daily.daily_features_job_building: daily_sql.BUILDING_FEATURE_TABLE,
    daily.daily_features_job_plant: daily_sql.PLANT_FEATURE_TABLE,
    daily.daily_features_job_quarter: daily_sql.QUARTER_FEATURE_TABLE,
    daily.daily_features_all_datasets: daily_sql.ALL_FEATURE_TABLES,
    daily.sax_transform: daily_sql.SAX_TRANSFORM,
    daily.global_features: daily_sql.GLOBAL_FEATURES,
    daily.peak_segments: daily_sql.PEAK_SEGMENTS,
    daily.peak_features: daily_sql.PEAK_FEATURES,
    daily.daily_features_custom_settings: daily_sql.CUSTOM_DAILY_FEATURES,
    daily.daily_features_after_cleaning: daily_sql.CLEANED_DAILY_FEATURES,
    daily.daily_features: daily_sql.DAILY_FEATURES,
    daily.run_lengths: daily_sql.RUN_LENGTHS,
    series.series_scale: series_sql.SERIES_SCALE,
    series.acf_features: series_sql.ACF_FEATURES,
    series.crossings_and_flat_spots: series_sql.CROSSINGS_AND_FLAT_SPOTS,
    series.lumpiness_stability: series_sql.LUMPINESS_STABILITY,
    series.unitroot_kpss: series_sql.UNITROOT_KPSS,
    series.unitroot_pp: series_sql.UNITROOT_PP,
    series.hurst_exponent: series_sql.HURST_EXPONENT,
    summaries.monthly_feature_summary: summaries_sql.MONTHLY_FEATURE_SUMMARY,
    summaries.dataset_feature_comparison: summaries_sql.DATASET_FEATURE_COMPARISON,
    summaries.feature_correlations: summaries_sql.FEATURE_CORRELATIONS,
    summaries.peak_coincidence: summaries_sql.PEAK_COINCIDENCE,
    summaries.sax_word_motifs: summaries_sql.SAX_WORD_MOTIFS,
    summaries.unusual_days: summaries_sql.UNUSUAL_DAYS,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Return a result future per selected query. Queries run concurrently because none saturates the machine."""
    selected_queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in selected_queries
        }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_same_rows(results[query].result(), expected)
