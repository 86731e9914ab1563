"""Test approximate summaries against exact results, and exact summaries on degenerate input."""

import math

from loadprint.operators import summaries
from loadprint.operators.daily import SCALAR_FEATURES
from loadprint.plans import daily_sql, summaries_sql
from loadprint.plans import summaries as summary_plans
from loadprint.storage import create_small_dataframe
from tests.support import collect_by_key, run_sql


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, large_dir):
    estimates = collect_by_key(
        summary_plans.approx_feature_quantiles(spark, large_dir), "feature", "pct"
    )
    features = run_sql(large_dir, daily_sql.DAILY_FEATURES)
    assert len(estimates) == len(SCALAR_FEATURES) * len(summaries.PERCENTILES)
    for (feature, pct), row in estimates.items():
        values = features[feature].drop_null().sort().to_numpy()
        lower_bound = values[math.floor(len(values) * (pct - 0.5) / 100) - 1]
        upper_bound = values[math.ceil(len(values) * (pct + 0.5) / 100)]
        assert row["value_count"] == len(values)
        assert lower_bound - 1e-9 <= row["estimate"] <= upper_bound + 1e-9


def test_approx_distinct_shape_count_is_within_five_percent(spark, large_dir):
    estimates = collect_by_key(
        summary_plans.approx_distinct_shapes(spark, large_dir), "period"
    )
    exact_sql = f"""
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT sax_word)
        FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM ({summaries_sql.BUILDING_WORDS}))
        GROUP BY ROLLUP (month)"""
    exact_counts = run_sql(large_dir, exact_sql).to_pylist()
    assert len(estimates) == len(exact_counts)
    for period, day_count, distinct_words in map(dict.values, exact_counts):
        assert estimates[period]["day_count"] == day_count
        assert (
            abs(estimates[period]["distinct_words"] - distinct_words)
            <= 0.05 * distinct_words
        )


def test_correlation_is_null_for_constant_features_or_no_complete_pairs(spark):
    rows = [(1, 2, 0.1, None), (2, 1, 0.1, None), (3, None, 0.1, None)]
    features_df = create_small_dataframe(
        spark, rows, "a int, b int, c double, d double"
    ).repartition(3)
    correlations = collect_by_key(
        summaries.feature_correlations(features_df, "abcd"), "feature_a", "feature_b"
    )
    assert {
        "".join(pair): (row["day_count"], row["correlation"])
        for pair, row in correlations.items()
    } == {
        "ab": (2, -1),
        "ac": (3, None),
        "bc": (2, None),
        **dict.fromkeys(("ad", "bd", "cd"), (0, None)),
    }
