"""Tests for daily load profile features and SAX encoding."""

import math
import random

import pytest
from pyspark.sql.functions import expr

from loadprint.operators import daily, sax
from loadprint.operators.daily import DaySettings
from loadprint.storage import create_small_dataframe
from tests.support import (
    MONDAY,
    assert_same_rows,
    collect_by_key,
    create_readings_df,
    make_regular_rows,
    approx_equal,
)

_ = None
THREE_HOURLY = DaySettings(180)

DAY_PROFILES = {
    "two_peaks": [1, 1, 9, 1, 2, 9, 9, 4],
    "edge_tie": [9, 1, 1, 1, 1, 1, 1, 9],
    "ends_in_peak": [1, 1, 1, 1, 1, 1, 9, 9],
    "no_peak": [1, 3, 1, 3, 1, 3, 1, 3],
    "constant": [2, 2, 2, 2, 2, 2, 2, 2],
}
EXPECTED_FEATURES = {
    "load_mean": [4.5, 3, 3, 2, 2],
    "load_std": [3.605551, 3.464102, 3.464102, 1, 0],
    "load_max": [9, 9, 9, 3, 2],
    "load_min": [1, 1, 1, 1, 2],
    "load_range": [8, 8, 8, 2, 0],
    "frac_above_mean": [0.375, 0.25, 0.25, 0.5, 0],
    "business_sum": [12, 3, 3, 7, 6],
    "non_business_sum": [24, 21, 21, 9, 10],
    "load_skewness": [0.344021, 1.154701, 1.154701, 0, _],
    "load_kurtosis": [-1.72818, -0.666667, -0.666667, -2, _],
    "histogram_mode": [1.8, 1.8, 1.8, 1.2, 2],
    "longest_above_mean_h": [6, 3, 6, 3, 0],
    "longest_increase_h": [6, 3, 3, 3, 0],
    "peak_count": [2, 2, 1, 0, 0],
    "peak_times_h": [[6, 16.5], [0, 21], [19.5], _, _],
    "peak_min_gap_h": [10.5, 21, _, _, _],
    "peak_durations_h": [[3, 6], [3, 3], [6], _, _],
    "longest_peak_time_h": [16.5, 0, 19.5, _, _],
    "longest_peak_duration_h": [6, 3, 6, _, _],
    "longest_peak_up_slope": [5, _, 5, _, _],
    "longest_peak_down_slope": [-3, -5, -1, _, _],
}


def create_profiles_df(spark, profiles):
    rows = [(meter_id, MONDAY.date(), loads) for meter_id, loads in profiles.items()]
    return create_small_dataframe(
        spark, rows, "unique_id string, date date, loads array<double>"
    )


def compute_features_by_meter(spark, profiles, settings=THREE_HOURLY):
    return collect_by_key(
        daily.profile_features(create_profiles_df(spark, profiles), settings),
        "unique_id",
    )


@pytest.fixture(scope="module")
def worked_days(spark):
    return compute_features_by_meter(spark, DAY_PROFILES)


@pytest.fixture(scope="module")
def random_days():
    rng = random.Random(1)
    return {
        f"day{i}": [rng.expovariate(1) - 0.3 for _slot in range(48)] for i in range(200)
    }


@pytest.mark.parametrize("feature", daily.DAILY_FEATURES)
def test_daily_features_match_expected_values(worked_days, feature):
    assert approx_equal(
        [worked_days[name][feature] for name in DAY_PROFILES],
        EXPECTED_FEATURES[feature],
        tolerance=1e-6,
    )


def test_sax_words_and_diffs(spark):
    encoded = collect_by_key(
        sax.sax_transform(create_profiles_df(spark, DAY_PROFILES)), "unique_id"
    )
    assert [encoded[name]["sax_word"] for name in DAY_PROFILES] == [
        "bbgbbggd",
        "gbbbbbbg",
        "bbbbbbgg",
        "bfbfbfbf",
        _,
    ]
    assert encoded["two_peaks"]["sax_diffs"] == [_, 0, 5, -5, 0, 5, 0, -3]
    assert [
        encoded["constant"][name] for name in ("z_scores", "sax_levels", "sax_diffs")
    ] == [_, _, _]
    assert encoded["constant"]["load_diffs"] == [_, 0, 0, 0, 0, 0, 0, 0]


def test_z_score_on_breakpoint_maps_to_upper_sax_level(spark):
    profiles_df = create_profiles_df(spark, {"a": [0, 1, 2]})
    assert sax.sax_transform(profiles_df, alphabet_size=2).first().sax_word == "abb"
    assert sax.sax_transform(profiles_df, alphabet_size=52).first().sax_word == "fAU"


def test_constant_day_features_are_unaffected_by_rounding_error(spark):
    features = compute_features_by_meter(spark, {"a": [0.1] * 48}, DaySettings(30))["a"]
    feature_names = (
        "load_mean",
        "histogram_mode",
        "load_std",
        "frac_above_mean",
        "peak_count",
        "load_skewness",
    )
    assert [features[name] for name in feature_names] == [0.1, 0.1, 0, 0, 0, _]


def test_features_do_not_overflow_on_large_loads(spark):
    features = compute_features_by_meter(
        spark, {"huge": [1e300] + [1] * 7, "plain": [1] + [0] * 7}
    )
    assert features["huge"]["load_std"] == pytest.approx(
        1e300 * features["plain"]["load_std"]
    )
    for name in ("load_skewness", "load_kurtosis", "peak_count"):
        assert features["huge"][name] == pytest.approx(features["plain"][name])


def test_histogram_edges_belong_to_the_upper_bin(spark):
    features = compute_features_by_meter(
        spark, {"inner": [0, 2, 2, 2, 2, 1, 1, 10], "top": [0, 0, 0, 8, 8, 10, 10, 5]}
    )
    assert [features[name]["histogram_mode"] for name in ("inner", "top")] == [3, 9]


def test_run_lengths(spark):
    profiles = {"runs": [1, 1, 0, 1, 0, 0, 1, 1, 1], "flat": [0] * 9}
    run_lengths = collect_by_key(
        daily.day_run_lengths(create_profiles_df(spark, profiles), DaySettings(160)),
        "unique_id",
    )
    assert [run_lengths[name]["above_mean"] for name in profiles] == [[2, 1, 3], [0]]
    assert [run_lengths[name]["increases"] for name in profiles] == [[1, 1], [0]]


def test_runs_and_slopes_at_minute_resolution_with_max_alphabet_size(spark):
    loads = [0] * 60 + [1] + [9] * 130 + [0] * 1249
    features = compute_features_by_meter(
        spark, {"a": loads}, DaySettings(1, alphabet_size=52)
    )["a"]
    levels = (
        sax.sax_transform(create_profiles_df(spark, {"a": loads}), 52)
        .first()
        .sax_levels
    )
    assert approx_equal(
        [features["peak_times_h"], features["longest_above_mean_h"]],
        [[125.5 / 60], 131 / 60],
    )
    assert (features["longest_peak_up_slope"], features["longest_peak_down_slope"]) == (
        51 - levels[60],
        levels[191] - 51,
    )


def test_legacy_peak_gap_is_scaled_by_slot_length_twice(spark):
    legacy_features = compute_features_by_meter(
        spark, DAY_PROFILES, DaySettings(180, legacy_peak_gap=True)
    )
    assert [legacy_features[name]["peak_min_gap_h"] for name in DAY_PROFILES] == [
        31.5,
        63,
        _,
        _,
        _,
    ]


@pytest.mark.parametrize(
    ("hours", "inside"),
    [((0, 23), 36), ((6, 6), 9), ((7, 8), 0), ((17, 9), 0), ((22, 23), 0)],
)
def test_business_hours(spark, hours, inside):
    features = compute_features_by_meter(
        spark, DAY_PROFILES, DaySettings(180, business_hours=hours)
    )["two_peaks"]
    assert (features["business_sum"], features["non_business_sum"]) == (
        inside,
        36 - inside,
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"step_minutes": 7},
        {"alphabet_size": 1},
        {"alphabet_size": 53},
        {"business_hours": (9, 24)},
        {"business_hours": (-1, 5)},
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        DaySettings(**{"step_minutes": 30, **settings})


def test_features_are_mutually_consistent(spark, random_days):
    encoded = collect_by_key(
        sax.sax_transform(create_profiles_df(spark, random_days)), "unique_id"
    )
    for name, features in compute_features_by_meter(
        spark, random_days, DaySettings(30)
    ).items():
        assert math.isclose(
            features["business_sum"] + features["non_business_sum"],
            48 * features["load_mean"],
        )
        assert sum(features["peak_durations_h"]) == 0.5 * encoded[name][
            "sax_word"
        ].count("g")


def test_sax_encoding_is_scale_invariant(spark, random_days):
    profiles_df = create_profiles_df(spark, random_days)
    doubled_df = profiles_df.withColumn("loads", expr("transform(loads, y -> 2 * y)"))
    assert_same_rows(
        sax.sax_transform(doubled_df).drop("load_diffs"),
        sax.sax_transform(profiles_df).drop("load_diffs"),
    )


def test_daily_features_match_declared_schema(spark):
    features_df = daily.daily_features(
        create_readings_df(
            spark, make_regular_rows("a", DAY_PROFILES["two_peaks"], 180)
        ),
        THREE_HOURLY,
    )
    assert (
        features_df.schema.simpleString()
        == daily.feature_schema(features_df.schema[0].dataType).simpleString()
    )
