"""Tests for data quality metrics, the quality gate, imputation and constant-day detection."""

import math
from datetime import datetime, timedelta

import pytest

from loadprint.operators import cleaning, quality
from loadprint.operators.quality import QualityGate
from loadprint.plans import cleaning as cleaning_plans
from loadprint.plans import cleaning_sql
from loadprint.plans.ingest_sql import HOME_READINGS
from loadprint.sources.layouts import HOME
from loadprint.sources.scans import read_readings
from tests.support import (
    MONDAY,
    assert_same_rows,
    collect_by_key,
    column,
    create_readings_df,
    make_regular_rows,
    run_sql,
)

_ = None
MINUTES_PER_DAY = 1440
PERMISSIVE_GATE = QualityGate(max_missing_pct=101, max_zero_pct=101, min_span_days=0)


def make_daily_rows(meter_id, *days):
    return [
        row
        for i, values in enumerate(days)
        for row in make_regular_rows(meter_id, values, start=MONDAY + timedelta(days=i))
    ]


def test_quality_report_includes_nulls_in_denominator_and_floors_span_days(spark):
    rows = [
        *make_regular_rows("a", [_, 0, 0, 5]),
        ("b", datetime(2024, 3, 1, 12), 1.0),
        ("b", datetime(2024, 3, 31, 11, 30), _),
    ]
    report_df = quality.quality_report(create_readings_df(spark, rows))
    assert sorted(map(tuple, report_df.collect())) == [
        ("a", 25, 50, 0),
        ("b", 50, 0, 29),
    ]


def test_quality_gate_threshold_boundaries(spark):
    rows = [
        *make_regular_rows("half missing", [1, _] * 20, MINUTES_PER_DAY),
        *make_regular_rows("99 zeros", [0] * 99 + [1], MINUTES_PER_DAY),
        *make_regular_rows("98 zeros", [0] * 98 + [1, 1], MINUTES_PER_DAY),
        *make_regular_rows("30 days", [1, 2], 30 * MINUTES_PER_DAY),
        *make_regular_rows("a minute less", [1, 2], 30 * MINUTES_PER_DAY - 1),
    ]
    readings_df = create_readings_df(spark, rows)
    assert sorted(
        map(
            tuple,
            quality.rejected_series(quality.quality_report(readings_df)).collect(),
        )
    ) == [
        ("99 zeros", False, True, False),
        ("a minute less", False, False, True),
        ("half missing", True, False, False),
    ]
    assert set(column(cleaning.drop_bad_series(readings_df), "unique_id")) == {
        "98 zeros",
        "30 days",
    }


def test_rankings_break_ties_by_id(spark):
    rows = [
        *make_regular_rows("b", [_, 1]),
        *make_regular_rows("a", [_, 1]),
        *make_regular_rows("B", [_, 1]),
        *make_regular_rows("z", [_, _]),
    ]
    rankings_df = quality.quality_rankings(
        quality.quality_report(create_readings_df(spark, rows)), size=3
    )
    assert column(
        rankings_df.filter("ranking = 'top_missing'"), "unique_id", "place"
    ) == ["z", "B", "a"]


def test_all_null_weekday_is_not_imputed(spark):
    rows = [
        *make_regular_rows("a", [1, 2, 4, 10, _], 7 * MINUTES_PER_DAY),
        *make_regular_rows(
            "a", [_, _], 7 * MINUTES_PER_DAY, MONDAY + timedelta(days=1)
        ),
    ]
    imputed_df = cleaning.impute_weekday_median(create_readings_df(spark, rows))
    assert column(imputed_df, "y", "seq") == [1, 2, 4, 10, 3, _, _]
    assert column(imputed_df.filter("imputed"), "seq") == [4]


def test_constant_day_detection(spark):
    readings_df = create_readings_df(
        spark, make_daily_rows("a", [2, 2, _], [7], [_, _], [2, 3], [-0.0, 0.0])
    )
    assert column(cleaning.drop_constant_days(readings_df), "y", "seq") == [_, _, 2, 3]
    assert column(cleaning.get_constant_day_readings(readings_df), "y", "seq") == [
        2,
        2,
        _,
        7,
        0,
        0,
    ]
    assert list(map(repr, column(quality.constant_days(readings_df), "y", "date"))) == [
        "2.0",
        "7.0",
        "0.0",
    ]


def test_stuck_meter_episode_ends_on_value_change_or_missing_day(spark):
    readings_df = create_readings_df(
        spark, make_daily_rows("a", [1], [1], [2], [2], [2], [_], [2], [], [2], [2, 3])
    )
    episodes_df = quality.stuck_meter_episodes(readings_df)
    assert [
        (row.y, row.day_count) for row in episodes_df.orderBy("first_date").collect()
    ] == [(1, 2), (2, 3)]


def test_constant_days_are_detected_after_imputation(spark):
    rest_of_week = [[]] * 6
    rows = make_daily_rows(
        "a", [2, 2, _], *rest_of_week, [5, 5, 5, 6], *rest_of_week, [_, _], [_]
    )
    plan = cleaning.plan_cleaning(create_readings_df(spark, rows), PERMISSIVE_GATE)
    assert column(
        cleaning.apply_cleaning(create_readings_df(spark, rows), plan), "y", "seq"
    ) == [2, 2, 5, 5, 5, 5, 6, _]
    assert tuple(cleaning.cleaning_summary(plan).first()) == (
        1,
        10,
        0,
        0,
        3,
        1,
        2,
        8,
        1,
    )


def test_clean_readings_matches_sequential_steps(spark, tiny_dir):
    readings_df = read_readings(spark, tiny_dir, HOME)
    expected_df = cleaning.drop_constant_days(
        cleaning.impute_weekday_median(cleaning.drop_bad_series(readings_df))
    )
    assert_same_rows(cleaning.clean_readings(readings_df), expected_df)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_cleaning_job_writes_readings_and_reports_without_broadcast(
    spark, data_dir, tmp_path
):
    cleaning_plans.clean_readings_job(spark, data_dir, str(tmp_path))
    for table, sql in {
        "clean_readings": cleaning_sql.CLEAN_READINGS,
        "quality_report": cleaning_sql.QUALITY_REPORT,
        "quality_rankings": cleaning_sql.QUALITY_RANKINGS,
    }.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/home/{table}"), run_sql(data_dir, sql)
        )


def test_approximate_median_rank_error_is_within_one_percent(spark, large_dir):
    estimates = collect_by_key(
        cleaning_plans.approx_weekday_medians(spark, large_dir), "unique_id", "weekday"
    )
    weekday_sql = (
        f"SELECT unique_id, isodow(ts), list(y) FROM ({HOME_READINGS}) GROUP BY ALL"
    )
    groups = run_sql(large_dir, weekday_sql).to_pylist()
    assert len(estimates) == len(groups)
    for meter_id, weekday, raw_values in map(dict.values, groups):
        actual = estimates[meter_id, weekday]
        values = sorted(y for y in raw_values if y is not None)
        assert (actual["value_count"], actual["missing_count"]) == (
            len(values),
            len(raw_values) - len(values),
        )
        if values:
            assert (
                values[math.ceil(0.49 * len(values)) - 1]
                <= actual["median_y"]
                <= values[int(0.51 * len(values))]
            )
        else:
            assert actual["median_y"] is None
