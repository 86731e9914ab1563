"""Tests for the physical plan properties that determine operator scalability."""

import re

import pytest

from loadprint.operators import profiles
from loadprint.operators.series import series_features
from loadprint.plans import cleaning, daily, grid
from loadprint.sources.layouts import HOME, TARIFF
from loadprint.sources.scans import read_readings
from tests.support import (
    column,
    get_physical_plan,
    create_readings_df,
    make_regular_rows,
)


def test_daily_features_deduplicate_before_first_shuffle_and_run_in_jvm(
    spark, tiny_dir
):
    plan = get_physical_plan(daily.daily_features(spark, tiny_dir))
    meter_exchange, strip_exchange = re.findall(
        r"Exchange hashpartitioning\((.*?)\).*\n(.*)", plan
    )
    assert "strip" not in meter_exchange[0]
    assert "strip" in strip_exchange[0] and "partial_min_by" in strip_exchange[1]
    assert plan.count("Window ") == 1
    assert not re.search("Python|Join", plan)


def test_scans_push_down_filters_and_prune_columns(spark, tiny_dir):
    plan = get_physical_plan(grid.daily_profiles(spark, tiny_dir, TARIFF))
    assert "PushedFilters: [IsNotNull(lclid), IsNotNull(date_time)]" in plan
    assert "stdortou" not in plan
    assert "ReadSchema: struct<unique_id:string,ts:timestamp_ntz>" in get_physical_plan(
        grid.sample_interval(spark, tiny_dir)
    )


def test_rankings_apply_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit .*25, Partial",
        get_physical_plan(cleaning.quality_rankings(spark, tiny_dir)),
    )


def test_single_block_series_features_use_one_shuffle_and_one_python_eval(
    spark, tiny_dir
):
    plan = get_physical_plan(
        series_features(read_readings(spark, tiny_dir, HOME), HOME.period)
    )
    assert plan.count("Exchange") == 1
    assert plan.count("ArrowEvalPython") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("family", ["crossings", "tiles"])
def test_sql_feature_families_use_no_python_udfs(spark, tiny_dir, family):
    assert "Python" not in get_physical_plan(
        series_features(read_readings(spark, tiny_dir, HOME), HOME.period, [family])
    )


def test_partial_days_are_not_interpolated_but_provide_boundary_values(
    spark, monkeypatch
):
    input_day_counts = []
    original_interpolate = profiles.with_interpolation

    def interpolation_spy(days_df, limit):
        input_day_counts.append(days_df.count())
        return original_interpolate(days_df, limit)

    monkeypatch.setattr(profiles, "with_interpolation", interpolation_spy)
    values = [None, None, 1, 2] + [None, 4, 5, None] + [9, 1, None, None]
    profiles_df = profiles.daily_profiles(
        create_readings_df(spark, make_regular_rows("a", values, 360)), 360
    )
    assert column(profiles_df, "loads") == [[3, 4, 5, 7]]
    assert input_day_counts == [1]
