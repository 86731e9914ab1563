"""Tests for deduplication, resampling, gap filling and daily profiles."""

import random
from datetime import datetime, timedelta

import pytest

from loadprint.operators import grid, profiles
from tests.support import (
    MONDAY,
    assert_same_rows,
    collect_by_key,
    column,
    create_readings_df,
    make_regular_rows,
    approx_equal,
)

_ = None


def at(minutes):
    return MONDAY + timedelta(minutes=minutes)


def generate_irregular_rows(seed, step_minutes, start=datetime(1969, 12, 29)):
    """Generate shuffled readings around the Unix epoch with gaps, duplicates, nulls and off-grid timestamps."""
    rng, rows = random.Random(seed), []
    for meter_index in range(30):
        reading_probability = rng.choice([0.05, 0.5, 0.9, 0.99])
        for slot in range(rng.randrange(1, 7 * 1440 // step_minutes)):
            for _repeat in range(
                (rng.random() < reading_probability) * rng.choice([1, 1, 1, 2])
            ):
                offset = timedelta(
                    minutes=slot * step_minutes, microseconds=rng.random() < 0.02
                )
                rows.append(
                    (
                        f"m{meter_index}",
                        start + offset,
                        None if rng.random() < 0.03 else rng.randrange(64) / 8,
                    )
                )
    rng.shuffle(rows)
    return rows


def reference_interpolation(rows, step_minutes, limit):
    step = timedelta(minutes=step_minutes)
    origin = datetime(1900, 1, 1)
    filled = {}
    for meter_id in {row[0] for row in rows}:
        first_by_ts = {
            ts: y for unique_id, ts, y in reversed(rows) if unique_id == meter_id
        }
        slots = range(
            (min(first_by_ts) - origin) // step, (max(first_by_ts) - origin) // step + 1
        )
        observed = {
            slot: y
            for slot in slots
            if (y := first_by_ts.get(origin + slot * step)) is not None
        }
        for slot in slots:
            prev_slot = max(
                (other for other in observed if other <= slot), default=None
            )
            next_slot = min((other for other in observed if other > slot), default=None)
            y = None
            if prev_slot is not None and slot - prev_slot <= limit:
                slope = (
                    0
                    if next_slot is None
                    else (observed[next_slot] - observed[prev_slot])
                    / (next_slot - prev_slot)
                )
                y = observed[prev_slot] + slope * (slot - prev_slot)
            filled[meter_id, origin + slot * step] = y
    return filled


def test_dedup_keeps_first_reading_even_if_null(spark):
    deduped_df = grid.dedup_keep_first(
        create_readings_df(
            spark, [("a", MONDAY, _), ("a", MONDAY, 2.0), ("a ", MONDAY, 3.0)]
        )
    )
    assert sorted(map(tuple, deduped_df.collect())) == [
        ("a", MONDAY, None, 0),
        ("a ", MONDAY, 3.0, 2),
    ]
    assert_same_rows(grid.dedup_keep_first(deduped_df), deduped_df)


def test_off_grid_readings_are_dropped_but_define_grid_bounds(spark):
    rows = [
        ("a", at(0), 1.0),
        ("a", at(37), 5.0),
        ("a", at(90), 4.0),
        ("a", at(149), 6.0),
    ]
    resampled_df = grid.resample_to_grid(create_readings_df(spark, rows), 30)
    assert column(resampled_df, "y", "ts") == [1, _, _, 4, _]
    assert_same_rows(
        grid.resample_to_grid(resampled_df.selectExpr("*", "0L AS seq"), 30),
        resampled_df,
    )


def test_only_the_first_slot_of_a_gap_is_interpolated(spark):
    filled_df = grid.interpolate_limited(
        create_readings_df(spark, make_regular_rows("a", [_, 1, _, 3, _, _, 9, _, _])),
        60,
    )
    assert column(filled_df, "y", "ts") == [_, 1, 2, 3, 5, _, 9, 9, _]
    assert [
        i for i, flag in enumerate(column(filled_df, "interpolated", "ts")) if flag
    ] == [2, 4, 7]


def test_forward_fill_stops_at_midnight(spark):
    filled_df = grid.forward_fill(
        create_readings_df(
            spark, make_regular_rows("a", [_, 1, _, _, _, _, 2, _, _], step_minutes=360)
        ),
        360,
    )
    assert column(filled_df, "y", "ts") == [_, 1, 1, 1, _, _, 2, 2, _]


@pytest.mark.parametrize(
    ("step_minutes", "limit"), [(60, 1), (45, 0), (180, 3), (480, 7), (1440, 1)]
)
def test_grid_and_profiles_match_reference_implementation(spark, step_minutes, limit):
    rows = generate_irregular_rows(step_minutes, step_minutes)
    readings_df = create_readings_df(spark, rows).repartition(3)
    expected_grid = reference_interpolation(rows, step_minutes, limit)

    actual_grid = collect_by_key(
        grid.interpolate_limited(readings_df, step_minutes, limit), "unique_id", "ts"
    )
    assert actual_grid.keys() == expected_grid.keys()
    assert all(
        approx_equal(actual_grid[key]["y"], y) for key, y in expected_grid.items()
    )

    daily_loads = {}
    for (meter_id, ts), y in sorted(expected_grid.items()):
        daily_loads.setdefault((meter_id, ts.date()), []).append(y)
    expected_profiles = {
        key: loads
        for key, loads in daily_loads.items()
        if len(loads) == 1440 // step_minutes and None not in loads
    }
    actual_profiles = collect_by_key(
        profiles.daily_profiles(readings_df, step_minutes, limit), "unique_id", "date"
    )
    assert expected_profiles and actual_profiles.keys() == expected_profiles.keys()
    assert all(
        approx_equal(actual_profiles[key]["loads"], loads)
        for key, loads in expected_profiles.items()
    )


def test_very_long_gap_is_reported_and_interpolated_without_materializing_all_slots(
    spark,
):
    far_future_ts = datetime(9999, 1, 1)
    readings_df = create_readings_df(
        spark,
        [
            *make_regular_rows("a", [1.0] * 1439, step_minutes=1),
            ("a", far_future_ts, 1.0),
            ("b", MONDAY, _),
        ],
    )
    assert sorted(map(tuple, grid.gap_report(readings_df, 1).collect())) == [
        (
            "a",
            at(1439),
            far_future_ts - timedelta(minutes=1),
            (far_future_ts - at(1439)) // timedelta(minutes=1),
        ),
        ("b", MONDAY, MONDAY, 1),
    ]
    assert column(profiles.daily_profiles(readings_df, 1), "loads") == [[1.0] * 1440]


def test_day_yield_report_assigns_each_day_to_one_category(spark):
    values = [1, 2, 3, 4] + [1, _, 3, 4] + [1, _, _, 4] + [_] * 4
    rows = [
        *make_regular_rows("a", values, step_minutes=360),
        ("a", MONDAY + timedelta(days=5), 1.0),
    ]
    assert tuple(
        profiles.day_yield_report(create_readings_df(spark, rows), 360).first()
    ) == ("a", 6, 1, 1, 2, 2)


def test_infer_sampling_interval(spark):
    rows = [
        *make_regular_rows("full", [1] * 96, 30),
        *make_regular_rows("hourly", [_] * 30, 60),
        ("once", at(7), 1.0),
    ]
    assert column(
        grid.infer_sampling_interval(create_readings_df(spark, rows), 30),
        "interval_h",
        "unique_id",
    ) == [0.5, 1, 24]


def test_profile_matrix_column_names_include_minutes_for_fractional_hour_steps(spark):
    profiles_df = profiles.daily_profiles(
        create_readings_df(spark, make_regular_rows("a", range(16), 90)), 90
    )
    assert list(profiles.profile_matrix(profiles_df, 90).first().asDict().items())[
        2:4
    ] == [("h00_00", 0), ("h01_30", 1)]
