"""Daily load profiles: one array of slot values per meter and complete day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count

from loadprint.functions.arrays import has_nulls, median
from loadprint.functions.calendar import iso_weekday, slots_per_day
from loadprint.functions.columns import derive, to_aliased_columns
from loadprint.operators.grid import (
    day_date,
    build_daily_slot_arrays,
    add_missing_days,
    with_interpolation,
    with_neighbours,
)

IS_COMPLETE = f"(NOT {has_nulls('filled')})"


def daily_profiles(
    readings: DataFrame, step_minutes: int, interpolate_limit: int = 1
) -> DataFrame:
    """Return ``loads`` per meter and ``date`` for days with no missing slots after interpolation.

    Duplicate timestamps keep the earliest-arriving reading, and off-grid readings are dropped.
    """
    days_with_neighbours = _build_days_with_neighbours(
        readings, step_minutes, interpolate_limit
    )
    days = with_interpolation(
        _drop_truncated_days(days_with_neighbours, step_minutes, interpolate_limit),
        interpolate_limit,
    )
    return days.filter(IS_COMPLETE).select(
        "unique_id", day_date(step_minutes), col("filled").alias("loads")
    )


def profile_matrix(profiles: DataFrame, step_minutes: int) -> DataFrame:
    """Expand profiles to one column per slot, named like ``h07`` for whole-hour steps and ``h07_30`` otherwise."""

    def format_slot_name(slot: int) -> str:
        hour, minute = divmod(slot * step_minutes, 60)
        return f"h{hour:02d}" if step_minutes % 60 == 0 else f"h{hour:02d}_{minute:02d}"

    slots = range(slots_per_day(step_minutes))
    return profiles.selectExpr(
        "unique_id",
        "date",
        *(f"loads[{slot}] AS {format_slot_name(slot)}" for slot in slots),
    )


def day_yield_report(
    readings: DataFrame, step_minutes: int, interpolate_limit: int = 1
) -> DataFrame:
    """Count each meter's fully measured, repaired (completed by interpolation), partial and empty days.

    :func:`daily_profiles` keeps the first two categories and drops the rest.
    """
    counts = (
        with_interpolation(
            _build_days_with_neighbours(readings, step_minutes, interpolate_limit),
            interpolate_limit,
        )
        .groupBy("unique_id")
        .agg(
            *to_aliased_columns(
                grid_days=f"(max(midnight) - min(midnight)) div {slots_per_day(step_minutes)} + 1",
                measured_days=f"count_if(NOT {has_nulls('loads')})",
                repaired_days=f"count_if({has_nulls('loads')} AND {IS_COMPLETE})",
                partial_days=f"count_if(array_max(loads) IS NOT NULL AND NOT {IS_COMPLETE})",
            )
        )
    )
    return derive(
        counts, empty_days="grid_days - measured_days - repaired_days - partial_days"
    )


def typical_week_profiles(profiles: DataFrame) -> DataFrame:
    """Compute each meter's median load per weekday and slot. Each group collects one profile per calendar week."""
    weekday_profiles = profiles.groupBy(
        "unique_id", iso_weekday(col("date")).alias("weekday")
    ).agg(count("*").alias("day_count"), collect_list("loads").alias("days"))
    medians = f"transform(days[0], (unused, slot) -> {median('transform(days, day -> day[slot])')})"
    return weekday_profiles.selectExpr(
        "*", f"posexplode({medians}) AS (slot, median_load)"
    ).select("unique_id", "weekday", "slot", "day_count", "median_load")


def _build_days_with_neighbours(
    readings: DataFrame, step_minutes: int, interpolate_limit: int
) -> DataFrame:
    days = build_daily_slot_arrays(readings, step_minutes)
    # A date with no readings can only be filled if the interpolation limit covers at least a full day.
    if fillable_days := interpolate_limit // slots_per_day(step_minutes):
        days = add_missing_days(days, step_minutes, fillable_days)
    return with_neighbours(days)


def _drop_truncated_days(
    days_with_neighbours: DataFrame, step_minutes: int, interpolate_limit: int
) -> DataFrame:
    """Drop days with more than ``interpolate_limit`` leading or trailing null slots, such as most first and last days.

    They are the most expensive to interpolate and can never be completed. Adjacent days already hold a copy of their values.
    """
    if (edge_slots := interpolate_limit + 1) > slots_per_day(step_minutes):
        return days_with_neighbours
    has_leading_value, has_trailing_value = (
        f"array_max(slice(loads, {start}, {edge_slots})) IS NOT NULL"
        for start in (1, -edge_slots)
    )
    return days_with_neighbours.filter(f"{has_leading_value} AND {has_trailing_value}")
