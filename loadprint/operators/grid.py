"""Resample readings to a regular grid of time slots, and fill or report gaps.

The operators build on *daily slot arrays*: one row per meter and date with at least one reading, holding
the day's values in an array. Readings are deduplicated map-side while the arrays are built. Each meter
then has at most one row per calendar day, regardless of its reading count, so per-meter windows stay small.

Slots are numbered from 1970-01-01 00:00.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, expr, lit, pmod, posexplode

from loadprint.functions.arrays import has_nulls, let
from loadprint.functions.calendar import timestamp_from_offset, slots_per_day
from loadprint.functions.columns import derive, derive_once, to_aliased_columns

# Adjacent slots are deduplicated in one row (a strip), one column per slot, which cuts the first shuffle's
# row count by this factor. Wider strips cost more in per-row updates than they save.
_STRIP_SLOTS = 12

METER_DAY_WINDOW = "PARTITION BY unique_id ORDER BY midnight"
_FULL_METER_WINDOW = (
    f"{METER_DAY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)

_NON_NULL_SLOTS_SQL = "filter(sequence(midnight, midnight + size(loads) - 1), (slot, i) -> loads[i] IS NOT NULL)"
# Runs of null slots that overlap or are adjacent to a day, each identified by its bounding non-null slots.
_GAPS_SQL = let(
    "valued",
    _NON_NULL_SLOTS_SQL,
    """filter(
        zip_with(array_prepend(valued, before.slot), array_append(valued, after.slot),
                 (left, right) -> if(right - left = 1, NULL, named_struct('left', left, 'right', right))),
        gap -> gap IS NOT NULL)""",
)


def dedup_keep_first(
    readings: DataFrame, partition_cols: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Deduplicate by meter and timestamp, keeping the first reading to arrive even if its value is null.

    ``partition_cols`` must be determined by meter and timestamp; input partitioned by all of them is not
    reshuffled. ``aggregates`` defines extra columns as SQL aggregates per meter and timestamp.
    """
    return readings.groupBy(*partition_cols, "unique_id", "ts").agg(
        *to_aliased_columns(y="min_by(y, seq)", seq="min(seq)", **aggregates)
    )


def infer_sampling_interval(readings: DataFrame, step_minutes: int) -> DataFrame:
    """Count each meter's distinct time-of-day slots and infer its sampling interval from that count."""
    slot_of_day = pmod("slot", lit(slots_per_day(step_minutes)))
    counts = (
        _with_slots(readings, step_minutes)
        .groupBy("unique_id")
        .agg(count_distinct(slot_of_day).cast("int").alias("slot_count"))
    )
    return derive(counts, interval_h="24D / slot_count")


def build_daily_slot_arrays(readings: DataFrame, step_minutes: int) -> DataFrame:
    """Return one row per meter and date with at least one reading, partitioned by meter.

    ``midnight`` is the index of the day's first slot. For each slot, ``loads`` holds the value of the
    earliest-arriving reading timestamped exactly at the slot start, and ``seqs`` holds its ``seq``.
    ``first_slot`` and ``last_slot`` span all the day's readings, including off-grid and null ones.
    """
    num_slots = slots_per_day(step_minutes)
    width = max(width for width in range(1, _STRIP_SLOTS + 1) if num_slots % width == 0)

    def aggregate_per_slot(agg_expr: str) -> str:
        return f"array({', '.join(f'{agg_expr} FILTER (WHERE place = {position})' for position in range(width))})"

    def collect_strips(column: str) -> str:
        return f"map_from_entries(collect_list(struct(int(pmod(strip, {num_slots})), {column})))"

    # Unroll the strips to allow codegen; a SQL lambda would be interpreted and box every value.
    def concat_strips(strip_map: str) -> str:
        padded = (
            f"coalesce({strip_map}[{start}], array_repeat(NULL, {width}))"
            for start in range(0, num_slots, width)
        )
        return f"concat({', '.join(padded)})"

    with_positions = derive(
        _with_slots(readings, step_minutes),
        strip=f"slot - pmod(slot, {width})",
        place=f"if(ts = slot_start, int(pmod(slot, {width})), -1)",
    )
    strips = with_positions.groupBy("unique_id", "strip").agg(
        *to_aliased_columns(
            loads=aggregate_per_slot("min_by(y, seq)"),
            seqs=aggregate_per_slot("min(seq)"),
            first="min(slot)",
            last="max(slot)",
        )
    )
    by_day = strips.repartition("unique_id").groupBy(
        "unique_id", *to_aliased_columns(midnight=f"strip - pmod(strip, {num_slots})")
    )
    daily_strips = by_day.agg(
        *to_aliased_columns(
            loads=collect_strips("loads"),
            seqs=collect_strips("seqs"),
            first_slot="min(first)",
            last_slot="max(last)",
        )
    )
    return daily_strips.withColumns(
        {column: expr(concat_strips(column)) for column in ("loads", "seqs")}
    )


def add_missing_days(
    days: DataFrame, step_minutes: int, max_days_per_gap: int | None = None
) -> DataFrame:
    """Add all-null slot arrays for each meter's missing dates, optionally only the first ``max_days_per_gap``."""
    num_slots = slots_per_day(step_minutes)
    last_day_expr = (
        f"coalesce(lead(midnight) OVER ({METER_DAY_WINDOW}) - {num_slots}, midnight)"
    )
    if max_days_per_gap is not None:
        last_day_expr = (
            f"least({last_day_expr}, midnight + {max_days_per_gap * num_slots})"
        )
    exploded = derive(
        derive(days, last_day=last_day_expr),
        day=f"explode(sequence(midnight, last_day, {num_slots}))",
    )
    return exploded.select(
        "unique_id",
        *to_aliased_columns(
            loads=f"if(day = midnight, loads, array_repeat(double(NULL), {num_slots}))",
            first_slot="if(day = midnight, first_slot, NULL)",
            last_slot="if(day = midnight, last_slot, NULL)",
            midnight="day",
        ),
    )


def with_neighbours(days: DataFrame) -> DataFrame:
    """Add neighbouring values and the meter's grid bounds to each daily row.

    ``before`` and ``after`` are the nearest non-null values on earlier and later days, as (slot, y) structs.
    ``grid_start`` and ``grid_end`` are the meter's first and last slots.
    """

    def boundary_slot(index: str, fallback_func: str) -> str:
        return f"if(loads[{index}] IS NULL, {fallback_func}({_NON_NULL_SLOTS_SQL}), midnight + {index})"

    def slot_struct(slot: str) -> str:
        return f"if({slot} IS NULL, NULL, named_struct('slot', {slot}, 'y', loads[{slot} - midnight]))"

    with_bounds = derive(
        days,
        opening=boundary_slot("0", "array_min"),
        closing=boundary_slot("size(loads) - 1", "array_max"),
    )
    return derive(
        with_bounds,
        before=f"lag({slot_struct('closing')}) IGNORE NULLS OVER ({METER_DAY_WINDOW})",
        after=f"lead({slot_struct('opening')}) IGNORE NULLS OVER ({METER_DAY_WINDOW})",
        grid_start=f"min(first_slot) OVER ({_FULL_METER_WINDOW})",
        grid_end=f"max(last_slot) OVER ({_FULL_METER_WINDOW})",
    ).drop("opening", "closing")


def with_interpolation(days_with_neighbours: DataFrame, limit: int = 1) -> DataFrame:
    """Add ``filled``: the loads with the first ``limit`` slots of every gap interpolated.

    Interpolation is linear across the whole gap. Trailing gaps are forward-filled, and leading gaps
    stay null. The input must come from :func:`with_neighbours`.
    """
    if limit < 0:
        raise ValueError(f"The interpolation limit cannot be negative: {limit}")
    left_y = "coalesce(get(loads, try_cast(gap.left - midnight AS int)), before.y)"
    right_y = "coalesce(get(loads, try_cast(gap.right - midnight AS int)), after.y)"
    interpolated = f"{left_y} + coalesce(({right_y} - {left_y}) / (gap.right - gap.left) * (midnight + i - gap.left), 0D)"
    in_fill_range = f"midnight + i BETWEEN gap.left + 1 AND least(gap.left + {limit}, gap.right - 1, grid_end)"
    fill_expr = f"get(transform(filter(gaps, gap -> {in_fill_range}), gap -> {interpolated}), 0)"
    return _fill_empty_slots(days_with_neighbours, fill_expr)


def resample_to_grid(readings: DataFrame, step_minutes: int) -> DataFrame:
    """Return one row per slot from each meter's first reading to its last; ``y`` is null in gaps."""
    return _explode_slots(
        derive(_build_linked_days(readings, step_minutes), filled="loads"), step_minutes
    ).drop("supplied")


def interpolate_limited(
    readings: DataFrame, step_minutes: int, limit: int = 1
) -> DataFrame:
    """Resample to the grid and interpolate the first ``limit`` slots of each gap, flagging them ``interpolated``."""
    days = with_interpolation(_build_linked_days(readings, step_minutes), limit)
    return _explode_slots(days, step_minutes).withColumnRenamed(
        "supplied", "interpolated"
    )


def forward_fill(readings: DataFrame, step_minutes: int) -> DataFrame:
    """Resample to the grid and forward-fill gaps, never across midnight. Filled slots are flagged ``carried``."""
    source_slot = "get(filter(gaps, gap -> gap.left < midnight + i AND (gap.right > midnight + i) IS NOT FALSE), 0).left"
    fill_expr = let(
        "source", source_slot, "if(source >= midnight, loads[source - midnight], NULL)"
    )
    days = _fill_empty_slots(_build_linked_days(readings, step_minutes), fill_expr)
    return _explode_slots(days, step_minutes).withColumnRenamed("supplied", "carried")


def gap_report(readings: DataFrame, step_minutes: int) -> DataFrame:
    """Return one row per maximal run of null slots. The cost is independent of gap length."""
    day_end = "midnight + size(loads)"
    gaps_ending_in_day = (
        f"filter({_GAPS_SQL}, gap -> coalesce(gap.right, grid_end) < {day_end})"
    )
    gaps = derive(
        with_neighbours(build_daily_slot_arrays(readings, step_minutes)),
        gap=f"explode({gaps_ending_in_day})",
    )
    gap_ranges = derive(
        gaps,
        first="coalesce(gap.left + 1, grid_start)",
        last="coalesce(gap.right - 1, grid_end)",
    )
    return gap_ranges.filter("last >= first").select(
        "unique_id",
        *to_aliased_columns(
            gap_start=_slot_start(col("first"), step_minutes),
            gap_end=_slot_start(col("last"), step_minutes),
            slot_count="last - first + 1",
        ),
    )


def day_date(step_minutes: int) -> Column:
    """Return a ``date`` column derived from the ``midnight`` slot index."""
    return expr(
        f"date_from_unix_date(int(midnight div {slots_per_day(step_minutes)})) AS date"
    )


def _with_slots(readings: DataFrame, step_minutes: int) -> DataFrame:
    floored = derive(readings, slot_start=f"window(ts, '{step_minutes} minutes').start")
    return derive(floored, slot=f"unix_timestamp(slot_start) div {step_minutes * 60}")


def _slot_start(slot: Column, step_minutes: int) -> Column:
    return timestamp_from_offset(slot * (step_minutes * 60))


def _build_linked_days(readings: DataFrame, step_minutes: int) -> DataFrame:
    return with_neighbours(
        add_missing_days(build_daily_slot_arrays(readings, step_minutes), step_minutes)
    )


def _fill_empty_slots(days_with_neighbours: DataFrame, fill_expr: str) -> DataFrame:
    """Add ``filled``: the loads with nulls replaced by ``fill_expr``, a SQL expression over the array index ``i``."""
    filled_loads = let(
        "gaps", _GAPS_SQL, f"transform(loads, (y, i) -> coalesce(y, {fill_expr}))"
    )
    return derive_once(
        days_with_neighbours, filled=f"if({has_nulls('loads')}, {filled_loads}, loads)"
    )


def _explode_slots(filled_days: DataFrame, step_minutes: int) -> DataFrame:
    """Explode ``filled`` into one row per slot; ``supplied`` flags imputed values."""
    slot = col("midnight") + col("i")
    return (
        filled_days.select("*", posexplode("filled").alias("i", "y"))
        .filter(slot.between(col("grid_start"), col("grid_end")))
        .select(
            "unique_id",
            _slot_start(slot, step_minutes).alias("ts"),
            "y",
            expr("y IS NOT NULL AND loads[i] IS NULL AS supplied"),
        )
    )
