"""DuckDB reference SQL for the queries in :mod:`loadprint.plans.daily`, using one row per slot."""

from statistics import NormalDist

from loadprint.plans.cleaning_sql import CLEAN_READINGS
from loadprint.plans.grid_sql import HOME_SLOTS, complete_day_slots_sql
from loadprint.plans.ingest_sql import (
    HOME_READINGS,
    QUARTER_READINGS,
    READINGS,
    STEP_MINUTES,
)


def encoded_slots_sql(slots_sql: str, levels: int = 7) -> str:
    """Build SQL that adds daily ``mean``, ``low`` and ``high``, ``z``, SAX ``level`` and slot-to-slot differences."""
    level_sql = " + ".join(
        f"(z >= {NormalDist().inv_cdf(level / levels):.17e})::INT"
        for level in range(1, levels)
    )
    return f"""
        SELECT *, y - lag(y) OVER ordered AS load_step, level - lag(level) OVER ordered AS step_in,
               lead(level) OVER ordered - level AS step_out
        FROM (
            SELECT *, avg(y) OVER day AS mean, min(y) OVER day AS low, max(y) OVER day AS high,
                   CASE WHEN low < high THEN (y - mean) / stddev_pop(y) OVER day END AS z, {level_sql} AS level
            FROM ({slots_sql}) WINDOW day AS (PARTITION BY unique_id, date)
        ) WINDOW ordered AS (PARTITION BY unique_id, date ORDER BY slot)"""


def _runs_sql(condition: str) -> str:
    return f"""
        SELECT unique_id, date, min(slot) AS first_slot, max(slot) AS last_slot, count(*)::INT AS slots,
               first(step_in ORDER BY slot) AS up, last(step_out ORDER BY slot) AS down
        FROM (
            SELECT *, slot - row_number() OVER (PARTITION BY unique_id, date ORDER BY slot) AS run
            FROM encoded WHERE {condition}
        ) GROUP BY unique_id, date, run"""


def _run_lengths_sql(condition: str, alias: str) -> str:
    return f"SELECT unique_id, date, list(slots ORDER BY first_slot) AS {alias} FROM ({_runs_sql(condition)}) GROUP BY ALL"


_ABOVE_MEAN = _run_lengths_sql("y > mean AND low < high", "above_mean")
_INCREASES = _run_lengths_sql("load_step > 0", "increases")


def daily_features_sql(
    source_sql: str,
    step_minutes: int,
    business: tuple[int, int] = (9, 17),
    levels: int = 7,
    gap_scale: float = 1,
) -> str:
    """Build SQL that computes the 21 daily features from the readings in ``source_sql``."""
    step_hours = f"({step_minutes} / 60)"
    is_business = (
        f"slot * {step_minutes} BETWEEN {business[0] * 60} AND {business[1] * 60}"
    )
    peak_runs_sql = _runs_sql(f"level = {levels - 1}")
    bin_sql = " + ".join(
        f"(y >= low + {edge} * ((high - low) / 5))::INT" for edge in range(1, 5)
    )
    return f"""
        WITH encoded AS MATERIALIZED ({encoded_slots_sql(complete_day_slots_sql(source_sql, step_minutes), levels)}),
        days AS (
            SELECT unique_id, date, avg(y) AS load_mean, stddev_pop(y) AS load_std, max(y) AS load_max,
                   min(y) AS load_min, max(y) - min(y) AS load_range,
                   avg((y > mean AND low < high)::INT) AS frac_above_mean,
                   sum(if({is_business}, y, 0)) AS business_sum, sum(if({is_business}, 0, y)) AS non_business_sum,
                   avg(pow(z, 3)) AS load_skewness, avg(pow(z, 4)) - 3 AS load_kurtosis
            FROM encoded GROUP BY unique_id, date
        ), modes AS (
            SELECT unique_id, date, low + (bin + 0.5) * (high - low) / 5 AS histogram_mode
            FROM (SELECT unique_id, date, low, high, {bin_sql} AS bin, count(*) AS filling FROM encoded GROUP BY ALL)
            QUALIFY row_number() OVER (PARTITION BY unique_id, date ORDER BY filling DESC, bin) = 1
        ), peaks AS (
            SELECT unique_id, date, count(*)::INT AS peak_count, min(gap) AS gap,
                   list(centre ORDER BY centre) AS times, list(slots * {step_hours} ORDER BY centre) AS durations,
                   first(struct_pack(centre, slots, up, down) ORDER BY slots DESC, centre) AS longest
            FROM (
                SELECT *, centre - lag(centre) OVER (PARTITION BY unique_id, date ORDER BY centre) AS gap
                FROM (SELECT *, (first_slot + last_slot) / 2 * {step_hours} AS centre FROM ({peak_runs_sql}))
            ) GROUP BY unique_id, date
        )
        SELECT days.*, histogram_mode,
               coalesce(list_max(above_mean), 0) * {step_hours} AS longest_above_mean_h,
               coalesce(list_max(increases), 0) * {step_hours} AS longest_increase_h,
               coalesce(peak_count, 0) AS peak_count, times AS peak_times_h, gap * {gap_scale} AS peak_min_gap_h,
               durations AS peak_durations_h, longest.centre AS longest_peak_time_h,
               longest.slots * {step_hours} AS longest_peak_duration_h, longest.up AS longest_peak_up_slope,
               CASE WHEN longest IS NOT NULL THEN coalesce(longest.down, -1) END AS longest_peak_down_slope
        FROM days JOIN modes USING (unique_id, date) LEFT JOIN peaks USING (unique_id, date)
        LEFT JOIN ({_ABOVE_MEAN}) USING (unique_id, date) LEFT JOIN ({_INCREASES}) USING (unique_id, date)"""


def _feature_table_sql(dataset: str) -> str:
    return f"""
        SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY date) - 1 AS row_index
        FROM ({daily_features_sql(READINGS[dataset], STEP_MINUTES[dataset])})"""


HOME_FEATURE_TABLE = _feature_table_sql("home")
TARIFF_FEATURE_TABLE = _feature_table_sql("tariff")
CODED_FEATURE_TABLE = _feature_table_sql("coded")
BUILDING_FEATURE_TABLE = _feature_table_sql("building")
PLANT_FEATURE_TABLE = _feature_table_sql("plant")
QUARTER_FEATURE_TABLE = _feature_table_sql("quarter")
ALL_FEATURE_TABLES = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset, * REPLACE (unique_id::VARCHAR AS unique_id) FROM ({_feature_table_sql(dataset)})"
    for dataset in ("home", "tariff", "coded", "building", "plant", "quarter")
)

DAILY_FEATURES = daily_features_sql(HOME_READINGS, 30)
CUSTOM_DAILY_FEATURES = daily_features_sql(
    QUARTER_READINGS, 15, business=(8, 18), levels=5, gap_scale=0.25
)
CLEANED_DAILY_FEATURES = daily_features_sql(CLEAN_READINGS, 30)
GLOBAL_FEATURES = (
    f"SELECT COLUMNS(lambda name: name NOT LIKE '%peak%') FROM ({DAILY_FEATURES})"
)
PEAK_FEATURES = f"SELECT unique_id, date, COLUMNS('peak') FROM ({DAILY_FEATURES})"

SAX_TRANSFORM = f"""
    SELECT unique_id, date,
           list(z ORDER BY slot) FILTER (low < high) AS z_scores,
           list(level ORDER BY slot) FILTER (low < high) AS sax_levels,
           string_agg(chr(97 + level), '' ORDER BY slot) AS sax_word,
           list(step_in ORDER BY slot) FILTER (low < high) AS sax_diffs,
           list(load_step ORDER BY slot) AS load_diffs
    FROM ({encoded_slots_sql(HOME_SLOTS)}) GROUP BY unique_id, date"""

PEAK_SEGMENTS = f"""
    WITH encoded AS ({encoded_slots_sql(HOME_SLOTS)})
    SELECT unique_id, date, (row_number() OVER (PARTITION BY unique_id, date ORDER BY first_slot))::INT AS peak_no,
           first_slot, last_slot, (first_slot + last_slot) / 4 AS time_h, slots / 2 AS duration_h
    FROM ({_runs_sql("level = 6")})"""

RUN_LENGTHS = f"""
    WITH encoded AS MATERIALIZED ({encoded_slots_sql(HOME_SLOTS)})
    SELECT unique_id, date, coalesce(above_mean, [0]) AS above_mean, coalesce(increases, [0]) AS increases
    FROM (SELECT DISTINCT unique_id, date FROM encoded)
    LEFT JOIN ({_ABOVE_MEAN}) USING (unique_id, date) LEFT JOIN ({_INCREASES}) USING (unique_id, date)"""
