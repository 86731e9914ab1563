"""DuckDB reference SQL for the queries in :mod:`loadprint.plans.grid`, using one row per slot."""

from loadprint.plans.ingest_sql import BUILDING_READINGS, HOME_READINGS, TARIFF_READINGS


def deduplicate_readings_sql(source_sql: str) -> str:
    """Build SQL that deduplicates readings by meter and timestamp, keeping the row with the lowest ``seq``."""
    return f"""
        SELECT unique_id, ts, y, seq FROM ({source_sql})
        QUALIFY row_number() OVER (PARTITION BY unique_id, ts ORDER BY seq) = 1"""


def _regular_grid_sql(source_sql: str, step_minutes: int) -> str:
    interval = f"INTERVAL {step_minutes} MINUTE"
    return f"""
        SELECT unique_id, ts, y
        FROM (
            SELECT unique_id, unnest(generate_series(time_bucket({interval}, min(r.ts)), max(r.ts), {interval})) AS ts
            FROM ({source_sql}) r GROUP BY unique_id
        ) LEFT JOIN ({deduplicate_readings_sql(source_sql)}) USING (unique_id, ts)"""


def _interpolated_grid_sql(source_sql: str, step_minutes: int) -> str:
    return f"""
        SELECT unique_id, ts, coalesce(y, previous + (next - previous) / steps, previous) AS y,
               y IS NULL AND previous IS NOT NULL AS interpolated
        FROM (
            SELECT *, lag(y) OVER meter AS previous, first_value(y IGNORE NULLS) OVER ahead AS next,
                   date_diff('minute', ts, min(ts) FILTER (y IS NOT NULL) OVER ahead) / {step_minutes} + 1 AS steps
            FROM ({_regular_grid_sql(source_sql, step_minutes)})
            WINDOW meter AS (PARTITION BY unique_id ORDER BY ts),
                   ahead AS (PARTITION BY unique_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        )"""


def complete_day_slots_sql(source_sql: str, step_minutes: int) -> str:
    """Build SQL that selects ``unique_id``, ``date``, ``slot`` and ``y`` for each slot of every complete day."""
    return f"""
        SELECT unique_id, ts::DATE AS date, ((hour(ts) * 60 + minute(ts)) // {step_minutes})::INT AS slot, y
        FROM ({_interpolated_grid_sql(source_sql, step_minutes)}) WHERE y IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY unique_id, ts::DATE) = {1440 // step_minutes}"""


FIRST_READINGS = deduplicate_readings_sql(HOME_READINGS)
REGULAR_GRID = _regular_grid_sql(HOME_READINGS, 30)
INTERPOLATED_GRID = _interpolated_grid_sql(HOME_READINGS, 30)
HOME_SLOTS = complete_day_slots_sql(HOME_READINGS, 30)
BUILDING_SLOTS = complete_day_slots_sql(BUILDING_READINGS, 60)

SAMPLE_INTERVAL = f"""
    SELECT unique_id, count(DISTINCT hour(ts) * 2 + minute(ts) // 30)::INT AS slot_count, 24 / slot_count AS interval_h
    FROM ({HOME_READINGS}) GROUP BY unique_id"""

FORWARD_FILLED_GRID = f"""
    SELECT unique_id, ts, known AS y, y IS NULL AND known IS NOT NULL AS carried
    FROM (
        SELECT *, last_value(y IGNORE NULLS) OVER (PARTITION BY unique_id, ts::DATE ORDER BY ts) AS known
        FROM ({REGULAR_GRID})
    )"""

GAP_REPORT = f"""
    SELECT unique_id, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS slot_count
    FROM (SELECT *, count(y) OVER (PARTITION BY unique_id ORDER BY ts) AS gap FROM ({_regular_grid_sql(TARIFF_READINGS, 30)}))
    WHERE y IS NULL GROUP BY unique_id, gap"""

DAILY_PROFILES = f"SELECT unique_id, date, list(y ORDER BY slot) AS loads FROM ({HOME_SLOTS}) GROUP BY ALL"

DAILY_PROFILE_MATRIX = f"""
    SELECT unique_id, date, {", ".join(f"max(y) FILTER (slot = {hour}) AS h{hour:02d}" for hour in range(24))}
    FROM ({BUILDING_SLOTS}) GROUP BY ALL"""

DAY_YIELD_REPORT = f"""
    SELECT unique_id, count(*) AS grid_days, count(*) FILTER (measured = 48) AS measured_days,
           count(*) FILTER (measured < 48 AND filled = 48) AS repaired_days,
           count(*) FILTER (measured > 0 AND filled < 48) AS partial_days, count(*) FILTER (measured = 0) AS empty_days
    FROM (
        SELECT unique_id, count(y) AS filled, count(y) FILTER (NOT interpolated) AS measured
        FROM ({INTERPOLATED_GRID}) GROUP BY unique_id, ts::DATE
    ) GROUP BY unique_id"""

TYPICAL_WEEK_PROFILES = f"""
    SELECT unique_id, isodow(date)::INT AS weekday, slot, count(*) AS day_count, median(y) AS median_load
    FROM ({HOME_SLOTS}) GROUP BY ALL"""
