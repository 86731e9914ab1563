"""DuckDB reference SQL for the queries in :mod:`loadprint.plans.cleaning`."""

from loadprint.plans.ingest_sql import HOME_READINGS, READINGS


def _quality_verdicts_sql(source_sql: str) -> str:
    return f"""
        SELECT unique_id, count(*) AS row_count,
               100 * (count(*) - count(y)) / count(*) AS missing_pct,
               100 * count(*) FILTER (y = 0) / count(*) AS zero_pct,
               (epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000 AS span_days,
               missing_pct >= 50 OR zero_pct >= 99 OR span_days < 30 AS rejected
        FROM ({source_sql}) GROUP BY unique_id"""


def _accepted_readings_sql(source_sql: str) -> str:
    return f"""
        SELECT * FROM ({source_sql})
        WHERE unique_id IN (SELECT unique_id FROM ({_quality_verdicts_sql(source_sql)}) WHERE NOT rejected)"""


def _imputed_readings_sql(source_sql: str) -> str:
    return f"""
        SELECT seq, unique_id, ts, coalesce(y, fill) AS y, y IS NULL AND fill IS NOT NULL AS imputed
        FROM (SELECT *, median(y) OVER (PARTITION BY unique_id, isodow(ts)) AS fill FROM ({source_sql}))"""


def _flag_constant_days_sql(source_sql: str) -> str:
    return f"SELECT *, count(DISTINCT y) OVER (PARTITION BY unique_id, ts::DATE) = 1 AS constant FROM ({source_sql})"


def clean_readings_sql(source_sql: str) -> str:
    """Build SQL that drops rejected series, imputes missing values and drops constant days for any dataset."""
    return f"SELECT * EXCLUDE (constant) FROM ({_flag_constant_days_sql(_imputed_readings_sql(_accepted_readings_sql(source_sql)))}) WHERE NOT constant"


QUALITY_VERDICTS = _quality_verdicts_sql(HOME_READINGS)
QUALITY_REPORT = (
    f"SELECT unique_id, missing_pct, zero_pct, span_days FROM ({QUALITY_VERDICTS})"
)

QUALITY_RANKINGS = " UNION ALL ".join(
    f"""(
    SELECT '{ranking}' AS ranking, (row_number() OVER (ORDER BY {metric} {direction}, unique_id))::INT AS place,
           unique_id, {metric}::DOUBLE AS metric
    FROM ({QUALITY_REPORT}) QUALIFY place <= 25)"""
    for ranking, metric, direction in (
        ("top_missing", "missing_pct", "DESC"),
        ("top_zero", "zero_pct", "DESC"),
        ("shortest_span", "span_days", "ASC"),
    )
)

REJECTED_SERIES = f"""
    SELECT unique_id, missing_pct >= 50 AS too_missing, zero_pct >= 99 AS too_zero, span_days < 30 AS too_short
    FROM ({QUALITY_VERDICTS}) WHERE rejected"""

ACCEPTED_READINGS = _accepted_readings_sql(HOME_READINGS)
IMPUTED_READINGS = _imputed_readings_sql(HOME_READINGS)
CONSTANT_DAY_ROWS = f"SELECT * EXCLUDE (constant) FROM ({_flag_constant_days_sql(HOME_READINGS)}) WHERE constant"
VARYING_DAY_ROWS = f"SELECT * EXCLUDE (constant) FROM ({_flag_constant_days_sql(HOME_READINGS)}) WHERE NOT constant"
CLEAN_READINGS = clean_readings_sql(HOME_READINGS)

CONSTANT_DAYS = f"""
    SELECT unique_id, ts::DATE AS date, min(r.y) + 0 AS y, count(*) AS row_count
    FROM ({HOME_READINGS}) r GROUP BY ALL HAVING count(DISTINCT r.y) = 1"""

STUCK_METER_EPISODES = f"""
    WITH marked AS (
        SELECT *, (lag(date) OVER meter = date - 1 AND lag(y) OVER meter = y) IS NOT TRUE AS opens
        FROM ({CONSTANT_DAYS}) WINDOW meter AS (PARTITION BY unique_id ORDER BY date)
    ), numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY unique_id ORDER BY date) AS episode FROM marked
    )
    SELECT unique_id, min(date) AS first_date, max(date) AS last_date, count(*) AS day_count, min(y) AS y
    FROM numbered GROUP BY unique_id, episode HAVING count(*) >= 2"""

DATASET_CLEANING_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, *
    FROM (
        SELECT count(*) AS meters_in, sum(row_count)::BIGINT AS rows_in,
               count(*) FILTER (rejected) AS meters_rejected,
               sum(if(rejected, row_count, 0))::BIGINT AS rows_rejected
        FROM ({_quality_verdicts_sql(READINGS[dataset])})
    ) POSITIONAL JOIN (
        SELECT count(*) FILTER (imputed) AS rows_imputed,
               count(DISTINCT (unique_id, ts::DATE)) FILTER (constant) AS days_constant,
               count(*) FILTER (constant) AS rows_constant, count(*) FILTER (NOT constant) AS rows_out,
               count(*) FILTER (NOT constant AND y IS NULL) AS rows_still_null
        FROM ({_flag_constant_days_sql(_imputed_readings_sql(_accepted_readings_sql(READINGS[dataset])))})
    )
    WHERE meters_in > 0"""
    for dataset in ("home", "tariff", "building", "plant", "export")
)
