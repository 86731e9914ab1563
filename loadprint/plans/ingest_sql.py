"""DuckDB SQL for the queries in :mod:`loadprint.plans.ingest`, run against views named after the source tables."""

STEP_MINUTES = {
    "home": 30,
    "tariff": 30,
    "coded": 30,
    "building": 60,
    "plant": 60,
    "quarter": 15,
    "export": 15,
}


def _finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def _parse_decimal_sql(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {_finite_or_null_sql(f'try_cast({expr} AS DOUBLE)')} END"


def _parse_digits_sql(expr: str, max_digits: int = 18) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[0-9]{{1,{max_digits}}} *') THEN try_cast({expr} AS BIGINT) END"


def _valid_readings_sql(
    id_expr: str, ts_expr: str, value_expr: str, source: str
) -> str:
    return f"""
        SELECT * FROM (SELECT seq, {id_expr} AS unique_id, {ts_expr} AS ts, {value_expr} AS y FROM {source})
        WHERE unique_id IS NOT NULL AND ts IS NOT NULL"""


HOME_READINGS = _valid_readings_sql(
    "unique_id", "ts", _finite_or_null_sql("y"), "home_readings"
)
TARIFF_READINGS = _valid_readings_sql(
    "lclid", "date_time", _finite_or_null_sql("kwh_hh"), "tariff_readings"
)
BUILDING_READINGS = _valid_readings_sql(
    "unique_id", "ds", _finite_or_null_sql("y"), "building_readings"
)
QUARTER_READINGS = _valid_readings_sql(
    "unique_id", "ts", _finite_or_null_sql("y"), "quarter_readings"
)
CODED_READINGS = _valid_readings_sql(
    _parse_digits_sql("unique_id"),
    "TIMESTAMP '2007-01-01' + to_minutes(code // 100 * 1440 + (code % 100 - 1) * 30)",
    _parse_decimal_sql("y"),
    f"(SELECT *, {_parse_digits_sql('time_code', 8)} AS code FROM coded_readings) WHERE code % 100 <= 48",
)
PLANT_READINGS = _valid_readings_sql(
    _parse_digits_sql("unique_id"),
    "CASE WHEN epoch_s BETWEEN 0 AND 9223372036 THEN make_timestamp(epoch_s * 1000000) END",
    _parse_decimal_sql("y"),
    "plant_readings",
)
EXPORT_READINGS = _valid_readings_sql(
    _parse_digits_sql("fields[1]"),
    r"""CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{1,6}') AND stamp > '0001'
        THEN try_cast(stamp AS TIMESTAMP) END""",
    _parse_decimal_sql("fields[4]"),
    """(SELECT seq, string_split(raw_line, ';') AS fields, left(trim(fields[3], ' '), -1) AS stamp FROM export_lines)
        WHERE len(fields) = 10""",
)

READINGS = {
    "home": HOME_READINGS,
    "tariff": TARIFF_READINGS,
    "coded": CODED_READINGS,
    "building": BUILDING_READINGS,
    "plant": PLANT_READINGS,
    "quarter": QUARTER_READINGS,
    "export": EXPORT_READINGS,
}

CANONICAL_READINGS = " UNION ALL ".join(f"""
    SELECT '{dataset}' AS dataset, seq, unique_id::VARCHAR AS unique_id, ts, y,
           {STEP_MINUTES[dataset]} AS step_minutes, ts::DATE AS date, strftime(ts, '%H:%M:%S') AS time_label,
           dayname(ts) AS weekday_name, ts::TIME BETWEEN TIME '09:00:00' AND TIME '17:00:00' AS business_hour
    FROM ({readings_sql})""" for dataset, readings_sql in READINGS.items())
