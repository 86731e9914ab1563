"""DuckDB SQL for the queries in :mod:`loadprint.plans.series` that need no numerical solver or transform."""

from loadprint.plans.ingest_sql import HOME_READINGS

_SERIES = f"""
    SELECT seq, unique_id, y, row_number() OVER (PARTITION BY unique_id ORDER BY ts, seq) AS t,
           count(*) OVER meter AS n, min(y) OVER meter AS low, max(y) OVER meter AS high, y - avg(y) OVER meter AS d,
           CASE WHEN low < high THEN d / stddev_samp(y) OVER meter END AS x
    FROM ({HOME_READINGS}) WHERE y IS NOT NULL WINDOW meter AS (PARTITION BY unique_id)"""
_SERIES_WINDOW = "(PARTITION BY unique_id ORDER BY t)"


def _autocorrelations_sql(value_expr: str, lags: list[int]) -> str:
    lag_products = ", ".join(
        f"d * lag(d, {lag}) OVER {_SERIES_WINDOW} AS p{lag}" for lag in lags
    )
    acf_exprs = ", ".join(
        f"CASE WHEN min(v) < max(v) THEN sum(p{lag}) / sum(d * d) END AS r{lag}"
        for lag in lags
    )
    return f"""
        SELECT unique_id, {acf_exprs}, {" + ".join(f"r{lag} * r{lag}" for lag in range(1, 11))} AS first_ten
        FROM (
            SELECT *, {lag_products} FROM (
                SELECT unique_id, t, v, v - avg(v) OVER (PARTITION BY unique_id) AS d
                FROM (SELECT unique_id, t, {value_expr} AS v FROM series)
            )
        ) GROUP BY unique_id"""


def _bartlett_weighted_sum_sql(table: str, column: str) -> str:
    return f"""
        SELECT a.unique_id, sum((1 - k / (q + 1)) * a.{column} * b.{column}) AS weighted
        FROM (SELECT *, unnest(generate_series(1, q)) AS k
              FROM (SELECT *, floor(4 * pow(n / 100, 0.25))::INT AS q FROM {table})) a
        JOIN {table} b ON a.unique_id = b.unique_id AND b.t = a.t - k GROUP BY a.unique_id"""


SERIES_SCALE = (
    f"SELECT seq, unique_id, t AS series_index, n AS series_length, x FROM ({_SERIES})"
)

ACF_FEATURES = f"""
    WITH series AS MATERIALIZED ({_SERIES})
    SELECT unique_id, x.r1 AS x_acf1, x.first_ten AS x_acf10, d1.r1 AS diff1_acf1, d1.first_ten AS diff1_acf10,
           d2.r1 AS diff2_acf1, d2.first_ten AS diff2_acf10, x.r48 AS seas_acf1
    FROM ({_autocorrelations_sql("y", [*range(1, 11), 48])}) x
    JOIN ({_autocorrelations_sql(f"y - lag(y) OVER {_SERIES_WINDOW}", [*range(1, 11)])}) d1 USING (unique_id)
    JOIN ({_autocorrelations_sql(f"y - 2 * lag(y) OVER {_SERIES_WINDOW} + lag(y, 2) OVER {_SERIES_WINDOW}", [*range(1, 11)])}) d2
    USING (unique_id)"""

CROSSINGS_AND_FLAT_SPOTS = f"""
    WITH marked AS (
        SELECT unique_id, t, y <= median(y) OVER (PARTITION BY unique_id) AS below,
               {" + ".join(f"(10 * (y - low) > {edge} * (high - low))::INT" for edge in range(1, 10))} AS bin
        FROM ({_SERIES})
    ), runs AS (
        SELECT unique_id, count(*) FILTER (crossed) AS crossings, count(*) AS length
        FROM (
            SELECT *, below != lag(below) OVER {_SERIES_WINDOW} AS crossed,
                   t - row_number() OVER (PARTITION BY unique_id, bin ORDER BY t) AS run
            FROM marked
        ) GROUP BY unique_id, bin, run
    )
    SELECT unique_id, sum(crossings)::BIGINT AS crossing_points, max(length) AS flat_spots
    FROM runs GROUP BY unique_id"""

LUMPINESS_STABILITY = f"""
    SELECT unique_id,
           CASE WHEN count(mean) > 0 THEN coalesce(var_samp(variance) FILTER (size = 48), 0) END AS lumpiness,
           CASE WHEN count(mean) > 0 THEN coalesce(var_samp(mean) FILTER (size = 48), 0) END AS stability
    FROM (
        SELECT unique_id, count(*) AS size, avg(x) AS mean, var_samp(x) AS variance
        FROM ({_SERIES}) GROUP BY unique_id, (t - 1) // 48
    ) GROUP BY unique_id"""

UNITROOT_KPSS = f"""
    WITH series AS MATERIALIZED ({_SERIES})
    SELECT unique_id, CASE WHEN varies THEN walked / (n * (squares + 2 * weighted)) END AS unitroot_kpss
    FROM (
        SELECT unique_id, n, low < high AS varies, sum(walk * walk) AS walked, sum(d * d) AS squares
        FROM (SELECT *, sum(d) OVER {_SERIES_WINDOW} AS walk FROM series) GROUP BY ALL
    ) LEFT JOIN ({_bartlett_weighted_sum_sql("series", "d")}) USING (unique_id)"""

UNITROOT_PP = f"""
    WITH pairs AS MATERIALIZED (SELECT *, lag(y) OVER {_SERIES_WINDOW} AS previous FROM ({_SERIES})),
    fits AS (
        SELECT unique_id, count(previous) AS steps, min(previous) < max(previous) AS varies,
               regr_slope(y, previous) AS slope, regr_intercept(y, previous) AS intercept,
               regr_sxx(y, previous) AS spread
        FROM pairs GROUP BY unique_id
    ), errors AS (
        SELECT unique_id, t, n, y - intercept - slope * previous AS e FROM pairs JOIN fits USING (unique_id)
    )
    SELECT unique_id, CASE WHEN steps >= 3 AND varies THEN steps * (slope - 1 - weighted / spread) END AS unitroot_pp
    FROM fits LEFT JOIN ({_bartlett_weighted_sum_sql("errors", "e")}) USING (unique_id)"""

HURST_EXPONENT = f"""
    WITH openings AS (
        SELECT *, y - avg(y) OVER (PARTITION BY unique_id, size) AS deviation
        FROM (
            SELECT unique_id, t, y, unnest(list_distinct([least(1::BIGINT << k, n) FOR k IN range(1, 40)])) AS size
            FROM ({_SERIES})
        ) WHERE t <= size
    ), ranges AS (
        SELECT unique_id, size, CASE WHEN min(y) < max(y) THEN (max(walk) - min(walk)) / stddev_pop(y) END AS rescaled
        FROM (SELECT *, sum(deviation) OVER (PARTITION BY unique_id, size ORDER BY t) AS walk FROM openings)
        GROUP BY unique_id, size
    )
    SELECT unique_id, CASE WHEN count(rescaled) > 1 THEN regr_slope(ln(rescaled), ln(size)) END AS hurst
    FROM ranges GROUP BY unique_id"""
