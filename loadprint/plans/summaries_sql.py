"""DuckDB SQL for the exact (non-approximate) queries in :mod:`loadprint.plans.summaries`."""

from itertools import combinations

from loadprint.operators.daily import SCALAR_FEATURES
from loadprint.plans.daily_sql import (
    ALL_FEATURE_TABLES,
    DAILY_FEATURES,
    encoded_slots_sql,
)
from loadprint.plans.grid_sql import BUILDING_SLOTS, HOME_SLOTS

MONTHLY_FEATURE_SUMMARY = f"""
    SELECT unique_id, date_trunc('month', date)::DATE AS month_start, count(*) AS day_count,
           sum(business_sum) AS business_total, sum(non_business_sum) AS non_business_total,
           max(f.load_max) AS load_max, first(date ORDER BY f.load_max DESC, date) AS load_max_date,
           avg(peak_count) AS avg_peak_count
    FROM ({DAILY_FEATURES}) f GROUP BY unique_id, month_start"""

DATASET_FEATURE_COMPARISON = f"""
    SELECT dataset, feature, count(value) AS value_count, count(*) - count(value) AS null_count,
           avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
           median(value) AS median_value, max(value) AS max_value
    FROM (
        SELECT dataset, unnest({list(SCALAR_FEATURES)}) AS feature, unnest([{", ".join(SCALAR_FEATURES)}]) AS value
        FROM ({ALL_FEATURE_TABLES})
    ) GROUP BY dataset, feature"""

FEATURE_CORRELATIONS = f"WITH features AS MATERIALIZED ({DAILY_FEATURES})" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS day_count,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM features WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(sorted(SCALAR_FEATURES), 2)
)

PEAK_COINCIDENCE = f"""
    SELECT date, slot, count(*) AS meter_count, sum(y) AS total_load, count(*) FILTER (level = 6) AS peak_meters,
           peak_meters / meter_count AS peak_share
    FROM ({encoded_slots_sql(HOME_SLOTS)}) GROUP BY date, slot"""

BUILDING_WORDS = f"""
    SELECT unique_id, date, string_agg(chr(97 + level), '' ORDER BY slot) AS sax_word
    FROM ({encoded_slots_sql(BUILDING_SLOTS)}) WHERE low < high GROUP BY unique_id, date"""

SAX_WORD_MOTIFS = f"""
    SELECT sax_word, count(*) AS day_count, count(DISTINCT unique_id) AS meter_count,
           min(date) AS first_date, max(date) AS last_date
    FROM ({BUILDING_WORDS}) GROUP BY sax_word HAVING count(*) >= 2"""

UNUSUAL_DAYS = f"""
    SELECT unique_id, date, sqrt(sum(departure * departure)) AS distance
    FROM (
        SELECT *, z - avg(z) OVER (PARTITION BY unique_id, slot) AS departure
        FROM ({encoded_slots_sql(HOME_SLOTS)}) WHERE low < high
    ) GROUP BY unique_id, date
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY round(distance, 10) DESC, date) <= 3"""
