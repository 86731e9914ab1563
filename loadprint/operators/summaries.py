"""Monthly, per-meter and fleet-wide aggregations of daily features and load shapes."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    posexplode,
    row_number,
    trunc,
)

from loadprint.functions.arrays import distance, doubles
from loadprint.functions.calendar import slots_per_day
from loadprint.functions.columns import derive, to_aliased_columns
from loadprint.operators.daily import DAY_KEY, SCALAR_FEATURES
from loadprint.operators.medians import exact_medians
from loadprint.operators.sax import (
    ALPHABET_SIZE,
    day_shapes,
    encoded_slots,
    with_sax_levels,
)
from loadprint.storage import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The quantile sketch's relative rank error is at most 1 / accuracy.
QUANTILE_SKETCH_ACCURACY = 2000
# 2**14 HyperLogLog buckets give a standard error below one percent.
DISTINCT_SKETCH_BITS = 14


def monthly_feature_summary(features: DataFrame) -> DataFrame:
    """Aggregate business and non-business energy, maximum load and mean peak count by meter and month."""
    return features.groupBy(
        "unique_id", trunc("date", "month").alias("month_start")
    ).agg(
        *to_aliased_columns(
            day_count="count(*)",
            business_total="sum(business_sum)",
            non_business_total="sum(non_business_sum)",
            load_max="max(load_max)",
            load_max_date="min_by(date, struct(-load_max, date))",
            avg_peak_count="avg(peak_count)",
        )
    )


def meter_averages(
    features: DataFrame, feature_cols: Sequence[str] = SCALAR_FEATURES
) -> DataFrame:
    """Return each meter's ``day_count`` and the mean of each feature as ``avg_<name>``, ignoring nulls."""
    return features.groupBy("unique_id").agg(
        *to_aliased_columns(
            day_count="count(*)",
            **{f"avg_{name}": f"avg({name})" for name in feature_cols},
        )
    )


def feature_distributions(
    features: DataFrame, group_col: str, feature_cols: Sequence[str] = SCALAR_FEATURES
) -> DataFrame:
    """Compute each feature's counts, mean, standard deviation, min, max and exact median by ``group_col``.

    ``features`` is scanned several times, so it should be materialized first.
    """
    group_keys = [group_col, "feature"]
    unpivoted = _unpivot_features(features, feature_cols, [group_col, *DAY_KEY])
    stats = materialize(
        unpivoted.groupBy(*group_keys).agg(
            *to_aliased_columns(
                value_count="count(value)",
                null_count="count_if(value IS NULL)",
                mean_value="avg(value)",
                std_value="stddev_samp(value)",
                min_value="min(value)",
                max_value="max(value)",
            )
        ),
        "moments",
    )
    medians = exact_medians(
        unpivoted, group_keys, "value", DAY_KEY, stats
    ).withColumnRenamed("median", "median_value")
    return stats.join(medians, group_keys, "left").select(
        *stats.columns[:-1], "median_value", "max_value"
    )


def approx_feature_quantiles(
    features: DataFrame,
    feature_cols: Sequence[str] = SCALAR_FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate fleet-wide percentiles of each feature in a single pass using mergeable sketches."""
    probabilities = doubles(pct / 100 for pct in percentiles)
    sketches_sql = ", ".join(
        f"""named_struct(
            'feature', '{name}',
            'value_count', count({name}),
            'estimates', percentile_approx(double({name}), {probabilities}, {QUANTILE_SKETCH_ACCURACY}))"""
        for name in feature_cols
    )
    return (
        features.agg(expr(f"array({sketches_sql}) AS sketches"))
        .select(inline("sketches"))
        .select("*", posexplode(lit(list(percentiles))).alias("i", "pct"))
        .selectExpr("feature", "pct", "value_count", "estimates[i] AS estimate")
    )


def feature_correlations(
    features: DataFrame, feature_cols: Sequence[str] = SCALAR_FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over the days where both are non-null."""
    feature_cols = sorted(feature_cols)
    index_pairs = list(combinations(range(len(feature_cols)), 2))
    vectors = features.selectExpr(
        f"array({', '.join(f'double({name})' for name in feature_cols)}) AS vector"
    )
    pairs_sql = ", ".join(f"named_struct('a', {a}, 'b', {b})" for a, b in index_pairs)
    # The built-in corr raises on a constant column.
    pearson_sql = "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))"
    correlations = (
        vectors.selectExpr("vector", f"inline(array({pairs_sql}))")
        .selectExpr("a", "b", "vector[a] AS x", "vector[b] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            *to_aliased_columns(
                days="count(*)",
                correlation=f"if(min(x) < max(x) AND min(y) < max(y), {pearson_sql}, NULL)",
            )
        )
    )
    labels_sql = ", ".join(
        f"({a}, {b}, '{feature_cols[a]}', '{feature_cols[b]}')" for a, b in index_pairs
    )
    return (
        features.sparkSession.sql(
            f"SELECT * FROM VALUES {labels_sql} AS couples(a, b, feature_a, feature_b)"
        )
        .join(correlations, ["a", "b"], "left")
        .selectExpr(
            "feature_a", "feature_b", "coalesce(days, 0) AS day_count", "correlation"
        )
    )


def peak_coincidence(
    profiles: DataFrame, alphabet_size: int = ALPHABET_SIZE
) -> DataFrame:
    """Compute the total load and the count and share of meters at peak for each date and slot."""
    totals = (
        encoded_slots(profiles, alphabet_size)
        .groupBy("date", "slot")
        .agg(
            *to_aliased_columns(
                meter_count="count(*)",
                total_load="sum(y)",
                peak_meters=f"count_if(level = {alphabet_size - 1})",
            )
        )
    )
    return derive(totals, peak_share="peak_meters / meter_count")


def sax_word_motifs(
    profiles: DataFrame, alphabet_size: int = ALPHABET_SIZE, min_days: int = 2
) -> DataFrame:
    """Return SAX words that occur on at least ``min_days`` meter-days, with their meter count and date range."""
    return (
        with_sax_levels(day_shapes(profiles), alphabet_size)
        .groupBy("sax_word")
        .agg(
            *to_aliased_columns(
                day_count="count(*)",
                meter_count="count(DISTINCT unique_id)",
                first_date="min(date)",
                last_date="max(date)",
            )
        )
        .filter(col("day_count") >= min_days)
    )


def approx_distinct_shapes(
    profiles: DataFrame, alphabet_size: int = ALPHABET_SIZE
) -> DataFrame:
    """Estimate the number of distinct SAX words per month and overall (period ``all``)."""
    sax_words = with_sax_levels(day_shapes(profiles), alphabet_size)
    monthly_sketches = materialize(
        sax_words.groupBy(trunc("date", "month").alias("month")).agg(
            count("*").alias("day_count"),
            hll_sketch_agg("sax_word", DISTINCT_SKETCH_BITS).alias("sketch"),
        ),
        "sketches",
    )
    overall_sketch = monthly_sketches.agg(
        *to_aliased_columns(
            period="'all'",
            day_count="coalesce(sum(day_count), 0)",
            sketch="hll_union_agg(sketch)",
        )
    )
    return (
        monthly_sketches.selectExpr(
            "format_string('%04d-%02d', year(month), month(month)) AS period",
            "day_count",
            "sketch",
        )
        .unionByName(overall_sketch)
        .selectExpr(
            "period", "day_count", "hll_sketch_estimate(sketch) AS distinct_words"
        )
    )


def unusual_days(profiles: DataFrame, step_minutes: int, top_n: int = 3) -> DataFrame:
    """Return each meter's ``top_n`` days farthest from its mean load shape, breaking ties by earliest date."""
    slot_means = (
        f"avg(z_scores[{slot}]) OVER (PARTITION BY unique_id)"
        for slot in range(slots_per_day(step_minutes))
    )
    # Round so that distances differing only by floating-point summation order count as ties.
    rank_window = Window.partitionBy("unique_id").orderBy(
        F.round("distance", 10).desc(), "date"
    )
    return (
        derive(day_shapes(profiles), usual=f"array({', '.join(slot_means)})")
        .select(*DAY_KEY, *to_aliased_columns(distance=distance("z_scores", "usual")))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .drop("place")
    )


def _unpivot_features(
    features: DataFrame, feature_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    as_doubles = features.select(
        *id_cols, *(col(name).cast("double") for name in feature_cols)
    )
    return as_doubles.unpivot(list(id_cols), list(feature_cols), "feature", "value")
