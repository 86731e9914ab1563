"""Per-meter data quality checks: missing values, zeros, observed time span and stuck meters.

Every metric is a mergeable aggregate, so skewed meters are partially aggregated map-side, and the
same operators run unchanged on a stream.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from loadprint.functions.arrays import double
from loadprint.functions.calendar import date_of
from loadprint.functions.columns import derive, to_aliased_columns

QUALITY_COLUMNS = ("unique_id", "missing_pct", "zero_pct", "span_days")
RANKING_SIZE = 25

# Aggregates over a group of readings, and the aggregates that merge those partial results.
READING_COUNT_AGGREGATES = {
    "row_count": "count(*)",
    "value_count": "count(y)",
    "zero_count": "count_if(y = 0)",
    "first_ts": "min(ts)",
    "last_ts": "max(ts)",
}
MERGE_COUNT_AGGREGATES = {
    "row_count": "sum(row_count)",
    "value_count": "sum(value_count)",
    "zero_count": "sum(zero_count)",
    "first_ts": "min(first_ts)",
    "last_ts": "max(last_ts)",
}

# Maps each ranking to its metric and the sign that sorts the worst meter first.
_RANKINGS = {
    "top_missing": ("missing_pct", -1),
    "top_zero": ("zero_pct", -1),
    "shortest_span": ("span_days", 1),
}


@dataclass(frozen=True)
class QualityGate:
    """Quality thresholds. A meter is rejected if it reaches either percentage or spans too few whole days."""

    max_missing_pct: float = 50
    max_zero_pct: float = 99
    min_span_days: int = 30

    @property
    def reasons(self) -> dict[str, str]:
        """Map each rejection reason to a SQL predicate on the quality report."""
        return {
            "too_missing": f"missing_pct >= {double(self.max_missing_pct)}",
            "too_zero": f"zero_pct >= {double(self.max_zero_pct)}",
            "too_short": f"span_days < {double(self.min_span_days)}",
        }


def with_quality_metrics(counts: DataFrame, gate: QualityGate) -> DataFrame:
    """Add the three quality metrics and the ``rejected`` flag to per-meter counts."""
    metrics = derive(
        counts,
        missing_pct="100D * (row_count - value_count) / row_count",
        zero_pct="100D * zero_count / row_count",
        span_days="(last_ts - first_ts) div INTERVAL '1' DAY",
    )
    return derive(metrics, rejected=" OR ".join(gate.reasons.values()))


def evaluate_quality(
    readings: DataFrame, gate: QualityGate = QualityGate()
) -> DataFrame:
    """Return the quality report with each meter's row count and ``rejected`` flag."""
    counts = readings.groupBy("unique_id").agg(
        *to_aliased_columns(**READING_COUNT_AGGREGATES)
    )
    return with_quality_metrics(counts, gate).select(
        "unique_id", "row_count", *QUALITY_COLUMNS[1:], "rejected"
    )


def quality_report(readings: DataFrame) -> DataFrame:
    """Return each meter's percentages of null and zero readings, and its time span in whole days."""
    return evaluate_quality(readings).select(*QUALITY_COLUMNS)


def rejected_series(report: DataFrame, gate: QualityGate = QualityGate()) -> DataFrame:
    """Return the meters in a quality report that fail the gate, with a flag for each rejection reason."""
    return report.select("unique_id", *to_aliased_columns(**gate.reasons)).filter(
        " OR ".join(gate.reasons)
    )


def quality_rankings(report: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the ``size`` worst meters for each quality metric, breaking ties by ascending id.

    Spark applies the limit on ``place`` within each partition before the shuffle.
    """
    stack_args = ", ".join(
        f"'{name}', double({metric}), {sign}"
        for name, (metric, sign) in _RANKINGS.items()
    )
    ranking_window = Window.partitionBy("ranking").orderBy(
        col("metric") * col("sign"), "unique_id"
    )
    return (
        report.selectExpr(
            "unique_id",
            f"stack({len(_RANKINGS)}, {stack_args}) AS (ranking, metric, sign)",
        )
        .select(
            "ranking",
            F.row_number().over(ranking_window).alias("place"),
            "unique_id",
            "metric",
        )
        .filter(col("place") <= size)
    )


def count_daily_readings(readings: DataFrame) -> DataFrame:
    """Aggregate reading counts and the minimum (``low``) and maximum (``high``) value per meter and date."""
    return readings.groupBy("unique_id", date_of("ts").alias("date")).agg(
        *to_aliased_columns(**READING_COUNT_AGGREGATES, low="min(y)", high="max(y)")
    )


def flag_constant_days(readings: DataFrame) -> DataFrame:
    """Flag, per meter and date, whether the readings have exactly one distinct value ``y``."""
    # Adding zero normalises -0.0 to 0.0.
    return count_daily_readings(readings).selectExpr(
        "unique_id",
        "date",
        "low + 0D AS y",
        "row_count",
        "coalesce(low = high, false) AS constant",
    )


def constant_days(readings: DataFrame) -> DataFrame:
    """Return the days on which a meter reported a constant value, which suggests a stuck meter or an outage."""
    return flag_constant_days(readings).filter("constant").drop("constant")


def stuck_meter_episodes(readings: DataFrame, min_days: int = 2) -> DataFrame:
    """Return runs of at least ``min_days`` consecutive days with the same constant value."""
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    row_number = F.row_number().over(
        Window.partitionBy("unique_id", "y").orderBy("date")
    )
    return (
        constant_days(readings)
        .withColumn("episode", unix_date("date") - row_number)
        .groupBy("unique_id", "y", "episode")
        .agg(
            *to_aliased_columns(
                first_date="min(date)", last_date="max(date)", day_count="count(*)"
            )
        )
        .filter(col("day_count") >= min_days)
        .select("unique_id", "first_date", "last_date", "day_count", "y")
    )
