"""Clean readings: reject bad meters, impute missing values, then drop constant days.

Each step is available separately, but chaining them would join the readings three times.
:func:`plan_cleaning` instead plans all three from daily aggregates and materializes one row per
meter, so :func:`apply_cleaning` needs only a single join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col

from loadprint.functions.calendar import WEEKDAY_NAMES, date_of, iso_weekday
from loadprint.functions.columns import derive, to_aliased_columns
from loadprint.operators.medians import exact_medians
from loadprint.operators.quality import (
    MERGE_COUNT_AGGREGATES,
    QualityGate,
    constant_days,
    count_daily_readings,
    evaluate_quality,
    with_quality_metrics,
)
from loadprint.operators.skew import skew_aware_lookup_join
from loadprint.storage import materialize

# Approximate medians have a relative rank error of at most 1 / accuracy.
MEDIAN_SKETCH_ACCURACY = 1000

_WEEKDAY_KEY = ["unique_id", "weekday"]


def drop_bad_series(
    readings: DataFrame, gate: QualityGate = QualityGate()
) -> DataFrame:
    """Drop readings from meters that fail the quality gate."""
    rejected = materialize(
        evaluate_quality(readings, gate).filter("rejected").select("unique_id"),
        "rejected",
    )
    return skew_aware_lookup_join(
        readings, rejected, ["unique_id"], ["seq"], "left_anti"
    ).select(*readings.columns)


def impute_weekday_median(readings: DataFrame) -> DataFrame:
    """Fill each missing value with the exact median of its meter and weekday, marking it ``imputed``."""
    medians = materialize(weekday_medians(readings), "medians")
    return _impute(
        skew_aware_lookup_join(_with_weekday(readings), medians, _WEEKDAY_KEY, ["seq"]),
        "median",
    )


def weekday_medians(
    readings: DataFrame, group_sizes: DataFrame | None = None
) -> DataFrame:
    """Compute the exact ``median`` per meter and ``weekday``, across all weeks and times of day."""
    return exact_medians(
        _with_weekday(readings), _WEEKDAY_KEY, "y", ["seq"], group_sizes
    )


def approx_weekday_medians(
    readings: DataFrame, accuracy: int = MEDIAN_SKETCH_ACCURACY
) -> DataFrame:
    """Compute approximate medians per meter and weekday in a single pass, using a bounded-size sketch."""
    return (
        _with_weekday(readings)
        .groupBy(*_WEEKDAY_KEY)
        .agg(
            *to_aliased_columns(
                value_count="count(y)",
                missing_count="count_if(y IS NULL)",
                median_y=f"percentile_approx(y, 0.5D, {accuracy})",
            )
        )
    )


def get_constant_day_readings(readings: DataFrame) -> DataFrame:
    """Return readings that fall on a constant day."""
    return _join_constant_days(readings, "left_semi")


def drop_constant_days(readings: DataFrame) -> DataFrame:
    """Drop readings that fall on a constant day."""
    return _join_constant_days(readings, "left_anti")


def clean_readings(readings: DataFrame, gate: QualityGate = QualityGate()) -> DataFrame:
    """Reject bad meters, impute weekday medians and drop days that are constant after imputation."""
    return apply_cleaning(readings, plan_cleaning(readings, gate))


def plan_cleaning(readings: DataFrame, gate: QualityGate = QualityGate()) -> DataFrame:
    """Build and materialize a cleaning plan with one row per meter.

    Each row holds the quality metrics, the ``rejected`` flag, the fill value for each weekday (``fills``),
    the ``constant_dates`` to drop, and the number of rows affected by each step. Rejected meters are
    not imputed.
    """
    daily_counts = materialize(count_daily_readings(readings), "days").withColumn(
        "weekday", iso_weekday(col("date"))
    )
    imputed = derive(
        daily_counts.join(
            _compute_required_medians(readings, daily_counts, gate),
            _WEEKDAY_KEY,
            "left",
        ),
        missing="row_count - value_count",
        fill="if(row_count > value_count, median, NULL)",
    )
    flagged = derive(imputed, constant="least(low, fill) = greatest(high, fill)")
    fills_sql = ", ".join(
        f"max(fill) FILTER (WHERE weekday = {day + 1})"
        for day in range(len(WEEKDAY_NAMES))
    )
    meter_stats = (
        flagged.repartition("unique_id")
        .groupBy("unique_id")
        .agg(
            *to_aliased_columns(
                fills=f"array({fills_sql})",
                constant_dates="collect_list(date) FILTER (WHERE constant)",
                rows_imputed="sum(if(fill IS NULL, 0, missing))",
                rows_constant="sum(if(constant, row_count, 0))",
                rows_still_null="sum(if(fill IS NULL, missing, 0))",
                **MERGE_COUNT_AGGREGATES,
            )
        )
    )
    return materialize(with_quality_metrics(meter_stats, gate), "cleaning-plan")


def apply_cleaning(readings: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a plan from :func:`plan_cleaning` to the readings and add an ``imputed`` flag."""
    accepted_meters = plan.filter("NOT rejected").select(
        "unique_id", "fills", "constant_dates"
    )
    accepted_readings = skew_aware_lookup_join(
        readings, accepted_meters, ["unique_id"], ["seq"], "inner", sizes=plan
    )
    non_constant_readings = accepted_readings.filter(
        ~array_contains("constant_dates", date_of("ts"))
    )
    return _impute(_with_weekday(non_constant_readings), "fills[weekday - 1]")


def cleaning_summary(plan: DataFrame) -> DataFrame:
    """Return a single-row summary of what each cleaning step drops or imputes, or no rows for an empty plan."""

    def sum_accepted(count_expr: str) -> str:
        return f"sum(if(rejected, 0, {count_expr}))"

    return plan.agg(
        *to_aliased_columns(
            meters_in="count(*)",
            rows_in="sum(row_count)",
            meters_rejected="count_if(rejected)",
            rows_rejected="sum(if(rejected, row_count, 0))",
            rows_imputed=sum_accepted("rows_imputed"),
            days_constant=sum_accepted("size(constant_dates)"),
            rows_constant=sum_accepted("rows_constant"),
            rows_out=sum_accepted("row_count - rows_constant"),
            rows_still_null=sum_accepted("rows_still_null"),
        )
    ).filter("meters_in > 0")


def _compute_required_medians(
    readings: DataFrame, daily_counts: DataFrame, gate: QualityGate
) -> DataFrame:
    """Compute medians for weekdays on which an accepted meter has nulls. Other readings are not shuffled."""
    meter_counts = daily_counts.groupBy("unique_id").agg(
        *to_aliased_columns(
            **MERGE_COUNT_AGGREGATES,
            to_fill="bit_or(if(row_count > value_count, shiftleft(1, weekday), 0))",
        )
    )
    meter_stats = materialize(with_quality_metrics(meter_counts, gate), "gaps")
    meters_to_fill = meter_stats.filter("NOT rejected AND to_fill != 0")
    lookup = meters_to_fill.select("unique_id", "to_fill")
    joined = skew_aware_lookup_join(
        readings, lookup, ["unique_id"], ["seq"], "inner", sizes=meter_stats
    )
    # A meter's total value count is an upper bound on the size of each of its weekday groups.
    sizes = meters_to_fill.selectExpr(
        "unique_id",
        f"explode(sequence(1, {len(WEEKDAY_NAMES)})) AS weekday",
        "value_count",
    )
    return weekday_medians(
        _with_weekday(joined).filter("bit_get(to_fill, weekday) = 1"), sizes
    )


def _with_weekday(readings: DataFrame) -> DataFrame:
    return readings.withColumn("weekday", iso_weekday(date_of("ts")))


def _impute(readings: DataFrame, fill_expr: str) -> DataFrame:
    return readings.selectExpr(
        "seq",
        "unique_id",
        "ts",
        f"coalesce(y, {fill_expr}) AS y",
        f"y IS NULL AND {fill_expr} IS NOT NULL AS imputed",
    )


def _join_constant_days(readings: DataFrame, how: str) -> DataFrame:
    day_keys = materialize(
        constant_days(readings).select("unique_id", "date"), "constant-days"
    )
    with_date = readings.withColumn("date", date_of("ts"))
    return skew_aware_lookup_join(
        with_date, day_keys, ["unique_id", "date"], ["seq"], how
    ).select(*readings.columns)
