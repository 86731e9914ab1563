"""Exact medians for groups of any size.

A group within the sort limit is sorted in a single task. For larger groups, a quantile sketch gives
bounds that are guaranteed to contain the median, and further passes narrow them. Only values strictly
between the bounds are then sorted; the rest are just counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from loadprint.functions.arrays import doubles
from loadprint.functions.columns import to_aliased_columns
from loadprint.operators.skew import skew_aware_lookup_join
from loadprint.storage import materialize

SORT_LIMIT = 1 << 18

# Each pass splits the interval into this many quantile steps. The sketch's rank error is 1/8 of a step,
# and the new interval has a two-step margin on each side, so it spans at most eight steps.
_QUANTILE_STEPS = 1024
_SKETCH_ACCURACY = 8 * _QUANTILE_STEPS
_MARGIN_STEPS = 2
_SHRINK_FACTOR = _QUANTILE_STEPS // 8

_LOWER_RANK = "(n + 1) div 2"
_UPPER_RANK = "n div 2 + 1"
_VALUE_WITHIN_BOUNDS = "if(value <= low OR value >= high, NULL, value)"
_BOUND_AGGREGATES = {
    "n": "count(*)",
    "low": "max(low)",
    "high": "max(high)",
    "below": "count_if(value <= low)",
}


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    salt_cols: Sequence[str],
    sizes: DataFrame | None = None,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Compute the ``median`` of the non-null values per key, averaging the middle two for an even count.

    No task sorts more than about ``sort_limit`` values per group. ``salt_cols`` lists columns that
    distinguish rows within a group. If the counts or their upper bounds are already known, pass them
    as ``sizes`` (the keys and ``value_count``) to avoid an extra pass over ``df``.
    """
    values = df.filter(col(value).isNotNull()).select(
        *keys, *salt_cols, col(value).alias("value")
    )
    if sizes is None:
        sizes = values.groupBy(*keys).agg(count("*").alias("value_count"))

    max_candidates = sizes.agg(F.max("value_count")).first()[0] or 0
    if max_candidates <= sort_limit:
        groups = _group_with_hash_prefix(values, keys).agg(
            *to_aliased_columns(ordered="sort_array(collect_list(value))")
        )
        median_expr = (
            "ordered[(size(ordered) - 1) div 2] / 2 + ordered[size(ordered) div 2] / 2"
        )
        return groups.select(*keys, *to_aliased_columns(median=median_expr))

    null_bounds = to_aliased_columns(low="double(NULL)", high="double(NULL)")
    large_groups = sizes.filter(col("value_count") > sort_limit).select(
        *keys, *null_bounds, *to_aliased_columns(row_count="value_count")
    )
    large_groups = materialize(large_groups, "brackets")
    bounds = large_groups.drop("row_count")
    while max_candidates > sort_limit:
        values_with_bounds = skew_aware_lookup_join(
            values, bounds, keys, salt_cols, "inner", sizes=large_groups
        )
        bounds = materialize(_narrow_bounds(values_with_bounds, keys), "brackets")
        max_candidates //= _SHRINK_FACTOR
    return _select_medians(
        skew_aware_lookup_join(values, bounds, keys, salt_cols, sizes=large_groups),
        keys,
    )


def _group_with_hash_prefix(values: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by a hash followed by the keys. Collecting sorts rows by key, and hashes compare faster than ids with long common prefixes."""
    return values.groupBy(xxhash64(*keys), *keys)


def _narrow_bounds(values_with_bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow the bounds while preserving ``low <= median <= high``. Null means unbounded."""
    percentiles = doubles(step / _QUANTILE_STEPS for step in range(_QUANTILE_STEPS + 1))
    sketches = values_with_bounds.groupBy(*keys).agg(
        *to_aliased_columns(
            **_BOUND_AGGREGATES,
            inside=f"count({_VALUE_WITHIN_BOUNDS})",
            steps=f"percentile_approx({_VALUE_WITHIN_BOUNDS}, {percentiles}, {_SKETCH_ACCURACY})",
        )
    )
    lower_index = f"least(floor(try_divide({_LOWER_RANK} - below, inside) * {_QUANTILE_STEPS}) - {_MARGIN_STEPS}, {_QUANTILE_STEPS})"
    upper_index = f"greatest(ceil(try_divide({_UPPER_RANK} - below, inside) * {_QUANTILE_STEPS}) + {_MARGIN_STEPS}, 0)"
    return sketches.select(
        *keys,
        *to_aliased_columns(
            low=f"coalesce(get(steps, try_cast({lower_index} AS int)), low)",
            high=f"coalesce(get(steps, try_cast({upper_index} AS int)), high)",
        ),
    )


def _select_medians(values_with_bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each median from the sorted values between the bounds. A middle rank outside them resolves to the bound."""

    def value_at_rank(rank: str) -> str:
        return f"if({rank} <= below, low, coalesce(get(inside, try_cast({rank} - below - 1 AS int)), high))"

    groups = _group_with_hash_prefix(values_with_bounds, keys).agg(
        *to_aliased_columns(
            **_BOUND_AGGREGATES,
            inside=f"sort_array(collect_list({_VALUE_WITHIN_BOUNDS}))",
        )
    )
    return groups.select(
        *keys,
        *to_aliased_columns(
            median=f"{value_at_rank(_LOWER_RANK)} / 2 + {value_at_rank(_UPPER_RANK)} / 2"
        ),
    )
