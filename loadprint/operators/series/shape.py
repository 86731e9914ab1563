"""Shape features computed entirely in SQL: length, median crossings, flat spots, lumpiness and stability."""

from pyspark.sql import DataFrame

from loadprint.functions.arrays import (
    differences,
    index_range,
    let,
    median,
    total,
    totals,
)
from loadprint.functions.regression import centred_sum_of_squares
from loadprint.operators.medians import exact_medians
from loadprint.operators.series.blocks import SplitSeries, owned_slice_sql
from loadprint.operators.series.statistics import (
    PRECEDING_BLOCKS_WINDOW,
    OWN_INDEXES,
    Family,
    Statistic,
)

FLAT_SPOT_BINS = 10

# Number the bins from high to low so that a value on an interior edge falls into the lower-valued bin.
_BINS = f"transform(ys, y -> least(width_bucket(y, high, low, {FLAT_SPOT_BINS}), {FLAT_SPOT_BINS}))"
_BIN_CHANGES = let(
    "bins",
    _BINS,
    f"transform(filter({OWN_INDEXES}, i -> bins[i] != get(bins, i - 1)), i -> origin + i)",
)


def length(period: int) -> Family:
    """Build the series length feature: the number of non-null values."""
    return Family([], {"series_length": "n"})


def crossings_and_flat_spots(period: int) -> Family:
    """Build features for the number of median crossings and the longest run within one of ten equal-width bins."""
    median_stat = Statistic(
        "median", median("ys"), across_blocks=_compute_split_medians
    )
    crossings_sql = (
        f"filter({OWN_INDEXES}, i -> (ys[i] <= median) != (get(ys, i - 1) <= median))"
    )
    crossings = Statistic(
        "crossings",
        f"named_struct('count', bigint(size({crossings_sql})))",
        (median_stat,),
    )

    run_start = Statistic("run_start", "0L", across_blocks=_find_open_run_starts)
    run_boundaries_sql = (
        f"concat(array(run_start), {_BIN_CHANGES}, array(origin + own_end))"
    )
    longest_run_sql = let(
        "edges", run_boundaries_sql, f"array_max({differences('edges')})"
    )
    flat_spots = Statistic(
        "flat",
        f"named_struct('longest', {longest_run_sql})",
        (run_start,),
        maxima=("longest",),
    )

    return Family(
        [crossings, flat_spots],
        {"crossing_points": "crossings.count", "flat_spots": "flat.longest"},
    )


def lumpiness_stability(period: int) -> Family:
    """Build lumpiness (variance of variances) and stability (variance of means) over one-period tiles of z-scores."""
    tile_sql = f"slice(ys, own_start + k * {period} + 1, {period})"
    variance_sql = f"try_divide({total('tile', 'y', '(y - level) * (y - level)')}, {period - 1} * std * std)"
    summary_sql = (
        f"named_struct('mean', (level - mean) / std, 'variance', {variance_sql})"
    )
    tiles_sql = f"""transform(
        {index_range("0", f"int((own_end - own_start) div {period})")},
        k -> {let("tile", tile_sql, let("level", f"{total('tile')} / {period}", summary_sql))})"""
    sums_sql = totals(
        tiles_sql,
        "t",
        means="t.mean",
        means_squared="t.mean * t.mean",
        variances="t.variance",
        variances_squared="t.variance * t.variance",
    )

    def variance_across_tiles_sql(name: str) -> str:
        count_sql = f"(n div {period})"
        squares_sql = centred_sum_of_squares(
            f"tiles.{name}", f"tiles.{name}_squared", count_sql
        )
        return f"CASE WHEN std IS NULL THEN NULL WHEN {count_sql} < 2 THEN 0D ELSE {squares_sql} / ({count_sql} - 1) END"

    features = {
        "lumpiness": variance_across_tiles_sql("variances"),
        "stability": variance_across_tiles_sql("means"),
    }
    return Family([Statistic("tiles", sums_sql)], features)


def _compute_split_medians(split: SplitSeries) -> DataFrame:
    values = split.blocks.selectExpr(
        "unique_id", "block", f"explode({owned_slice_sql('ys')}) AS y"
    )
    sizes = split.moments.selectExpr("unique_id", "n AS value_count")
    return exact_medians(
        values, ["unique_id"], "y", ["block"], sizes, sort_limit=split.block_size
    )


def _find_open_run_starts(split: SplitSeries) -> DataFrame:
    """Return, for each block, the position of the last bin change in any preceding block."""
    return split.blocks.selectExpr(
        "unique_id", "block", f"array_max({_BIN_CHANGES}) AS last_change"
    ).selectExpr(
        "unique_id",
        "block",
        f"coalesce(max(last_change) OVER ({PRECEDING_BLOCKS_WINDOW}), 0L) AS run_start",
    )
