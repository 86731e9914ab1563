"""Pack each meter's series into arrays of bounded length.

A meter's series is its non-null ``y`` ordered by ``ts``, then ``seq``. Almost every series fits in one
block and needs a single shuffle. A longer one, such as a factory id shared by thousands of meters, goes
through a distributed sort and is split into consecutive blocks, so that no task holds all of it.

Each block is a row with these columns:

* ``unique_id`` and ``block``, the zero-based block index;
* ``ys``: the values that the block owns, plus a margin overlapping the adjacent blocks on either side;
* ``own_start`` and ``own_end``: the index range of the owned values in ``ys``, end exclusive;
* ``origin``: the position of ``ys[0]`` in the series;
* ``n``, ``low``, ``high``, ``mean`` and ``std`` of the whole series. ``std`` is the sample standard
  deviation, and is null for a constant series.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from loadprint.functions.arrays import total, null_if_overflow
from loadprint.functions.columns import derive, derive_once, to_aliased_columns
from loadprint.operators.skew import skew_aware_lookup_join, with_positions
from loadprint.session import limit_arrow_batches
from loadprint.storage import materialize

# Two megabytes of doubles, or seven years of 15-minute readings.
BLOCK_SIZE = 1 << 18
BLOCKS_PER_TASK = 16
# Up to this many long series are selected with an IN filter, which is pushed down to the scan; more need a join.
_MAX_LISTED_METERS = 10

MOMENT_COLUMNS = ("unique_id", "n", "low", "high", "mean", "std")
_BLOCK_POSITION_COLUMNS = ("block", "origin", "own_start", "own_end")
_EXTENT_AGGREGATES = {"n": "count(*)", "low": "min(y)", "high": "max(y)"}
_STD = null_if_overflow("if(low < high AND variance > 0, sqrt(variance), NULL)")


@dataclass(frozen=True)
class SplitSeries:
    """Materialized blocks and moments of the series that are too long for one block."""

    blocks: DataFrame
    moments: DataFrame
    block_size: int
    longest: int


@dataclass(frozen=True)
class SeriesBlocks:
    """All series in a dataset: single-block series in ``whole`` and any multi-block series in ``split``."""

    whole: DataFrame
    split: SplitSeries | None

    def union(self) -> DataFrame:
        """Return all blocks, for operations that process each block independently."""
        return self.whole.unionByName(self.split.blocks) if self.split else self.whole


def pack_series(
    readings: DataFrame,
    block_size: int = BLOCK_SIZE,
    margin: Callable[[int], int] = lambda n: 0,
    sizes: DataFrame | None = None,
    keep_seq: bool = False,
) -> SeriesBlocks:
    """Split every meter's series into blocks that own at most ``block_size`` values.

    ``margin`` returns the overlap on each side for a series of length n. ``sizes`` is a materialized table
    of ``unique_id`` and ``row_count``, an upper bound on each length; passing it avoids counting the readings.
    ``keep_seq`` adds ``seqs``, the ``seq`` of each value in ``ys``.

    Also limits the session's Arrow batch size, as a kernel holds a batch of blocks plus results several times larger.
    """
    limit_arrow_batches(readings.sparkSession)
    values = readings.filter("y IS NOT NULL").select("unique_id", "ts", "seq", "y")
    array_columns = (
        to_aliased_columns(ys="ordered.y", seqs="ordered.seq")
        if keep_seq
        else to_aliased_columns(ys="ordered.y")
    )
    if sizes is None:
        sizes = readings.groupBy("unique_id").agg(count("*").alias("row_count"))

    columns = [*MOMENT_COLUMNS, *_BLOCK_POSITION_COLUMNS, *array_columns]
    oversized = sizes.filter(col("row_count") > block_size).select(
        "unique_id", "row_count"
    )
    largest_meters = (
        oversized.orderBy(desc("row_count")).limit(_MAX_LISTED_METERS + 1).collect()
    )
    if not largest_meters:
        return SeriesBlocks(_pack_single_block_series(values).select(*columns), None)

    if len(largest_meters) <= _MAX_LISTED_METERS:
        is_long = col("unique_id").isin([row.unique_id for row in largest_meters])
        short_series = values.filter(~is_long)
        long_series = values.filter(is_long)
    else:
        long_sizes = materialize(oversized, "long-series")
        short_series, long_series = (
            skew_aware_lookup_join(
                values, long_sizes, ["unique_id"], ["seq"], how, sizes=long_sizes
            )
            for how in ("left_anti", "left_semi")
        )

    max_length = largest_meters[0].row_count
    # Materialize first: a distributed sort reads its input twice, and the readings may be expensive to recompute.
    indexed_values = with_positions(
        materialize(long_series, "long-values"), ["unique_id"], ["ts", "seq", "y"]
    )
    moments = materialize(_compute_split_moments(indexed_values), "moments")
    blocks = join_to_blocks(
        _pack_multi_block_series(indexed_values, block_size, margin(max_length)),
        moments,
    ).select(*columns)
    split = SplitSeries(
        materialize(blocks, "blocks", rows_per_file=BLOCKS_PER_TASK),
        moments,
        block_size,
        max_length,
    )
    return SeriesBlocks(_pack_single_block_series(short_series).select(*columns), split)


def join_to_blocks(blocks: DataFrame, table: DataFrame) -> DataFrame:
    """Join blocks to a materialized lookup table keyed by series, or by series and block."""
    join_keys = [key for key in ("unique_id", "block") if key in table.columns]
    return skew_aware_lookup_join(
        blocks, table, join_keys, ["block"], rows_per_task=BLOCKS_PER_TASK
    )


def owned_slice_sql(array: str) -> str:
    """Build SQL for the slice of an array that the block owns, excluding its margins."""
    return f"slice({array}, own_start + 1, own_end - own_start)"


def series_scale(readings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return each value's position in its series and its z-score ``x``, which is null for a constant series."""
    blocks = pack_series(readings, block_size, keep_seq=True).union()
    return blocks.selectExpr("*", "posexplode(ys) AS (i, y)").selectExpr(
        "seqs[i] AS seq",
        "unique_id",
        "origin + i + 1 AS series_index",
        "n AS series_length",
        "(y - mean) / std AS x",
    )


def _pack_single_block_series(values: DataFrame) -> DataFrame:
    # collect_list does not reduce the data, so repartitioning first is cheaper than map-side aggregation.
    packed = (
        values.repartition("unique_id")
        .groupBy("unique_id")
        .agg(
            *to_aliased_columns(
                ordered="sort_array(collect_list(struct(ts, seq, y)))",
                **_EXTENT_AGGREGATES,
            )
        )
    )
    # Sum in series order so that floating-point rounding does not depend on row order after the shuffle.
    with_mean = derive_once(packed, mean=f"{total('ordered.y')} / n")
    with_variance = derive_once(
        with_mean,
        variance=f"try_divide({total('ordered.y', 'y', 'pow(y - mean, 2)')}, n - 1)",
    )
    return derive(
        with_variance,
        std=_STD,
        block="0L",
        origin="0L",
        own_start="0",
        own_end="int(n)",
    )


def _compute_split_moments(values: DataFrame) -> DataFrame:
    moments = values.groupBy("unique_id").agg(
        *to_aliased_columns(**_EXTENT_AGGREGATES, mean="avg(y)", variance="var_samp(y)")
    )
    return derive(moments, std=_STD).select(*MOMENT_COLUMNS)


def _pack_multi_block_series(
    indexed_values: DataFrame, block_size: int, margin: int
) -> DataFrame:
    block_ids_sql = f"sequence(greatest(position - {margin}, 0) div {block_size}, (position + {margin}) div {block_size})"
    packed = (
        derive(indexed_values, block=f"explode({block_ids_sql})")
        .repartition("unique_id", "block")
        .groupBy("unique_id", "block")
        .agg(
            *to_aliased_columns(
                ordered="sort_array(collect_list(struct(position, seq, y)))",
                origin="min(position)",
            )
        )
    )
    with_bounds = derive(
        packed,
        own_start=f"int(block * {block_size} - origin)",
        own_end=f"int(least((block + 1) * {block_size} - origin, size(ordered)))",
    )
    return with_bounds.filter("own_end > own_start")
