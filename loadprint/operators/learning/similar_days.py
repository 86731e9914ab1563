"""Approximate nearest-neighbour search over days in O(n log n) time.

Days are sorted by their list of nearest *pivots* (a permutation prefix; Esuli, 2012), which places similar
days close together. The sorted days are split into fixed-size tiles regardless of similarity, and each tile
is searched exhaustively. Multiple orderings with different pivots recover matches lost at tile boundaries.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode, struct

from loadprint.functions.vectors import as_matrix, batch_udf, squared_distances
from loadprint.operators.daily import DAY_KEY
from loadprint.operators.learning.vectors import hash_sample
from loadprint.operators.skew import spread, with_positions

TILE_SIZE = 1024
NUM_ORDERINGS = 8

# A sort key packs the indices of a day's seven nearest pivots, one byte each.
_KEY_PIVOTS = 256
_KEY_DEPTH = 7


def find_similar_days(
    points: DataFrame, tile_size: int = TILE_SIZE, num_orderings: int = NUM_ORDERINGS
) -> DataFrame:
    """For each day in a materialized table of points, find the approximate nearest day from another meter.

    Each day is compared with the ``tile_size`` days in its tile in each of ``num_orderings`` orderings, regardless
    of table size. The match is usually exact; increasing either parameter improves recall at proportional cost.
    """
    # Add one day each from the first and last meter to every tile, so each day gets a match if one exists.
    day_struct = "struct(unique_id, date, vector)"
    fallbacks = points.selectExpr(
        f"inline(array_compact(array(min({day_struct}), max({day_struct}))))"
    ).toArrow()

    id_type = points.schema["unique_id"].dataType.simpleString()
    tiles = spread(_assign_tiles(points, tile_size, num_orderings), "tile").groupBy(
        "tile"
    )
    matches = tiles.applyInArrow(
        lambda tile: _match_in_tile(tile, fallbacks),
        f"unique_id {id_type}, date date, match_id {id_type}, match_date date, distance double",
    )
    best_matches = matches.groupBy(*DAY_KEY).agg(
        F.min(struct("distance", "match_id", "match_date")).alias("best")
    )
    return best_matches.select(
        *DAY_KEY, "best.match_id", "best.match_date", "best.distance"
    )


def _assign_tiles(points: DataFrame, tile_size: int, num_orderings: int) -> DataFrame:
    """Return one row per day and ordering, with its ``tile`` id."""
    pivots = hash_sample(points, DAY_KEY, num_orderings * _KEY_PIVOTS)
    pivot_sets = [
        pivots[offset::num_orderings]
        for offset in range(min(num_orderings, len(pivots)))
    ]

    sort_keys = batch_udf(_sort_keys, "array<bigint>", pivot_sets=pivot_sets)("vector")
    keyed = points.select(*DAY_KEY, posexplode(sort_keys).alias("ordering", "key"))
    ranked = with_positions(keyed, ["ordering"], ["key", *DAY_KEY])
    tile_assignments = ranked.selectExpr(
        *DAY_KEY, f"position div {tile_size} * {num_orderings} + ordering AS tile"
    )
    return points.join(tile_assignments, list(DAY_KEY))


def _sort_keys(vectors: pa.Array, pivot_sets: list[np.ndarray]) -> pa.Array:
    matrix, sort_keys = as_matrix(vectors), []
    for pivots in pivot_sets:
        nearest_indices = np.argsort(squared_distances(matrix, pivots), axis=1)[
            :, :_KEY_DEPTH
        ]
        sort_keys.append(
            nearest_indices @ _KEY_PIVOTS ** np.arange(nearest_indices.shape[1])[::-1]
        )
    return pa.FixedSizeListArray.from_arrays(
        np.transpose(sort_keys).ravel(), len(sort_keys)
    )


def _match_in_tile(tile: pa.Table, fallbacks: pa.Table) -> pa.Table:
    days = tile.select(fallbacks.column_names).sort_by(
        [(key, "ascending") for key in DAY_KEY]
    )
    candidates = pa.concat_tables([days, fallbacks.cast(days.schema)])
    meter_codes = pc.rank(candidates["unique_id"], tiebreaker="dense").to_numpy()
    left = as_matrix(days["vector"])
    right = as_matrix(candidates["vector"])

    sq_distances = squared_distances(left, right)
    sq_distances[meter_codes[: len(left), None] == meter_codes] = np.inf
    nearest_indices = sq_distances.argmin(axis=1)
    is_unmatched = meter_codes[nearest_indices] == meter_codes[: len(left)]

    matches = candidates.select(DAY_KEY).take(
        pa.array(nearest_indices, mask=is_unmatched)
    )
    distances = pa.array(
        np.linalg.norm(left - right[nearest_indices], axis=1), mask=is_unmatched
    )
    columns = [*days.select(DAY_KEY).columns, *matches.columns, distances]
    return pa.table(columns, [*DAY_KEY, "match_id", "match_date", "distance"])
