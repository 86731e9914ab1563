"""Exact k-nearest-neighbour search over meters, without an all-pairs comparison.

*Pivots* partition the space into Voronoi cells, and oversized cells are split recursively using their own
pivots. The distance to the k-th nearest neighbour in a meter's own cell bounds the search radius, so
other cells are searched only if their boundary lies within that radius. Each search runs in tiles of
bounded size, and a tile emits k neighbours per meter rather than all pairs. Pivots remain in DataFrames.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from loadprint.functions.columns import derive, derive_once, to_aliased_columns
from loadprint.functions.vectors import as_matrix, batch_udf, squared_distances
from loadprint.operators.skew import skew_aware_lookup_join, spread
from loadprint.storage import materialize

TILE_SIZE = 2048
PIVOTS_PER_CELL = 16

# Rounding error allowed for distances computed by matrix multiplication, relative to the points' squared norms.
_ROUNDING_TOLERANCE = 1e-12


def find_nearest_neighbours(
    points: DataFrame, k: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find the ``k`` nearest other meters for each meter in a materialized table of points; ties go to the lowest id."""
    # Among meters with identical vectors, only the first k + 1 can be selected as neighbours.
    candidates = materialize(
        _top_n_per_key(points, ["vector"], ["unique_id"], k + 1), "candidates"
    )
    levels, members = _split_cells(
        _assign_root_cell(candidates), max(PIVOTS_PER_CELL, k + 1), tile_size
    )

    queries = _assign_root_cell(points)
    for level in levels:
        queries = _assign_to_nearest_cells(queries, level)
    queries = materialize(queries, "queries")
    same_cell_neighbours = materialize(
        _keep_k_nearest(_search_cells(queries, members, k, tile_size), k), "peers"
    )

    radii = same_cell_neighbours.groupBy("unique_id").agg(
        *to_aliased_columns(reach=f"if(count(*) = {k}, max(distance), NULL)")
    )
    queries_with_radius = queries.withColumnRenamed("cell", "home").join(
        radii, "unique_id", "left"
    )
    replicated_queries = _assign_root_cell(
        queries_with_radius.fillna(math.inf, "reach")
    )
    for level in levels:
        replicated_queries = _replicate_to_candidate_cells(replicated_queries, level, k)
    cross_cell_neighbours = _search_cells(
        materialize(replicated_queries.filter("cell != home"), "visitors"),
        members,
        k,
        tile_size,
    )
    return _keep_k_nearest(same_cell_neighbours.unionByName(cross_cell_neighbours), k)


def _assign_root_cell(points: DataFrame) -> DataFrame:
    """Set ``cell``, a path in the tree, to the root. A plain literal would be optimised out of the join keys."""
    return derive_once(points, cell="''")


def _split_cells(
    members: DataFrame, fan_out: int, tile_size: int
) -> tuple[list[DataFrame], DataFrame]:
    """Split oversized cells. Return a materialized ``pivots`` table per level, and the members with their leaf cells."""
    levels = []
    while True:
        oversized_cells = (
            members.groupBy("cell").count().filter(col("count") > tile_size)
        )
        hashed = derive(
            members.select("cell", "vector").distinct(), draw="xxhash64(cell, vector)"
        )
        sampled = _top_n_per_key(hashed, ["cell"], ["draw", "vector"], fan_out)
        pivots = sampled.groupBy("cell").agg(
            *to_aliased_columns(pivots="sort_array(collect_list(vector))")
        )
        level = materialize(
            pivots.join(oversized_cells, "cell", "left_semi").filter(
                "size(pivots) > 1"
            ),
            "pivots",
        )
        if level.isEmpty():
            return levels, members
        levels.append(level)
        members = materialize(_assign_to_nearest_cells(members, level), "members")


def _assign_to_nearest_cells(points: DataFrame, level: DataFrame) -> DataFrame:
    """Assign each point in a cell split at this level to the subcell of its nearest pivot."""
    subcell = batch_udf(_own_part, "int")("vector", "pivots")
    joined = skew_aware_lookup_join(points, level, ["cell"], ["unique_id"])
    return joined.withColumn("cell", concat_ws("/", "cell", subcell)).drop("pivots")


def _replicate_to_candidate_cells(
    points: DataFrame, level: DataFrame, k: int
) -> DataFrame:
    """Replicate each point in a cell split at this level to every subcell within its search radius (``reach``)."""
    subcells_in_radius = batch_udf(
        _parts_in_reach, "reach double, parts array<int>", k=k
    )("vector", "pivots", "reach")
    joined = derive(
        skew_aware_lookup_join(points, level, ["cell"], ["unique_id"]),
        found=subcells_in_radius,
    )
    exploded = derive(joined, part="explode_outer(found.parts)")
    return exploded.selectExpr(
        "unique_id",
        "vector",
        "home",
        "concat_ws('/', cell, part) AS cell",
        "found.reach",
    )


def _search_cells(
    queries: DataFrame, members: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in every tile of its ``cell``. Both inputs are tiled in oversized cells."""
    combined = queries.selectExpr("cell", "true AS asks").unionByName(
        members.selectExpr("cell", "false AS asks")
    )
    grid_shapes = combined.groupBy("cell").agg(
        *to_aliased_columns(
            rows=f"ceil(count_if(asks) / {tile_size})",
            columns=f"ceil(count_if(NOT asks) / {tile_size})",
        )
    )
    grid_shapes = materialize(grid_shapes.filter("rows > 0 AND columns > 0"), "shapes")

    def group_by_tile(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> GroupedData:
        tiled = skew_aware_lookup_join(
            df, grid_shapes, ["cell"], ["unique_id"], "inner"
        ).selectExpr(
            "unique_id",
            "vector",
            "cell",
            f"pmod(xxhash64(unique_id), {hashed_axis}s) AS {hashed_axis}",
            f"explode(sequence(0, {replicated_axis}s - 1)) AS {replicated_axis}",
        )
        return spread(tiled, "cell", "row", "column").groupBy("cell", "row", "column")

    id_type = queries.schema["unique_id"].dataType.simpleString()
    cogrouped = group_by_tile(queries, "row", "column").cogroup(
        group_by_tile(members, "column", "row")
    )
    return cogrouped.applyInArrow(
        lambda tile_queries, tile_members: _search_tile(tile_queries, tile_members, k),
        f"unique_id {id_type}, peer_id {id_type}, distance double",
    )


def _search_tile(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    members = members.sort_by("unique_id")
    rows = np.zeros(0, int)
    columns = np.zeros(0, int)
    distances = np.zeros(0)
    if queries.num_rows and members.num_rows:
        left = as_matrix(queries["vector"])
        right = as_matrix(members["vector"])
        self_indices = (
            pc.index_in(queries["unique_id"], members["unique_id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        rows, columns = _select_candidate_pairs(
            left - right[0], right - right[0], self_indices, k
        )
        distances = np.linalg.norm(left[rows] - right[columns], axis=1)

    rank_in_row = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_k = np.lexsort((columns, distances, rows))[rank_in_row < k]
    ids = [
        queries["unique_id"].take(rows[top_k]),
        members["unique_id"].take(columns[top_k]),
    ]
    return pa.table([*ids, distances[top_k]], ["unique_id", "peer_id", "distance"])


def _select_candidate_pairs(
    left: np.ndarray, right: np.ndarray, self_indices: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of pairs that may be among a row's ``k`` nearest, allowing for rounding error."""
    sq_distances = squared_distances(left, right)
    sq_distances[self_indices >= 0, self_indices[self_indices >= 0]] = np.inf
    kth_index = min(k, len(right)) - 1
    kth_sq_distance = np.partition(sq_distances, kth_index, axis=1)[:, kth_index]
    bound = np.minimum(
        kth_sq_distance
        + _ROUNDING_TOLERANCE * (kth_sq_distance + (left**2).sum(axis=1)),
        np.finfo(float).max,
    )
    return np.nonzero(sq_distances <= bound[:, None])


def _own_part(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
    sq_distances = _squared_pivot_distances(
        as_matrix(vectors), _pad_pivots(pivots, len(vectors[0]))
    )
    return pa.array(
        sq_distances.argmin(axis=1),
        mask=pivots.is_null().to_numpy(zero_copy_only=False),
    )


def _parts_in_reach(
    vectors: pa.Array, pivots: pa.Array, radii: pa.Array, k: int
) -> pa.Array:
    """Find the subcells whose boundary with each point's own subcell (the pivots' bisector) is within its search radius."""
    pivots = _pad_pivots(pivots, len(vectors[0]))
    radius = radii.to_numpy()
    sq_distances = _squared_pivot_distances(as_matrix(vectors), pivots)
    if sq_distances.shape[1] > k:
        # Pivots are also meters, so their distances bound the search radius of a point in a nearly empty cell.
        radius = np.minimum(
            radius, np.sqrt(np.partition(sq_distances, k, axis=1)[:, k])
        )
    nearest_pivots = pivots[np.arange(len(pivots)), sq_distances.argmin(axis=1)]
    with np.errstate(invalid="ignore"):
        sq_distance_diffs = (
            sq_distances
            - sq_distances.min(axis=1, keepdims=True)
            - math.sqrt(_ROUNDING_TOLERANCE) * (1 + sq_distances)
        )
        in_radius = (sq_distance_diffs <= 0) | (
            sq_distance_diffs
            <= 2
            * np.sqrt(_squared_pivot_distances(nearest_pivots, pivots))
            * radius[:, None]
        )
    subcells = pa.ListArray.from_arrays(
        np.r_[0, in_radius.sum(axis=1).cumsum()], np.nonzero(in_radius)[1]
    )
    return pa.StructArray.from_arrays([radius, subcells], ["reach", "parts"])


def _pad_pivots(pivots: pa.Array, dim: int) -> np.ndarray:
    """Pad each row's pivot list, which may be null, to a common length with NaN."""
    counts = pivots.value_lengths().fill_null(0).to_numpy()
    padded = np.full((len(counts), counts.max(initial=1), dim), np.nan)
    padded[np.arange(padded.shape[1]) < counts[:, None]] = (
        pivots.flatten().flatten().to_numpy().reshape(-1, dim)
    )
    return padded


def _squared_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return each row's squared distances to its own pivots, with infinity for padded entries."""
    sq_distances = ((pivots - vectors[:, None]) ** 2).sum(axis=2)
    return np.where(np.isnan(sq_distances), np.inf, sq_distances)


def _top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark also applies this limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def _keep_k_nearest(neighbours: DataFrame, k: int) -> DataFrame:
    return _top_n_per_key(neighbours, ["unique_id"], ["distance", "peer_id"], k)
