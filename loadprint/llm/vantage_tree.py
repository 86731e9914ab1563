"""Exact radius search over 64-bit fingerprints with a vantage-point tree (Yianilos, 1993).

Each node partitions its fingerprints at their median Hamming distance from a vantage point. By the triangle
inequality, two fingerprints within r bits of each other differ by at most r in that distance.

* The upper levels are built by Spark. The distance ranges of a node's two children overlap by r,
  so every pair within the radius shares at least one shard.
* The lower levels are traversed within a task, using each branch's distance bounds to prune
  fingerprints that cannot match.

The overlap replicates rows: for unrelated fingerprints at r = 3, each level adds about 29% more rows and makes
the nodes 35% smaller. Shards should therefore be as large as a task can handle. If a single tree would
still be deep, a forest of shallow trees is used instead.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    format_string,
    greatest,
    least,
    lit,
    median,
    min_by,
    pmod,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
)

from loadprint.llm.components import compute_local_roots
from loadprint.operators.skew import skew_aware_lookup_join, spread
from loadprint.storage import materialize

MIN_SHARD_SIZE = 1 << 12
MAX_SHARD_SIZE = 1 << 22
_LEAF_COMPARISONS = 1 << 17
# Minimum initial size of each tree in a forest, measured in shards.
_TREE_SHARDS = 4
# A node with more than this fraction of its parent's rows is too dense to split by distance.
_DENSE_CLUSTER_FRACTION = 0.85


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges (``node``, smaller ``parent``) spanning the connected components of matches within ``radius`` bits.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each shard emits at most
    one edge per fingerprint rather than all pairs. ``shard_size`` affects only performance; the default is
    chosen to keep the cluster's cores busy.
    """

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        values = np.unique(shard["fingerprint"].to_numpy())
        roots = compute_local_roots(
            len(values), find_close_pairs(values.view(np.uint64), radius)
        )
        has_parent = roots != np.arange(len(values))
        return pa.table(
            {"node": values[has_parent], "parent": values[roots[has_parent]]}
        )

    shards = assign_overlapping_shards(fingerprints, radius, shard_size)
    return (
        spread(shards, "path")
        .groupBy("path")
        .applyInArrow(find_shard_edges, "node bigint, parent bigint")
    )


def assign_overlapping_shards(
    fingerprints: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return one row per ``fingerprint`` and assigned shard ``path``. Pairs within ``radius`` share at least one shard."""
    total_rows, vantage = fingerprints.agg(
        count("*"), min_by("fingerprint", xxhash64("fingerprint"))
    ).first()
    if shard_size is None:
        cores = fingerprints.sparkSession.sparkContext.defaultParallelism
        shard_size = int(
            np.clip(total_rows / np.sqrt(2 * cores), MIN_SHARD_SIZE, MAX_SHARD_SIZE)
        )
    roots = fingerprints.select(
        "fingerprint",
        explode(_root_paths(total_rows / shard_size, radius)).alias("path"),
    )
    level = roots.withColumns(
        {
            "vantage": lit(vantage).cast("bigint"),
            "parent_size": lit(None).cast("bigint"),
        }
    )
    final_shards = []
    while total_rows > shard_size:
        with_distance = level.withColumn(
            "distance", bit_count(col("fingerprint").bitwiseXOR(col("vantage")))
        )
        nodes = with_distance.groupBy("path").agg(
            count("*").alias("row_count"),
            floor(median("distance")).alias("median"),
            min_by("fingerprint", xxhash64("fingerprint", "path")).alias(
                "next_vantage"
            ),
        )
        oversized_nodes = materialize(
            nodes.filter(col("row_count") > shard_size), "nodes"
        )
        if oversized_nodes.isEmpty():
            break
        assignments = skew_aware_lookup_join(
            with_distance,
            oversized_nodes,
            ["path"],
            ["fingerprint"],
            sizes=oversized_nodes,
        )
        assignments = materialize(
            _split_oversized_nodes(assignments, radius, shard_size), "level"
        )
        final_shards.append(assignments.filter("vantage IS NULL"))
        level = assignments.filter("vantage IS NOT NULL")
    return reduce(DataFrame.unionByName, final_shards, level).select(
        "path", "fingerprint"
    )


def find_close_pairs(values: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield each pair of distinct unsigned ``values`` within ``radius`` bits once, in index arrays of shape (2, n)."""
    all_indices = np.arange(len(values))
    stack = [(all_indices, all_indices, False)]
    rng = np.random.default_rng(0)
    while stack:
        members, queries, swapped = stack.pop()
        if len(members) < len(queries):
            members, queries, swapped = queries, members, not swapped
        if len(members) * len(queries) <= _LEAF_COMPARISONS:
            matches = np.flatnonzero(
                np.bitwise_count(values[queries, None] ^ values[members]) <= radius
            )
            pairs = np.stack(
                [queries[matches // len(members)], members[matches % len(members)]]
            )
            # Each pair is found in both orders, so keep only one.
            pairs = pairs[:, pairs[0] > pairs[1] if swapped else pairs[0] < pairs[1]]
            if pairs.size:
                yield pairs
            continue
        vantage = values[members[rng.integers(len(members))]]
        member_dists, query_dists = (
            np.bitwise_count(values[indices] ^ vantage).astype(np.int16)
            for indices in (members, queries)
        )
        boundary = min(int(np.median(member_dists)), int(member_dists.max()) - 1)
        stack.append(
            (
                members[member_dists <= boundary],
                queries[query_dists <= boundary + radius],
                swapped,
            )
        )
        stack.append(
            (
                members[member_dists > boundary],
                queries[query_dists > boundary - radius],
                swapped,
            )
        )


def _root_paths(num_shards: float, radius: int) -> Column:
    """Return a fingerprint's root paths: one tree, or ``radius + 1`` trees of a forest if that replicates fewer rows.

    A pair within the radius matches in at least one of ``radius + 1`` disjoint bit bands, so one tree per band
    and value keeps the search exact. Splitting a tree n ways reduces row replication by more than sqrt(n).
    """
    num_bands = radius + 1
    band_bits = min(int(math.log2(max(num_shards / _TREE_SHARDS, 1))), 63 // num_bands)
    if 1 << band_bits < num_bands**2:
        return array(lit(""))
    band_values = (
        shiftright("fingerprint", band * band_bits).bitwiseAND((1 << band_bits) - 1)
        for band in range(num_bands)
    )
    return array(
        *(format_string(f"{band}.%x/", value) for band, value in enumerate(band_values))
    )


def _split_oversized_nodes(
    assignments: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Assign the rows of oversized nodes to child nodes. Rows in a final shard have a null ``vantage``."""
    path = col("path")
    distance = col("distance")
    size = col("row_count")
    inner_bound = col("median") + radius // 2
    children = array_compact(
        array(
            when(distance <= inner_bound, "0"),
            when(distance > inner_bound - radius, "1"),
        )
    )
    is_dense = coalesce(size > _DENSE_CLUSTER_FRACTION * col("parent_size"), lit(False))
    path_suffixes = (
        when(size.isNull(), array(lit("")))
        .when(is_dense, _assign_block_pairs(size, shard_size))
        .otherwise(children)
    )
    return assignments.withColumn("turn", explode(path_suffixes)).select(
        "fingerprint",
        concat(path, "turn").alias("path"),
        when(~is_dense, col("next_vantage")).alias("vantage"),
        size.alias("parent_size"),
    )


def _assign_block_pairs(size: Column, shard_size: int) -> Column:
    """Hash-partition a dense cluster into blocks of half the shard size, with one shard per pair of blocks."""
    num_blocks = ceil(2 * size / shard_size)
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    other_blocks = F.filter(
        sequence(lit(0), num_blocks - 1), lambda other: other != block_id
    )
    return transform(
        other_blocks,
        lambda other: format_string(
            ":%d-%d", least(block_id, other), greatest(block_id, other)
        ),
    )
