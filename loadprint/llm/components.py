"""Connected components, computed locally within a task or distributed over an edge DataFrame."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from loadprint.operators.skew import skew_aware_lookup_join
from loadprint.storage import materialize

_LINKS_AT_ONCE = 1 << 20


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find each node's root by pointer jumping over ``parents``. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def compute_local_roots(size: int, links: Iterable[np.ndarray]) -> np.ndarray:
    """Return the smallest node reachable from each of ``size`` nodes, given edge batches of shape (2, n).

    Edges are merged incrementally, so memory usage stays bounded regardless of graph density.
    """
    roots = np.arange(size)
    buffer = []
    num_buffered = 0
    for batch in links:
        buffer.append(batch)
        num_buffered += batch.shape[1]
        if num_buffered >= _LINKS_AT_ONCE:
            roots = _union_components(roots, np.hstack(buffer))
            buffer = []
            num_buffered = 0
    return _union_components(roots, np.hstack(buffer)) if buffer else roots


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``links`` to its ``root``, the smallest node in its component.

    Each edge is a ``node`` and a smaller ``parent``. Large-star and small-star steps alternate (Kiveris et al.,
    2014) until neither changes an edge. This converges in few rounds even for long chains and never
    increases the edge count. Joins on high-degree nodes are salted.
    """
    links = materialize(links.distinct(), "links")
    unchanged_steps = 0
    steps = [_large_star, _small_star]
    while unchanged_steps < len(steps):
        if not unchanged_steps:
            lowest = links.groupBy(col("node").alias("centre")).agg(
                F.min("parent").alias("lowest")
            )
            lowest = materialize(lowest, "lowest")
        updated_links = steps[0](links, lowest)
        if updated_links.filter("moved").isEmpty():
            unchanged_steps += 1
        else:
            links = materialize(
                updated_links.select("node", "parent").distinct(), "links"
            )
            unchanged_steps = 0
        steps.reverse()
    return links.select("node", col("parent").alias("root"))


def _large_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Reattach each node to its parent's smallest parent."""
    joined = skew_aware_lookup_join(
        links.withColumn("centre", col("parent")), lowest, ["centre"], ["node"]
    )
    return joined.selectExpr(
        "node", "coalesce(lowest, parent) AS parent", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and reattach its other parents to that parent."""
    joined = skew_aware_lookup_join(
        links.withColumn("centre", col("node")), lowest, ["centre"], ["parent"]
    )
    moved = col("parent") != col("lowest")
    return joined.select(
        when(moved, col("parent")).otherwise(col("node")).alias("node"),
        col("lowest").alias("parent"),
        moved.alias("moved"),
    )


def _union_components(roots: np.ndarray, links: np.ndarray) -> np.ndarray:
    while (links := roots[links]).size:
        links = links[:, links[0] != links[1]]
        np.minimum.at(roots, links.max(axis=0), links.min(axis=0))
        roots = find_roots(roots)
    return roots
