"""Approximate nearest neighbour search by inner product, using a distributed kd-tree.

The top of the tree partitions the projected space into cells. An oversized cell, such as one with many
duplicate vectors, is hash-partitioned into several shards. Each query probes its home shard first. The
resulting score determines which other shards to probe, using the chi-square test in
:mod:`loadprint.llm.projected_search`. Each task loads one shard at a time and streams queries against it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    exists,
    explode,
    flatten,
    forall,
    hypot,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from loadprint.llm.expressions import number_array
from loadprint.llm.kd_tree import KdTree
from loadprint.llm.projected_search import (
    Projection,
    ShardIndex,
    chi_square_quantile,
    norms,
)
from loadprint.llm.sampling import bounded_sample
from loadprint.llm.text_batches import lengths_to_offsets, unflatten_ids, flatten_lists
from loadprint.operators.skew import spread
from loadprint.storage import materialize, create_small_dataframe

_QUERY_BLOCK_SIZE = 2048
_SAMPLE_PER_CELL = 16
_MIN_CELLS = 8
_CELL_ASSIGNMENT_SCHEMA = "id bigint, vector array<double>, cell bigint"
_LAYOUT_SCHEMA = "matrix array<array<double>>, radius double, sample array<double>, first_shards array<bigint>"
_MATCHES_SCHEMA = "id bigint, home bigint, vector array<double>, floor double, ids array<bigint>, scores array<double>"


@dataclass(frozen=True)
class IndexSettings:
    """Projection and sharding settings for the index.

    :param dimensions: number of random projections
    :param shard_rows: approximate maximum number of vectors that a task holds in memory
    :param sample_rows: maximum sample size for choosing cell boundaries; every vector is still indexed
    """

    dimensions: int = 8
    shard_rows: int = 65_536
    sample_rows: int = 32_768
    seed: int = 0


@dataclass(frozen=True, eq=False)
class NeighbourIndex:
    """An index of ``embedding`` vectors keyed by ``vec_id``. Create one with :meth:`build` or :meth:`load`.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite component, are
    excluded from both candidates and queries. Short vectors are zero-padded. Rows are deduplicated by id,
    keeping the vector that sorts first.

    :param points: the ``id``, ``vector`` and ``shard`` of all vectors
    :param sample: the projected vectors used to choose cell boundaries
    :param first_shards: the first shard of each cell, followed by the total shard count
    """

    points: DataFrame
    projection: Projection
    sample: np.ndarray
    first_shards: np.ndarray

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> Self:
        """Index all vectors. They are materialised in shared storage for at most the application's lifetime."""
        vectors_df = _filter_valid_vectors(embeddings, distinct=False)
        norm = aggregate(
            "vector", lit(0.0), lambda acc, component: hypot(acc, component)
        )
        count, width, radius = vectors_df.agg(
            F.count("*"), F.max(size("vector")), F.max(norm)
        ).first()
        projection = Projection.drawn(
            width or 1, settings.dimensions, radius or 1.0, settings.seed
        )
        sample = _sample_projected_vectors(vectors_df, count, projection, settings)
        target_depth = math.ceil(
            math.log2(max(count / settings.shard_rows, _MIN_CELLS))
        )
        tree = KdTree(
            sample,
            min(target_depth, int(math.log2(max(len(sample) / _SAMPLE_PER_CELL, 1)))),
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = tree.leaf_of(
                    projection.of_points(_to_padded_matrix(batch["vector"], projection))
                )
                yield batch.append_column("cell", pa.array(cells))

        assigned_df = materialize(
            _filter_valid_vectors(embeddings).mapInArrow(
                assign_cells, _CELL_ASSIGNMENT_SCHEMA
            ),
            "vectors",
        )
        cell_sizes = dict(assigned_df.groupBy("cell").count().collect())
        shard_counts = [
            math.ceil(cell_sizes.get(cell, 1) / settings.shard_rows)
            for cell in range(len(tree.leaves))
        ]
        shard_offsets = lengths_to_offsets(shard_counts)
        return cls(
            _with_shard(assigned_df, shard_offsets), projection, sample, shard_offsets
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written to ``path`` by :meth:`save`. It returns the same results as the original."""
        layout = spark.read.parquet(f"{path}/layout").first()
        matrix = np.array(layout.matrix)
        sample = np.reshape(layout.sample, (-1, matrix.shape[1]))
        points_df = spark.read.parquet(f"{path}/points")
        return cls(
            points_df,
            Projection(matrix, layout.radius),
            sample,
            np.array(layout.first_shards),
        )

    def save(self, path: str) -> None:
        """Save the index to a new directory. The layout is written last, so a partial write cannot be loaded."""
        self.points.write.parquet(f"{path}/points")
        layout = (
            self.projection.matrix.tolist(),
            self.projection.radius,
            self.sample.ravel(),
            self.first_shards,
        )
        create_small_dataframe(
            self.points.sparkSession, [layout], _LAYOUT_SCHEMA
        ).write.parquet(f"{path}/layout")

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 0.98,
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return the top ``k`` matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the exact inner product in double precision, and ties go to the smaller id. Each true
        neighbour is found with a probability of at least ``confidence``. With fewer than ``k`` candidates,
        all are returned. The result is empty if there are no candidates or no queries.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError("k must be positive, and the confidence between 0 and 1")
        projection, tree = self.projection, self._tree
        quantile = chi_square_quantile(confidence, projection.matrix.shape[1])

        def assign_home_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = tree.leaf_of(
                    projection.of_queries(
                        _to_padded_matrix(batch["vector"], projection)
                    )
                )
                yield batch.append_column("cell", pa.array(cells))

        def find_candidate_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                block for batch in batches for block in _iter_query_blocks(batch)
            ):
                vectors = _to_padded_matrix(block["vector"], projection)
                squared_radii = projection.reach(
                    block["floor"].to_numpy(), norms(vectors), quantile
                )
                in_range = (
                    tree.squared_gaps(projection.of_queries(vectors))
                    <= squared_radii[:, None]
                )
                yield block.append_column(
                    "cells",
                    unflatten_ids(
                        np.nonzero(in_range)[1],
                        lengths_to_offsets(in_range.sum(axis=1)),
                    ),
                )

        probes_df = _with_shard(
            _filter_valid_vectors(queries).mapInArrow(
                assign_home_cells, _CELL_ASSIGNMENT_SCHEMA
            ),
            self.first_shards,
        )
        probes_df = probes_df.withColumns(
            {"floor": lit(-math.inf), "home": col("shard")}
        )
        home_matches_df = materialize(
            self._visit(probes_df, k, quantile, skip_own_id), "home-matches"
        )

        fanout_df = home_matches_df.select("id", "vector", "floor", "home")
        fanout_df = fanout_df.mapInArrow(
            find_candidate_cells, fanout_df.schema.toDDL() + ", cells array<int>"
        )
        offsets = number_array(self.first_shards, "bigint")
        shards = flatten(
            transform(
                "cells", lambda cell: sequence(offsets[cell], offsets[cell + 1] - 1)
            )
        )
        probes_df = (
            fanout_df.withColumn("shard", explode(shards))
            .filter("shard != home")
            .drop("cells")
        )
        return _select_top_k_matches(
            home_matches_df.union(self._visit(probes_df, k, quantile, skip_own_id)), k
        )

    @cached_property
    def _tree(self) -> KdTree:
        return KdTree(self.sample, int(math.log2(len(self.first_shards) - 1)))

    def _visit(
        self, probes_df: DataFrame, k: int, quantile: float, skip_own_id: bool
    ) -> DataFrame:
        """Return one row of matches per (query, shard) probe.

        Home shard probes also return the query vector with its updated score threshold, ``floor``.
        """
        projection = self.projection

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index, index_sort_key = None, None
            for sort_key, group in groupby(
                _split_batches_by_key(batches, "turn"), itemgetter(0)
            ):
                group_batches = map(itemgetter(1), group)
                if sort_key % 2 == 0:
                    points = pa.concat_batches(list(group_batches))
                    index = ShardIndex(
                        points["id"].to_numpy(),
                        _to_padded_matrix(points["vector"], projection),
                        projection,
                    )
                    index_sort_key = sort_key
                    continue
                for block in (
                    block
                    for batch in group_batches
                    for block in _iter_query_blocks(batch)
                ):
                    shard_index = index if index_sort_key == sort_key - 1 else None
                    yield _search_shard(
                        block, shard_index, projection, k, quantile, skip_own_id
                    )

        # Sort each shard's points (even sort key) immediately before its probes (the next odd key).
        combined_df = self.points.withColumn("turn", 2 * col("shard")).unionByName(
            probes_df.withColumn("turn", 2 * col("shard") + 1), allowMissingColumns=True
        )
        return (
            spread(combined_df, "shard")
            .sortWithinPartitions("turn", "id")
            .mapInArrow(search_partition, _MATCHES_SCHEMA)
        )


def _with_shard(assigned_df: DataFrame, shard_offsets: np.ndarray) -> DataFrame:
    offsets = number_array(shard_offsets, "bigint")
    cell = col("cell")
    shard = offsets[cell] + pmod(xxhash64("id"), offsets[cell + 1] - offsets[cell])
    return assigned_df.select("id", "vector", shard.alias("shard"))


def _filter_valid_vectors(embeddings: DataFrame, distinct: bool = True) -> DataFrame:
    vectors_df = embeddings.select(
        col("vec_id").cast("bigint").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    valid_df = vectors_df.filter(
        isnotnull("id") & is_finite & exists("vector", lambda component: component != 0)
    )
    return (
        valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
        if distinct
        else valid_df
    )


def _sample_projected_vectors(
    vectors_df: DataFrame, count: int, projection: Projection, settings: IndexSettings
) -> np.ndarray:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = projection.of_points(
                _to_padded_matrix(batch["vector"], projection)
            )
            yield pa.record_batch(
                {"point": pa.array(points.tolist(), pa.list_(pa.float64()))}
            )

    sample_df = bounded_sample(
        vectors_df, "id", settings.sample_rows, count, settings.seed
    )
    sample_df = sample_df.mapInArrow(project, "point array<double>")
    return (
        sample_df.toArrow()["point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, settings.dimensions)
    )


def _search_shard(
    probes: pa.RecordBatch,
    index: ShardIndex | None,
    projection: Projection,
    k: int,
    quantile: float,
    skip_own_id: bool,
) -> pa.RecordBatch:
    count = len(probes)
    ids = np.zeros((count, k), np.int64)
    scores = np.full((count, k), -np.inf)
    if index:
        excluded_ids = probes["id"].to_numpy() if skip_own_id else None
        vectors = _to_padded_matrix(probes["vector"], projection)
        min_scores = probes["floor"].to_numpy()
        ids, scores, _ = index.search(vectors, excluded_ids, min_scores, k, quantile)
    is_match = scores > -np.inf
    offsets = lengths_to_offsets(is_match.sum(axis=1)).astype(np.int32)
    is_fanout_probe = probes["home"].to_numpy() != probes["shard"].to_numpy()
    return pa.record_batch(
        {
            "id": probes["id"],
            "home": probes["home"],
            "vector": probes["vector"].take(
                pa.array(np.arange(count), mask=is_fanout_probe)
            ),
            "floor": scores[:, -1],
            "ids": pa.ListArray.from_arrays(offsets, ids[is_match]),
            "scores": pa.ListArray.from_arrays(offsets, scores[is_match]),
        }
    )


def _select_top_k_matches(matches_df: DataFrame, k: int) -> DataFrame:
    pairs_df = matches_df.selectExpr(
        "id AS query_id", "inline(arrays_zip(ids, scores)) AS (vec_id, score)"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return pairs_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_padded_matrix(vectors: pa.ListArray, projection: Projection) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to the index's width.

    Truncating a query is safe because its extra components would only be multiplied by zeros.
    """
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    width = len(projection.matrix) - 1
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _iter_query_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _QUERY_BLOCK_SIZE)
        for start in range(0, len(batch), _QUERY_BLOCK_SIZE)
    )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches wherever ``key_col`` changes, yielding ``(key, slice)`` pairs."""
    for batch in batches:
        keys, starts = np.unique(batch[key_col].to_numpy(), return_index=True)
        for key, (start, end) in zip(keys, pairwise([*starts, len(batch)])):
            yield key, batch.slice(start, end - start)
