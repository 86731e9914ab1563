"""Tests for inner-product nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from loadprint.llm import queries
from loadprint.llm.neighbours import IndexSettings, NeighbourIndex
from loadprint.llm.projected_search import Projection, ShardIndex, chi_square_quantile
from loadprint.storage import scratch_tables, create_small_dataframe
from tests.llm.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, id string, vector string, cell string, score string"


def create_embeddings_df(spark, rows):
    return create_small_dataframe(
        spark, [(*row, *"clash"[:4]) for row in rows], EMBEDDINGS_SCHEMA
    )


def find_exact_neighbours(vectors, query_id, k):
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
        if vec_id != query_id
    ][:k]


def compute_recall(matches, vectors, query_ids, k):
    """Validate ranks, ordering and scores, then return the mean recall@k."""
    results = matches.toPandas().sort_values(["query_id", "rank"])
    assert results["rank"].tolist() == list(range(1, k + 1)) * len(query_ids)
    assert results.equals(
        results.sort_values(
            ["query_id", "score", "vec_id"], ascending=[True, False, True]
        )
    )
    exact_scores = (vectors[results.query_id] * vectors[results.vec_id]).sum(axis=1)
    assert np.allclose(results.score, exact_scores, rtol=1e-12, atol=1e-14)
    assert (results.query_id != results.vec_id).all() and not results.duplicated(
        ["query_id", "vec_id"]
    ).any()
    neighbours_by_query = results.groupby("query_id").vec_id.agg(set)
    return np.mean(
        [
            len(
                neighbours_by_query[query_id]
                & set(find_exact_neighbours(vectors, query_id, k))
            )
            / k
            for query_id in query_ids
        ]
    )


@pytest.mark.parametrize(
    ("probability", "degrees", "quantile"),
    [(0.95, 1, 3.8415), (0.95, 8, 15.5073), (0.5, 5, 4.3515)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, quantile):
    assert chi_square_quantile(probability, degrees) == pytest.approx(
        quantile, abs=1e-4
    )


def test_recall_on_sample_embeddings(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, large_dir),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.98
    )


def test_early_stopping_skips_most_of_clustered_shard():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 48)).repeat(100, axis=0) + 0.15 * rng.normal(
        size=(20_000, 48)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    index = ShardIndex(ids, vectors, Projection(rng.normal(size=(49, 8)), 1.0))
    query_ids = ids[::200]
    results = index.search(
        vectors[query_ids],
        query_ids,
        np.full(len(query_ids), -np.inf),
        10,
        chi_square_quantile(0.98, 8),
    )
    assert (
        np.mean(
            [
                np.isin(neighbour_ids, find_exact_neighbours(vectors, query_id, 10))
                for query_id, neighbour_ids in zip(query_ids, results.ids)
            ]
        )
        >= 0.98
    )
    assert results.verified.mean() < 0.05 * len(vectors)


def test_search_handles_unequal_norms_and_duplicate_vectors_across_shards(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 12)) * rng.uniform(0.2, 3, (1500, 1))
    vectors[::3] = 9 * vectors[0] / np.abs(vectors[0]).max()
    embeddings = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = NeighbourIndex.build(
        embeddings, IndexSettings(shard_rows=100, sample_rows=400)
    )
    matches = index.search(embeddings.where("vec_id < 60"), 5)
    assert compute_recall(matches, vectors, range(60), 5) >= 0.98
    assert collect_sorted_rows(matches.where("query_id = 6"), "rank", "vec_id") == list(
        enumerate([0, 3, 9, 12, 15], 1)
    )
    assert (
        max(count for _, count in index.points.groupBy("shard").count().collect())
        <= 130
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0]),
        (3, [0.0, 1e-200]),
        (None, [1.0, 1.0]),
    ]
    rows += enumerate(invalid_vectors, 10)
    embeddings = create_embeddings_df(spark, rows)
    index = NeighbourIndex.build(embeddings)
    assert collect_sorted_rows(index.search(embeddings, 20)) == [
        *[(1, 1, 3, 0.0), (1, 2, 2, -2.0)],
        *[(2, 1, 3, 0.0), (2, 2, 1, -2.0)],
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0)],
    ]
    external_query_df = create_embeddings_df(spark, [(1, [3.0, 0.0, 5.0])])
    assert collect_sorted_rows(
        index.search(external_query_df, 1, skip_own_id=False)
    ) == [(1, 1, 1, 3.0)]


def test_saved_index_returns_same_results_after_scratch_table_cleanup(spark, tmp_path):
    embeddings = create_embeddings_df(
        spark, enumerate(np.random.default_rng(2).normal(size=(600, 4)).tolist())
    )
    query_df = embeddings.where("vec_id < 40")
    with scratch_tables(spark):
        index = NeighbourIndex.build(embeddings, IndexSettings(shard_rows=50))
        # Use a low confidence so that the results depend on the projection and the cells.
        expected = collect_sorted_rows(index.search(query_df, 5, confidence=0.05))
        index.save(str(tmp_path))
    assert (
        collect_sorted_rows(
            NeighbourIndex.load(spark, str(tmp_path)).search(
                query_df, 5, confidence=0.05
            )
        )
        == expected
    )


def test_empty_index_returns_no_matches(spark, tmp_path):
    index = NeighbourIndex.build(create_embeddings_df(spark, []))
    query_df = create_embeddings_df(spark, [(1, [1.0, 2.0])])
    index.save(str(tmp_path))
    assert (
        index.search(query_df, 3).count()
        == NeighbourIndex.load(spark, str(tmp_path)).search(query_df, 3).count()
        == 0
    )
