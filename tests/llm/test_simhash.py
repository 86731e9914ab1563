"""Test SimHash grouping and the vantage-point tree against brute-force pairwise comparison."""

import re
import string

import numpy as np
import pytest
import xxhash

from loadprint.llm import components, queries, vantage_tree
from loadprint.llm.simhash import SimHash, drop_near_duplicates, near_duplicate_groups
from loadprint.storage import materialize, create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    create_documents_df,
    generate_prose,
    collect_sorted_rows,
)


def plain_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    return {
        tuple(pair)
        for pair in np.argwhere(
            np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1)
        )
    }


def label_connected_components(n_nodes, edges):
    groups = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups[left] |= groups[right]
            for node in groups[right]:
                groups[node] = groups[left]
    return list(map(min, groups))


def generate_fingerprints(seed):
    """Generate random fingerprints, near duplicates, a long chain, and a cluster too dense to partition."""
    rng = np.random.default_rng(seed)

    def flip_bits(value, n_bits, bit_width=64):
        return value ^ sum(
            1 << int(bit) for bit in rng.choice(bit_width, n_bits, replace=False)
        )

    fingerprints = rng.integers(0, 1 << 64, 700, np.uint64).tolist()
    fingerprints += [
        flip_bits(value, 1 + i % 5) for i, value in enumerate(fingerprints[:300])
    ]
    for _ in range(120):
        fingerprints.append(flip_bits(fingerprints[-1], 3))
    fingerprints += [flip_bits(fingerprints[0], 2) for _ in range(700)]
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def expected_groups(texts):
    fingerprints = list(map(plain_fingerprint, texts))
    return fingerprints, label_connected_components(
        len(fingerprints), find_pairs_within_radius(fingerprints, 3)
    )


def test_sample_documents_match_brute_force_groups(spark, data_dir, sample_texts):
    ids = sorted(sample_texts)
    fingerprints, roots = expected_groups([sample_texts[doc_id] for doc_id in ids])
    expected = [
        (doc_id, f"{value:016x}", ids[root])
        for doc_id, value, root in zip(ids, fingerprints, roots)
    ]
    assert len(set(roots)) < len(ids)
    assert collect_sorted_rows(queries.simhash_groups(spark, data_dir)) == expected


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_prose(0, words=1500).split()
    texts = [" ".join(words[offset:]) for offset in range(0, 400, 2)] + [
        generate_prose(seed) for seed in range(1, 50)
    ]
    fingerprints, roots = expected_groups(texts)
    assert (
        max(
            (value ^ fingerprints[root]).bit_count()
            for value, root in zip(fingerprints, roots)
        )
        > 6
    )
    groups_df = near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), SimHash(shard_size=60)
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == list(
        enumerate(roots)
    )


def test_edge_case_texts_match_reference(odd_docs):
    fingerprints, roots = expected_groups(EDGE_CASE_TEXTS)
    actual = collect_sorted_rows(near_duplicate_groups(odd_docs))
    assert [(value % (1 << 64), root) for _, value, root in actual] == list(
        zip(fingerprints, roots)
    )
    assert roots[:4] == fingerprints[:4] == [0] * 4


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_tree_finds_each_pair_within_radius_exactly_once(monkeypatch, radius):
    monkeypatch.setattr(vantage_tree, "_LEAF_COMPARISONS", 500)
    fingerprints = generate_fingerprints(radius).view(np.uint64)
    actual = [
        tuple(sorted(pair))
        for batch in vantage_tree.find_close_pairs(fingerprints, radius)
        for pair in batch.T
    ]
    assert sorted(actual) == sorted(find_pairs_within_radius(fingerprints, radius))


def test_local_roots_match_reference_with_batched_edges(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 7)
    edges = np.random.default_rng(0).integers(0, 300, (2, 200))
    roots = components.compute_local_roots(300, np.array_split(edges, 50, axis=1))
    assert roots.tolist() == label_connected_components(300, edges.T)


def test_small_overlapping_shards_preserve_all_edges(spark):
    fingerprints = generate_fingerprints(9)
    fingerprints_df = materialize(
        create_small_dataframe(spark, zip(fingerprints.tolist()), "fingerprint bigint"),
        "test",
    )
    pairs = find_pairs_within_radius(fingerprints.view(np.uint64), 3)

    shards_pdf = vantage_tree.assign_overlapping_shards(
        fingerprints_df, 3, shard_size=400
    ).toPandas()
    paths = shards_pdf.groupby("fingerprint").path.agg(set).loc[fingerprints].tolist()
    assert all(paths[left] & paths[right] for left, right in pairs)
    assert (
        shards_pdf.path.value_counts().max() <= 450
        and shards_pdf.path.str.contains(":").any()
    )

    component_ids = dict(
        collect_sorted_rows(
            components.connected_components(
                vantage_tree.find_spanning_edges(fingerprints_df, 3, shard_size=700)
            )
        )
    )
    assert [component_ids.get(value, value) for value in fingerprints] == list(
        fingerprints[label_connected_components(len(fingerprints), pairs)]
    )


def test_forest_colocates_close_pairs_with_bounded_replication(spark):
    rng = np.random.default_rng(0)
    originals = rng.integers(-(1 << 63), 1 << 63, 10_000)
    near_duplicates = originals ^ np.bitwise_or.reduce(
        1 << rng.integers(0, 32, (3, len(originals)))
    )
    fingerprints_df = materialize(
        create_small_dataframe(
            spark,
            zip([*originals.tolist(), *near_duplicates.tolist()]),
            "fingerprint bigint",
        ),
        "test",
    )
    shards_pdf = vantage_tree.assign_overlapping_shards(
        fingerprints_df, 3, shard_size=150
    ).toPandas()
    paths = shards_pdf.groupby("fingerprint").path.agg(set).to_dict()
    assert all(
        paths[left] & paths[right] for left, right in zip(originals, near_duplicates)
    )
    assert shards_pdf.path.value_counts().max() <= 150 and len(shards_pdf) < 12 * len(
        paths
    )


def test_deduplication_keeps_one_row_per_group_without_broadcast(
    spark, nothing_fits_a_broadcast
):
    long_text = generate_prose(3, words=3000)
    rows = [
        (7, long_text),
        (4, long_text + " end"),
        (None, long_text),
        (5, generate_prose(4)),
        (5, generate_prose(4)),
        (None, generate_prose(5)),
        (7, generate_prose(6)),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *rows,
            (8, None),
            (9, ""),
            *((100 + i, generate_prose(7)) for i in range(300)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[5],
        rows[1],
        rows[3],
        rows[6],
        (8, None),
        (100, generate_prose(7)),
    ]
    assert_columns_untouched(deduplicated_df, docs_df)


def test_tied_fingerprint_bits_are_zero():
    first_hash, second_hash = (
        xxhash.xxh64(shingle, seed=42).intdigest() for shingle in (b"a b c", b"b c d")
    )
    assert SimHash().fingerprint(b"A b\tc  d") % (1 << 64) == first_hash & second_hash


def test_handles_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).count() == 0
