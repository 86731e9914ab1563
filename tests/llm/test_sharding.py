"""Test jump consistent hashing against a pure-Python implementation of the published algorithm."""

import random
import zlib

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col

from loadprint.llm import queries
from loadprint.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from loadprint.storage import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_nulls_first,
    collect_sorted_rows,
)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        next_shard = int((shard + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return shard


def reference_shard(doc_id, n_shards):
    return reference_jump_hash(
        xxhash.xxh64(str(doc_id).encode(), seed=42).intdigest(), n_shards
    )


def assert_contiguous_slots(assignments_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments_pdf.groupby("shard").slot
    )


def test_jump_hash_matches_reference(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 16, 17, 1000, (1 << 31) - 1]
    keys = sorted(
        [
            0,
            1,
            -1,
            -(1 << 63),
            (1 << 63) - 1,
            *(rng.getrandbits(64) - (1 << 63) for _ in range(3000)),
        ]
    )
    hashed_df = create_small_dataframe(spark, zip(keys), "key bigint").select(
        "key",
        *(jump_hash(col("key"), count).alias(str(count)) for count in shard_counts),
    )
    assert collect_sorted_rows(hashed_df) == [
        (key, *(reference_jump_hash(key, count) for count in shard_counts))
        for key in keys
    ]
    with pytest.raises(ValueError, match="positive"):
        jump_hash(col("key"), 0)


def test_sample_documents_match_reference_shards(spark, data_dir, sample_texts):
    assignments_df = queries.shard_assignments(spark, data_dir)
    assert collect_sorted_rows(assignments_df.drop("slot")) == [
        (
            i,
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "key",
            reference_shard(i, 16),
            reference_shard(i, 17),
        )
        for i, text in sorted(sample_texts.items())
    ]
    assert_contiguous_slots(assignments_df.toPandas())


def test_adding_shards_moves_minimal_fraction_of_rows(spark):
    moved_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            find_rows_to_move(spark.range(20_000).toDF("doc_id"), 16, 20)
        )
    ]
    assert moved_ids == [
        i for i in range(20_000) if reference_shard(i, 16) != reference_shard(i, 20)
    ]
    assert len(moved_ids) == pytest.approx(20_000 * 4 / 20, rel=0.05)


def test_writes_edge_case_and_duplicate_rows_in_slot_order(spark, tmp_path, no_docs):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, None),
        *[(5, "copy")] * 40,
        *((i, "x") for i in range(50, 200)),
    ]
    write_shards(create_documents_df(spark, rows), f"{tmp_path}/shards", 4)
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(
        stored_df, "doc_id", "text", "position"
    ) == sort_nulls_first((*row, "own position") for row in rows)
    assert_contiguous_slots(stored_df.select("shard", "slot").toPandas())
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == sorted(slots)
    assert assign_shards(no_docs, 4).count() == 0
