"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled for the search. Fingerprints are deduplicated first, so a large
group of exact duplicates costs no more to search than one document.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    min_by,
    struct,
    xxhash64,
)

from loadprint.llm.components import connected_components
from loadprint.llm.expressions import wrap_rows_in_struct, make_struct
from loadprint.llm.text_batches import map_texts
from loadprint.llm.vantage_tree import find_spanning_edges
from loadprint.operators.skew import broadcast_if_small, skew_aware_lookup_join
from loadprint.storage import materialize, scratch_tables


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Documents match if their 64-bit fingerprints are within Hamming distance ``max_distance``.

    ``shard_size`` is the number of fingerprints searched per task and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    shard_size: int | None = None

    def fingerprint(self, text: bytes) -> int:
        """Compute the fingerprint of ``text`` as a signed 64-bit integer.

        A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters are
        lowercased. A text with fewer than ``shingle_words`` words is one shingle; a text with no words returns 0.
        """
        words = text.lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(self.shingle_words, len(words)))
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                map(b" ".join, zip(*shifted_words)),
                repeat(self.seed),
            ),
            np.uint64,
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    The search finds every match within the maximum distance. Null texts and texts with no words have
    fingerprint 0 and are matched normally; long texts are not truncated. Duplicate rows are preserved.
    Rows with a null id are grouped but never supply the component id. Empty input returns an empty result.
    """
    with scratch_tables(docs.sparkSession) as persist_result:
        grouped = _with_group_representatives(docs, settings)
        return persist_result(
            grouped.select(
                "own.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
            ),
            "groups",
        )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep one row, with all its columns, from each group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by content hash.
    """
    with scratch_tables(docs.sparkSession) as persist_result:
        grouped = _with_group_representatives(docs, settings).filter("has_company")
        key_stats = grouped.groupBy("own").agg(
            count("*").alias("row_count"),
            bool_or(col("own") == col("leader")).alias("leads"),
        )
        duplicate_keys = persist_result(
            key_stats.filter("row_count > 1 OR NOT leads"), "duplicates"
        )
    rows = wrap_rows_in_struct(
        docs, own=_row_identity_key(), spread=xxhash64(struct("*").cast("string"))
    )
    deduplicated = skew_aware_lookup_join(
        rows, duplicate_keys, ["own"], ["spread"], "left_anti", sizes=duplicate_keys
    ).select("row")
    tied_keys = duplicate_keys.filter("leads")
    if not tied_keys.isEmpty():
        tied_rows = skew_aware_lookup_join(
            rows, tied_keys, ["own"], ["spread"], "left_semi", sizes=duplicate_keys
        )
        deduplicated = deduplicated.union(
            tied_rows.groupBy("own").agg(min_by("row", "spread")).drop("own")
        )
    return deduplicated.select("row.*")


def _row_identity_key() -> Column:
    """Build a sortable row key. The smallest key in a group identifies its representative."""
    return make_struct(
        unnamed=isnull("doc_id"), doc_id=col("doc_id"), digest=xxhash64("text")
    )


def _with_group_representatives(docs: DataFrame, settings: SimHash) -> DataFrame:
    """Return each row's key (``own``), ``fingerprint``, representative (``leader``) and duplicate flag (``has_company``)."""

    def compute_fingerprints(texts: pa.LargeBinaryArray) -> list[pa.Array]:
        return [pa.array(map(settings.fingerprint, texts.to_pylist()), pa.int64())]

    rows = map_texts(
        docs.select(_row_identity_key().alias("own"), "text"),
        lambda: compute_fingerprints,
        "fingerprint bigint",
        ["own"],
    )
    rows = materialize(rows, "fingerprints")
    fingerprints = rows.groupBy("fingerprint").agg(
        F.min("own").alias("first"), count("*").alias("row_count")
    )
    fingerprints = materialize(fingerprints, "distinct")

    roots = connected_components(
        find_spanning_edges(fingerprints, settings.max_distance, settings.shard_size)
    )
    roots = materialize(
        roots.union(roots.select("root", "root").distinct()).toDF(
            "fingerprint", "root"
        ),
        "roots",
    )
    # Only fingerprints with exact or near duplicates need a representative lookup.
    members = fingerprints.join(
        broadcast_if_small(roots), "fingerprint", "left"
    ).filter("root IS NOT NULL OR row_count > 1")
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    representatives = members.groupBy("root").agg(
        F.min("first").alias("leader"), count("*").alias("row_count")
    )
    representatives = materialize(representatives, "leaders")
    lookup = skew_aware_lookup_join(
        members,
        representatives.drop("row_count"),
        ["root"],
        ["fingerprint"],
        sizes=representatives,
    )
    lookup = materialize(lookup.select("fingerprint", "leader", "row_count"), "members")
    return skew_aware_lookup_join(
        rows, lookup.drop("row_count"), ["fingerprint"], ["own"], sizes=lookup
    ).select(
        "own",
        "fingerprint",
        coalesce("leader", "own").alias("leader"),
        isnotnull("leader").alias("has_company"),
    )
