"""Parquet storage for a tokenized corpus, optimized for document lookups, token ranges and metadata-only reads.

``tokens/`` has one row per document, sorted by ascending ``doc_id`` within and across files, with token
ids in an array column. ``index/`` has one row per file ("shard") with its global token offset.
Row groups and pages are kept small, and both have min/max statistics, so a filter on ``doc_id`` or on
a token position decodes only the pages it needs.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from loadprint.llm.json_tokenizer import JsonTokenizer
from loadprint.llm.piece_model import PieceModel
from loadprint.llm.text_batches import (
    TextKernel,
    unflatten_ids,
    flatten_lists,
    map_texts,
)
from loadprint.operators.skew import broadcast_if_small
from loadprint.storage import glob_paths

_ENCODED_SCHEMA = (
    "shard_start bigint, shard_end bigint, n_tokens bigint, ids array<int>"
)


@dataclass(frozen=True)
class TokenLayout:
    """Parquet settings. Dictionary encoding suits natural text; delta suits vocabularies too large for a dictionary."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            # The Parquet v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v1" if self.encoding == "dictionary" else "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # One row can hold an entire book, so the writer must check its buffer size often.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: JsonTokenizer | PieceModel,
    eos_id: int,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each text without truncation, append ``eos_id`` and write the token ids to a new ``folder``.

    Every row is written; null or empty texts produce only the EOS token. Null document ids sort first,
    and ties are broken by text hash. Empty input produces empty files. Texts are sorted before
    tokenization because they are smaller to shuffle than their token ids.
    """

    def create_kernel() -> TextKernel:
        encode, tokens_written = tokenizer.encoder(), 0

        def tokenize_batch(texts: pa.LargeBinaryArray) -> list[pa.Array]:
            nonlocal tokens_written
            ids, offsets = flatten_lists(encode(texts))
            ids, offsets = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                len(offsets)
            )
            shard_offsets = tokens_written + offsets
            tokens_written = shard_offsets[-1]
            return [
                pa.array(shard_offsets[:-1]),
                pa.array(shard_offsets[1:]),
                pa.array(np.diff(offsets)),
                unflatten_ids(ids, offsets),
            ]

        return tokenize_batch

    keyed_docs = docs.select(
        col("doc_id").cast("bigint"), "text", xxhash64("text").alias("tie")
    )
    sorted_docs = keyed_docs.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    encoded = map_texts(
        sorted_docs.withColumn("shard", spark_partition_id()),
        create_kernel,
        _ENCODED_SCHEMA,
        ["doc_id", "shard"],
    )
    encoded.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")

    shard_stats = (
        _read_tokens(docs.sparkSession, folder)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    tokens_before = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    index = shard_stats.withColumn("tokens_before", tokens_before)
    index.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(f"{folder}/index")


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's document id range, counts and ``tokens_before``. Raise if the corpus is incomplete."""
    if not glob_paths(spark, f"{folder}/index/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no completely written corpus")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    index = read_token_index(spark, folder)
    return _with_global_offsets(_read_tokens(spark, folder), index)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read documents as in :func:`read_token_files`, sliced to the global token range ``[start, stop)``."""
    index = read_token_index(spark, folder)
    tokens_before = col("tokens_before")
    shard_position = struct("shard", "tokens_before")
    overlapping_shards = index.filter(
        (tokens_before < stop) & (tokens_before + col("n_tokens") > start)
    )
    first, last = overlapping_shards.agg(
        F.min(shard_position), F.max(shard_position)
    ).first()
    if first is None or start >= stop:
        return read_token_files(spark, folder).limit(0)
    shard = col("shard")
    overlaps_range = (
        shard.between(first.shard, last.shard)
        & ((shard > first.shard) | (col("shard_end") > start - first.tokens_before))
        & ((shard < last.shard) | (col("shard_start") < stop - last.tokens_before))
    )
    slice_start = greatest("start", lit(start))
    slice_length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
    return _with_global_offsets(
        _read_tokens(spark, folder).filter(overlaps_range), index
    ).select(
        "doc_id",
        slice_start.alias("start"),
        slice_length.alias("n_tokens"),
        F.slice(
            "ids",
            (slice_start - col("start") + 1).cast("int"),
            slice_length.cast("int"),
        ).alias("ids"),
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"doc_id bigint, shard int, {_ENCODED_SCHEMA}").parquet(
        f"{folder}/tokens"
    )


def _with_global_offsets(tokens: DataFrame, index: DataFrame) -> DataFrame:
    joined = tokens.join(
        broadcast_if_small(index.select("shard", "tokens_before")), "shard"
    )
    return joined.select(
        "doc_id",
        (col("tokens_before") + col("shard_start")).alias("start"),
        "n_tokens",
        "ids",
    )
