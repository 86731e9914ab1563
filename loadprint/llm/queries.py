"""Predefined reports that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``.
"""

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from loadprint.llm.domains import DomainClassifier, train_domain_classifier
from loadprint.llm.expressions import text_or_empty
from loadprint.llm.json_tokenizer import JsonTokenizer
from loadprint.llm.mixing import fit_mixture
from loadprint.llm.neighbours import NeighbourIndex
from loadprint.llm.piece_model import PieceModel
from loadprint.llm.pieces import encode_pieces
from loadprint.llm.pii import find_pii, train_pii_model
from loadprint.llm.pii_labelers import DETECTORS
from loadprint.llm.quality import assess_quality
from loadprint.llm.sampling import bounded_sample
from loadprint.llm.sharding import assign_shards, shard_for_key
from loadprint.llm.simhash import near_duplicate_groups
from loadprint.llm.text_batches import pack_ids
from loadprint.llm.token_files import read_token_files, write_token_files
from loadprint.llm.warc_pages import extract_archived_pages, write_warc
from loadprint.llm.warc_reader import read_warc
from loadprint.storage import resolve_output_folder

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 0
NUM_SHARDS = 16
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
# Target fraction of tokens for each language in the mixture.
LANGUAGE_WEIGHTS = {"en": 0.54, "de": 0.17, "fr": 0.17, "es": 0.12}
MAX_LABELLED_EXAMPLES = 20_000


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def load_byte_tokenizer(tokenizer_dir: str | None = None) -> JsonTokenizer:
    """Load the byte-level BPE tokenizer."""
    return JsonTokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE)
    )


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model."""
    return PieceModel.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def train_language_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_LABELLED_EXAMPLES
) -> DomainClassifier:
    """Train a language classifier on at most ``max_examples`` documents labelled as high quality."""
    high_quality_ids = labels.filter("quality = 1").select("doc_id")
    sampled_ids = bounded_sample(
        high_quality_ids, "doc_id", max_examples, high_quality_ids.count(), seed=1
    )
    examples = docs.select("doc_id", "text", col("lang").alias("domain")).join(
        broadcast(sampled_ids), "doc_id", "semi"
    )
    return train_domain_classifier(examples, list(LANGUAGE_WEIGHTS))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_file_checksums(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, read them back, and return each one's offset, length and CRC-32."""
    folder = resolve_output_folder(spark, output, "token-files")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        folder,
        load_byte_tokenizer(tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = pa.array(
                (zlib.crc32(ids.as_buffer()) for ids in pack_ids(batch["ids"])),
                pa.int64(),
            )
            yield batch.drop_columns("ids").append_column("ids_crc32", checksums)

    tokenized_docs = read_token_files(spark, folder)
    return tokenized_docs.mapInArrow(
        compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def sentencepiece_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    return encode_pieces(
        docs, load_piece_model(tokenizer_dir), packed=True, decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copy count.

    The mixture targets ``LANGUAGE_WEIGHTS`` and the size of the original corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    classifier = train_language_classifier(docs, read_table(spark, sf_dir, "labels"))
    posterior_by_language = {
        language: col("posteriors")[i] for i, language in enumerate(classifier.domains)
    }
    posteriors = (
        posterior_by_language.get(language, lit(0.0)).alias(f"p_{language}")
        for language in LANGUAGE_WEIGHTS
    )
    rates = fit_mixture(docs, classifier, LANGUAGE_WEIGHTS).rates
    return rates.select("doc_id", "n_tokens", *posteriors, "rate", "copies")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text counts, whether it passes the default quality rules, and the rules it fails."""
    results = assess_quality(read_table(spark, sf_dir, "documents"))
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    results = results.withColumn("failed_rules", array_join("failed_rules", ","))
    return results.select(*leading_columns, *results.drop(*leading_columns).columns)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the ``certain`` spans."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, sf_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_pii(docs, train_pii_model(docs)).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS if detector.certain),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot with 16 shards, and its shard after adding a 17th."""
    utf8 = text_or_empty().cast("binary")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(utf8).cast("bigint") + 1).alias("size"),
        crc32(utf8).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(docs, NUM_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def warc_round_trip(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back, and return each one's payload metadata and record type."""
    folder = resolve_output_folder(spark, output, "archives")
    write_warc(read_table(spark, sf_dir, "pages"), folder)
    pages = extract_archived_pages(read_warc(spark, folder))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
