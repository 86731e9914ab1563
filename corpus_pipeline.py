"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes the Spark session, the previous stage's output, and the source table directory. Its
result is materialized as Parquet before the next stage starts, so losing an executor only recomputes
part of one stage. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from loadprint.llm.expressions import text_or_empty
from loadprint.llm.mixing import MixSettings, sample_mixture, fit_mixture
from loadprint.llm.pieces import encode_pieces
from loadprint.llm.pii import redact_pii, train_pii_model
from loadprint.llm.quality import filter_quality
from loadprint.llm.queries import (
    LANGUAGE_WEIGHTS,
    train_language_classifier,
    load_piece_model,
    read_table,
)
from loadprint.llm.simhash import SimHash, drop_near_duplicates
from loadprint.storage import materialize, scratch_tables

# Upsampling would undo the deduplication, so the weights are met by downsampling overrepresented languages.
MIX_SETTINGS = MixSettings(size=0.7, max_rate=1.0)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=3))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    return redact_pii(docs, train_pii_model(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target language weights, using the predicted language rather than ``lang``."""
    classifier = train_language_classifier(docs, read_table(spark, sf_dir, "labels"))
    return sample_mixture(
        docs, fit_mixture(docs, classifier, LANGUAGE_WEIGHTS, MIX_SETTINGS)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ``ids`` and flag whether it round-trips. Null is treated as empty."""
    passthrough_cols = ["doc_id", "lang", "source"]
    texts = docs.select(
        *passthrough_cols, "text", sha2(text_or_empty(), 256).alias("text_sha256")
    )
    encoded = encode_pieces(
        texts, load_piece_model(), [*passthrough_cols, "text_sha256"], decoded=True
    )
    round_trips = sha2("decoded", 256) == col("text_sha256")
    return encoded.select(
        *passthrough_cols,
        "n_tokens",
        "ids",
        "text_sha256",
        round_trips.alias("round_trips")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mixing", mix_languages),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Intermediate tables are deleted at the end."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with scratch_tables(spark) as materialize_output:
        for name, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return materialize_output(last_stage(spark, docs, sf_dir), last_name)
