"""A naive Bayes classifier that gives every document a soft membership of domains, in built-in functions only."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    posexplode_outer,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from loadprint.llm.expressions import array_sum, let, text_or_empty, split_words
from loadprint.operators.skew import skew_aware_lookup_join
from loadprint.storage import materialize

# Words are hashed into this many buckets, which bounds the model whatever the vocabulary.
NUM_HASH_BUCKETS = 1 << 16
# The share of each domain's word distribution that is taken from all domains together.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """``weights`` has a row per word bucket, with its log-probability under each of the ``domains``."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    weights: DataFrame

    def memberships(self, docs: DataFrame, evidence_words: float = 4) -> DataFrame:
        """Per document: ``key``, ``doc_id``, ``n_rows``, ``n_tokens`` (words) and a posterior for each domain.

        Naive Bayes takes words as independent, and would be certain of any long text. A document therefore
        weighs as much as ``evidence_words`` of its average words, which leaves mixed texts with mixed
        ``posteriors``. Without any word they are the priors. See :func:`document_key` for odd ids.
        """
        words = docs.select(
            document_key().alias("key"),
            "doc_id",
            posexplode_outer(split_words(text_or_empty())).alias("at", "word"),
        )
        scored = skew_aware_lookup_join(
            words.withColumn("bucket", _word_bucket()),
            self.weights,
            ["bucket"],
            ["key", "at"],
        )
        places = range(len(self.domains))
        sums = scored.groupBy("key", "doc_id").agg(
            count_if(zeroifnull("at") == 0).alias("n_rows"),
            count("at").alias("n_tokens"),
            *(zeroifnull(F.sum(f"weight_{i}")).alias(f"score_{i}") for i in places),
        )
        damping = evidence_words / greatest("n_tokens", lit(evidence_words))
        logits = array(
            *(math.log(self.priors[i]) + damping * col(f"score_{i}") for i in places)
        )
        return sums.select(
            "key", "doc_id", "n_rows", "n_tokens", _softmax(logits).alias("posteriors")
        )


def train_domain_classifier(
    labelled: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Learn from the ``text`` and ``domain`` of labelled rows, in one pass.

    Rows with another or no domain are ignored, and domains without an example are left out of the model.
    With no examples at all, every document belongs to all domains equally.
    """
    examples = labelled.filter(col("domain").isin(*domains))
    words = examples.select(
        "domain", explode(split_words(text_or_empty())).alias("word")
    )
    columns = {domain: f"count_{i}" for i, domain in enumerate(domains)}
    counts = words.groupBy(_word_bucket().alias("bucket")).agg(
        count("*").alias("pooled"),
        *(count_if(col("domain") == d).alias(name) for d, name in columns.items()),
    )
    counts = materialize(counts, "word-counts")
    totals = {
        d: total
        for d, total in zip(domains, counts.agg(*map(F.sum, columns.values())).first())
        if total
    }
    totals = totals or dict.fromkeys(domains, 1)
    all_words = sum(totals.values())
    weights = (
        log(
            (1 - _SMOOTHING) * col(columns[domain]) / total
            + _SMOOTHING * col("pooled") / all_words
        )
        for domain, total in totals.items()
    )
    return DomainClassifier(
        tuple(totals),
        tuple(total / all_words for total in totals.values()),
        counts.select(
            "bucket", *(weight.alias(f"weight_{i}") for i, weight in enumerate(weights))
        ),
    )


def document_key() -> Column:
    """Rows that share a ``doc_id`` are one document. Rows without one are told apart by their text."""
    return coalesce(col("doc_id").cast("bigint"), xxhash64("text"))


def _word_bucket() -> Column:
    return when(isnotnull("word"), F.hash("word").bitwiseAND(NUM_HASH_BUCKETS - 1))


def _softmax(logits: Column) -> Column:
    odds = let(
        logits,
        lambda bound: transform(bound, lambda logit: exp(logit - array_max(bound))),
    )
    return let(
        odds,
        lambda bound: transform(
            bound, lambda share: share / array_sum(bound, "double")
        ),
    )
