"""PII detection and redaction with weak supervision, using only built-in Spark functions.

Training scans the corpus once. Regex, gazetteer and context labelers vote on every candidate span, and
expectation-maximisation estimates their reliabilities from their agreement. The resulting soft labels
train a logistic span classifier, which also uses a span's shape and the words in and before it as features.

Inference is a projection: it needs no shuffle and also works on streaming DataFrames.
"""

import operator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    exp,
    explode_outer,
    flatten,
    get,
    greatest,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from loadprint.llm.expressions import (
    array_sum,
    let,
    number_array,
    make_struct,
    prefix_scan,
    text_or_empty,
)
from loadprint.llm.pii_labelers import DETECTORS, LABELERS, Detector
from loadprint.llm.sampling import bounded_sample
from loadprint.llm.weak_labels import (
    estimate_reliabilities,
    fit_logistic,
    label_posteriors,
)
from loadprint.storage import materialize, scratch_tables

CONTEXT_CHARACTERS = 40
HASHED_FEATURES = 1 << 13
# Feature 0 means "abstain", and each labeler has one feature for a positive vote and one for a negative vote.
_HASHED_FEATURE_OFFSET = 1 + 2 * len(LABELERS)
_SPAN_FIELDS = ("start", "order", "end", "byte_start", "byte_end", "kind", "certain")


@dataclass(frozen=True)
class PiiModel:
    """The labelers' estimated ``reliabilities`` and the span classifier's ``weights``."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]


def train_pii_model(docs: DataFrame, max_examples: int = 50_000) -> PiiModel:
    """Train a PII model on the candidate spans in ``docs``. No labels are required.

    Reliabilities are estimated from the votes on all candidates, aggregated into a bounded number of vote
    patterns. The classifier is fitted on at most ``max_examples`` distinct candidates, sampled by hash.
    If there are no candidates, the model detects only ``certain`` spans.
    """
    candidates = docs.select(
        explode_outer(_find_candidates(text_or_empty())).alias("candidate")
    )
    labeled = candidates.filter("candidate IS NOT NULL").withColumn(
        "votes", _apply_labelers(col("candidate"))
    )
    with scratch_tables(docs.sparkSession):
        examples = labeled.groupBy(
            "votes", _features(col("candidate"), col("votes")).alias("features")
        ).count()
        examples = materialize(examples, "span-examples")
        patterns = examples.groupBy("votes").agg(
            F.sum("count").alias("spans"), count("*").alias("examples")
        )
        patterns = sorted(patterns.collect())
        sample = bounded_sample(
            examples, "features", max_examples, sum(row.examples for row in patterns)
        ).collect()

    votes = np.array([row.votes for row in patterns]).reshape(-1, len(LABELERS))
    reliabilities = estimate_reliabilities(
        votes, np.array([row.spans for row in patterns])
    )
    weights = np.zeros(_HASHED_FEATURE_OFFSET + HASHED_FEATURES)
    if sample:
        soft_labels = label_posteriors(
            np.array([row.votes for row in sample]), reliabilities
        )
        weights = fit_logistic(
            np.array([row.features for row in sample]), soft_labels, len(weights)
        )
    return PiiModel(
        dict(zip(LABELERS, reliabilities.tolist())), tuple(weights.round(4).tolist())
    )


def find_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.6) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start offset and then by detector order.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the classifier's ``probability``,
    and a ``certain`` flag. Well-formed emails, IP addresses, card numbers and international phone numbers
    are certain and always reported. Other candidates need a probability of at least ``threshold``, and must
    not be fully contained in an earlier span.

    Texts are never truncated, and duplicate rows are processed independently. A null or empty text has
    no spans, and an empty input gives an empty result.
    """
    spans = _detect_spans(text_or_empty(), model, threshold)
    fields = ("kind", "start", "end", "probability", "certain")
    return docs.select(
        "doc_id",
        transform(spans, lambda span: _select_struct_fields(span, fields)).alias(
            "spans"
        ),
    )


def redact_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.6) -> DataFrame:
    """Replace each span found by :func:`find_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. No rows are dropped; null texts, texts
    without spans and all other columns are unchanged.
    """
    text = col("text")
    masked = let(
        _detect_spans(text_or_empty(), model, threshold),
        lambda spans: when(size(spans) == 0, text).otherwise(_mask_spans(text, spans)),
    )
    return docs.withColumn("text", masked)


def _find_candidates(text: Column) -> Column:
    """Return all detectors' candidate spans. Each prefilter runs once, so most texts skip most patterns."""
    prefilters = sorted({detector.sign for detector in DETECTORS})

    def run_detectors(prefilter_hits: Column) -> Column:
        matches = (
            when(
                prefilter_hits[prefilters.index(d.sign)],
                _find_detector_matches(text, d, order),
            )
            for order, d in enumerate(DETECTORS)
        )
        return flatten(array_compact(array(*matches)))

    return let(
        array(*(text.rlike(prefilter) for prefilter in prefilters)), run_detectors
    )


def _find_detector_matches(text: Column, detector: Detector, order: int) -> Column:
    """Return a detector's matches with their offsets and context, or null if there are none.

    Spark's regex functions do not return match offsets. Splitting the text on the same pattern gives the
    gaps between matches, and the offsets are the cumulative sums of the gap and match lengths.
    """

    def compute_end_offsets(values: Column, gaps: Column, length_fn) -> Column:
        return prefix_scan(
            transform(values, lambda value, i: length_fn(gaps[i]) + length_fn(value)),
            operator.add,
        )

    def build_candidates(values: Column, gaps: Column, offsets: Column) -> Column:
        def build_candidate(value: Column, i: Column) -> Column:
            left_context = right(gaps[i], lit(CONTEXT_CHARACTERS))
            return make_struct(
                start=offsets["ends"][i] - length(value),
                order=lit(order),
                end=offsets["ends"][i],
                byte_start=offsets["byte_ends"][i] - octet_length(value),
                byte_end=offsets["byte_ends"][i],
                kind=lit(detector.kind),
                certain=lit(detector.certain),
                value=value,
                before=left_context,
                after=left(gaps[i + 1], lit(1)),
                valid=detector.check(value),
                # A context keyword counts if at most two words separate it from the span.
                cued=left_context.rlike(
                    rf"(?iU)\b(?:{detector.cues})(?!\w)(?:\W+\w+){{0,2}}\W*\z"
                ),
            )

        return transform(values, build_candidate)

    def locate_matches(values: Column, gaps: Column) -> Column:
        offsets = make_struct(
            ends=compute_end_offsets(values, gaps, length),
            byte_ends=compute_end_offsets(values, gaps, octet_length),
        )
        return let(
            offsets, lambda bound_offsets: build_candidates(values, gaps, bound_offsets)
        )

    return let(
        regexp_extract_all(text, lit(detector.pattern), 0),
        lambda values: when(
            size(values) > 0,
            let(split(text, detector.pattern), partial(locate_matches, values)),
        ),
    )


def _apply_labelers(candidate: Column) -> Column:
    return array(
        *(coalesce(labeler(candidate), lit(0)) for labeler in LABELERS.values())
    )


def _features(candidate: Column, votes: Column) -> Column:
    """Return the indices of a candidate's active classifier features."""
    normalized = regexp_replace(lower(candidate["value"]), "[0-9]", "0")
    raw_features = (
        lit(""),
        regexp_replace(normalized, r"\p{L}+", "a"),
        regexp_extract(normalized, r"^\p{L}*", 0),
        regexp_extract(reverse(normalized), r"^\p{L}*", 0),
        regexp_extract(lower(candidate["before"]), r"(\p{L}+)\P{L}*\z", 1),
        candidate["after"],
    )
    buckets = (
        pmod(xxhash64(lit(i), candidate["kind"], feature), HASHED_FEATURES)
        for i, feature in enumerate(raw_features)
    )
    vote_features = transform(
        votes,
        lambda vote, i: when(vote == 0, 0).otherwise(
            2 * i + when(vote > 0, 1).otherwise(2)
        ),
    )
    return concat(
        vote_features,
        array(*((_HASHED_FEATURE_OFFSET + bucket).cast("int") for bucket in buckets)),
    )


def _detect_spans(text: Column, model: PiiModel, threshold: float) -> Column:
    weights = number_array(model.weights)

    def score_candidate(candidate: Column) -> Column:
        logit = array_sum(
            transform(
                _features(candidate, _apply_labelers(candidate)), lambda i: weights[i]
            ),
            "double",
        )
        return _select_struct_fields(candidate, _SPAN_FIELDS).withField(
            "probability", 1 / (1 + exp(-logit))
        )

    def drop_nested_spans(spans: Column) -> Column:
        def should_keep(span: Column, max_end: Column) -> Column:
            return span["certain"] | (span["end"] > coalesce(max_end, lit(0)))

        return let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: F.filter(
                spans, lambda span, i: should_keep(span, get(max_ends, i - 1))
            ),
        )

    eligible = F.filter(
        _find_candidates(text),
        lambda candidate: ~candidate["certain"] | candidate["valid"],
    )
    scored = transform(eligible, score_candidate)
    accepted = F.filter(
        scored, lambda span: span["certain"] | (span["probability"] >= threshold)
    )
    return let(sort_array(accepted), drop_nested_spans)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slices by byte, which is O(length); slicing by code point is O(offset)."""

    def build_masked_text(utf8: Column, max_ends: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return substring(utf8, start + 1, end - start).cast("string")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["byte_start"] >= prev_end,
                concat(slice_bytes(prev_end, span["byte_start"]), label),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            slice_bytes(element_at(max_ends, -1), length(utf8)),
        )

    return let(
        make_valid_utf8(text).cast("binary"),
        lambda utf8: let(
            prefix_scan(spans["byte_end"], greatest),
            lambda max_ends: build_masked_text(utf8, max_ends),
        ),
    )


def _select_struct_fields(struct: Column, fields: tuple[str, ...]) -> Column:
    return make_struct(**{field: struct[field] for field in fields})
