"""Rule-based quality filtering.

A table of thresholds is compiled into a single column expression of built-in functions. Filtering is
therefore one scan with no shuffle, join or Python UDF, and rules can be updated without code changes.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from loadprint.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    let,
    make_struct,
    text_or_empty,
    split_words,
)

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not this are or from at have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
    "es": "de la que el en y a los se del las un por con no una su para es al",
}
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"

# The measures available to rules, as (numerator, optional denominator) count names.
MEASURES = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "exclamation_ratio": ("n_exclamations", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
_NGRAM_SIZE = 3
_MAX_RULES = 1000


class Rule(NamedTuple):
    """A quality rule that fails a document if its ``measure`` is below ``low`` or above ``high``.

    A ratio with a zero denominator passes. A rule with a ``lang`` applies only to documents in that language.
    ``base`` marks the baseline rules that every corpus needs, whose failures are reported separately.
    """

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    lang: str | None = None
    base: bool = False


DEFAULT_RULES = (
    Rule("too_short", "words", low=50, base=True),
    Rule("repeated_phrases", "repeat_word_ratio", high=0.5, base=True),
    Rule("word_length", "mean_word_length", low=3, high=12),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("exclamations", "exclamation_ratio", high=0.3),
    *(
        Rule("few_stop_words", "stop_word_ratio", low=0.02, lang=lang)
        for lang in STOP_WORDS
    ),
    Rule("short_lines", "words_per_line", low=2),
    Rule("repeated_lines", "duplicate_line_ratio", high=0.5),
    Rule("bullet_lines", "bullet_line_ratio", high=0.9),
    Rule("ellipsis_lines", "ellipsis_line_ratio", high=0.3),
)


def rules_from_table(thresholds: DataFrame) -> list[Rule]:
    """Load rules from a table whose column names match the fields of :class:`Rule`."""
    rows = thresholds.select(
        *(name for name in Rule._fields if name in thresholds.columns)
    ).take(_MAX_RULES + 1)
    if len(rows) > _MAX_RULES:
        raise ValueError(f"A threshold table may hold at most {_MAX_RULES} rules")
    return [Rule(**row.asDict()) for row in rows]


def assess_quality(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return each row's ``doc_id``, the counts used by all measures, ``failed_rules``, ``base_failed`` and ``kept``.

    Lines are split on line feeds and counted only if they contain a word. ``n_dup_lines`` counts lines that
    duplicate an earlier one, and ``n_repeat_words`` counts the words in trigrams that occur more than once.

    Each row, including duplicates, is evaluated independently on its full text. A null or empty text has
    zero counts. A value equal to a threshold passes. If ``lang`` is null or missing, only
    language-independent rules apply.
    """
    return docs.select(
        "doc_id", _build_assessment(docs, rules).alias("assessment")
    ).select("doc_id", "assessment.*")


def filter_quality(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, with all their columns."""
    return docs.filter(coalesce(_build_assessment(docs, rules)["kept"], lit(False)))


def _build_assessment(docs: DataFrame, rules: Sequence[Rule]) -> Column:
    if unknown := {rule.measure for rule in rules} - MEASURES.keys():
        raise ValueError(
            f"Unknown measures {sorted(unknown)}; choose from {list(MEASURES)}"
        )
    text = text_or_empty()
    lang = col("lang") if "lang" in docs.columns else lit(None)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def assess(words: Column, lines: Column) -> Column:
        counts = _compute_text_counts(text, words, lines)
        return let(
            make_struct(
                **{name: count.cast("bigint") for name, count in counts.items()}
            ),
            lambda bound_counts: make_struct(
                **{name: bound_counts[name] for name in counts},
                **_evaluate_rules(bound_counts, lang, rules),
            ),
        )

    return let(
        split_words(text),
        lambda words: let(lines, lambda bound_lines: assess(words, bound_lines)),
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column
) -> dict[str, Column]:
    stop_words = sorted(
        {word for lang_words in STOP_WORDS.values() for word in lang_words.split()}
    )
    stop_word_variants = [*stop_words, *map(str.capitalize, stop_words)]
    return {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_exclamations": regexp_count(text, lit("!")),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
        ),
    }


def _evaluate_rules(
    counts: Column, lang: Column, rules: Sequence[Rule]
) -> dict[str, Column]:
    def is_violated(rule: Rule) -> Column:
        numerator, denominator = MEASURES[rule.measure]
        value = (
            try_divide(counts[numerator], counts[denominator])
            if denominator
            else counts[numerator]
        )
        out_of_range = (value < lit(rule.low)) | (value > lit(rule.high))
        return out_of_range if rule.lang is None else out_of_range & (lang == rule.lang)

    def get_failed_rules(rule_subset: Sequence[Rule]) -> Column:
        return array_compact(
            array(*(when(is_violated(rule), rule.name) for rule in rule_subset)).cast(
                "array<string>"
            )
        )

    failed_rules = get_failed_rules(rules)
    return {
        "failed_rules": failed_rules,
        "base_failed": size(get_failed_rules([rule for rule in rules if rule.base]))
        > 0,
        "kept": size(failed_rules) == 0,
    }


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is packed into one integer, with its hash in the high bits and its position in the low bits.
    Sorting these finds the few candidate duplicates quickly. Only those are then compared as text, which
    makes the count exact.
    """
    first_words = F.slice(words, 1, greatest(size(words) - _NGRAM_SIZE + 1, lit(0)))
    packed_keys = transform(
        first_words,
        lambda _, pos: shiftleft(
            xxhash64(*(words[pos + k] for k in range(_NGRAM_SIZE))), 32
        ).bitwiseOR(pos),
    )

    def lookup_ngram(key: Column) -> Column:
        pos = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return make_struct(
            window=concat_ws(" ", F.slice(words, pos + 1, _NGRAM_SIZE)), at=pos
        )

    candidates = transform(
        _find_duplicates_by_key(packed_keys, lambda key: shiftright(key, 32)),
        lookup_ngram,
    )
    return let(
        sort_array(
            _find_duplicates_by_key(candidates, lambda candidate: candidate["window"])[
                "at"
            ]
        ),
        lambda starts: array_sum(
            transform(
                starts, lambda pos, i: least(pos - get(starts, i - 1), lit(_NGRAM_SIZE))
            )
        ),
    )


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. The items must sort by that key first."""

    def filter_to_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_to_duplicates)
