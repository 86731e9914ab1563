"""Test quality rules against reference counts and the sample dataset's labels."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from loadprint.llm import queries
from loadprint.llm.quality import Rule, assess_quality, filter_quality, rules_from_table
from loadprint.storage import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    create_documents_df,
    generate_prose,
    collect_sorted_rows,
)
from tests.support import column, get_physical_plan

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, len(words) < 50 or 100 * n_repeat_words > 50 * len(words)


def test_sample_documents_match_reference_counts_and_labels(
    spark, data_dir, sample_texts
):
    quality_df = queries.quality_verdicts(spark, data_dir)
    assert collect_sorted_rows(quality_df, *BASE_COLUMNS) == [
        (i, *reference_counts(text)) for i, text in sorted(sample_texts.items())
    ]

    labelled_pdf = quality_df.toPandas().merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    assert not (labelled_pdf.base_failed & labelled_pdf.kept).any()
    pass_rates = labelled_pdf[~labelled_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_handles_edge_case_texts_and_empty_input(odd_docs, no_docs):
    assert collect_sorted_rows(assess_quality(odd_docs), *BASE_COLUMNS) == [
        (i, *reference_counts(t or "")) for i, t in enumerate(EDGE_CASE_TEXTS)
    ]
    filtered_df = filter_quality(odd_docs.union(odd_docs.where("doc_id = 13")))
    assert column(filtered_df, "doc_id") == [13, 13, 14, 15]
    assert_columns_untouched(filtered_df, odd_docs)
    assert assess_quality(no_docs).count() == 0


def test_each_rule_flags_violating_text(spark):
    clean_text = generate_prose(0)
    cases = {
        "": clean_text,
        "too_short": generate_prose(0, words=49),
        "repeated_phrases": " ".join([clean_text] * 2),
        "word_length": generate_prose(0, syllables="kalomi nupera sitoka lomipe"),
        "symbols": clean_text.replace(" ", "## "),
        "exclamations": clean_text.replace("a ", "a!! ").replace("o ", "o!! "),
        "few_stop_words": generate_prose(0, stop_word="zzz"),
        "short_lines": clean_text.replace(" ", "\n"),
        "repeated_lines": clean_text + "\nread more" * 9,
        "bullet_lines": "- " + clean_text.replace("\n", "\n- "),
        "ellipsis_lines": clean_text.replace(".", "..."),
    }
    docs_df = create_documents_df(
        spark, [(i, text, "en") for i, text in enumerate(cases.values())]
    )
    for rule_name, failed_rules in zip(
        cases, column(assess_quality(docs_df), "failed_rules", "doc_id")
    ):
        assert rule_name in failed_rules if rule_name else not failed_rules


def test_thresholds_load_from_table_and_are_inclusive(spark):
    rows = [("short", "words", 3.0, None, None), ("long", "words", None, 4.0, "de")]
    thresholds_df = create_small_dataframe(
        spark, rows, "name string, measure string, low double, high double, lang string"
    )
    rules = rules_from_table(thresholds_df)
    texts = [
        ("a b", "de"),
        ("a b c", "de"),
        ("a b c d", "de"),
        ("a b c d e", "de"),
        ("a b c d e", None),
    ]
    docs_df = create_documents_df(spark, [(i, *row) for i, row in enumerate(texts)])
    assert column(assess_quality(docs_df, rules), "failed_rules", "doc_id") == [
        ["short"],
        [],
        [],
        ["long"],
        [],
    ]
    assert filter_quality(docs_df.drop("lang"), rules).count() == 4
    with pytest.raises(ValueError, match="Unknown measures"):
        assess_quality(docs_df, [Rule("typo", "wrods", low=1)])


def test_plan_is_a_projection_without_python_udfs(spark, tiny_dir):
    plan = get_physical_plan(queries.quality_verdicts(spark, tiny_dir))
    assert not re.search("Exchange|Python|Arrow|Generate|Join|Aggregate", plan)
    assert len(re.findall(r"split\(coalesce\(text", plan)) == 1
