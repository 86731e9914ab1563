"""Test data and helpers for the corpus tests. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from loadprint.storage import materialize, create_small_dataframe

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = """row own key spread fingerprint component_id shard slot position draw tie n_tokens n_words ids
    kept assessment spans candidate votes rate copies word bucket domain row_count digest payload n_bytes""".split()


def generate_prose(
    seed: int,
    words: int = 120,
    syllables: str = "ka lo mi nu pe ra si to",
    stop_word: str = "the",
) -> str:
    """Generate sentences of synthetic words that pass the quality rules."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    generated_words = [
        stop_word if i % 7 == 3 else "".join(rng.choices(syllable_pool, k=3))
        for i in range(words)
    ]
    return "\n".join(
        " ".join(generated_words[i : i + 20]) + "." for i in range(0, words, 20)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading and   trailing  ",
    "ÉCOLE Straße İstanbul café  no  break\u0085 here\x1c too",
    "漢字かな 🙂🙃 𐍈 \U0010ffff � ﻿ é",
    "nul\0byte ▁sign▁ ▁ <s> </s> <unk> <0x41> a  <|endoftext|> it's we'll.'s",
    "a b c a b c a b c d\nsame line\n\n \nsame line\nsame line\r\n#*$%&|<> !",
    "a" * 70_001,
    " " * 5_003 + "x",
    generate_prose(1),
    generate_prose(1),
    generate_prose(2, words=150_000),
]


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Materialize (doc_id, text[, lang[, source]]) rows as a multi-file table that includes ``CLASHING_COLUMNS``."""
    padded_rows = [(*row, *(None, None)[len(row) - 2 :]) for row in rows]
    docs = create_small_dataframe(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    extra_columns = {name: lit(f"own {name}") for name in CLASHING_COLUMNS}
    return materialize(
        docs.withColumns(
            {"n_chars": length("text").cast("bigint"), **extra_columns}
        ).repartition(3),
        "test",
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (
        tuple(row.values())
        for row in df.select(*columns or df.columns).toArrow().to_pylist()
    )
    return sort_nulls_first(rows)


def sort_nulls_first(rows) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_columns_untouched(result: DataFrame, docs: DataFrame) -> None:
    """Assert that ``result`` preserves the schema of ``docs`` and the original values in ``CLASHING_COLUMNS``."""
    assert result.dtypes == docs.dtypes
    assert collect_sorted_rows(result.select(*CLASHING_COLUMNS).distinct()) == [
        tuple(f"own {name}" for name in CLASHING_COLUMNS)
    ]
