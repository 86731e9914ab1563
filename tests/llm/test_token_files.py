"""Test token files against full-text encoding with the tokenizers library, and check their Parquet footers."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadprint.llm import queries, word_cache
from loadprint.llm.json_tokenizer import JsonTokenizer
from loadprint.llm.token_files import (
    TokenLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_nulls_first,
    generate_prose,
    collect_sorted_rows,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    *" \n\t\r.,;:!?'aZ0é \u0085  　\x1c漢",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_byte_tokenizer()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizer.encoder()


@pytest.fixture(scope="module")
def library_ids(tokenizer):
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def encode_texts(encoder, texts):
    return encoder(
        pa.array([text.encode() for text in texts], pa.large_binary())
    ).to_pylist()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_encoding_is_correct_after_cache_eviction(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 100)
    for seed in range(3):
        assert encode_texts(encoder, [generate_prose(seed)]) == [
            library_ids(generate_prose(seed))
        ]


def test_other_tokenizer_configs_fall_back_to_full_text_encoding(tokenizer):
    definition = json.loads(tokenizer.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "so.\nthat <|endoftext|>"
    reference_tokenizer = Tokenizer.from_str(json.dumps(definition))
    reference_tokenizer.encode_special_tokens = True
    assert encode_texts(
        JsonTokenizer(json.dumps(definition), True).encoder(), [text]
    ) == [reference_tokenizer.encode(text).ids]


def test_sample_documents_round_trip_in_order(
    spark, data_dir, sample_texts, library_ids
):
    token_ids = {
        doc_id: library_ids(text) + [0] for doc_id, text in sorted(sample_texts.items())
    }
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (i, offset, len(token_ids[i]), zlib.crc32(np.array(token_ids[i], "<u4")))
        for i, offset in zip(token_ids, offsets)
    ]
    assert (
        collect_sorted_rows(queries.token_file_checksums(spark, data_dir)) == expected
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_and_edge_case_round_trip(
    spark, tmp_path, tokenizer, library_ids, encoding, stored_as
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "same id"),
        (3, "same id"),
    ]
    rows += [(i, generate_prose(i)) for i in range(20, 900)]
    layout = TokenLayout(encoding, row_group_bytes=64 << 10, page_rows=8)
    write_token_files(
        create_documents_df(spark, rows), str(tmp_path), tokenizer, 7, layout
    )

    actual = collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    assert sort_nulls_first(row[1:] for row in actual) == sort_nulls_first(
        (i, library_ids(text) + [7]) for i, text in rows
    )
    assert [row[1:2] for row in actual] == sort_nulls_first(row[:1] for row in rows)
    assert [row[0] for row in actual] == list(
        accumulate((len(row[2]) for row in actual[:-1]), initial=0)
    )

    footers = [
        pq.read_metadata(path) for path in (tmp_path / "tokens").glob("*.parquet")
    ]
    chunks = [
        footer.row_group(i).column(5)
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert len(chunks) > len(footers)
    assert all(chunk.has_column_index and chunk.has_offset_index for chunk in chunks)
    assert stored_as in " ".join(
        max(chunks, key=lambda chunk: chunk.num_values).encodings
    )

    token_stream = [token for row in actual for token in row[2]]
    for start, stop in [
        (0, 5),
        (40, len(token_stream) - 1000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (9, 9),
    ]:
        range_df = read_token_range(spark, str(tmp_path), start, stop)
        assert [
            token
            for _, ids in collect_sorted_rows(range_df, "start", "ids")
            for token in ids
        ] == token_stream[start:stop]


def test_reads_use_column_pruning_and_predicate_pushdown(spark, tmp_path, tokenizer):
    write_token_files(
        create_documents_df(spark, [(1, "some text")]), str(tmp_path), tokenizer, 0
    )
    tokens_df = read_token_files(spark, str(tmp_path))
    assert "ids" not in get_physical_plan(
        tokens_df.select("doc_id", "start", "n_tokens")
    )
    assert "EqualTo(doc_id,1)" in get_physical_plan(tokens_df.filter("doc_id = 1"))


def test_reads_empty_corpus_but_rejects_incomplete_write(
    spark, tmp_path, tokenizer, no_docs
):
    write_token_files(no_docs, f"{tmp_path}/empty", tokenizer, 0)
    assert read_token_files(spark, f"{tmp_path}/empty").count() == 0
    (tmp_path / "stopped" / "index").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, f"{tmp_path}/stopped")
