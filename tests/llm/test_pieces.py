"""Tests for SentencePiece encoding and decoding, using the sentencepiece library as the reference."""

import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loadprint.llm import merge_rounds, queries
from loadprint.llm.piece_model import PieceModel
from loadprint.llm.pieces import decode_pieces, encode_pieces
from loadprint.storage import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, collect_sorted_rows
from tests.support import get_physical_plan

FRAGMENTS = [*" ▁\n\tab1.é漢𐍈", "  ", " " * 9, "the", "ing", "==", "--"]
# Control tokens, byte tokens for a space and for partial UTF-8 characters, and pieces with and without spaces.
EDGE_CASE_TOKEN_IDS = [
    0,
    1,
    2,
    35,
    68,
    3 + 0xC3,
    3 + 0xA9,
    3 + 0xE2,
    3 + 0x96,
    3 + 0x81,
    3 + 0xED,
    3 + 0xA0,
    259,
    264,
    28705,
]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.from_file(model_path)


@pytest.fixture(scope="module")
def encoder(model):
    return model.encoder()


@pytest.fixture(scope="module")
def decoder(model):
    return model.decoder()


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
def test_encoding_matches_sentencepiece(encoder, library, texts):
    assert encode_texts(encoder, texts) == [library.encode(text) for text in texts]


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_TOKEN_IDS) | st.integers(0, 31_999), max_size=8
        ),
        max_size=4,
    )
)
def test_decoding_matches_sentencepiece(decoder, library, id_lists):
    assert decoder(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) or "" for ids in id_lists
    ]


@pytest.mark.parametrize("longest", [1, 10_000], ids=["heap", "rounds"])
def test_round_based_and_heap_merges_match_sentencepiece(
    model, library, monkeypatch, longest
):
    monkeypatch.setattr(merge_rounds, "LONGEST_WORD_IN_ROUNDS", longest)
    texts = [
        " " * 1000,
        "ab" * 700,
        "=" * 999,
        "".join(generate_prose(0, 300).replace(".", "").split()),
        generate_prose(1),
    ]
    assert encode_texts(model.encoder(), texts) == [
        library.encode(text) for text in texts
    ]


def test_sample_documents_round_trip_without_shuffle(
    spark, data_dir, sample_texts, library
):
    def compute_length_and_digests(text):
        ids = library.encode(text, add_bos=True, add_eos=True)
        return (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )

    report = queries.sentencepiece_round_trip(spark, data_dir)
    assert "Exchange" not in get_physical_plan(report)
    assert collect_sorted_rows(report) == [
        (doc_id, *compute_length_and_digests(text))
        for doc_id, text in sorted(sample_texts.items())
    ]


def test_edge_case_and_duplicate_rows_round_trip(odd_docs, model, library):
    encoded_df = encode_pieces(odd_docs.union(odd_docs.filter("doc_id = 0")), model)
    texts = [(0, None), *enumerate(EDGE_CASE_TEXTS)]
    expected = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(encoded_df, "doc_id", "ids") == expected
    assert collect_sorted_rows(decode_pieces(encoded_df, model)) == [
        (doc_id, library.decode(ids)) for doc_id, ids in expected
    ]


def test_handles_null_ids_and_empty_tables(spark, no_docs, model):
    encoded_df = create_small_dataframe(
        spark,
        [(None, None), (1, []), (2, [None, 264])],
        "doc_id bigint, ids array<bigint>",
    )
    assert collect_sorted_rows(decode_pieces(encoded_df, model)) == [
        (None, ""),
        (1, ""),
        (2, "a"),
    ]
    assert decode_pieces(encode_pieces(no_docs, model), model).count() == 0


def test_rejects_out_of_range_ids_and_non_bpe_models(decoder, model_path, tmp_path):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        decoder(pa.array([[32_000]]))
    # The appended protobuf field overrides the trainer spec with that of a unigram model.
    (tmp_path / "unigram.model").write_bytes(
        Path(model_path).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="is not BPE"):
        PieceModel.from_file(f"{tmp_path}/unigram.model")
