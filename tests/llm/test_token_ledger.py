"""Test incremental token totals against a full recount of the corpus after each batch."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadprint.llm import queries
from loadprint.llm.token_ledger import TokenLedger, count_tokens
from loadprint.sources import batches
from loadprint.storage import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, sort_nulls_first, collect_sorted_rows
from tests.support import counting_rows

COUNTS_SCHEMA = "doc_id bigint, source string, lang string, tokenizer_version string, n_bytes bigint, n_tokens bigint"


def reference_totals(rows):
    groups = {}
    for _, *group_key, n_bytes, n_tokens in rows:
        groups.setdefault(tuple(group_key), []).append((1, n_bytes, n_tokens))
    return sort_nulls_first(
        (*group_key, *map(sum, zip(*counts))) for group_key, counts in groups.items()
    )


def test_token_counts_match_reference_for_each_tokenizer(odd_docs, no_docs):
    tokenizers = {
        "bytes": queries.load_byte_tokenizer(),
        "pieces": queries.load_piece_model(),
    }
    byte_tokenizer = Tokenizer.from_str(tokenizers["bytes"].definition)
    piece_tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    )
    expected = [
        (
            i,
            None,
            None,
            len(text.encode()),
            version,
            len(reference_tokenizer.encode(text)),
        )
        for i, text in enumerate(text or "" for text in EDGE_CASE_TEXTS)
        for version, reference_tokenizer in (
            ("bytes", byte_tokenizer),
            ("pieces", piece_tokenizer),
        )
    ]
    assert collect_sorted_rows(count_tokens(odd_docs, tokenizers)) == expected
    assert count_tokens(no_docs, tokenizers).count() == 0


def test_totals_reflect_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "FOLDERS_PER_MERGE", 2)
    rng, corpus = random.Random(1), []
    for batch_id in range(4):
        choices = (
            [None, *range(25)],
            ["web", "books", None],
            ["en", None],
            ["v1", "v2", None],
            range(99),
            range(30),
        )
        counts = [tuple(map(rng.choice, choices)) for _ in range(30)]
        counts.append(counts[0])
        deleted_ids = [*rng.sample(range(30), 6), None]
        upsert_keys = {(row[0], row[3]) for row in counts}
        corpus = [
            row
            for row in corpus
            if row[0] is None
            or not (row[0] in deleted_ids or (row[0], row[3]) in upsert_keys)
        ]
        corpus += counts

        ledger = TokenLedger(spark, str(tmp_path))
        deleted_df = create_small_dataframe(spark, zip(deleted_ids * 2), "doc_id int")
        assert ledger.commit(
            batch_id, create_small_dataframe(spark, counts, COUNTS_SCHEMA), deleted_df
        )
        assert collect_sorted_rows(ledger.totals()) == reference_totals(corpus)


def test_commit_is_idempotent_across_retries_and_interruptions(
    spark, tmp_path, monkeypatch
):
    initial_df, updated_df = (
        create_small_dataframe(
            spark, [(1, "web", "en", "v1", 9, n_tokens)], COUNTS_SCHEMA
        )
        for n_tokens in (5, 7)
    )
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().count() == 0
    assert ledger.commit(0, initial_df) and not ledger.commit(0, initial_df)

    def raise_interrupted(self):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TokenLedger, "_unposted_entries", raise_interrupted)
        ledger.commit(1, updated_df)
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "v1", 1, 9, 7)]
    assert not ledger.commit(1, updated_df) and not ledger.commit(0, initial_df)
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "v1", 1, 9, 7)]

    with pytest.raises(ValueError, match="next batch is 2"):
        ledger.commit(3, initial_df)
    assert ledger.commit(2, initial_df.limit(0)) and ledger.commit(
        3, deleted=initial_df
    )
    assert ledger.totals().count() == 0


def test_commit_with_sparse_ids_avoids_full_history_scan(spark, tmp_path):
    def create_counts_df(ids_df, n_tokens):
        return ids_df.selectExpr(
            "id doc_id",
            "'web' source",
            "'en' lang",
            "'v1' tokenizer_version",
            "1 n_bytes",
            f"{n_tokens} n_tokens",
        )

    history_size = 600_000
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(0, create_counts_df(spark.range(history_size), 2))
    updated_ids = [3, history_size // 2]
    inserted_ids = [*range(history_size, history_size + 300), -(1 << 63), (1 << 63) - 1]
    upserts_df = create_counts_df(
        create_small_dataframe(spark, zip(updated_ids + inserted_ids), "id bigint"), 5
    )
    with counting_rows(spark) as row_counts:
        ledger.commit(
            1,
            upserts_df,
            create_small_dataframe(spark, [(history_size // 5,)], "doc_id bigint"),
        )
    assert (
        row_counts["read"] < 0.03 * history_size
        and row_counts["shuffled"] < 0.005 * history_size
    )

    n_changed = len(updated_ids + inserted_ids)
    n_unchanged = history_size - len(updated_ids) - 1
    n_docs = n_changed + n_unchanged
    assert collect_sorted_rows(ledger.totals()) == [
        ("web", "en", "v1", n_docs, n_docs, 5 * n_changed + 2 * n_unchanged)
    ]
