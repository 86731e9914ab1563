"""End-to-end tests for the corpus pipeline. All texts and email addresses are synthetic."""

import re

import pytest

import corpus_pipeline
from loadprint.llm import queries
from loadprint.llm.pieces import decode_pieces
from loadprint.storage import (
    glob_paths,
    materialize,
    get_shared_folder,
    create_small_dataframe,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    create_documents_df,
    generate_prose,
    collect_sorted_rows,
)
from tests.support import column
from tests.test_executor_loss import losing_shuffle_output


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    german_options = {"syllables": "sch ung keit ver ach", "stop_word": "und"}
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((i, generate_prose(i), "en", "web") for i in range(100, 280)),
        *(
            (i, generate_prose(i, **german_options), "de", None)
            for i in range(300, 340)
        ),
        (400, generate_prose(400, 4000), "en"),
        (401, generate_prose(400, 4000) + " more", "en"),
        *[(402, f"{generate_prose(402, **german_options)} someone@example.com", "de")]
        * 2,
        (None, generate_prose(403, **german_options), None),
    ]
    input_dir = tmp_path_factory.mktemp("planted")
    docs_df = create_documents_df(spark, rows)
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    labels = [(i, 1, 0) for i in range(100, 340, 2)] + [(None, 1, None), (3, None, 0)]
    create_small_dataframe(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{input_dir}/labels.parquet")
    return str(input_dir), docs_df


@pytest.fixture(scope="module")
def stages(spark, planted):
    (input_dir, docs_df), results = planted, []
    for name, stage in corpus_pipeline.STAGES:
        results.append(docs_df := materialize(stage(spark, docs_df, input_dir), name))
    return results


def test_each_stage_produces_expected_output(planted, stages):
    filtered_df, deduplicated_df, redacted_df, mixed_df, encoded_df = stages
    clean_ids = [*range(100, 280), *range(300, 340)]
    assert [i for (i,) in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        13,
        14,
        15,
        *clean_ids,
        400,
        401,
        402,
        402,
    ]
    assert [i for (i,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        13,
        15,
        *clean_ids,
        400,
        402,
    ]

    expected_rows = [
        (i, re.sub(r"\S+@\S+", "[EMAIL]", text))
        for i, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ]
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars") == [
        (i, text, len(text)) for i, text in expected_rows
    ]

    sampled_rows = collect_sorted_rows(mixed_df, "doc_id", "text")
    assert set(sampled_rows) < set(expected_rows) and len(set(sampled_rows)) == len(
        sampled_rows
    )
    assert (
        mixed_df.filter("lang = 'de'").count() == 41
        and 60 < mixed_df.filter("lang = 'en'").count() < 140
    )

    assert (
        collect_sorted_rows(decode_pieces(encoded_df, queries.load_piece_model()))
        == sampled_rows
    )
    assert all(column(encoded_df, "round_trips"))
    for result_df in stages[:-1]:
        assert_columns_untouched(result_df, planted[1])


def test_run_recovers_from_shuffle_loss_and_removes_intermediate_tables(
    spark, planted, stages
):
    table_glob = f"{get_shared_folder(spark)}/*/*"
    paths_before = glob_paths(spark, table_glob)
    with losing_shuffle_output(spark) as lost_outputs:
        result_df = corpus_pipeline.run(spark, planted[0])
    assert lost_outputs and collect_sorted_rows(result_df) == collect_sorted_rows(
        stages[-1]
    )
    assert len(glob_paths(spark, table_glob)) == len(paths_before) + 1


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input(spark, planted, no_docs, stage):
    assert stage(spark, no_docs, planted[0]).toArrow().num_rows == 0
