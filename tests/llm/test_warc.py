"""Round-trip tests for WARC archives. All pages and the records embedded in them are synthetic."""

import gzip
import random

import pytest

from loadprint.llm import queries, queries_sql
from loadprint.llm.warc_pages import (
    extract_archived_pages,
    restore_revisits,
    write_warc,
)
from loadprint.llm.warc_reader import CorruptArchiveError, read_warc
from loadprint.storage import materialize, create_small_dataframe
from tests.llm.support import sort_nulls_first, collect_sorted_rows
from tests.support import assert_same_rows, run_sql

PAGES_SCHEMA = "page_id bigint, url string, html string, payload string, digest string, original string"


def create_pages_df(spark, rows):
    return create_small_dataframe(
        spark, [(*row, "own", "own", "own") for row in rows], PAGES_SCHEMA
    )


def record_of(content: bytes, length: int | None = None) -> bytes:
    header_template = b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: two\r\n lines\r\ncontent-length: %d\r\n\r\n"
    return (
        header_template % (len(content) if length is None else length)
        + content
        + b"\r\n\r\n"
    )


def test_sample_pages_match_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.warc_round_trip(spark, data_dir),
        run_sql(data_dir, queries_sql.ARCHIVED_PAGES_SQL),
    )


@pytest.mark.parametrize("gzip_level", [None, 0], ids=["plain", "gzip"])
def test_edge_case_pages_revisits_and_nested_records_round_trip(
    spark, tmp_path, gzip_level
):
    nested_records = (record_of(b"inner") * 200).decode()
    rows = [
        (1, None, None, "response", None),
        (2, "http://a.example/", "", "response", None),
        *((i, "http://a.example/", "x" * 99, "response", None) for i in (3, 4)),
        *[(5, "http://a.example/", "é" * 50, "response", None)] * 2,
        *((i, "http://b.example/", "é" * 50, "revisit", 5) for i in (6, 7, None)),
        (
            8,
            "http://a.example/" + "long" * 9000,
            f"\r\n\r\n{nested_records}\0",
            "response",
            None,
        ),
        (9, "http://a.example/", "WARC/1.1\r\n" * 5000, "response", None),
        (
            10,
            "http://a.example/",
            record_of(b"", length=700).decode(),
            "response",
            None,
        ),
        (None, "http://a.example/", "y" * 200, "response", None),
    ]
    archive_dir = f"{tmp_path}/an archive"
    manifest_df = write_warc(
        create_pages_df(spark, [row[:3] for row in rows]),
        archive_dir,
        gzip_level=gzip_level,
    )
    assert [row.records for row in manifest_df.collect()] == [len(rows)]

    records_df = read_warc(spark, archive_dir, split_bytes=7000)
    actual = collect_sorted_rows(
        extract_archived_pages(records_df),
        "page_id",
        "url",
        "payload",
        "record_type",
        "refers_to",
        "payload_bytes",
    )
    payloads = [(row[2] or "").encode() for row in rows]
    assert actual == sort_nulls_first(
        (
            page_id,
            url,
            payload if record_type == "response" else None,
            record_type,
            refers_to,
            len(payload),
        )
        for (page_id, url, _, record_type, refers_to), payload in zip(rows, payloads)
    )
    headers = {
        row.headers.get("page-id"): row.headers
        for row in records_df.select("headers").collect()
    }
    assert (
        headers["6"]["warc-refers-to"]
        == headers["5"]["warc-record-id"]
        != headers["6"]["warc-record-id"]
    )


def test_restores_revisit_payloads(spark, tmp_path, nothing_fits_a_broadcast):
    html_bodies = [
        None,
        "short",
        "short",
        "only" * 50,
        *["common é" * 50] * 30,
        *["lost" * 50] * 2,
    ]
    rows = [
        (page_id, None, html)
        for page_id, html in [
            *enumerate(html_bodies),
            (5, html_bodies[5]),
            (None, html_bodies[5]),
        ]
    ]
    write_warc(create_pages_df(spark, rows), str(tmp_path))
    pages_df = materialize(
        extract_archived_pages(read_warc(spark, str(tmp_path))), "test"
    )
    expected = sort_nulls_first(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    assert (
        collect_sorted_rows(restore_revisits(pages_df), "page_id", "payload")
        == expected
    )

    orphan_id = len(html_bodies) - 1
    assert collect_sorted_rows(
        restore_revisits(pages_df.where(pages_df.page_id == orphan_id)),
        "page_id",
        "payload",
    ) == [(orphan_id, None)]
    assert restore_revisits(pages_df.limit(0)).count() == 0


def test_write_prevents_url_header_injection_and_overwrites(
    spark, tmp_path, nothing_fits_a_broadcast
):
    pages_df = create_pages_df(
        spark, [(1, "http://a.example/\r\nContent-Length: 0", "text")]
    )
    write_warc(pages_df, str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.gz")
    assert b"URI: http://a.example/%0D%0AContent-Length:%200\r\n" in gzip.decompress(
        archive.read_bytes()
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_reads_external_archives_with_nested_archive_payloads(spark, tmp_path):
    rng = random.Random(0)
    nested_archive = gzip.compress(record_of(b"inner")) * 30 + record_of(b"inner") * 30
    payloads = [
        rng.choice([nested_archive, b"", rng.randbytes(3000)]) for _ in range(40)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(map(record_of, payloads)))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record_of(payload), 0) for payload in payloads)
    )
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_text("not an archive")

    records_pdf = (
        read_warc(spark, str(tmp_path), split_bytes=1500)
        .toPandas()
        .sort_values(["file", "offset"])
    )
    assert list(map(bytes, records_pdf.payload)) == payloads * 2
    assert {headers["x-note"] for headers in records_pdf.headers} == {"two lines"}


def test_corrupt_archive_raises_unless_salvage_is_enabled(spark, tmp_path):
    valid_record = record_of(b"good")
    outer_record = record_of(record_of(b"inner") * 3)
    (tmp_path / "cut.warc").write_bytes(valid_record * 2 + outer_record[:-20])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(outer_record)[:-5]
    )
    (tmp_path / "junk.warc").write_bytes(b"junk" + valid_record)
    with pytest.raises(
        CorruptArchiveError,
        match=f"cut.warc has no whole record at byte {2 * len(valid_record)}",
    ):
        read_warc(spark, f"{tmp_path}/cut.warc")
    assert (
        collect_sorted_rows(read_warc(spark, str(tmp_path), salvage=True), "payload")
        == [(b"good",)] * 3
    )


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0
