"""Store web pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    sha2,
    unhex,
    when,
)

from loadprint.llm.expressions import text_or_empty
from loadprint.llm.warc_records import BLANK_LINE, GZIP_WBITS, resolve_filesystem
from loadprint.operators.skew import skew_aware_lookup_join
from loadprint.storage import create_folder, materialize, scratch_tables

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Percent-encodings for URL characters that would make a header line invalid or ambiguous.
_URL_ESCAPES = {"\r": "%0D", "\n": "%0A", "\t": "%09", " ": "%20"}


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write each row's ``page_id``, ``url`` and ``html`` as a WARC record in a new ``folder``.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the smallest id gets a response record and
    the rest get revisit records. Null html becomes an empty payload, and payloads are never truncated.
    Duplicate rows each get a record of the same type. The header for a null id or url is omitted, and a page
    with a null id is never the target of a revisit. Empty input writes no archives.

    Each partition becomes one archive, with records gzipped individually unless ``gzip_level`` is None.
    Archives are written to a temporary path and renamed when complete; a retried task overwrites its archive.
    The manifest (``file``, ``records``, ``bytes``) is written last, to ``_manifest``, and returned.
    """
    spark = pages.sparkSession
    folder = create_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in batch["record"].to_pylist()
        )
        if (first_record := next(records, None)) is None:
            return
        file_system, path = resolve_filesystem(folder)
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc{'' if gzip_level is None else '.gz'}"
        temp_path = f"{path}/_{file_name}.{uuid.uuid4().hex}.open"
        record_count = 0
        bytes_written = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for record in chain([first_record], records):
                bytes_written += file.write(
                    record
                    if gzip_level is None
                    else zlib.compress(record, gzip_level, GZIP_WBITS)
                )
                record_count += 1
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {"file": [file_name], "records": [record_count], "bytes": [bytes_written]}
        )

    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    with scratch_tables(spark):
        duplicate_digests = rows.groupBy("digest").agg(
            F.min(when(length("payload") >= min_revisit_bytes, col("page_id"))).alias(
                "original"
            ),
            count("*").alias("row_count"),
        )
        duplicate_digests = materialize(
            duplicate_digests.filter("row_count > 1"), "payloads"
        )
        rows = skew_aware_lookup_join(
            rows,
            duplicate_digests,
            ["digest"],
            ["page_id", "url"],
            sizes=duplicate_digests,
        )
        records = rows.select(
            _build_warc_record(captured_at or datetime.now(UTC)).alias("record")
        )
        manifest = records.mapInArrow(
            write_partition, "file string, records bigint, bytes bigint"
        )
        manifest.repartition(1).write.parquet(f"{folder}/_manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/_manifest/*.parquet")


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract response and revisit records from the output of :func:`loadprint.llm.warc_reader.read_warc`.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page id),
    ``payload_bytes``, ``payload_digest`` (hexadecimal SHA-256) and ``payload``. For responses, size and digest
    are computed from the payload. Revisits have a null payload and take the original's size and digest from
    their headers.
    """
    headers = col("headers")
    is_response = headers["warc-type"] == "response"
    content_length = regexp_extract(
        "http_head", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("bigint")
    declared_digest = regexp_substr(
        headers["warc-payload-digest"], lit("(?<=^sha256:)[0-9a-f]{64}$")
    )
    return records.filter(headers["warc-type"].isin("response", "revisit")).select(
        headers["page-id"].try_cast("bigint").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].try_cast("bigint").alias("refers_to"),
        when(is_response, length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        when(is_response, col("payload")).alias("payload"),
    )


def restore_revisits(pages: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload`` from a response with the same digest.

    ``pages`` is the output of :func:`extract_archived_pages`. It is read several times, so it should be
    materialized. Unmatched revisits keep a null payload. Duplicate rows are preserved, and empty input
    returns an empty result. Revisits of a very common payload are distributed across tasks to avoid skew.
    """
    is_revisit = col("record_type") == "revisit"
    join_keys = ["payload_digest"]
    salt_cols = ["page_id", "url"]
    responses = pages.filter(~is_revisit)
    revisits = pages.filter(is_revisit).drop("payload")
    revisit_counts = materialize(
        revisits.groupBy(*join_keys).agg(count("*").alias("row_count")), "revisited"
    )
    originals = skew_aware_lookup_join(
        responses, revisit_counts, join_keys, salt_cols, "left_semi"
    )
    payloads = materialize(
        originals.groupBy(*join_keys).agg(any_value("payload").alias("payload")),
        "originals",
    )
    return responses.unionByName(
        skew_aware_lookup_join(
            revisits, payloads, join_keys, salt_cols, sizes=revisit_counts
        )
    )


def _build_warc_record(captured_at: datetime) -> Column:
    page_id = col("page_id")
    original_id = col("original")
    digest = lower(F.hex("digest"))
    is_revisit = original_id.isNotNull() & ~page_id.eqNullSafe(original_id)
    url = col("url")
    for character, escape in _URL_ESCAPES.items():
        url = replace(url, lit(character), lit(escape))

    http_head = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id, digest, captured_at),
        "WARC-Date": lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha256:"), digest),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original_id, digest, captured_at)
        ),
        "Page-ID": page_id,
        "Refers-To-Page-ID": when(is_revisit, original_id),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_head) + length(body),
    }
    return concat(
        _build_header_block("WARC/1.1", headers), http_head, body, lit(BLANK_LINE)
    )


def _build_header_block(first_line: str, headers: dict[str, Column]) -> Column:
    """Build a header block terminated by a blank line, omitting headers with null values."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(page_id: Column, digest: Column, captured_at: datetime) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(" ", lit(captured_at.isoformat()), page_id, digest))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", r"<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
