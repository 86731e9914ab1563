"""Read WARC archives in parallel by verifying the chain of record boundaries.

Archives have no index, and payloads may contain text that looks exactly like records, so a task that
starts in the middle of a file cannot know where the first real record begins.

1. Tasks scan byte ranges ("splits") and emit every candidate record with the offset of its successor.
2. Pointer jumping finds the records reachable from the start of each file. Each task first computes the
   offset where each candidate's chain exits the split. Joins then jump across splits, doubling the stride
   each round, on about one row per split.
3. Tasks read the records in the reachable ranges. WARC magic bytes inside a payload are never reached.

Only offsets are shuffled. Executors open the files with Arrow, which reads local, HDFS, S3, GCS and Azure paths.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadprint.llm.components import find_roots
from loadprint.llm.warc_records import ArchiveRange, resolve_filesystem
from loadprint.operators.skew import broadcast_if_small, spread
from loadprint.storage import materialize, scratch_tables

SPLIT_BYTES = 8 << 20
_CANDIDATES_SCHEMA = "file string, offset bigint, successor bigint, exit bigint"
_RECORDS_SCHEMA = "file string, offset bigint, headers map<string, string>, http_head string, payload binary"
_BATCH_BYTES = 4 << 20


class CorruptArchiveError(ValueError):
    """Raised when records do not form an unbroken chain from the start of a file to its end."""


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    salvage: bool = False,
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files at a path or glob pattern.

    The columns are ``file``, ``offset``, ``headers`` (keyed by lowercase name), ``http_head`` and ``payload``.
    A record may be longer than a split. Empty files and folders produce no records. A truncated or corrupt
    file raises :class:`CorruptArchiveError`; with ``salvage``, the records before the corruption are returned.
    """
    file_listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    with scratch_tables(spark) as persist_result:
        files = materialize(
            file_listing.select(col("path").alias("file"), "length").where(
                "length > 0"
            ),
            "archives",
        )
        splits = files.withColumn(
            "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
        )
        splits = splits.select(
            "file", "start", least(col("start") + split_bytes, "length").alias("end")
        )
        candidates = materialize(
            spread(splits, "file", "start").mapInArrow(_scan, _CANDIDATES_SCHEMA),
            "candidates",
        )
        max_splits = math.ceil(
            (files.agg(F.max("length")).first()[0] or 1) / split_bytes
        )
        reachable_ranges = persist_result(
            find_reachable_ranges(candidates, max_splits), "stretches"
        )
        if not salvage:
            _validate_record_chains(files, reachable_ranges)

    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_uri, archive in _iter_archive_ranges(batches):
            rows, buffered_bytes = [], 0
            for offset, record in archive.records():
                rows.append({"file": file_uri, "offset": offset, **record._asdict()})
                buffered_bytes += len(record.payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return spread(reachable_ranges, "file", "start").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def find_reachable_ranges(candidates: DataFrame, max_chain_length: int) -> DataFrame:
    """Return the byte ranges (``file``, ``start``, ``end``) reachable from offset 0 by following exit offsets."""
    entry_offsets = candidates.select(
        "file", explode(array(lit(0), "exit")).alias("offset")
    ).distinct()
    hops = candidates.join(
        broadcast_if_small(materialize(entry_offsets, "entries")),
        ["file", "offset"],
        "left_semi",
    )
    hops = hops.select(
        "file",
        "offset",
        "exit",
        col("exit").alias("jump"),
        (col("offset") == 0).alias("reached"),
    )
    # After r rounds the first 2^r hops of every chain are reached, and each jump spans 2^r hops.
    for _ in range(math.ceil(math.log2(max_chain_length))):
        hops = materialize(hops, "hops")
        next_jumps = hops.select(
            "file", col("offset").alias("jump"), col("jump").alias("further")
        )
        reached_offsets = hops.where("reached").select(
            "file", col("jump").alias("offset"), lit(True).alias("landed")
        )
        hops = (
            hops.join(next_jumps, ["file", "jump"], "left")
            .join(reached_offsets.distinct(), ["file", "offset"], "left")
            .withColumns(
                {
                    "jump": coalesce("further", "jump"),
                    "reached": coalesce("landed", "reached"),
                }
            )
            .drop("further", "landed")
        )
    return hops.where("reached").select(
        "file", col("offset").alias("start"), col("exit").alias("end")
    )


def _validate_record_chains(files: DataFrame, reachable_ranges: DataFrame) -> None:
    end_offsets = files.join(
        reachable_ranges.groupBy("file").agg(F.max("end").alias("end")), "file", "left"
    ).fillna(0)
    if corrupt := end_offsets.where("end != length").first():
        raise CorruptArchiveError(
            f"{corrupt.file} has no whole record at byte {corrupt.end} of {corrupt.length}"
        )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_uri, archive in _iter_archive_ranges(batches):
        if candidates := list(archive.candidates()):
            offsets, successors = np.array(candidates, np.int64).T
            next_indices = np.searchsorted(offsets, successors).clip(
                max=len(candidates) - 1
            )
            tail_indices = find_roots(
                np.where(
                    offsets[next_indices] == successors,
                    next_indices,
                    np.arange(len(candidates)),
                )
            )
            yield pa.record_batch(
                [
                    pa.repeat(file_uri, len(candidates)),
                    offsets,
                    successors,
                    successors[tail_indices],
                ],
                names=["file", "offset", "successor", "exit"],
            )


def _iter_archive_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, ArchiveRange]]:
    for batch in batches:
        for row in batch.to_pylist():
            file_system, path = resolve_filesystem(row["file"])
            with file_system.open_input_file(path) as file:
                yield row["file"], ArchiveRange(file, row["start"], row["end"])
