"""Apply NumPy and Arrow kernels to texts in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from loadprint.llm.expressions import text_or_empty

SLICE_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

TextKernel = Callable[[pa.LargeBinaryArray], Sequence[pa.Array]]


def map_texts(
    docs: DataFrame,
    kernel_factory: Callable[[], TextKernel],
    kernel_ddl: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Apply a kernel to ``text`` and return ``keep_cols`` followed by the columns declared in ``kernel_ddl``.

    Each task calls ``kernel_factory`` once and passes the kernel complete UTF-8 texts in row order.
    Null texts become empty, and malformed bytes become the Unicode replacement character.

    Spark's default Arrow batch, copied in both the JVM and Python, uses more memory than any kernel here,
    so the session's Arrow batch size is set to ``SLICE_BYTES`` unless it is already configured.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)
    kernel_schema = StructType.fromDDL(kernel_ddl)
    if conflicting_cols := {name.lower() for name in keep_cols} & set(
        kernel_schema.names
    ):
        raise ValueError(
            f"Cannot keep {sorted(conflicting_cols)}: the result has such columns of its own"
        )
    schema = StructType(docs.select(*keep_cols).schema.fields + kernel_schema.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = kernel_factory()
        for batch in batches:
            *passthrough, texts = batch.columns
            texts = texts.cast(pa.large_binary())
            slice_starts = np.flatnonzero(
                np.diff(flatten_bytes(texts)[1][:-1] // SLICE_BYTES, prepend=-1)
            )
            for start, end in pairwise([*slice_starts, len(texts)]):
                columns = [
                    *(column[start:end] for column in passthrough),
                    *kernel(texts[start:end]),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    utf8 = make_valid_utf8(text_or_empty()).cast("binary")
    return docs.select(*keep_cols, utf8.alias(kernel_schema.names[0])).mapInArrow(
        process_batches, schema
    )


def flatten_bytes(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes and their n + 1 offsets."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists' concatenated values and their n + 1 offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def unflatten_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from token ids and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), ids.astype(np.int32, copy=False)
    )


def pack_ids(lists: pa.ListArray) -> pa.LargeBinaryArray:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    ids, offsets = flatten_lists(lists)
    return unflatten_bytes(ids.astype("<u4").view(np.uint8), 4 * offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert n lengths to n + 1 cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
