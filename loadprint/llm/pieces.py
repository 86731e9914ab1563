"""SentencePiece encoding and decoding of DataFrames. Neither requires a shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, lit

from loadprint.llm.piece_model import PieceModel
from loadprint.llm.text_batches import (
    TextKernel,
    unflatten_ids,
    flatten_lists,
    map_texts,
    pack_ids,
)

_LISTS_PER_STEP = 512


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    keep_cols: Sequence[str] = ("doc_id",),
    add_special_tokens: bool = True,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenise each row to match the sentencepiece library, returning ``keep_cols``, ``n_tokens`` and ``ids``.

    Texts are never truncated, and duplicate rows are encoded independently. A null or empty text produces
    only the BOS and EOS ids, if enabled. Empty input produces an empty result.

    :param add_special_tokens: wrap each sequence in the model's BOS and EOS ids
    :param packed: return ``ids`` as one binary value of little-endian unsigned 32-bit integers instead of an array
    :param decoded: decode the ids back to text in the same pass and add it as the ``decoded`` column
    """
    if add_special_tokens and max(model.begin_id, model.end_id) >= len(model.pieces):
        raise ValueError("The model has no begin and end ids")

    def create_kernel() -> TextKernel:
        encode, decode = model.encoder(), model.decoder()

        def encode_batch(texts: pa.LargeBinaryArray) -> list[pa.Array]:
            ids = encode(texts)
            if add_special_tokens:
                ids = _add_bos_eos(ids, model.begin_id, model.end_id)
            columns = [
                ids.value_lengths().cast(pa.int64()),
                pack_ids(ids).cast(pa.binary()) if packed else ids,
            ]
            return [*columns, decode(ids)] if decoded else columns

        return encode_batch

    added_schema = f"n_tokens bigint, ids {'binary' if packed else 'array<int>'}" + (
        ", decoded string" if decoded else ""
    )
    return map_texts(docs, create_kernel, added_schema, keep_cols)


def decode_pieces(
    encoded_df: DataFrame, model: PieceModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` array to match the sentencepiece library, returning ``keep_cols`` and ``text``.

    A null or empty array decodes to an empty string, null elements are skipped, and an id outside the
    vocabulary raises an error.
    """
    schema = encoded_df.select(
        *keep_cols, lit(None).cast("string").alias("text")
    ).schema

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = model.decoder()
        for batch in batches:
            for start in range(0, len(batch), _LISTS_PER_STEP):
                *passthrough_arrays, ids = batch.slice(start, _LISTS_PER_STEP).columns
                yield pa.RecordBatch.from_arrays(
                    [*passthrough_arrays, decode(ids)], schema.names
                )

    return encoded_df.select(
        *keep_cols, array_compact("ids").cast("array<int>").alias("text")
    ).mapInArrow(decode_partition, schema)


def _add_bos_eos(id_lists: pa.ListArray, bos_id: int, eos_id: int) -> pa.ListArray:
    ids, offsets = flatten_lists(id_lists)
    ids_with_bos_eos = np.insert(
        ids, np.repeat(offsets, 2)[1:-1], np.tile([bos_id, eos_id], len(id_lists))
    )
    return unflatten_ids(ids_with_bos_eos, offsets + 2 * np.arange(len(offsets)))
