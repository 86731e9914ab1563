"""Word-level token ID cache that avoids tokenizing the same word repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from loadprint.llm.text_batches import (
    unflatten_bytes,
    unflatten_ids,
    flatten_bytes,
    flatten_lists,
)

CACHE_BYTES = 32 << 20
_NEW_WORDS_BATCH_SIZE = 1 << 14

Encoder = Callable[[pa.LargeBinaryArray], pa.ListArray]


class WordCache:
    """An encoder that splits texts into words and calls ``encode_words`` only on cache misses.

    ``split_table[a, b]`` is true if splitting between bytes a and b never changes a text's token IDs. The
    cache is cleared once it exceeds ``CACHE_BYTES``, which affects performance but not results.
    """

    def __init__(self, split_table: np.ndarray, encode_words: Encoder) -> None:
        self._cuts = split_table.ravel()
        self._encode_words = encode_words
        self._forget()

    def __call__(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = flatten_lists(
            self._ids_of(unflatten_bytes(data, word_offsets))
        )
        return unflatten_ids(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _ids_of(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        # Dictionary indices follow first occurrence, so cached words keep their indices.
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        # Release the hash table's memory; otherwise Arrow's pool retains it and NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
        batch_starts = range(num_cached, len(self._words), _NEW_WORDS_BATCH_SIZE)
        new_ids = (
            self._encode_words(self._words.slice(start, _NEW_WORDS_BATCH_SIZE))
            for start in batch_starts
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(dict_encoded.indices[num_cached:])

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
