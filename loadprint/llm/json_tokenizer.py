"""Tokenizers in the JSON format of the ``tokenizers`` library."""

import json
import os
import re
import string
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched, chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from loadprint.llm.text_batches import lengths_to_offsets, unflatten_ids, flatten_bytes
from loadprint.llm.word_cache import Encoder, WordCache

_WORDS_PER_CALL = 256
# The byte-level regex never splits between Latin letters, or between a letter and its leading space.
_LETTERS_ONLY_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
_WHITESPACE_CHARS = " \n"
_PUNCTUATION = ".,;:!?"
# The possible final bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LAST_BYTES = [
    *range(0x09, 0x0E),
    0x20,
    *range(0x80, 0x8B),
    0x9F,
    0xA0,
    0xA8,
    0xA9,
    0xAF,
]


@dataclass(frozen=True)
class JsonTokenizer:
    """A tokenizer definition. It is serialized with the tasks, so executors do not need a copy of the file.

    Special tokens that appear literally in the text are encoded as their own ids, unless ``specials_as_text`` is set.
    """

    definition: str
    specials_as_text: bool = False

    @classmethod
    def from_file(cls, path: str, specials_as_text: bool = False) -> "JsonTokenizer":
        return cls(Path(path).read_text(encoding="utf-8"), specials_as_text)

    def encoder(self) -> Encoder:
        """Return a function that encodes texts as token ids, without adding special tokens, truncating or padding."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.specials_as_text

        def encode_texts(texts: pa.LargeBinaryArray) -> pa.ListArray:
            encodings = tokenizer.encode_batch_fast(
                _to_string_list(texts), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

        if not _is_plain_byte_level(json.loads(self.definition)):
            return encode_texts
        return WordCache(
            _build_byte_level_split_table(), _ByteLevelWordEncoder(tokenizer)
        )


class _ByteLevelWordEncoder:
    """Encodes individual words while avoiding most of the library's per-call overhead.

    Letter-only words are passed directly to the BPE model; the rest go through the full tokenizer in batches.
    Token byte lengths are then used to split the ids at word boundaries.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        # Byte-level BPE maps printable bytes to the same code point, and the rest to code points from 256 up.
        is_printable = np.isin(range(256), list(map(ord, ByteLevel.alphabet())))
        self._spelling = np.where(
            is_printable, range(256), 255 + np.cumsum(~is_printable)
        ).astype("<u2")
        lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(added_token.content.encode())
        self._token_bytes = np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )

    def __call__(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        is_alpha = pc.match_substring_regex(
            words.cast(pa.large_string()), _LETTERS_ONLY_PATTERN
        ).to_numpy(False)
        alpha_words = words.filter(is_alpha)
        other_words = words.filter(~is_alpha)
        ids = pa.concat_arrays(
            [
                self._cut(alpha_words, self._by_model(alpha_words)),
                self._cut(other_words, self._by_pattern(other_words)),
            ]
        )
        return ids.take(
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_words) + np.cumsum(~is_alpha)
            )
            - 1
        )

    def _by_model(self, words: pa.LargeBinaryArray) -> Iterable[int]:
        data, offsets = flatten_bytes(words)
        byte_level_words = (
            np.insert(self._spelling[data], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
            .split()
        )
        return map(
            attrgetter("id"),
            chain.from_iterable(map(self._tokenizer.model.tokenize, byte_level_words)),
        )

    def _by_pattern(self, words: pa.LargeBinaryArray) -> Iterable[int]:
        for batch in batched(_to_string_list(words), _WORDS_PER_CALL):
            yield from self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids

    def _cut(
        self, words: pa.LargeBinaryArray, token_ids: Iterable[int]
    ) -> pa.ListArray:
        ids = np.fromiter(token_ids, np.int32)
        return unflatten_ids(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
            ),
        )


def _to_string_list(texts: pa.LargeBinaryArray) -> list[str]:
    return texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def _is_plain_byte_level(definition: dict) -> bool:
    """Check for lossless byte-level BPE with the default pre-tokenizer regex, which word caching requires."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            not (token["lstrip"] or token["rstrip"] or token["single_word"])
            and set(token["content"]).isdisjoint(_WHITESPACE_CHARS + _PUNCTUATION)
            and not re.match(_LETTERS_ONLY_PATTERN, token["content"])
            for token in definition["added_tokens"]
        )
    )


def _build_byte_level_split_table() -> np.ndarray:
    """Flag byte pairs the regex always splits: space or newline after non-whitespace, punctuation after a letter."""
    split_table = np.zeros((256, 256), bool)
    split_table[:, list(_WHITESPACE_CHARS.encode())] = True
    split_table[_WHITESPACE_LAST_BYTES] = False
    split_table[
        np.ix_(list(string.ascii_letters.encode()), list(_PUNCTUATION.encode()))
    ] = True
    return split_table
