"""Load SentencePiece BPE models and use them to encode and decode batches of texts."""

import re
import struct
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadprint.llm.merge_rounds import MergeTable
from loadprint.llm.text_batches import (
    lengths_to_offsets,
    unflatten_bytes,
    unflatten_ids,
    flatten_bytes,
    flatten_lists,
)
from loadprint.llm.word_cache import Encoder, WordCache

# SentencePiece piece types, the whitespace marker, and the surface form of the unknown piece.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
SPACE_SIGN = "▁"
UNKNOWN_TEXT = " ⁇ "

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages, respectively.
_PIECE, _TRAINER, _NORMALISER, _DENORMALISER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _BEGIN_ID, _END_ID, _UNKNOWN_TEXT = (
    3,
    24,
    35,
    41,
    42,
    44,
)
_CHARACTER_MAP, _ADD_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A lossless BPE model with byte fallback and no normalisation, as is usual for language models."""

    pieces: tuple[Piece, ...]
    begin_id: int = 1
    end_id: int = 2
    adds_leading_space: bool = True
    unknown_text: str = UNKNOWN_TEXT

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file. Unsupported models are rejected because they would produce incorrect ids."""
        fields = list(_fields(Path(path).read_bytes()))
        trainer, normaliser, denormaliser = (
            dict(_fields(dict(fields).get(field_num, b"")))
            for field_num in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        pieces = tuple(
            Piece(
                piece[_TEXT].decode(),
                *struct.unpack("<f", piece.get(_SCORE, bytes(4))),
                piece.get(_KIND, NORMAL),
            )
            for piece in (
                dict(_fields(value))
                for field_num, value in fields
                if field_num == _PIECE
            )
        )
        unsupported_checks = {
            "is not BPE": trainer.get(_ALGORITHM) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "ends words with their space": trainer.get(_SPACE_AS_SUFFIX),
            "normalises characters": normaliser.get(_CHARACTER_MAP)
            or denormaliser.get(_CHARACTER_MAP),
            "normalises spaces": normaliser.get(_SQUEEZE_SPACES, True)
            or not normaliser.get(_ESCAPE_SPACES, True),
            "has user-defined or unused pieces": any(
                piece.kind in (USER_DEFINED, UNUSED) for piece in pieces
            ),
        }
        if reasons := [
            reason for reason, applies in unsupported_checks.items() if applies
        ]:
            raise ValueError(f"Cannot use {path}: it {' and '.join(reasons)}")
        return cls(
            pieces,
            trainer.get(_BEGIN_ID, cls.begin_id),
            trainer.get(_END_ID, cls.end_id),
            bool(normaliser.get(_ADD_PREFIX, True)),
            trainer.get(_UNKNOWN_TEXT, UNKNOWN_TEXT.encode()).decode(),
        )

    def encoder(self) -> Encoder:
        """Return a function that encodes full texts to token ids, without BOS or EOS ids."""
        word_encoder = _WordEncoder(self.pieces)
        cached_encoder = WordCache(word_encoder.safe_cuts(), word_encoder)
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))

        def encode(texts: pa.LargeBinaryArray) -> pa.ListArray:
            texts = pc.replace_substring(texts, SPACE_SIGN, " ")
            if self.adds_leading_space:
                prefixes = pc.if_else(pc.equal(texts, empty), empty, space)
                texts = pc.binary_join_element_wise(prefixes, texts, empty)
            return cached_encoder(texts)

        return encode

    def decoder(self) -> Callable[[pa.ListArray], pa.StringArray]:
        """Return a function that decodes lists of token ids to texts.

        Control tokens are dropped, and each invalid UTF-8 byte is replaced with U+FFFD.
        """
        kinds = np.array([piece.kind for piece in self.pieces], np.int8)
        surfaces = [self._surface(piece) for piece in self.pieces]
        is_continuation = np.array(
            [b"\x80" <= surface[:1] < b"\xc0" for surface in surfaces]
        )
        # A second copy of the vocabulary holds each piece's surface form at the start of a text.
        prefix = b" " if self.adds_leading_space else b""
        start_surfaces = [
            text.removeprefix(prefix) if kind == NORMAL else text
            for text, kind in zip(surfaces, kinds)
        ]
        replacement_idx = len(surfaces) + len(start_surfaces)
        surface_table = pa.array(
            [*surfaces, *start_surfaces, "�".encode()], pa.large_binary()
        )

        def decode(id_lists: pa.ListArray) -> pa.StringArray:
            ids, offsets = flatten_lists(id_lists)
            if len(ids) and not 0 <= ids.min() <= ids.max() < len(kinds):
                raise ValueError(f"Ids must lie between 0 and {len(kinds) - 1}")
            table_indices = ids.copy()
            is_control = kinds[ids] == CONTROL
            # A control token interrupts a UTF-8 sequence, so a continuation byte after it is invalid.
            after_control = np.flatnonzero(is_control[:-1]) + 1
            table_indices[after_control[is_continuation[ids[after_control]]]] = (
                replacement_idx
            )
            non_control_pos = np.append(np.flatnonzero(~is_control), len(ids))
            text_starts = non_control_pos[
                np.searchsorted(non_control_pos, offsets[:-1])
            ]
            text_starts = text_starts[text_starts < offsets[1:]]
            table_indices[text_starts] = ids[text_starts] + len(kinds)
            data, piece_offsets = flatten_bytes(surface_table.take(table_indices))
            return _decode_utf8(unflatten_bytes(data, piece_offsets[offsets]))

        return decode

    def _surface(self, piece: Piece) -> bytes:
        if piece.kind == BYTE:
            return bytes([_parse_byte_piece(piece)])
        return (
            {UNKNOWN: self.unknown_text, CONTROL: ""}
            .get(piece.kind, piece.text.replace(SPACE_SIGN, " "))
            .encode()
        )


class _WordEncoder:
    """Encodes words. A symbol is a piece id or, for an unknown character, its code point plus the vocabulary size."""

    def __init__(self, pieces: tuple[Piece, ...]) -> None:
        self._size = len(pieces)
        self._ids = {
            p.text.replace(SPACE_SIGN, " "): i
            for i, p in enumerate(pieces)
            if p.kind == NORMAL
        }
        byte_ids = {
            _parse_byte_piece(piece): i
            for i, piece in enumerate(pieces)
            if piece.kind == BYTE
        }
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)])
        self._symbols = np.arange(sys.maxunicode + 1, dtype=np.int32) + self._size
        for text, piece_id in self._ids.items():
            if len(text) == 1:
                self._symbols[ord(text)] = piece_id

        symbols = {
            character: ord(character) + self._size for character in "".join(self._ids)
        } | self._ids
        ranks = np.unique([-piece.score for piece in pieces], return_inverse=True)[
            1
        ].tolist()
        self._table = MergeTable(
            {
                (symbols[text[:split_pos]], symbols[text[split_pos:]]): (
                    ranks[piece_id],
                    piece_id,
                )
                for text, piece_id in self._ids.items()
                for split_pos in range(1, len(text))
                if text[:split_pos] in symbols and text[split_pos:] in symbols
            }
        )

    def safe_cuts(self) -> np.ndarray:
        """Return a mask of byte pairs that no merge can span: character boundaries not found inside any piece."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            b"\xff".join(text.encode() for text in self._ids), np.uint8
        )
        can_split[vocab_bytes[:-1], vocab_bytes[1:]] = False
        return can_split

    def __call__(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        data, byte_offsets = flatten_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        symbols, offsets = self._table.merge(
            self._symbols[code_points],
            lengths_to_offsets(data & 0xC0 != 0x80)[byte_offsets],
        )

        is_unknown = symbols >= self._size
        unknown_code_points = (symbols[is_unknown] - self._size).astype("<u4")
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_code_points, side="right"
        )
        ids = np.repeat(symbols, token_counts)
        fallback_bytes = unknown_code_points.tobytes().decode("utf-32-le").encode()
        ids[ids >= self._size] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return unflatten_ids(ids, lengths_to_offsets(token_counts)[offsets])


def _decode_utf8(byte_strings: pa.LargeBinaryArray) -> pa.StringArray:
    try:
        return byte_strings.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            raw.decode(errors="surrogateescape") for raw in byte_strings.to_pylist()
        )
        return pa.array(
            [re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped], pa.string()
        )


def _parse_byte_piece(piece: Piece) -> int:
    """Parse the value of a byte piece such as ``<0x0A>``."""
    return int(piece.text[1:-1], 16)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` pairs from a serialised Protocol Buffers message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_num, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_num, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += length
            yield field_num, message[pos - length : pos]
