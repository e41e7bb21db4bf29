"""Per-worker tokenization cache that avoids re-encoding repeated words."""

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from tallyhouse.llm.common.arrays import (
    binary_array,
    flatten_binary,
    counts_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.common.hashing import GOLDEN_RATIO, mix64

SPLIT_CHARACTERS = " \n.,;:!?"


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SEPARATORS = _byte_mask(b" \n")
_SPLIT_BYTES = _byte_mask(SPLIT_CHARACTERS.encode())
_LETTERS = _byte_mask(bytes(byte for byte in range(128) if chr(byte).isalpha()))
# Possible UTF-8 lead bytes of a Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = _byte_mask(b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3")

# The cache key is the piece's bytes padded with 0xFF, which never occurs in UTF-8. Longer pieces are too rare to cache.
_KEY_BYTES = 24
_PADDING_MASKS = (np.arange(_KEY_BYTES) >= np.arange(_KEY_BYTES + 1)[:, None]).astype(
    np.uint8
) * np.uint8(0xFF)
_IDS_PER_SLOT = 4


class PieceCache:
    """Splits texts at guaranteed token boundaries and caches each piece's token ids in a fixed-size hash table.

    Splits occur before the last space or newline preceding a word, and between a letter and a punctuation mark.
    This suits tokenizers that pre-tokenize text into words and whose added tokens contain no ``SPLIT_CHARACTERS``.
    """

    def __init__(
        self,
        encode_piece: Callable[[str], Sequence[int]],
        added_tokens: Iterable[str] = (),
        slots: int = 1 << 21,
    ):
        self._encode_piece = encode_piece
        self._slots = slots
        # Whitespace before an added token is split like trailing whitespace, not like whitespace before a word.
        self._starts_word = ~_WHITESPACE_LEAD_BYTES & ~_byte_mask(
            bytes(token.encode()[0] for token in added_tokens)
        )
        # Each slot holds a key and the span of its token ids. The table is allocated lazily on the worker.
        self._table, self._ids = None, array("i")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if self._table is None or len(self._ids) > _IDS_PER_SLOT * self._slots:
            self._table, self._ids = np.full(
                (self._slots, _KEY_BYTES // 8 + 1), -1
            ), array("i")
        data, text_offsets = flatten_binary(texts)
        piece_offsets = self._cut(data, text_offsets)
        spans = self._places(data, piece_offsets)
        counts = spans & 0xFFFFFFFF
        ids = np.frombuffer(self._ids, np.int32).take(
            concat_ranges(spans >> 32, counts)
        )
        return (
            ids,
            counts_to_offsets(counts)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _cut(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        positions = np.flatnonzero(_SPLIT_BYTES.take(data))
        # The last byte of a text never precedes a word, regardless of how the next text starts.
        before_word = (
            self._starts_word.take(data.take(positions + 1, mode="clip"))
            & ~is_boundary[positions + 1]
        )
        is_boundary[
            positions[
                np.where(
                    _SEPARATORS.take(data[positions]),
                    before_word,
                    _LETTERS.take(data[positions - 1]),
                )
            ]
        ] = True
        return np.flatnonzero(is_boundary)

    def _places(self, data: np.ndarray, piece_offsets: np.ndarray) -> np.ndarray:
        """Return each piece's token id span, packed as ``start << 32 | count``. New pieces evict their slot's entry."""
        lengths = np.diff(piece_offsets)
        padded = np.concatenate([data, _PADDING_MASKS[0]])
        prefixes = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))[
            piece_offsets[:-1]
        ]
        keys = (
            prefixes.view(np.uint8).reshape(-1, _KEY_BYTES)
            | _PADDING_MASKS.take(lengths, 0, mode="clip")
        ).view(np.int64)
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.view(np.uint64).T:
            hashes = hashes * GOLDEN_RATIO + part
        slots = (
            (mix64(hashes) >> np.uint64(32)) * np.uint64(self._slots) >> np.uint64(32)
        ).view(np.int64)

        *cached_keys, spans = self._table.take(slots, axis=0).T
        key_mismatch = np.logical_or.reduce(
            [cached != part for cached, part in zip(cached_keys, keys.T)]
        )
        misses = np.flatnonzero(key_mismatch | (lengths > _KEY_BYTES))
        new_pieces = binary_array(data, piece_offsets).take(misses).dictionary_encode()
        id_offsets = [len(self._ids)]
        for piece in new_pieces.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        ):
            self._ids.extend(self._encode_piece(piece))
            id_offsets.append(len(self._ids))
        spans[misses] = (np.array(id_offsets)[:-1] << 32 | np.diff(id_offsets))[
            new_pieces.indices.to_numpy()
        ]
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        self._table[slots[cacheable]] = np.column_stack(
            [keys[cacheable], spans[cacheable]]
        )
        return spans
