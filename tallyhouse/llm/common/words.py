"""Tokenisation of text batches into hashed words."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.common.arrays import flatten_binary
from tallyhouse.llm.common.hashing import PrefixHashes, mix64

_ASCII_WORD_BYTES = np.array(
    [byte < 128 and chr(byte).isalnum() for byte in range(256)]
)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts. A word is a maximal run of letters, digits and combining marks, lowercased.

    The words of text ``i`` range from ``offsets[i]`` to ``offsets[i + 1]``. ``starts`` and ``ends`` index into ``data``,
    the concatenated UTF-8 bytes of the lowercased texts, where text ``i`` begins at ``byte_offsets[i]``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    byte_offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def of_text(self, index: int) -> np.ndarray:
        """Return the word hashes of the text at ``index``."""
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    def character_positions(
        self, text_indices: np.ndarray, byte_positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to character offsets within the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.byte_offsets[text_indices]
        continuation_counts = np.searchsorted(
            continuations, byte_positions
        ) - np.searchsorted(continuations, text_starts)
        return byte_positions - text_starts - continuation_counts


def split_words(texts: pa.Array, stem_chars: int | None = None) -> Words:
    """Tokenise non-null texts. If ``stem_chars`` is set, hash only that many leading characters of each word."""
    data, byte_offsets = flatten_binary(pc.utf8_lower(texts))
    is_word_byte = _word_byte_mask(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    stem_ends = (
        ends
        if stem_chars is None
        else np.minimum(ends, _advance_by_chars(data, starts, stem_chars))
    )
    hashes = mix64(PrefixHashes(data).of(starts, stem_ends - starts))
    return Words(
        hashes, np.searchsorted(starts, byte_offsets), starts, ends, data, byte_offsets
    )


def code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")


def _advance_by_chars(
    data: np.ndarray, byte_positions: np.ndarray, num_chars: int
) -> np.ndarray:
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    char_positions = (
        byte_positions - np.searchsorted(continuations, byte_positions) + num_chars
    )
    return char_positions + np.searchsorted(
        continuations - np.arange(len(continuations)), char_positions, "right"
    )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    mask = _ASCII_WORD_BYTES.take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        characters = code_points(data[non_ascii])
        is_word_char = np.zeros(characters.max() + 1, bool)
        is_word_char[characters] = True
        for character in np.flatnonzero(is_word_char):
            is_word_char[character] = unicodedata.category(chr(character))[0] in "LNM"
        mask[non_ascii] = is_word_char[characters][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
    return mask
