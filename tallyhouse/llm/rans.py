"""Static range asymmetric numeral system (rANS) coding of token blocks (Duda 2013; Giesen 2014).

Token ``i`` of a block is assigned to lane ``i % LANES``, and all lanes are interleaved in one stream of 32-bit words.
A block is divided into segments. Each segment has a checkpoint (the lane states and the stream offset) and a CRC-32
of its tokens, so segments can be decoded independently and in parallel.
"""

import zlib
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.common.arrays import (
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)

PRECISION = 20
LANES = 512
SEGMENT_STEPS = 512
SEGMENT_TOKENS = LANES * SEGMENT_STEPS

_STATE_LOWER_BOUND = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)
_SLOT_BITS = np.uint64(PRECISION)
_SLOT_MASK = np.uint64((1 << PRECISION) - 1)


class CorruptBlockError(ValueError):
    """Raised when a decoded block fails checksum validation."""


class Block(NamedTuple):
    """An encoded token sequence. ``states``, ``positions`` and ``checksums`` have one entry per segment."""

    n_tokens: int
    words: bytes
    states: bytes
    positions: list[int]
    checksums: list[int]


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale token counts to frequencies that sum to ``2**PRECISION``, keeping every nonzero count positive."""
    seen = counts > 0
    free_slots = (1 << PRECISION) - int(seen.sum())
    if free_slots < 0:
        raise ValueError(f"at most {1 << PRECISION} distinct tokens can be coded")
    frequencies = seen + (counts / max(counts.sum(), 1) * free_slots).astype(np.int64)
    frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks using a static frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = counts_to_offsets(frequencies).astype(np.uint64)
        self._token_of_slot = counts_to_group_ids(frequencies).astype("<u4")

    def encode(self, tokens: np.ndarray) -> Block:
        """Encode tokens in reverse so that they decode in their original order."""
        steps = np.concatenate(
            [tokens, np.repeat(tokens[-1:], -len(tokens) % LANES)]
        ).reshape(-1, LANES)
        states = np.full(LANES, _STATE_LOWER_BOUND)
        words, checkpoints = [], []
        for step in reversed(range(len(steps))):
            frequency = self._frequency.take(steps[step])
            renorm_lanes = np.flatnonzero(
                states >= frequency << np.uint64(63 - PRECISION)
            )
            words.append(states[renorm_lanes].astype("<u4").tobytes())
            states[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(states, frequency)
            states = (
                (quotient << _SLOT_BITS)
                + remainder
                + self._first_slot.take(steps[step])
            )
            if step % SEGMENT_STEPS == 0:
                checkpoints.append(states.astype("<u8").tobytes())
        words.reverse()
        positions = counts_to_offsets([len(emitted) // 4 for emitted in words])[
            :-1:SEGMENT_STEPS
        ].tolist()
        return Block(
            len(tokens),
            b"".join(words),
            b"".join(reversed(checkpoints)),
            positions,
            _segment_checksums(tokens),
        )

    def decode(
        self, block: Block, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the tokens in ``[start, stop)``, decoding and verifying only the segments that contain them."""
        stop = block.n_tokens if stop is None else min(stop, block.n_tokens)
        if start >= stop:
            return np.empty(0, "<u4")
        segments = slice(start // SEGMENT_TOKENS, -(-stop // SEGMENT_TOKENS))
        n_skipped = segments.start * SEGMENT_TOKENS
        words = np.frombuffer(block.words + bytes(4), "<u4")
        states = np.frombuffer(block.states, "<u8").reshape(-1, LANES)[segments].ravel()
        positions = np.array(block.positions[segments])
        n_steps = min(SEGMENT_STEPS, -((n_skipped - block.n_tokens) // LANES))
        tokens = np.empty((len(positions), n_steps, LANES), "<u4")
        # Segments decode in lockstep, so a short final segment overruns its end. The extra tokens are truncated below.
        for step in range(n_steps):
            slots = states & _SLOT_MASK
            decoded = self._token_of_slot.take(slots.view(np.int64))
            tokens[:, step] = decoded.reshape(-1, LANES)
            states = (
                self._frequency.take(decoded) * (states >> _SLOT_BITS)
                + slots
                - self._first_slot.take(decoded)
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            word_counts = np.bincount(renorm_lanes // LANES, minlength=len(positions))
            states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | words.take(
                concat_ranges(positions, word_counts), mode="clip"
            )
            positions += word_counts
        tokens = tokens.ravel()[: block.n_tokens - n_skipped]
        if _segment_checksums(tokens) != block.checksums[segments]:
            raise CorruptBlockError("a token block fails its checksum")
        return tokens[start - n_skipped : stop - n_skipped]


def _segment_checksums(tokens: np.ndarray) -> list[int]:
    return [
        zlib.crc32(tokens[i : i + SEGMENT_TOKENS].astype("<u4"))
        for i in range(0, len(tokens), SEGMENT_TOKENS)
    ]
