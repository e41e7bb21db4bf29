"""Byte-level BPE encoding and decoding, using a contiguous rank array to select merges.

The vocabulary is loaded from a ``tokenizers`` JSON file, and token ids and decoded text match that library's output.
Only its pre-tokenizer is reused, because letter classification depends on the library's Unicode version.
"""

import heapq
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.common.arrays import (
    binary_array,
    flatten_binary,
    flatten_lists,
    list_array,
)
from tallyhouse.llm.common.frames import sanitize_text, spread
from tallyhouse.llm.common.pieces import SPLIT_CHARACTERS, PieceCache
from tallyhouse.llm.common.tasks import Columns, with_computed_columns

# Visible Latin-1 bytes map to themselves; the rest map, in order, to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

SHORT_WORD_BYTES = 128
_NO_MERGE = 1 << 30
_CHUNK_BYTES = 2 << 20


def encode(
    documents: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each full text into a ``token_ids`` column. Added tokens in the text are encoded as their own ids.

    With ``round_trip``, the same pass adds ``token_bytes`` (the ids as little-endian unsigned 32-bit integers) and
    ``decoded`` (the ids decoded back to text). Null or empty text yields no ids. Rows are not compared or shuffled.
    """
    codec = ByteBpe(tokenizer_path)
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        (codec, PieceCache(codec.encode, codec.added))
    )

    def tokenize(texts: pa.Array) -> Columns:
        worker_codec, cache = broadcast_state.value
        ids, offsets = cache.encode(texts)
        columns = {"token_ids": list_array(ids, offsets)}
        if round_trip:
            columns["token_bytes"] = binary_array(ids.astype("<u4"), offsets)
            columns["decoded"] = worker_codec.decode(ids, offsets)
        return columns

    schema = "token_ids array<int>" + (
        ", token_bytes binary, decoded string" if round_trip else ""
    )
    return with_computed_columns(
        spread(documents), sanitize_text(), tokenize, schema, _CHUNK_BYTES
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, including added tokens, into a ``decoded`` column.

    Null and unknown ids are skipped, a null list yields an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(
        ByteBpe(tokenizer_path)
    )

    def detokenize(id_lists: pa.ListArray) -> Columns:
        ids, offsets = flatten_lists(
            list_array(id_lists.values.fill_null(-1), id_lists.offsets)
        )
        return {"decoded": broadcast_codec.value.decode(ids, offsets)}

    return with_computed_columns(
        encoded, F.coalesce("token_ids", F.array()), detokenize, "decoded string"
    )


class ByteBpe:
    """Byte-level BPE vocabulary and merge ranks. Words and tokens use one printable character per byte."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer(config)
        self.vocabulary = config["model"]["vocab"]
        merges = (
            pair if isinstance(pair, str) else " ".join(pair)
            for pair in config["model"]["merges"]
        )
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self._splitter = ByteLevel(add_prefix_space=False, use_regex=True)

        char_to_byte = {character: byte for byte, character in enumerate(BYTE_ALPHABET)}
        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in self.vocabulary.items()
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in self.added.items()}
        # The last entry is an empty sentinel for unknown ids.
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids."""
        ids = []
        for index, segment in enumerate(self._added_pattern.split(text)):
            if index % 2:
                ids.append(self.added[segment])
                continue
            for word, _ in self._splitter.pre_tokenize_str(segment):
                merge = (
                    merge_by_scanning
                    if len(word) <= SHORT_WORD_BYTES
                    else merge_by_heap
                )
                bounds = merge(word, self.ranks)
                ids += [
                    self.vocabulary[word[start:end]]
                    for start, end in zip(bounds, bounds[1:])
                ]
        return ids

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode a flat id array into one string per pair of adjacent offsets."""
        unknown_id = len(self._spellings) - 1
        data, token_offsets = flatten_binary(
            self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        text_offsets = token_offsets[offsets].tolist()
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]


def merge_by_scanning(word: str, merge_ranks: dict[str, int]) -> list[int]:
    """Return the token boundaries of a word, given the rank of each pair ``"left right"``.

    ``ranks[i]`` is the rank of merging parts ``i`` and ``i + 1``. Each step scans for the leftmost minimum, removes
    the corresponding boundary and updates the two adjacent ranks.
    """
    get_rank = merge_ranks.get
    bounds = list(range(len(word) + 1))
    ranks = [
        get_rank(f"{left} {right}", _NO_MERGE) for left, right in zip(word, word[1:])
    ]
    while ranks and (min_rank := min(ranks)) != _NO_MERGE:
        i = ranks.index(min_rank)
        del bounds[i + 1], ranks[i]
        start, end = bounds[i], bounds[i + 1]
        if i > 0:
            ranks[i - 1] = get_rank(
                f"{word[bounds[i - 1] : start]} {word[start:end]}", _NO_MERGE
            )
        if i < len(ranks):
            ranks[i] = get_rank(
                f"{word[start:end]} {word[end : bounds[i + 2]]}", _NO_MERGE
            )
    return bounds


def merge_by_heap(word: str, merge_ranks: dict[str, int]) -> list[int]:
    """Apply the same merges as :func:`merge_by_scanning`, using a heap to avoid quadratic time on long words."""
    start_to_end = {start: start + 1 for start in range(len(word))}
    end_to_start = {end: start for start, end in start_to_end.items()}
    heap = []

    def push_candidate(boundary: int) -> None:
        if 0 < boundary < len(word):
            start = end_to_start[boundary]
            end = start_to_end[boundary]
            if (
                rank := merge_ranks.get(f"{word[start:boundary]} {word[boundary:end]}")
            ) is not None:
                heapq.heappush(heap, (rank, start, boundary, end))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if start_to_end.get(start) == boundary and start_to_end.get(boundary) == end:
            del start_to_end[boundary], end_to_start[boundary]
            start_to_end[start], end_to_start[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [*start_to_end, len(word)]


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(SPLIT_CHARACTERS)
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "expected a plain byte-level BPE tokenizer, without normalizer, prefix space or word affixes"
        )
