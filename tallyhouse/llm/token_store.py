"""Storage for a corpus as one compressed stream of token ids, with parallel reads and writes.

A store is a directory of three Parquet tables, so Spark's output committer protects it against executor failures:

- ``blocks``: the documents in ascending ``doc_id`` order as independent :mod:`~tallyhouse.llm.rans` blocks, each with
  the ids and lengths of its documents, its partition id (``part``) and its token ``offset`` in that partition;
- ``parts``: the start offset of each partition in the global stream;
- ``frequencies``: the frequency table shared by all blocks. It is written last and marks the store as complete.
"""

import codecs
import json
import math
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from tallyhouse.llm.bpe import BYTE_ALPHABET
from tallyhouse.llm.common.arrays import (
    binary_array,
    flatten_binary,
    flatten_lists,
    list_array,
    counts_to_offsets,
)
from tallyhouse.llm.common.frames import sanitize_text, spread
from tallyhouse.llm.common.pieces import SPLIT_CHARACTERS, PieceCache
from tallyhouse.llm.common.tasks import (
    Columns,
    chunks,
    map_partitions,
    numpy_columns,
    sum_arrays,
    with_computed_columns,
)
from tallyhouse.llm.rans import Block, RansCoder, normalize_frequencies
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import temporary_folder

_BLOCKS_SCHEMA = (
    "part int, offset long, doc_ids array<long>, doc_lengths array<int>, "
    "n_tokens long, words binary, states binary, positions array<long>, checksums array<long>"
)
_PARTS_SCHEMA = "part int, part_start long"
_FREQUENCIES_SCHEMA = "token int, frequency int"
_BLOCKS_PER_PART = 8
_CHUNK_BYTES = 2 << 20

# Normalization and pre-tokenization steps of a word-level tokenizer: lowercase, split into words, digits and
# punctuation, drop whitespace, and map each byte to one character.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Matches one word of Latin-1 and Russian letters, which are already NFC-normalized and have simple lowercase mappings.
_PLAIN_WORD_PATTERN = re.compile("[ \n]?([A-Za-zÀ-ÖØ-öø-ÿА-яЁё]+)")


def write_documents(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 20,
) -> None:
    """Tokenize each full text with the ``tokenizers`` library, append ``end_id``, and write a new store at ``path``.

    A null or empty text is stored as just ``end_id``. See :func:`write_tokens` for ordering and duplicate handling.
    """
    tokenizer = _LibraryTokenizer(tokenizer_path)
    id_limit = max(tokenizer.id_limit, end_id + 1)
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize(texts: pa.Array) -> Columns:
        ids, offsets = broadcast_tokenizer.value.encode(texts)
        ids_with_eos = np.insert(
            ids.astype(token_id_dtype(id_limit)), offsets[1:], end_id
        )
        return {"tokens": binary_array(ids_with_eos, offsets + np.arange(len(offsets)))}

    texts = spread(documents.select("doc_id", "text"))
    tokenized = with_computed_columns(
        texts, sanitize_text(), tokenize, "tokens binary", _CHUNK_BYTES
    )
    write_tokens(tokenized, path, id_limit, block_tokens)


def write_tokens(
    tokenized: DataFrame, path: str, id_limit: int, block_tokens: int = 1 << 20
) -> None:
    """Write the ``doc_id`` and ``tokens`` columns to a new store at ``path``.

    ``tokens`` holds ids below ``id_limit``, packed as :func:`token_id_dtype`. Every row is stored, including
    duplicates. Rows are sorted by ``doc_id`` with nulls first, and ties are broken by the hash of their tokens.
    A block holds whole documents totalling at most ``block_tokens`` tokens, or a single longer document.
    """
    spark = tokenized.sparkSession
    dtype = token_id_dtype(id_limit)
    df = tokenized.select(
        F.col("doc_id").cast("long"), F.coalesce("tokens", F.lit(b"")).alias("tokens")
    )

    def count_tokens(chunk: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            flatten_binary(chunk["tokens"])[0].view(dtype), minlength=id_limit
        )

    with temporary_folder(spark, "tokens") as staging_dir:
        df.write.parquet(staging_dir, compression="zstd")
        df = spark.read.schema(df.schema).parquet(staging_dir)
        counts = sum_arrays(df.select("tokens"), count_tokens, id_limit, np.int64)
        frequencies = normalize_frequencies(counts)
        n_partitions = max(
            math.ceil(counts.sum() / (block_tokens * _BLOCKS_PER_PART)),
            spark.sparkContext.defaultParallelism,
        )
        sort_keys = ["doc_id", F.xxhash64("tokens")]
        sorted_df = df.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        blocks = map_partitions(
            sorted_df,
            lambda batches: _encode_part(batches, frequencies, dtype, block_tokens),
            _BLOCKS_SCHEMA,
        )
        blocks.write.parquet(f"{path}/blocks", compression="none")

    sizes = (
        _table(spark, path, "blocks", _BLOCKS_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    partition_ids, sizes = numpy_columns(
        sizes.toArrow().sort_by("part"), "part", "size"
    )
    _write_index(
        spark,
        f"{path}/parts",
        _PARTS_SCHEMA,
        {"part": partition_ids, "part_start": counts_to_offsets(sizes)[:-1]},
    )
    _write_index(
        spark,
        f"{path}/frequencies",
        _FREQUENCIES_SCHEMA,
        {"token": np.arange(id_limit), "frequency": frequencies},
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return each stored ``doc_id`` with its ``start`` offset in the stream, ``n_tokens`` and ``token_bytes``.

    ``token_bytes`` holds the token ids as little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    blocks, frequencies = _open_store(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        coder = RansCoder(frequencies)
        for row, block in _iter_blocks(batches):
            offsets = counts_to_offsets(row["doc_lengths"])
            yield {
                "doc_id": row["doc_ids"],
                "start": row["start"] + offsets[:-1],
                "n_tokens": row["doc_lengths"],
                "token_bytes": binary_array(coder.decode(block), offsets),
            }

    return map_partitions(
        blocks, decode, "doc_id long, start long, n_tokens long, token_bytes binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Return the tokens in ``[start, stop)`` as one ``(start, token_ids)`` row per overlapping block.

    Decoding begins at the nearest checkpoint, and files of other partitions are pruned using Parquet statistics.
    """
    blocks, frequencies = _open_store(spark, path)
    overlapping_blocks = blocks.filter(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    first_partition, last_partition = overlapping_blocks.agg(
        F.min("part"), F.max("part")
    ).first()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        coder = RansCoder(frequencies)
        for row, block in _iter_blocks(batches):
            read_start = max(start, row["start"])
            ids = coder.decode(block, read_start - row["start"], stop - row["start"])
            yield {
                "start": [read_start],
                "token_ids": list_array(ids, np.array([0, len(ids)])),
            }

    overlapping_blocks = overlapping_blocks.filter(
        F.col("part").between(first_partition, last_partition)
    )
    return map_partitions(
        overlapping_blocks, decode, "start long, token_ids array<int>"
    )


def token_id_dtype(id_limit: int) -> np.dtype:
    """Return the little-endian unsigned dtype (16 or 32 bits) used to pack token ids below ``id_limit``."""
    return np.dtype("<u2" if id_limit <= 1 << 16 else "<u4")


class _LibraryTokenizer:
    """Wraps a ``tokenizers`` tokenizer and caches per-word encodings when that does not change the token ids."""

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_limit = max(self._tokenizer.get_vocab().values()) + 1
        self._cache = (
            PieceCache(self._encode_piece)
            if _is_word_level(json.loads(config_json))
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if self._cache is not None:
            return self._cache.encode(texts)
        return flatten_lists(
            pa.array(map(self._encode_text, texts.to_pylist()), pa.list_(pa.int32()))
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_piece(self, piece: str) -> list[int]:
        """Encode a piece. Plain words bypass the library's preprocessing, which takes two thirds of its runtime."""
        if not (word_match := _PLAIN_WORD_PATTERN.fullmatch(piece)):
            return self._encode_text(piece)
        byte_level_word, _ = codecs.charmap_decode(
            word_match[1].lower().encode(), "strict", BYTE_ALPHABET
        )
        return [token.id for token in self._model.tokenize(byte_level_word)]

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model


def _is_word_level(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and not any(
            token["single_word"]
            or token["content"].isalpha()
            or set(token["content"]) & set(SPLIT_CHARACTERS)
            for token in config["added_tokens"]
        )
    )


def _encode_part(
    batches: Iterator[pa.RecordBatch],
    frequencies: np.ndarray,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[Columns]:
    coder, partition_id, offset = (
        RansCoder(frequencies),
        TaskContext.get().partitionId(),
        0,
    )
    for chunk in chunks(batches, block_tokens * dtype.itemsize):
        data, byte_offsets = flatten_binary(chunk["tokens"])
        block = coder.encode(data.view(dtype))
        index = {
            "doc_ids": chunk["doc_id"].to_pylist(),
            "doc_lengths": (np.diff(byte_offsets) // dtype.itemsize).tolist(),
        }
        yield {
            name: [value]
            for name, value in {
                "part": partition_id,
                "offset": offset,
                **index,
                **block._asdict(),
            }.items()
        }
        offset += block.n_tokens


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block]]:
    for chunk in chunks(batches):
        for row in chunk.to_pylist():
            yield row, Block(*(row[field] for field in Block._fields))


def _open_store(spark: SparkSession, path: str) -> tuple[DataFrame, np.ndarray]:
    """Return the blocks, each with its ``start`` offset in the global stream, and the frequency table."""
    frequencies = (
        _table(spark, path, "frequencies", _FREQUENCIES_SCHEMA)
        .toArrow()
        .sort_by("token")["frequency"]
        .to_numpy()
    )
    blocks = lookup_join(
        _table(spark, path, "blocks", _BLOCKS_SCHEMA),
        _table(spark, path, "parts", _PARTS_SCHEMA),
        ["part"],
    )
    return (
        blocks.withColumn("start", F.col("part_start") + F.col("offset")),
        frequencies,
    )


def _table(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{name}")


def _write_index(spark: SparkSession, path: str, schema: str, columns: Columns) -> None:
    """Write a metadata table (one row per partition or token id) as a single Parquet file."""
    spark.createDataFrame(pa.table(columns), schema).coalesce(1).write.parquet(path)
