"""Helpers for loading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import scan_parquet
from tallyhouse.sources.tables import table_path

TOKENIZER_DIR = "TOKENIZER_DIR"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the following corpus tables, including any extra columns.

    ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and
    ``embeddings`` (vec_id, embedding).
    """
    return scan_parquet(spark, table_path(data_dir, table))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise RuntimeError(f"set {TOKENIZER_DIR} to the folder that holds {name}")
    return os.path.join(directory, name)


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of ``doc_id`` values reserved for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
