"""Pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language import filter_languages, fit_language_model
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.tables import BYTE_TOKENIZER, load, resolve_tokenizer_path
from tallyhouse.scratch import new_scratch_path
from tallyhouse.session import build_session
from tallyhouse.sources.files import exists, sink_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language ID model on rows labeled with ``lang`` and drop documents in unrecognized languages.

    Documents whose text is null or has no letters are also dropped. If no row has a ``lang``, only those are dropped.
    """
    return filter_languages(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents left empty."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ``doc_id`` in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents contaminated with items from the benchmark table in ``data_dir``."""
    return drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``token_ids`` and whether the tokens decode to the original text."""
    return bpe.encode(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, checkpointing each stage's output to Parquet.

    Outputs are written under ``work_dir``, which defaults to a new directory in shared storage. Pass the
    ``work_dir`` of an interrupted run to resume after its last completed stage.
    """
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = load(spark, data_dir, "documents")
    for name, stage_fn in STAGES:
        path = f"{work_dir}/{name}"
        is_complete = exists(spark, f"{path}/_SUCCESS")
        docs = (
            spark.read.parquet(path)
            if is_complete
            else sink_parquet(stage_fn(spark, docs, data_dir), path)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "work_dir",
        help="shared folder for each stage's result; give the same one to resume",
    )
    args = parser.parse_args()
    tokens = run(build_session("corpus pipeline"), args.data_dir, args.work_dir)
    tokens.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
