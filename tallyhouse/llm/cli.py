"""Command-line interface for the corpus operators. Each command reads Parquet and writes its result with ``--save``."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import cli
from tallyhouse.cli.command import CommandRegistry, option, path
from tallyhouse.llm import bpe, token_store, vector_search
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.line_dedup import LineDedupRule, dedup_lines
from tallyhouse.llm.near_duplicates import Similarity, near_duplicate_classes
from tallyhouse.llm.quality import fit_quality_model, score_quality
from tallyhouse.llm.substring_dedup import dedup_substrings
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyhouse.sources.files import scan_parquet

COMMANDS = CommandRegistry()

_DOCUMENTS = path("--documents", "Parquet with doc_id and text")
_TOKENIZER = path(
    "--tokenizer", "a JSON file of the tokenizers library, on this machine"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print a preview of its result."""
    cli.main(
        argv,
        cli.build_parser(
            "Preparing text corpora for language-model training.", COMMANDS, ()
        ),
    )


@COMMANDS.add(
    _DOCUMENTS,
    path("--trusted", "Parquet with the doc_id of documents known to be good"),
)
def quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score each document's quality."""
    documents = scan_parquet(spark, args.documents)
    return score_quality(
        documents, fit_quality_model(documents, scan_parquet(spark, args.trusted))
    )


@COMMANDS.add(_DOCUMENTS, path("--labels", "Parquet with doc_id and toxic, 0 or 1"))
def toxicity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score each document's toxicity and locate its toxic passages."""
    documents = scan_parquet(spark, args.documents)
    return score_toxicity(
        documents, fit_toxicity_model(documents, scan_parquet(spark, args.labels))
    )


@COMMANDS.add(
    _DOCUMENTS, path("--examples", "Parquet with text and lang to learn from")
)
def language(spark: SparkSession, args: Namespace) -> DataFrame:
    """Identify each document's language."""
    model = fit_language_model(scan_parquet(spark, args.examples))
    return identify_languages(scan_parquet(spark, args.documents), model)


@COMMANDS.add(
    _DOCUMENTS,
    option("--threshold", "least similarity", type=float, default=Similarity.threshold),
)
def near_duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster exact and near-duplicate documents."""
    return near_duplicate_classes(
        scan_parquet(spark, args.documents), Similarity.at(args.threshold)
    )


@COMMANDS.add(
    _DOCUMENTS,
    option(
        "--max-edits",
        "most edits between repeats",
        type=int,
        default=LineDedupRule.max_edits,
    ),
    option(
        "--min-chars",
        "shorter lines go only as exact repeats",
        type=int,
        default=LineDedupRule.min_chars,
    ),
)
def repeated_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence."""
    return dedup_lines(
        scan_parquet(spark, args.documents),
        LineDedupRule(args.max_edits, args.min_chars),
    )


@COMMANDS.add(
    _DOCUMENTS, option("--min-bytes", "least length of a repeat", type=int, default=50)
)
def repeated_substrings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove substrings that already appear in an earlier document."""
    return dedup_substrings(scan_parquet(spark, args.documents), args.min_bytes)


@COMMANDS.add(
    _DOCUMENTS, path("--benchmark", "Parquet with item_id, text and optionally answer")
)
def benchmark_leaks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find documents contaminated with benchmark items."""
    return find_contamination(
        scan_parquet(spark, args.documents), scan_parquet(spark, args.benchmark)
    )


@COMMANDS.add(_DOCUMENTS, _TOKENIZER)
def encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode each document with a byte-level BPE vocabulary."""
    return bpe.encode(scan_parquet(spark, args.documents), args.tokenizer)


@COMMANDS.add(
    _DOCUMENTS,
    _TOKENIZER,
    path("--store", "folder to create"),
    option("--end-id", "the token that ends each document", type=int, required=True),
)
def store_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the documents to a compressed token store and list each document's location."""
    token_store.write_documents(
        scan_parquet(spark, args.documents), args.store, args.tokenizer, args.end_id
    )
    return token_store.read_documents(spark, args.store).drop("token_bytes")


@COMMANDS.add(
    path("--vectors", "Parquet with vec_id and embedding"),
    path("--queries", "Parquet with query_id and embedding"),
    option("--k", "results per query", type=int, default=5),
    option(
        "--scale",
        "factor by which components are turned into integers",
        type=int,
        default=256,
    ),
)
def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the top-k vectors by inner product for each query."""
    vector = vector_search.quantize(F.col("embedding"), args.scale)
    vectors, queries = (
        scan_parquet(spark, source).withColumn("vector", vector)
        for source in (args.vectors, args.queries)
    )
    return vector_search.search(vector_search.build_index(vectors), queries, args.k)
