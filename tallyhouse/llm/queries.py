"""Predefined queries that run each corpus operator on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, token_store, vector_search
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.near_duplicates import near_duplicate_classes
from tallyhouse.llm.quality import fit_quality_model, score_quality
from tallyhouse.llm.substring_dedup import dedup_substrings
from tallyhouse.llm.tables import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    held_out,
    load,
    resolve_tokenizer_path,
)
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyhouse.scratch import new_scratch_path


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, using the positive labels outside the held-out set for training."""
    documents = load(spark, sf_dir, "documents")
    trusted = load(spark, sf_dir, "labels").filter(
        (F.col("quality") == 1) & ~held_out()
    )
    return _select_predictions(
        score_quality(documents, fit_quality_model(documents, trusted)), 0.5
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, training on the labels outside the held-out set."""
    documents = load(spark, sf_dir, "documents")
    model = fit_toxicity_model(
        documents, load(spark, sf_dir, "labels").filter(~held_out())
    )
    return _select_predictions(
        score_toxicity(documents, model), 0.7, "p_value", "passages"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and whether it is the representative to keep."""
    classes = near_duplicate_classes(load(spark, sf_dir, "documents"))
    return classes.select(
        "doc_id",
        "class_id",
        F.col("doc_id").eqNullSafe(F.col("class_id")).alias("keep"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document after removing lines within two edits of an earlier line."""
    cleaned = dedup_lines(load(spark, sf_dir, "documents"))
    n_removed = (F.col("n_exact") + F.col("n_near")).alias("n_removed")
    return cleaned.select(
        "doc_id", "n_lines", n_removed, "n_exact", "n_near", "removed_lines", "text"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of byte-level BPE tokens, with digests of its ids and of the text they decode to."""
    encoded = bpe.encode(
        load(spark, sf_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset, token count and checksum."""
    path = new_scratch_path(spark, "token-store")
    token_store.write_documents(
        load(spark, sf_dir, "documents"),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    stored = token_store.read_documents(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantized inner product, excluding self-matches."""
    vector = vector_search.quantize(F.col("embedding"), 256).alias("vector")
    vectors = load(spark, sf_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return vector_search.search(
        vector_search.build_index(vectors), queries, k=5, exclude_own=True
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and the supporting matches."""
    checked = find_contamination(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )
    return checked.select(
        "doc_id", "contaminated", F.size("leaks").cast("long").alias("n_items"), "leaks"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language, training on the documents outside the held-out set."""
    documents = load(spark, sf_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remaining text."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return dedup_substrings(load(spark, sf_dir, "documents")).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_cols
    )
