"""Language identification: a recurrent network classifies every byte, and the predictions are pooled per document."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import gru
from tallyhouse.llm.common.arrays import (
    flatten_binary,
    list_array,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
)
from tallyhouse.llm.common.frames import (
    hash_fraction,
    filter_by_operator,
    sanitize_text,
    spread,
)
from tallyhouse.llm.common.tasks import Columns, with_computed_columns

UNDETERMINED = "und"
WINDOW_BYTES = 64
MAX_LANGUAGES = 512
_BATCH_WINDOWS = 512
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and its labels. ``network`` is None if there was no training data."""

    languages: tuple[str, ...]
    network: gru.BiGru | None


def fit_language_model(
    training_data: DataFrame,
    max_windows: int = 16_384,
    hidden_size: int = 16,
    steps: int = 250,
) -> LanguageModel:
    """Train a language classifier on the rows that have both ``text`` and ``lang``.

    Training uses at most ``max_windows`` distinct windows of ``WINDOW_BYTES``, sampled by hash across the full
    length of all texts and stratified to give each language an equal share.
    """
    content = sanitize_text().cast("binary").alias("content")
    texts = training_data.select("lang", content).filter(
        F.col("lang").isNotNull() & (F.length("content") > 0)
    )
    texts = texts.withColumn("seed", F.xxhash64("content"))
    window_count = F.ceil(F.length("content") / WINDOW_BYTES)
    language_stats = (
        texts.groupBy("lang")
        .agg(F.sum(window_count), F.min("seed"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    if not language_stats:
        return LanguageModel((), None)
    languages, window_totals, min_seeds = zip(*sorted(language_stats))

    label = F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1
    sample_fraction = F.lit(
        [max_windows / len(languages) / total for total in window_totals]
    )[label]
    starts = F.explode(F.sequence(F.lit(1), F.length("content"), F.lit(WINDOW_BYTES)))
    # Guarantee one window per language: duplicates are sampled together, so a language made of them could get none.
    always_include = F.col("seed").isin(*min_seeds) & (F.col("start") == 1)
    sample = (
        texts.select(
            "content", label.alias("label"), sample_fraction.alias("chance"), "seed"
        )
        .withColumn("start", starts)
        .filter((hash_fraction("seed", "start") < F.col("chance")) | always_include)
        .select(
            "label",
            F.substring("content", F.col("start"), WINDOW_BYTES).alias("window"),
        )
        .distinct()
        .orderBy(F.xxhash64("window", "label"))
        .limit(max_windows)
        .toArrow()
    )
    data, offsets = flatten_binary(sample["window"].combine_chunks())
    windows = _extract_windows(data, offsets[:-1], offsets[1:])
    return LanguageModel(
        languages,
        gru.train(
            windows, sample["label"].to_numpy(), len(languages), hidden_size, steps
        ),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean per-byte probability, and that mean as ``score``.

    Texts are processed in windows and never truncated. Ties go to the language that sorts first. Texts that are
    null or contain no letters get ``und`` and a score of 0, as do all texts if the model has no languages.
    """
    class_names = np.array([*model.languages, UNDETERMINED], object)

    def predict_languages(texts: pa.Array) -> Columns:
        data, offsets = flatten_binary(texts)
        totals = np.zeros((len(texts), len(class_names)))
        for text_indices, valid_mask, probabilities in _predict_windows(
            data, offsets, model
        ):
            np.add.at(
                totals[:, :-1], text_indices, (probabilities * valid_mask).sum(axis=1).T
            )
        totals[
            ~pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        ] = 0
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9)
        return {
            "lang_pred": class_names[np.where(scores > 0, totals.argmax(axis=1), -1)],
            "score": scores,
        }

    return with_computed_columns(
        spread(documents),
        sanitize_text(),
        predict_languages,
        "lang_pred string, score double",
    )


def language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``spans``: the contiguous UTF-8 byte ranges ``[start, end)`` that share the same predicted ``lang``."""
    class_names = pa.array([*model.languages, UNDETERMINED])

    def predict_spans(texts: pa.Array) -> Columns:
        data, offsets = flatten_binary(texts)
        labels = np.full(len(data), len(model.languages))
        cursor = 0
        for _, valid_mask, probabilities in _predict_windows(data, offsets, model):
            predictions = probabilities.argmax(axis=0).T[valid_mask.T]
            labels[cursor : cursor + len(predictions)] = predictions
            cursor += len(predictions)
        text_indices = counts_to_group_ids(np.diff(offsets))
        starts, lengths = find_runs(text_indices, labels)
        relative_starts = starts - offsets[text_indices[starts]]
        fields = {
            "start": relative_starts,
            "end": relative_starts + lengths,
            "lang": class_names.take(labels[starts]),
        }
        return {
            "spans": list_array(
                pa.record_batch(fields).to_struct_array(),
                np.searchsorted(starts, offsets),
            )
        }

    schema = "spans array<struct<start: long, end: long, lang: string>>"
    return with_computed_columns(
        spread(documents), sanitize_text(), predict_spans, schema
    )


def filter_languages(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Return the rows whose predicted language is in ``languages`` (default: all model languages), unchanged.

    The default ``min_score`` accepts bilingual texts but rejects those with no dominant language.
    If the model has no languages, only texts without any letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(_LETTER_PATTERN))
    allowed_languages = list(model.languages if languages is None else languages)
    is_accepted = F.col("lang_pred").isin(allowed_languages) & (
        F.col("score") >= min_score
    )
    return filter_by_operator(
        documents, lambda texts: identify_languages(texts, model), is_accepted
    )


def _predict_windows(
    data: np.ndarray, offsets: np.ndarray, model: LanguageModel
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text indices, non-padding mask, class probabilities) for each batch of windows."""
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = counts_to_group_ids(window_counts)
    starts = offsets[text_indices] + concat_ranges(0, window_counts) * WINDOW_BYTES
    for batch_start in range(0, len(starts) if model.network else 0, _BATCH_WINDOWS):
        batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
        windows = _extract_windows(
            data, starts[batch], offsets[text_indices[batch] + 1]
        )
        yield text_indices[
            batch
        ], windows.T != gru.PADDING, model.network.probabilities(windows)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        positions < text_ends[:, None],
        data.take(positions, mode="clip"),
        np.int16(gru.PADDING),
    )
