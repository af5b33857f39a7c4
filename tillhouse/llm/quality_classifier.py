"""Score document quality with gradient-boosted trees over whole-text statistics.

The model is trained on a bounded sample of the labelled documents. Scoring takes one pass without
a shuffle and depends only on the text.

Edge cases: a null text is scored as empty, and texts may be of any length. Every row is scored,
including duplicates and rows without an id, and identical texts get the same score. Null and
conflicting labels are ignored; with no usable labels, every score is 0.5 and nothing is rejected.
Empty input gives an empty result. Other columns are ignored in scoring and preserved in filtering.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import iter_text_chunks
from tillhouse.llm.boosting import BoostingParams, Forest, fit_forest
from tillhouse.llm.frames import sample_labelled_documents, workspace
from tillhouse.llm.statistics import (
    COUNT_COLUMNS,
    compute_text_counts,
    compute_text_statistics,
)

MAX_EXAMPLES = 100_000

# Maps each denominator to its numerators. The features are the raw denominators and the ratios.
_FEATURES = {
    "word_chars": (
        "n_words n_lower n_upper n_digits n_symbols n_stops n_commas n_exclamations n_non_ascii"
    ).split(),
    "n_words": "n_distinct_words n_top_word n_doubled_words n_repeat_words n_lines".split(),
    "n_lines": "n_dup_lines n_sentence_lines".split(),
}


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train the classifier on ``labels`` (doc_id, label), where 1 marks a good document.

    At most ``max_examples`` documents are used, and only their counts are collected to the driver.
    """
    with workspace(documents.sparkSession):
        sample = compute_text_statistics(
            sample_labelled_documents(documents, labels, max_examples)
        ).toArrow()
    sample = sample.sort_by("doc_id")
    counts = {name: sample[name].to_numpy() for name in COUNT_COLUMNS}
    return fit_forest(_build_features(counts), sample["label"].to_numpy(), params)


def score_quality(documents: DataFrame, forest: Forest) -> DataFrame:
    """Return doc_id and ``score``, the probability that the document is good, for every row."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": _score_chunk(chunk, forest)}
            )

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(score_batches, "doc_id bigint, score double")


def drop_low_quality(
    documents: DataFrame, forest: Forest, cutoff: float = 0.5
) -> DataFrame:
    """Return the rows of ``documents`` that score at least ``cutoff``, unchanged."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield chunk.filter(_score_chunk(chunk, forest) >= cutoff)

    # Arrow needs unique column names without special characters.
    safe_names = [
        name if name == "text" else f"c{i}" for i, name in enumerate(documents.columns)
    ]
    renamed = documents.toDF(*safe_names)
    return renamed.mapInArrow(filter_batches, renamed.schema).toDF(*documents.columns)


def _score_chunk(chunk: pa.RecordBatch, forest: Forest) -> np.ndarray:
    return forest.predict(_build_features(compute_text_counts(chunk["text"])))


def _build_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for denominator, numerators in _FEATURES.items()
        for numerator in numerators
    ]
    return np.column_stack(
        [*(counts[denominator] for denominator in _FEATURES), *ratios]
    )
