"""Score toxicity with a k-nearest-neighbour classifier, returning the neighbours as evidence.

Texts are TF-IDF vectors, with document frequencies from the whole corpus. Over the full vocabulary,
cosine similarity measures topic and language, and a few insults are diluted in a long text. So the
labels are used for feature selection: a term is kept if it occurs mostly in toxic examples, the
association is statistically significant, and it is a top-ranked term of at least one of them.

Each text's exact nearest neighbours are retrieved from a block-max index. Votes are weighted by
squared cosine similarity and converted to a probability by Platt scaling, fitted leave-one-out on
a fifth of the examples held out from feature selection. Scoring is one pass without a shuffle.

Edge cases: a text that is null, empty or has no vocabulary terms has no neighbours and gets the
score learned for that case; texts may be of any length. Ties go to the example with the lower id.
Every row is scored, including duplicates and null ids, while training examples are deduplicated.
Null and conflicting labels are ignored; with no labels, every score is 0.5. An empty table
produces an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    ln,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import sigmoid, iter_text_chunks
from tillhouse.llm.block_max import BlockMaxIndex, Postings
from tillhouse.llm.frames import sample_labelled_documents, workspace
from tillhouse.llm.terms import count_all_terms, count_known_terms
from tillhouse.scratch import materialize

# Critical value of the likelihood-ratio test at p = 0.01.
_CHI2_CRITICAL_VALUE = 6.63
_MIN_TOXIC_SHARE = 2 / 3
_TERMS_PER_EXAMPLE = 8
# Uncalibrated coefficients: clean vote weight, toxic vote weight and intercept.
_DEFAULT_CALIBRATION = np.array([-1.0, 1.0, 0.0])
_SCORES_SCHEMA = (
    "doc_id bigint, score double, terms array<string>,"
    " evidence array<struct<doc_id: bigint, label: int, cosine: double>>"
)
_EVIDENCE_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "label": pa.int32(), "cosine": pa.float64()})
)


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on the training data, which also bound the size of the model sent to each task."""

    examples: int = 50_000
    terms: int = 20_000
    postings: int = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """The indexed training examples, sorted by doc_id, and the vote calibration coefficients."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def votes(self, neighbour_rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the log-scaled clean and toxic vote totals, down-weighting distant neighbours."""
        return np.log1p(np.bincount(self.labels[neighbour_rows], cosines**2, 2))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    num_neighbours: int = 15,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Train on a bounded sample of the documents in ``labels`` (doc_id, label; 1 is toxic)."""
    with workspace(documents.sparkSession):
        sample_df = materialize(
            sample_labelled_documents(documents, labels, limits.examples)
            .groupBy("text", "label")
            .agg(F.min("doc_id").cast("bigint").alias("doc_id"))
            .withColumn("reserved", pmod(xxhash64("doc_id", lit(1)), lit(5)) == 0)
        )
        examples = sample_df.drop("text").toArrow().sort_by("doc_id")
        vocabulary, counts = _select_vocabulary(sample_df, limits)
        idf = _compute_idf(documents, vocabulary)

    doc_ids = examples["doc_id"].to_numpy()
    example_labels = examples["label"].to_numpy()
    vectors = _normalized_tfidf(
        counts._replace(rows=doc_ids.searchsorted(counts.rows)), idf
    )
    index = BlockMaxIndex(vectors, len(vocabulary))
    model = ToxicityModel(
        vocabulary,
        idf,
        index,
        doc_ids,
        example_labels,
        num_neighbours,
        _DEFAULT_CALIBRATION,
    )
    holdout_rows = np.flatnonzero(examples["reserved"].to_numpy())
    votes = []
    for row in holdout_rows:
        neighbour_rows, cosines = index.nearest(
            *_get_sparse_row(vectors, row), num_neighbours + 1
        )
        non_self = np.flatnonzero(neighbour_rows != row)[:num_neighbours]
        votes.append(model.votes(neighbour_rows[non_self], cosines[non_self]))
    return replace(
        model,
        calibration=_fit_platt_scaling(
            np.reshape(votes, (-1, 2)), example_labels[holdout_rows]
        ),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, top_k: int = 3
) -> DataFrame:
    """Return each row's doc_id, score, and ``top_k`` highest-weighted terms and nearest examples."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_strings = model.vocabulary.to_numpy(zero_copy_only=False)
        for chunk in iter_text_chunks(batches):
            vectors = _normalized_tfidf(
                count_known_terms(chunk["text"], model.vocabulary), model.idf
            )
            votes = np.zeros((len(chunk), 2))
            top_terms = [[]] * len(chunk)
            evidence = [[]] * len(chunk)
            for row in np.unique(vectors.rows):
                term_ids, weights = _get_sparse_row(vectors, row)
                neighbour_rows, cosines = model.index.nearest(
                    term_ids, weights, model.neighbours
                )
                votes[row] = model.votes(neighbour_rows, cosines)
                top_terms[row] = list(
                    term_strings[term_ids[np.argsort(-weights, kind="stable")[:top_k]]]
                )
                evidence[row] = [
                    *zip(
                        model.doc_ids[neighbour_rows],
                        model.labels[neighbour_rows],
                        cosines[:top_k],
                    )
                ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": sigmoid(
                        votes @ model.calibration[:2] + model.calibration[2]
                    ),
                    "terms": pa.array(top_terms, pa.list_(pa.string())),
                    "evidence": pa.array(evidence, _EVIDENCE_TYPE),
                }
            )

    return documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        score_partition, _SCORES_SCHEMA
    )


def _rank_toxic_terms(examples_df: DataFrame, limit: int) -> pa.Array:
    """Return the terms significantly more common in toxic examples, most predictive first.

    Terms are ranked by the lower bound of the Wilson score interval for their toxic share.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            counts, terms = count_all_terms(chunk["text"])
            toxic_term_ids = counts.terms[chunk["label"].to_numpy()[counts.rows] == 1]
            doc_freqs = (
                np.bincount(ids, minlength=len(terms))
                for ids in (counts.terms, toxic_term_ids)
            )
            yield pa.record_batch([terms, *doc_freqs], ["term", "seen", "toxic"])

    prior = examples_df.selectExpr(
        "(count_if(label = 1) + 1) / (count(*) + 2)"
    ).first()[0]
    doc_freq = col("seen")
    toxic_share = try_divide("toxic", "seen")
    kl_divergence = toxic_share * ln(toxic_share / prior) + zeroifnull(
        (1 - toxic_share) * ln((1 - toxic_share) / (1 - prior))
    )
    lower_bound = (
        doc_freq * toxic_share
        + 2
        - 2 * sqrt(doc_freq * toxic_share * (1 - toxic_share) + 1)
    ) / (doc_freq + 4)
    ranked_df = (
        examples_df.select("label", "text")
        .mapInArrow(count_doc_frequencies, "term string, seen bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        .filter(
            (toxic_share >= max(prior, _MIN_TOXIC_SHARE))
            & (2 * doc_freq * kl_divergence > _CHI2_CRITICAL_VALUE)
        )
        .orderBy(lower_bound.desc(), "term")
        .limit(limit)
    )
    return pa.array([row.term for row in ranked_df.collect()], pa.string())


def _select_vocabulary(
    sample_df: DataFrame, limits: TrainingLimits
) -> tuple[pa.Array, Postings]:
    """Return the vocabulary and its per-example term counts, using doc ids as row indices.

    Terms that only co-occur with stronger ones, such as the rare words of a widely copied toxic
    text, never rank among an example's top terms and are excluded.
    """
    candidates = _rank_toxic_terms(sample_df.filter("NOT reserved"), limits.terms)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            rows, term_ids, counts = count_known_terms(chunk["text"], candidates)
            is_top_term = (
                np.arange(len(rows)) - rows.searchsorted(rows) < _TERMS_PER_EXAMPLE
            )
            is_selected = (
                is_top_term & chunk["names_terms"].to_numpy(zero_copy_only=False)[rows]
            )
            columns = [chunk["doc_id"].take(rows), term_ids, counts, is_selected]
            yield pa.record_batch(columns, ["doc_id", "term", "count", "named"])

    postings_df = materialize(
        sample_df.selectExpr(
            "doc_id", "text", "label = 1 AND NOT reserved AS names_terms"
        ).mapInArrow(
            build_postings, "doc_id bigint, term bigint, count bigint, named boolean"
        )
    )
    postings = (
        postings_df.join(
            broadcast(postings_df.filter("named").select("term").distinct()), "term"
        )
        .orderBy(xxhash64("doc_id"))
        .limit(limits.postings)
        .toArrow()
    )
    if (
        len(postings) == limits.postings
    ):  # Drop the last example, which the limit may have truncated.
        postings = postings.filter(
            postings["doc_id"].to_numpy() != postings["doc_id"][-1].as_py()
        )
    postings = postings.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    selected_indices, term_ids = np.unique(
        postings["term"].to_numpy(), return_inverse=True
    )
    counts = Postings(
        postings["doc_id"].to_numpy(), term_ids, postings["count"].to_numpy()
    )
    return candidates.take(selected_indices), counts


def _compute_idf(documents: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over all documents."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(
            len(vocabulary) + 1, np.int64
        )  # The last element is the document count.
        for chunk in iter_text_chunks(batches):
            np.add.at(doc_freqs, count_known_terms(chunk["text"], vocabulary).terms, 1)
            doc_freqs[-1] += len(chunk)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "count": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = documents.select("text").mapInArrow(
        count_doc_frequencies, "term bigint, count bigint"
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term_id, count in (
        partial_counts_df.groupBy("term").sum("count").collect()
    ):  # One row per term.
        doc_freqs[term_id] = count
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _normalized_tfidf(counts: Postings, idf: np.ndarray) -> Postings:
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    norms = np.sqrt(np.bincount(counts.rows, weights**2))
    return counts._replace(weights=weights / norms[counts.rows])


def _get_sparse_row(vectors: Postings, row: int) -> tuple[np.ndarray, np.ndarray]:
    row_slice = slice(*vectors.rows.searchsorted([row, row + 1]))
    return vectors.terms[row_slice], vectors.weights[row_slice]


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on the votes, lightly regularized towards the default calibration.

    Updates use a fixed bound on the Hessian, so they converge even if the classes are separable.
    """
    design_matrix = np.column_stack([votes, np.ones(len(votes))])
    l2_penalty = 0.1
    inverse_hessian = np.linalg.inv(
        design_matrix.T @ design_matrix / 4 + l2_penalty * np.eye(3)
    )
    coefs = _DEFAULT_CALIBRATION.copy()
    for _ in range(2000):
        errors = sigmoid(design_matrix @ coefs) - labels
        coefs -= inverse_hessian @ (
            design_matrix.T @ errors + l2_penalty * (coefs - _DEFAULT_CALIBRATION)
        )
    return coefs
