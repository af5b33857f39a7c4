"""Quality rules with cutoffs calibrated to bound the false rejection rate in every stratum.

Two base rules are fixed: at least 20 words, and at most 30% of them in repeated passages. The
cutoffs of the other rules are chosen by Learn then Test (Angelopoulos et al., 2021), from all
labelled documents that pass the base rules:

1. A quarter of them, selected by id hash, is used to propose candidate rule sets, ordered from
   lenient to strict.
2. The rest are the holdout. In each stratum, an exact binomial test checks each candidate in order
   against the null hypothesis that it rejects more than ``max_false_rejection`` of the good
   documents. Testing stops at the first candidate that fails (fixed-sequence testing), so no
   correction is needed across candidates. A Bonferroni correction is applied across strata.

With probability ``confidence``, no stratum's rules reject more than that fraction of its good
documents beyond the base rules, provided that the labelled documents are a representative sample.

Edge cases: a null or empty text has no words and fails the base rules, and texts may be of any
length. A value equal to a cutoff passes. Null is a separate stratum, and a stratum with too few
labels for a guarantee gets only the base rules. Every row gets a verdict, but ids are deduplicated
for calibration. Null and conflicting labels are ignored. Empty input gives an empty result. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count_if,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.frames import clean_labels, workspace
from tillhouse.llm.statistics import COUNT_COLUMNS, compute_text_statistics
from tillhouse.operators.joins import salted_join
from tillhouse.scratch import materialize

BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# The metric for each rule: a ratio from 0 to 1, where higher is worse.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_upper / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "exclamations": "n_exclamations / greatest(word_chars, 1)",
    "short_words": "n_words / greatest(word_chars, 1)",
    "long_words": "1 - n_words / greatest(word_chars, 1)",
    "top_word": "n_top_word / greatest(n_words, 1)",
    "doubled_words": "n_doubled_words / greatest(n_words, 1)",
    "repeated_passages": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "unfinished_lines": "1 - n_sentence_lines / greatest(n_lines, 1)",
}

# Cutoffs are quantized to multiples of 1 / _QUANTIZATION_STEPS.
_QUANTIZATION_STEPS = 1000
# For each candidate, how many bad documents a cutoff must reject per good document it rejects.
_FALSE_REJECTION_COSTS = (1000, 100, 30, 10)
_STRATUM_KEY = "coalesce(concat('=', stratum), '') AS stratum_key"


@dataclass(frozen=True)
class RiskBound:
    """The maximum false rejection rate per stratum, and the required confidence level."""

    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "both the share and the confidence must lie between 0 and 1"
            )


class QualityFilterResult(NamedTuple):
    """The result of ``apply_quality_rules``.

    ``verdicts`` has doc_id, stratum, the text's counts, base_failed, ``failed_rules`` and kept.
    ``ladder`` lists the candidate rule sets from lenient to strict, each mapping rules to cutoffs.
    ``strata`` has stratum, the number of good holdout documents (``n_good``), ``rejected`` counts
    and ``p_values`` per candidate, and the number of candidates that passed (``cleared``).
    """

    verdicts: DataFrame
    ladder: list[dict[str, float]]
    strata: DataFrame


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: RiskBound = RiskBound(),
) -> QualityFilterResult:
    """Calibrate cutoffs on ``labels`` (doc_id, label; 1 is good) and evaluate every document."""
    texts = documents.select(
        "doc_id", col(stratum_col).cast("string").alias("stratum"), "text"
    )
    text_stats = materialize(compute_text_statistics(texts))
    with workspace(documents.sparkSession) as persist_result:
        calibration_set = materialize(_build_calibration_set(text_stats, labels))
        candidates = _propose_candidate_cutoffs(calibration_set.filter("NOT holdout"))
        strata = persist_result(
            _test_candidate_cutoffs(
                calibration_set.filter("holdout AND label = 1"), candidates, guarantee
            )
        )

    joined = salted_join(
        text_stats.selectExpr(
            "*", _STRATUM_KEY, f"{BASE_FAILURE_CONDITION} AS base_failed"
        ),
        strata.selectExpr(_STRATUM_KEY, "cleared"),
        "stratum_key",
        "left",
        spread_by="doc_id",
    )
    failures_by_candidate = array(
        *(_get_failed_rules(cutoffs) for cutoffs in [{}, *candidates])
    )
    failed_rules = failures_by_candidate[zeroifnull("cleared")].alias("failed_rules")
    verdicts = joined.select(
        "doc_id", "stratum", *COUNT_COLUMNS, "base_failed", failed_rules
    )
    passes_all_rules = expr("NOT base_failed AND size(failed_rules) = 0")
    return QualityFilterResult(
        verdicts.withColumn("kept", passes_all_rules), candidates, strata
    )


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space."""
    log_cdf = log_pmf = trials * np.log1p(-p)
    for start in range(0, successes, 1 << 20):
        k = np.arange(start, min(start + (1 << 20), successes))
        log_pmfs = log_pmf + np.cumsum(np.log((trials - k) / (k + 1) * p / (1 - p)))
        log_cdf = np.logaddexp(log_cdf, np.logaddexp.reduce(log_pmfs))
        log_pmf = log_pmfs[-1]
    return min(float(np.exp(log_cdf)), 1.0)


def _quantize_metric(rule: str) -> Column:
    return ceil(expr(RULES[rule]) * _QUANTIZATION_STEPS)


def _get_failed_rules(cutoffs: dict[str, float]) -> Column:
    failed = (
        when(_quantize_metric(rule) > round(cutoffs[rule] * _QUANTIZATION_STEPS), rule)
        for rule in cutoffs
    )
    return array_compact(array(*failed).cast("array<string>"))


def _build_calibration_set(text_stats: DataFrame, labels: DataFrame) -> DataFrame:
    passing = text_stats.filter(
        f"doc_id IS NOT NULL AND NOT ({BASE_FAILURE_CONDITION})"
    )
    deduplicated = passing.groupBy("doc_id").agg(
        F.max(struct("stratum", *COUNT_COLUMNS)).alias("row")
    )
    is_holdout = pmod(xxhash64("doc_id"), lit(4)) > 0
    return deduplicated.join(clean_labels(labels), "doc_id").select(
        "row.*", "label", is_holdout.alias("holdout")
    )


def _propose_candidate_cutoffs(training_set: DataFrame) -> list[dict[str, float]]:
    """For each false rejection cost, return the best cutoff of every rule with a positive gain."""
    steps = posexplode(array(*map(_quantize_metric, RULES))).alias("rule", "step")
    histogram = np.zeros((len(RULES), 2, _QUANTIZATION_STEPS + 1))
    bin_counts = (
        training_set.select(steps, "label").groupBy("rule", "label", "step").count()
    )
    for (
        rule,
        label,
        step,
        count,
    ) in bin_counts.collect():  # At most one row per histogram bin.
        histogram[rule, label, step] = count
    rejected = histogram.sum(axis=2, keepdims=True) - histogram.cumsum(axis=2)

    def find_best_cutoffs(cost: int) -> Iterator[tuple[str, float]]:
        for rule, (bad_rejected, good_rejected) in zip(RULES, rejected):
            gain = bad_rejected - cost * good_rejected
            if gain.max() > 0:
                best_steps = np.flatnonzero(gain == gain.max())
                yield rule, int(best_steps[len(best_steps) // 2]) / _QUANTIZATION_STEPS

    return [dict(find_best_cutoffs(cost)) for cost in _FALSE_REJECTION_COSTS]


def _test_candidate_cutoffs(
    good_holdout: DataFrame, candidates: list[dict[str, float]], guarantee: RiskBound
) -> DataFrame:
    rejected = array(
        *(count_if(size(_get_failed_rules(cutoffs)) > 0) for cutoffs in candidates)
    )
    stratum_counts = materialize(
        good_holdout.groupBy("stratum").agg(
            F.count("*").alias("n_good"), rejected.alias("rejected")
        )
    )
    alpha = (1 - guarantee.confidence) / max(stratum_counts.count(), 1)

    def run_binomial_tests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            p_values = [
                [
                    binomial_cdf(count, trials, guarantee.max_false_rejection)
                    for count in counts
                ]
                for counts, trials in zip(
                    batch["rejected"].to_pylist(), batch["n_good"].tolist()
                )
            ]
            num_passed = np.cumprod(np.array(p_values) <= alpha, axis=1).sum(
                axis=1, dtype=np.int32
            )
            with_p_values = batch.append_column("p_values", pa.array(p_values))
            yield with_p_values.append_column("cleared", pa.array(num_passed))

    schema = f"{stratum_counts.schema.toDDL()}, p_values array<double>, cleared int"
    return stratum_counts.mapInArrow(run_binomial_tests, schema)
