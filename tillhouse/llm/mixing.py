"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source and converted to a sampling rate. Each document is emitted floor(rate)
times, plus once more with probability equal to the rate's fractional part. Sampling uses a hash of
the seed and the id, so it is deterministic across reruns and task retries. Everything runs in the
JVM.

Edge cases: null text has size 0, and a null source is treated as a separate source. A source with
size or weight 0 contributes no rows. Duplicate rows are each counted and get the same random
value, as do rows with a null id. Empty input produces empty output. Other columns pass through
regardless of their names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    conv,
    explode,
    expr,
    floor,
    least,
    lit,
    md5,
    row_number,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.llm.frames import split_on_whitespace
from tillhouse.operators.joins import salted_join
from tillhouse.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Target composition and size of a data mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence assigned round-robin to the sources in code point order, nulls last. The mix is
    ``volume`` times the size of the corpus, but each source's sampling rate is capped at
    ``max_rate``. Any excess is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_rate) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return doc_id, source and ``size`` (word count) for every row."""
    size = F.size(split_on_whitespace(col("text"))).cast("bigint")
    return documents.select("doc_id", "source", size.alias("size"))


def compute_sampling_rates(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return source, source_size, target and rate, given ``sizes`` in any unit.

    Uses water-filling: sources reach their cap in ascending order of size per weight. For each
    source, capping all preceding sources and splitting the remaining budget by weight gives a level
    per unit of weight. The highest level is the one that leaves nothing to redistribute. The
    unpartitioned windows process only one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", _get_source_weight(config.weights))
    cap = col("source_size") * float(config.max_rate)
    window = Window.orderBy(
        try_divide("source_size", "weight").asc_nulls_last(), "source"
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    budget = F.sum("source_size").over(all_rows) * float(config.volume)
    level = try_divide(
        budget - zeroifnull(F.sum(cap).over(preceding)),
        F.sum("weight").over(all_rows) - zeroifnull(F.sum("weight").over(preceding)),
    )
    sources = sources.withColumn("level", when(col("weight") > 0, level).otherwise(0.0))
    target = least(cap, col("weight") * F.max("level").over(all_rows))
    targets = sources.select("source", "source_size", target.alias("target"))
    return targets.withColumn("rate", zeroifnull(try_divide("target", "source_size")))


def allocate_copies(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return doc_id, source, size, source_size, target and ``copies`` for each row of ``sizes``."""
    allocated = _with_copy_counts(
        sizes, compute_sampling_rates(sizes, config), config.seed
    )
    return allocated.select(
        "doc_id", "row.source", "row.size", "source_size", "target", "copies"
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Resample ``documents`` to the configured mix, leaving their columns unchanged."""
    allocated = _with_copy_counts(
        documents,
        compute_sampling_rates(compute_document_sizes(documents), config),
        config.seed,
    )
    return allocated.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _get_source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        )
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _with_copy_counts(df: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    source_key = expr("coalesce(concat('=', source), '') AS source_key")
    with_rates = salted_join(
        df.select("doc_id", source_key, struct("*").alias("row")),
        materialize(rates.select(source_key, "source_size", "target", "rate")),
        "source_key",
        "inner",
        spread_by="doc_id",
    )
    digest = md5(concat_ws(":", lit(str(seed)), col("doc_id").cast("string")))
    random_value = conv(substring(digest, 1, 13), 16, 10).cast("double") / 16**13
    base_copies = floor("rate")
    copies = base_copies + (random_value < col("rate") - base_copies).cast("int")
    return with_rates.withColumn("copies", copies.cast("int"))
