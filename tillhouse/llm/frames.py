"""DataFrame helpers shared by the corpus operators. None of them runs Python on an executor."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    max_by,
    pmod,
    regexp_replace,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import configured, get_default_task_count
from tillhouse.sources.filesystem import Folder

# A key is hot if it has more than 1 / MAX_HOT_KEYS of all rows, which bounds the hot key count.
MAX_HOT_KEYS = 10_000
_MIN_ROWS_PER_SALT = 200


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace. Null text yields an empty array."""
    normalized = regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " ")
    return array_remove(F.split(normalized, " "), "")


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each ``key``, dropping null keys.

    Only the key column is shuffled unless duplicates are found.
    """
    df = df.filter(col(key).isNotNull())
    if not has_duplicate_keys(df, key):
        return df
    row = struct("*")
    ranked = df.select(
        key, row.alias("row"), struct(order_col, to_json(row)).alias("rank")
    )
    return ranked.groupBy(key).agg(max_by("row", "rank").alias("row")).select("row.*")


def has_duplicate_keys(df: DataFrame, key: str) -> bool:
    """Return whether any ``key`` value, including null, occurs more than once."""
    return df.groupBy(key).count().filter("count > 1").count() > 0


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping nulls and non-binary or conflicting labels."""
    return (
        labels.select("doc_id", "label")
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("lowest"), F.max("label").alias("highest"))
        .filter("lowest = highest")
        .select("doc_id", col("lowest").cast("int").alias("label"))
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents by id hash and return doc_id, label and text."""
    cleaned = clean_labels(labels).withColumn(
        "draw", xxhash64("doc_id") / 2.0**64 + 0.5
    )
    # Prefilter by hash so that the final sort stays small regardless of the number of labels.
    candidates = cleaned.filter(col("draw") * cleaned.count() <= 2 * limit + 100)
    sampled = materialize(candidates.orderBy("draw", "doc_id").limit(limit))
    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text")
    return texts.join(broadcast(sampled), "doc_id").select("doc_id", "label", "text")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` that also deletes each query's shuffle files when it finishes.

    Every step in the scope reads from materialized tables, so shuffle files are never reused.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with configured(spark, cleanup_conf), scratch_scope(spark) as persist_result:
        yield persist_result


def require_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder at ``path``, which must be missing or empty to prevent overwrites."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    return folder


@dataclass(frozen=True)
class KeySalter:
    """Salts the hot keys of a column, with a number of salts proportional to their row counts."""

    key: str
    hot: DataFrame

    @classmethod
    def from_counts(cls, counts: DataFrame, key: str) -> KeySalter:
        """Build a salter from a table with the row ``count`` per ``key``, which is read twice."""
        total = counts.agg(F.sum("count")).scalar()
        max_salts = lit(get_default_task_count(counts.sparkSession))
        salts = least(ceil(col("count") / _MIN_ROWS_PER_SALT), max_salts).cast("int")
        hot = counts.filter(col("count") > total / MAX_HOT_KEYS).select(
            key, salts.alias("salts")
        )
        return cls(key, materialize(hot.filter("salts > 1")))

    def marked(self, df: DataFrame) -> DataFrame:
        """Add a ``salts`` column with the number of salts for each row's key."""
        return df.join(broadcast(self.hot), self.key, "left").fillna(1, "salts")

    def split(self, df: DataFrame, *salt_cols: str) -> DataFrame:
        """Add a ``salt`` column that distributes each hot key's rows by a hash of ``salt_cols``."""
        salt = pmod(F.hash(self.key, *salt_cols), col("salts"))
        return self.marked(df).withColumn("salt", salt).drop("salts")

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``salt`` of its key."""
        salt = explode(sequence(lit(0), col("salts") - 1))
        return self.marked(df).withColumn("salt", salt).drop("salts")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that is unique on ``key``, salting keys by its ``count``."""
    salter = KeySalter.from_counts(lookup_df, key)
    joined = salter.split(df, salt_col).join(
        salter.repeat(lookup_df), [key, "salt"], how
    )
    return joined.drop("salt")
