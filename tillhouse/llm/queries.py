"""Entry points that run the corpus operators with production parameters on a folder of tables.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet. Queries that
write files use a new folder under ``spark.checkpoint.dir``, which is removed when the application
exits. The tokenizer file is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.llm import (
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    token_store,
    toxicity,
    web_archives,
)
from tillhouse.llm.tokens import Encoder
from tillhouse.scratch import materialize, get_checkpoint_dir
from tillhouse.sources.filesystem import TemporaryFolder

MIX_CONFIG = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_rate=2)
TOKENIZER_FILE = "byte_bpe_50k.json"
PACKING_END_ID, STORE_END_ID = 1, 0

# Predicates that hold documents out of training, based on a checksum of their id.
QUALITY_HOLDOUT = "crc32(string(doc_id)) % 3 = 1"
TOXICITY_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_labels(
    spark: SparkSession, folder: str, column: str, holdout: str = "false"
) -> DataFrame:
    """Read one column of ``labels`` as (doc_id, label), excluding rows that match ``holdout``."""
    labels = read_table(spark, folder, "labels").filter(f"NOT ({holdout})")
    return labels.select("doc_id", col(column).alias("label"))


def load_bpe_encoder(end_id: int, tokenizer_dir: str | None = None) -> Encoder:
    return Encoder(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}", end_id
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth vector."""
    embeddings = read_table(spark, folder, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.search_index(index, embeddings.filter("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document (``taken``) and its source's target."""
    sizes = materialize(
        mixing.compute_document_sizes(read_table(spark, folder, "documents"))
    )
    return mixing.allocate_copies(sizes, MIX_CONFIG).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    encoder = load_bpe_encoder(PACKING_END_ID, tokenizer_dir)
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), encoder)
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return near_dedup.find_near_duplicate_groups(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on two thirds of the labels and return each document's probability of being good."""
    documents = read_table(spark, folder, "documents")
    labels = read_labels(spark, folder, "quality", QUALITY_HOLDOUT)
    forest = quality_classifier.train_quality_classifier(documents, labels)
    return quality_classifier.score_quality(documents, forest).select(
        *_build_evaluation_columns(QUALITY_HOLDOUT)
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    output_dir = _get_output_folder(spark)
    web_archives.write_archives(
        read_table(spark, folder, "pages"), output_dir, datetime.now(UTC)
    )
    records = web_archives.read_records(web_archives.locate_records(spark, output_dir))
    is_revisit = "headers['warc-type'] = 'revisit'"
    return records.selectExpr(
        "bigint(regexp_substr(headers['warc-record-id'], '-?[0-9]+')) AS page_id",
        f"if({is_revisit}, bigint(http_headers['content-length']), length(payload)) AS payload_bytes",
        f"if({is_revisit}, right(headers['warc-payload-digest'], 40), sha1(payload)) payload_digest",
        "headers['warc-type'] AS record_type",
        "bigint(regexp_substr(headers['warc-refers-to'], '-?[0-9]+')) AS refers_to",
    )


def stored_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, and fetch each one back through its index."""
    documents = read_table(spark, folder, "documents")
    encoder = load_bpe_encoder(STORE_END_ID, tokenizer_dir)
    store = token_store.write_token_store(documents, _get_output_folder(spark), encoder)
    fetched = store.fetch(store.keys(spark))
    return fetched.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without lines that already occurred earlier in the corpus."""
    return line_dedup.deduplicate_lines(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document passes its language's quality rules, and which ones it fails."""
    documents = read_table(spark, folder, "documents")
    labels = read_labels(spark, folder, "quality")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = quality_rules.apply_quality_rules(documents, labels).verdicts
    return verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on four fifths of the labels and return each document's probability of being toxic."""
    documents = read_table(spark, folder, "documents")
    labels = read_labels(spark, folder, "toxic", TOXICITY_HOLDOUT)
    scores = toxicity.score_toxicity(
        documents, toxicity.train_toxicity_model(documents, labels)
    )
    return scores.select(
        *_build_evaluation_columns(TOXICITY_HOLDOUT), "terms", "evidence"
    )


def _build_evaluation_columns(holdout: str) -> list[Column]:
    columns = (
        "doc_id",
        f"{holdout} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )
    return [expr(column) for column in columns]


def _get_output_folder(spark: SparkSession) -> str:
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    folder.remove_at_exit()
    return folder.path
