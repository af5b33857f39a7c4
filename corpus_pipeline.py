"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the ``documents`` schema. The last returns one row per sequence
segment, with its token ids. Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm import (
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality_classifier,
    queries,
)
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = queries.read_labels(spark, sf_dir, "quality", queries.QUALITY_HOLDOUT)
    model = quality_classifier.train_quality_classifier(docs, labels)
    return quality_classifier.drop_low_quality(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop any documents left without words as a result."""
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights."""
    return mixing.mix_sources(docs, queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every copy of every document and pack the token ids into sequences."""
    return packing.pack_documents(
        docs, queries.load_bpe_encoder(queries.PACKING_END_ID)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as persist_result:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents and labels as Parquet"
    )
    parser.add_argument(
        "output", help="a new Parquet folder for the pieces of the sequences"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
