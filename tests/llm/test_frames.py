"""Tests for the DataFrame helpers shared by the corpus operators."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from tests.llm.support import LABELS_SCHEMA
from tests.support.tables import assert_same_rows
from tillhouse.llm.frames import salted_lookup_join, clean_labels


def test_salted_join_distributes_skewed_key_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_lookup_join(
        skewed_df, skewed_df.groupBy("key").count(), "key", "id"
    )
    table = joined_df.withColumn("task", spark_partition_id()).toArrow()
    assert Counter(table["count"].to_pylist()) == {10_000: 10_000, 1: 20_000}
    assert max(Counter(table["task"].to_pylist()).values()) < 3_000


def test_clean_labels_drops_null_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert_same_rows(
        clean_labels(spark.createDataFrame(rows, LABELS_SCHEMA)), [(1, 1), (5, 0)]
    )
