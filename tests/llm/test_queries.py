"""Tests for the built-in corpus queries on sample data, using reference SQL and holdout labels."""

import zlib

import duckdb
import pandas as pd
import pytest

from tillhouse.llm import queries
from tillhouse.queries.statements import load_statements

STATEMENTS = load_statements("tillhouse.llm")


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.execute(f"FROM ({STATEMENTS[name]}) ORDER BY 1").df()
    result = getattr(queries, name)(spark, sample_dir).orderBy(1).toPandas()
    assert len(expected)
    pd.testing.assert_frame_equal(
        result.fillna(-1), expected.fillna(-1), check_dtype=False
    )


def join_labels(result, sf_dir):
    scored = result.toPandas()
    assert sorted(scored.doc_id) == sorted(
        pd.read_parquet(f"{sf_dir}/documents.parquet").doc_id
    )
    return scored.merge(pd.read_parquet(f"{sf_dir}/labels.parquet"), on="doc_id")


@pytest.mark.parametrize(
    "query, label, modulus, remainder, least_recall",
    [
        (queries.quality_scores, "quality", 3, 1, 0.98),
        (queries.toxicity_scores, "toxic", 5, 0, 0.8),
    ],
)
def test_holdout_recall_exceeds_minimum_for_both_classes(
    spark, data_root, query, label, modulus, remainder, least_recall
):
    sf_dir = str(data_root / "sf0.1")
    labeled = join_labels(query(spark, sf_dir), sf_dir)
    checksums = labeled.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()))
    assert (labeled.held_out == (checksums % modulus == remainder)).all()
    assert (labeled.predicted == (labeled.score >= 0.5)).all()
    holdout = labeled[labeled.held_out]
    assert (holdout.predicted == holdout[label]).groupby(
        holdout[label]
    ).mean().min() > least_recall
    assert holdout.score.mean() == pytest.approx(holdout[label].mean(), abs=0.02)


def test_rules_drop_low_quality_and_retain_high_quality_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    labeled = join_labels(queries.rule_verdicts(spark, sf_dir), sf_dir)
    assert not labeled.kept[labeled.base_failed].any()
    retention_rates = labeled[~labeled.base_failed].groupby("quality").kept.mean()
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.98
