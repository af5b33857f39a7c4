"""End-to-end pipeline tests on injected cases, edge-case rows and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows
from tillhouse.llm.queries import read_table
from tillhouse.scratch import materialize


@pytest.fixture
def tables_with(spark, tmp_path):
    def write_tables(rows, labels):
        documents = create_documents_df(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
        documents = with_conflicting_columns(documents, "score kept copies row size")
        documents.write.parquet(f"{tmp_path}/documents.parquet")
        labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
        labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_processes_previous_stage_output(spark, tables_with, plain_ids):
    clean = [
        (n, generate_text(n, 300), "en", f"source {n % 3}") for n in range(100, 160)
    ]
    # Synthetic low-quality text, an exact duplicate, a duplicated line, and a near duplicate
    # with different line breaks.
    low_quality = [
        (n, generate_text(n, 300).replace(" ", "### ")) for n in range(200, 230)
    ]
    duplicate_line_text = f"{clean[1][1].splitlines()[0]}\n{generate_text(301, 300)}"
    duplicates = [
        (300, clean[0][1]),
        (301, duplicate_line_text),
        (302, clean[2][1].replace("\n", " ") + " end"),
    ]
    labels = [(row[0], 1) for row in clean + make_edge_case_rows()] + [
        (row[0], 0) for row in low_quality
    ]
    sf_dir = tables_with(
        clean + low_quality + duplicates + make_edge_case_rows(), labels
    )

    outputs = [read_table(spark, sf_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], sf_dir)))
    *document_dfs, segments = outputs
    assert all(output.dtypes == document_dfs[0].dtypes for output in document_dfs)
    _, filtered, line_deduped, doc_deduped, mixed = (
        collect_rows(df, "doc_id", "text") for df in document_dfs
    )

    def get_injected_ids(rows):
        return {doc_id for doc_id, _ in rows} & set(range(100, 400))

    assert get_injected_ids(filtered) == {*range(100, 160), 300, 301, 302}
    assert get_injected_ids(line_deduped) == {*range(100, 160), 301, 302}
    assert dict(line_deduped)[301] == generate_text(301, 300)
    assert document_dfs[2].filter("NOT n_chars <=> length(text)").isEmpty()
    assert set(line_deduped) - set(doc_deduped) == {duplicates[2]}
    assert set(mixed) <= set(doc_deduped) and max(Counter(mixed).values()) == 2
    expected = Counter()
    for doc_id, text in mixed:
        expected[doc_id] += len(plain_ids(text)) + 1
    assert dict(collect_rows(segments.groupBy("doc_id").sum("length"))) == expected


def test_empty_input_returns_no_segments(spark, tables_with):
    assert corpus_pipeline.run(spark, tables_with([], [])).isEmpty()
