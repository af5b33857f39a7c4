"""Test every predefined query against an independent SQL or brute-force reference."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    load_extracts,
    collect_rows,
    run_duckdb_query,
)
from tillhouse.queries.catalogue import discover_queries
from tillhouse.queries.statements import load_statements
from tillhouse.session import configured

QUERIES = discover_queries()
STATEMENTS = load_statements()
BRUTE_FORCE_QUERIES = sorted(name for name in QUERIES if hasattr(brute_force, name))


@pytest.fixture(scope="module")
def results(request, spark, data_dir, awkward_dir):
    """Return a future for each selected query, by name. They are small, so they run concurrently.

    Auto-broadcast is disabled for the edge-case dataset so that it exercises the salted joins
    used for large tables.
    """
    tests = [item for item in request.session.items if item.path == request.path]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    spark_conf = (
        {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        if data_dir == awkward_dir
        else {}
    )
    with configured(spark, spark_conf), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(evaluated, QUERIES[name], spark, data_dir)
            for name in query_names
        }


def evaluated(query, spark, data_dir):
    result_df = query(spark, data_dir)
    result_df.collect()  # Finalize the physical plan while the config overrides are active.
    return result_df


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_reference_sql_returns_rows(data_root, awkward_dir, name):
    dataset_dirs = awkward_dir, data_root / "sf0.001"
    assert any(
        run_duckdb_query(dataset_dir, STATEMENTS[name])[1]
        for dataset_dir in dataset_dirs
    )


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(results, data_dir, name):
    columns, expected = run_duckdb_query(data_dir, STATEMENTS[name])
    result_df = results[name].result()
    assert result_df.columns == columns
    if re.search("^ORDER BY|FROM \\w+ ORDER BY", STATEMENTS[name], re.MULTILINE):
        assert collect_rows(result_df) == expected
    else:
        assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_order_dependent_query_matches_brute_force_reference(results, data_dir, name):
    expected = getattr(brute_force, name)(load_extracts(data_dir))
    assert expected
    assert_same_rows(results[name].result(), expected)
