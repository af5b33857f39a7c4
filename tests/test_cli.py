"""End-to-end CLI tests, from warehouse initialization to export."""

import json

import pytest

from tests.support.tables import TODAY, collect_rows, write_extracts
from tillhouse.cli import main
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def extracts(spark, tmp_path):
    return write_extracts(
        tmp_path / "extracts",
        stores=[(1, "Quay", "Dock")],
        products=[(1, "Radio", "Electronics", "10.00", 1)],
        store_orders=[(1, None, 1, TODAY, "12.50")],
        order_items=[(1, 1, 1, 2, "5.00")],
        shipments=[(1, 1, -5)],
    )


def test_query_validates_options_and_prints_or_writes_results(
    spark, extracts, tmp_path, capsys
):
    query_args = [
        "query",
        "monthly_sales_at_list_price",
        extracts,
        "--year",
        "2026",
        "--month",
        "JAN",
    ]
    assert main(query_args) == 0
    assert "20.00" in capsys.readouterr().out
    assert main([*query_args, "--output", str(tmp_path / "out")]) == 0
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [("Quay", 20)]
    with pytest.raises(SystemExit, match="takes no year"):
        main(["query", "store_revenue", extracts, "--year", "2026"])


def test_init_ingest_stream_and_export_run_end_to_end(
    spark, extracts, tmp_path, capsys
):
    root = str(tmp_path / "warehouse")
    (tmp_path / "new.csv").write_text("store_id,name,location\n2,Mill,Lane\n")
    assert main(["init", root, extracts]) == 0
    assert main(["ingest", root, str(tmp_path), "stores", "--format", " Csv"]) == 0
    assert (
        main(
            ["stream", root, extracts, "store_revenue", "--business-date", "2026-01-01"]
        )
        == 0
    )
    assert Warehouse(spark, root).read("live_store_revenue").count() == 2
    capsys.readouterr()
    assert main(["export", root, "--format", "csv"]) == 0
    [export_dir] = json.loads(capsys.readouterr().out).values()
    assert collect_rows(spark.read.csv(export_dir, header=True)) == [
        ("1", "Quay", "12.50"),
        ("2", "Mill", "0.00"),
    ]


def test_rejected_step_returns_nonzero_exit_code(extracts, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    assert main(["init", root, extracts, "--in-place"]) == 0
    assert main(["update", root, extracts, "--business-date", "2026-01-01"]) == 1
    captured = capsys.readouterr()
    assert "11.00" in captured.out and "refused: restock" in captured.err
