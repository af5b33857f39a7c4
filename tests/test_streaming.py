"""Streaming results match batch results across micro-batch splits, restarts and replays."""

import os
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import brute_force
from tests.support.tables import (
    TODAY,
    create_arrow_table,
    assert_same_rows,
    make_request,
    create_df,
    load_extracts,
    collect_rows,
    run_duckdb_query,
)
from tillhouse.jobs.stock import apply_stock_requests
from tillhouse.jobs.updates import apply_shipments
from tillhouse.operators.balances import UNBOUNDED
from tillhouse.queries.statements import load_statements
from tillhouse.queries.trial import create_trial_warehouse
from tillhouse.sources.extracts import ExtractReader
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import feeds, totals

NUM_BATCHES = 3


class CrashingWarehouse(Warehouse):
    """Fails after applying the second micro-batch, before Spark commits it to the checkpoint."""

    def apply(self, label, *args, **kwargs):
        result = super().apply(label, *args, **kwargs)
        if label.endswith("batch-1"):
            raise RuntimeError("power cut")
        return result


@pytest.fixture(scope="module")
def data(awkward_dir):
    return load_extracts(awkward_dir)


@pytest.fixture
def expected(awkward_dir):
    return lambda name: run_duckdb_query(awkward_dir, load_statements()[name])[1]


@pytest.fixture
def stream_with_crash(spark, awkward_dir, tmp_path):
    """Stream each table's rows in several micro-batches, with a crash and a restart in between."""

    def run(start_query, **rows_by_table):
        for name, rows in rows_by_table.items():
            table_dir = Path(tmp_path, f"{name}.parquet")
            table_dir.mkdir()
            for index in range(NUM_BATCHES):
                batch = rows[
                    index
                    * len(rows)
                    // NUM_BATCHES : (index + 1)
                    * len(rows)
                    // NUM_BATCHES
                ]
                pq.write_table(
                    create_arrow_table(name, batch), table_dir / f"{index}.parquet"
                )
                os.utime(table_dir / f"{index}.parquet", (10**9 + index,) * 2)
        streams = [
            ExtractReader(spark, str(tmp_path)).stream(name, files_per_batch=1)
            for name in rows_by_table
        ]
        root = create_trial_warehouse(spark, awkward_dir).root
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_query(CrashingWarehouse(spark, root), *streams).awaitTermination()
        warehouse = Warehouse(spark, root)
        start_query(warehouse, *streams).awaitTermination()
        assert sum("/batch-" in label for label in warehouse.labels) == NUM_BATCHES
        return warehouse

    return run


def shuffle_rows(rows):
    return Random(0).sample(rows, len(rows))


def test_store_revenue(stream_with_crash, data, expected):
    warehouse = stream_with_crash(
        totals.track_store_revenue, store_orders=shuffle_rows(data["store_orders"])
    )
    assert_same_rows(
        warehouse.read(totals.STORE_REVENUE), expected("stream_store_revenue")
    )


def test_product_sales(stream_with_crash, data, expected):
    warehouse = stream_with_crash(
        totals.track_product_sales, order_items=shuffle_rows(data["order_items"])
    )
    assert_same_rows(
        warehouse.read(totals.PRODUCT_SALES), expected("stream_top_selling_products")
    )


def test_monthly_revenue(stream_with_crash, data, expected):
    warehouse = stream_with_crash(
        totals.track_monthly_revenue, order_items=shuffle_rows(data["order_items"])
    )
    assert_same_rows(
        warehouse.read(totals.MONTHLY_REVENUE), expected("stream_monthly_sales")
    )


def test_open_balances_with_payments_before_and_after_their_orders(
    stream_with_crash, data, expected
):
    warehouse = stream_with_crash(
        totals.track_open_balances,
        store_orders=data["store_orders"],
        payments=shuffle_rows(data["payments"]),
    )
    assert_same_rows(
        warehouse.read(totals.OPEN_BALANCES), expected("stream_open_balances")
    )


def test_stock_persists_across_batches_and_redeliveries_are_deduplicated(
    stream_with_crash, data
):
    start_query = partial(feeds.reserve_stock, ceiling=UNBOUNDED)
    warehouse = stream_with_crash(start_query, work_requests=data["work_requests"])
    decisions_df = warehouse.read(feeds.STOCK_DECISIONS).drop("change")
    assert_same_rows(decisions_df, brute_force.stream_reserve_stock(data))


@pytest.fixture
def deliver(spark, tmp_path):
    """Append one file to an inbox table and run the stream until all new data is processed."""
    inbox = ExtractReader(spark, str(tmp_path / "inbox"))

    def run(start_query, warehouse, table_name, rows):
        create_df(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            inbox.path(table_name)
        )
        query = start_query(warehouse, inbox.stream(table_name))
        query.awaitTermination()
        return query

    return run


def test_streaming_and_batch_jobs_share_stock_levels(spark, warehouse_with, deliver):
    warehouse = warehouse_with(
        products=[(1, "Kite", "Toys", None, 10)], shipments=[(1, 1, 5)]
    )
    sales = [
        make_request(n, "order_line", product_id=1, quantity=q)
        for n, q in enumerate([8, 6, 2])
    ]
    deliver(feeds.reserve_stock, warehouse, "work_requests", sales[:1])
    warehouse.apply("restock", apply_shipments)
    deliver(feeds.reserve_stock, warehouse, "work_requests", sales[:2])
    result = warehouse.apply(
        "close", apply_stock_requests, create_df(spark, "work_requests", sales)
    )
    assert collect_rows(result.report("decisions"), "request_id", "outcome") == [
        (2, "refused")
    ]
    assert collect_rows(warehouse.read("products")) == [
        (1, "Kite", "Toys", None, 1, None)
    ]


def test_single_row_batch_rewrites_one_partition_and_state_uses_rocksdb(
    warehouse_with, deliver
):
    warehouse = warehouse_with(products=[(key, "p") for key in range(2000)])
    start_query = totals.track_product_sales
    order_items = [(key, 1, key, 1) for key in range(2000)]
    deliver(start_query, warehouse, "order_items", order_items)
    files_before = set(warehouse.read(totals.PRODUCT_SALES).inputFiles())
    query = deliver(start_query, warehouse, "order_items", order_items[:1])
    updated_df = warehouse.read(totals.PRODUCT_SALES)
    assert (
        len(files_before) > 4 and len(files_before - set(updated_df.inputFiles())) == 1
    )
    assert_same_rows(
        updated_df, [(0, "p", 2, 2), *((key, "p", 1, 1) for key in range(1, 2000))]
    )
    assert "rocksdb" in str(query.lastProgress.stateOperators[0].customMetrics)
    assert warehouse.unused_folders() == []


def test_late_update_does_not_overwrite_newer_update(
    stream_with_crash, data, expected, awkward_dir
):
    warehouse = stream_with_crash(
        feeds.track_customer_updates, work_requests=shuffle_rows(data["work_requests"])
    )
    assert_same_rows(
        warehouse.read(feeds.LATEST_CUSTOMER_DETAILS),
        expected("stream_customer_updates"),
    )
    _, invalid_ids = run_duckdb_query(
        awkward_dir,
        """SELECT DISTINCT request_id FROM work_requests WHERE kind = 'update_customer'
        AND (length(name) <= 255 AND length(email) <= 255
            AND length(phone) <= 20 AND length(city) <= 255) IS NOT TRUE""",
    )
    assert_same_rows(
        warehouse.read(feeds.REJECTED_UPDATES).select("request_id"), invalid_ids
    )


def test_payments_are_deduplicated_across_batches(stream_with_crash, data, expected):
    start_query = partial(feeds.load_payments, business_date=TODAY)
    warehouse = stream_with_crash(start_query, sheet_rows=data["sheet_rows"])
    payments_df = warehouse.read("payments")
    expected_inserts = expected("stream_load_payments")
    assert_same_rows(
        payments_df.join(warehouse.read(feeds.PAYMENT_SOURCES), "payment_id"),
        expected_inserts,
    )
    assert payments_df.count() == len(data["payments"]) + len(expected_inserts)

    valid_order_ids = {None, *brute_force.get_keys_by_table(data)["store_orders"]}
    uploads = [row for row in data["sheet_rows"] if row["target_table"] == "payments"]
    parsed_rows = {row["row_id"]: brute_force.read_sheet_row(row) for row in uploads}
    rejected_ids = [
        (row_id,)
        for row_id, (values, is_valid) in parsed_rows.items()
        if not is_valid or values["order_id"] not in valid_order_ids
    ]
    assert_same_rows(
        warehouse.read(feeds.REJECTED_PAYMENTS).select("row_id"), rejected_ids
    )
