"""Warehouse steps are atomic and idempotent, and never modify files they do not own."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support.tables import assert_same_rows, create_df, collect_rows
from tillhouse.scratch import materialize, scratch_scope, get_checkpoint_dir
from tillhouse.sources.warehouse import Refused, Step, Warehouse

STORE = (1, "Quay", "Harbour Road", None)


def open_store(step, store_id):
    step.append(
        "stores", create_df(step.spark, "stores", [(store_id, "New", "High Street")])
    )
    step.report("opened", step.spark.range(store_id, store_id + 1))
    step.note(opened=1)


def read_store_ids(snapshot):
    return sorted(row[0] for row in collect_rows(snapshot.read("stores")))


def test_label_is_applied_once_across_restarts(spark, warehouse_with):
    warehouse = warehouse_with(stores=[STORE])
    warehouse.apply("open: 2/a", open_store, 2)
    reopened = Warehouse(spark, warehouse.root)
    result = reopened.apply("open: 2/a", open_store, 3)
    assert read_store_ids(reopened) == [1, 2]
    assert collect_rows(result.report("opened")) == [(2,)]
    assert result.figures == {"opened": 1}
    assert reopened.labels == ["attach", "open: 2/a"]


def test_failed_write_leaves_tables_unchanged_and_can_be_retried(spark, warehouse_with):
    def fail_on_second_table(step):
        open_store(step, 2)
        step.replace(
            "broken", spark.range(1).selectExpr("int(raise_error('disk full')) AS n")
        )

    warehouse = warehouse_with(stores=[STORE])
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.apply("open", fail_on_second_table)
    assert read_store_ids(Warehouse(spark, warehouse.root)) == [1]
    assert read_store_ids(warehouse.apply("open", open_store, 2)) == [1, 2]


def test_rejected_step_keeps_reports_but_does_not_commit_label(warehouse_with):
    def reject_step(step):
        open_store(step, 2)
        raise Refused("not today")

    warehouse = warehouse_with(stores=[STORE])
    result = warehouse.attempt("open", reject_step)
    assert (result.refusal, read_store_ids(result), read_store_ids(warehouse)) == (
        "not today",
        [1],
        [1],
    )
    assert collect_rows(result.report("opened")) == [(2,)]
    with pytest.raises(Refused, match="not today"):
        warehouse.apply("open", reject_step)


def test_post_write_check_can_reject_step(warehouse_with):
    def open_store_with_check(step):
        open_store(step, 2)
        step.forbid(
            "a new store",
            lambda snapshot: snapshot.read("stores").filter("store_id = 2"),
        )

    warehouse = warehouse_with(stores=[STORE])
    assert "a new store" in warehouse.attempt("open", open_store_with_check).refusal
    assert read_store_ids(warehouse) == [1]


def test_concurrent_writer_is_detected(spark, warehouse_with):
    first_writer = warehouse_with(stores=[STORE])
    second_writer = Warehouse(spark, first_writer.root)
    first_writer.apply("a", open_store, 2)
    with pytest.raises(RuntimeError, match="another application"):
        second_writer.apply("b", open_store, 3)


def test_earlier_snapshots_and_attached_extracts_are_preserved(warehouse_with):
    warehouse = warehouse_with(stores=[STORE])
    warehouse.apply("wipe", Step.replace, "stores", warehouse.read("stores").limit(0))
    assert read_store_ids(warehouse) == []
    assert_same_rows(warehouse.receipt("attach").read("stores"), [STORE])


def test_unused_folders_lists_only_unreferenced_folders(warehouse_with):
    warehouse = warehouse_with(stores=[STORE])
    warehouse.apply("open", open_store, 2)
    assert warehouse.unused_folders() == []
    warehouse.apply("rewrite", Step.replace, "stores", warehouse.read("stores"))
    [unused_folder] = warehouse.unused_folders()
    assert (
        warehouse.receipt("open")
        .entry.tables["stores"]["folders"][-1]
        .startswith(unused_folder)
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dir = get_table_dir(materialize(spark.range(3)))
        assert scoped_dir.exists()
        assert scoped_dir.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
