"""A streaming sink that commits each micro-batch as one warehouse step."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import configured
from tillhouse.sources.warehouse import Step, Warehouse

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_warehouse_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    job: Callable[[Step, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies ``job`` to each micro-batch of ``stream_df`` exactly once.

    On restart, Spark may replay the last batch with the same batch ID. The step label includes
    that ID, so a batch that was already applied is skipped. The checkpoint is stored under the
    warehouse root because it must stay consistent with the journal.

    With an ``interval`` such as "1 minute", the query runs until it is stopped. Otherwise it
    processes all available data and terminates.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            # Evaluate the batch once to update streaming state. The job then reads the result in
            # the main session, where adaptive query execution is enabled and can handle key skew.
            materialized_df = materialize(batch_df, warehouse.spark)
            warehouse.apply(f"{name}/batch-{batch_id}", job, materialized_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    with configured(
        warehouse.spark, STATE_STORE_SETTINGS
    ):  # A query captures its config at start.
        return writer.start()


def create_output_tables(
    warehouse: Warehouse, name: str, schemas: Mapping[str, str]
) -> None:
    """Create a stream's empty output tables so they can be read before the first micro-batch."""

    def create_tables(step: Step) -> None:
        for table, schema in schemas.items():
            step.create(table, schema)

    warehouse.apply(f"{name}/setup", create_tables)
