"""Run the reports and jobs from a shell or a scheduler."""

from __future__ import annotations

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import batch_loads, exports, file_loads, repairs, tables
from tillhouse.plans import maintenance, nightly
from tillhouse.plans.run import Run
from tillhouse.queries.catalogue import discover_queries
from tillhouse.schema import KEYED_TABLES, STORED_TABLES
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.extracts import ExtractReader
from tillhouse.sources.formats import FileFormat
from tillhouse.sources.warehouse import Receipt, Refused, Warehouse
from tillhouse.streaming import feeds, totals

# Maps each stream name to its start function and source extracts.
STREAMS = {
    "store_revenue": (totals.track_store_revenue, ["store_orders"]),
    "product_sales": (totals.track_product_sales, ["order_items"]),
    "monthly_revenue": (totals.track_monthly_revenue, ["order_items"]),
    "open_balances": (totals.track_open_balances, ["store_orders", "payments"]),
    "stock": (feeds.reserve_stock, ["work_requests"]),
    "employee_audit": (feeds.audit_employee_deletions, ["work_requests"]),
    "customer_updates": (feeds.track_customer_updates, ["work_requests"]),
    "payments": (feeds.load_payments, ["sheet_rows"]),
}
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a step was rejected."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(build_session(), args)
    except Refused as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_step_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("warehouse")
        subparser.add_argument(
            "--label", help="a label that was applied before is skipped"
        )
        return subparser

    def add_run_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("warehouse")
        subparser.add_argument("inbox", help="the folder of extracts to apply")
        subparser.add_argument(
            "--business-date", type=date.fromisoformat, required=True
        )
        return subparser

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--business-date", type=date.fromisoformat)
    query_parser.add_argument("--year", type=int)
    query_parser.add_argument("--month", help="1 to 12, or Jan to Dec")
    query_parser.add_argument("--category")
    query_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    init_parser = add_step_command("init", _init)
    init_parser.add_argument("source", help="a folder of extracts")
    init_parser.add_argument(
        "--in-place", action="store_true", help="use the extracts without copying"
    )

    copy_parser = add_step_command("copy", _copy)
    copy_parser.add_argument("table", choices=[table.name for table in STORED_TABLES])
    copy_parser.add_argument("url", help="the JDBC address")
    copy_parser.add_argument(
        "--properties", type=Path, help="a JSON file with user, password and so on"
    )
    copy_parser.add_argument("--source-table")
    copy_parser.add_argument("--slices", type=int, default=8)

    add_step_command("cluster", _cluster)
    add_step_command("repair", _repair)

    append_parser = add_step_command("append", _append)
    append_parser.add_argument(
        "rows", help="a Parquet table of row_id, batch_id and values"
    )
    append_parser.add_argument("table", choices=[table.name for table in KEYED_TABLES])
    append_parser.add_argument(
        "--business-date", type=date.fromisoformat, default=date.today()
    )

    ingest_parser = add_step_command("ingest", _ingest)
    ingest_parser.add_argument("folder")
    ingest_parser.add_argument("table", choices=[table.name for table in KEYED_TABLES])
    ingest_parser.add_argument(
        "--format", type=FileFormat.parse, default=FileFormat.XLSX
    )
    ingest_parser.add_argument(
        "--business-date", type=date.fromisoformat, default=date.today()
    )

    export_parser = add_step_command("export", _export)
    export_parser.add_argument(
        "--report", choices=[export.name for export in exports.EXPORTS]
    )
    export_parser.add_argument("--format", type=FileFormat.parse, action="append")

    add_run_command("update", _update)
    add_run_command("delete", _delete)
    add_run_command("reload", _reload).add_argument(
        "--tables", nargs="+", default=maintenance.RELOADED_TABLES
    )
    add_run_command("close", _close).add_argument("--year-end", action="store_true")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("warehouse")
    stream_parser.add_argument(
        "inbox", help="the folder of extracts that files arrive in"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" or so'
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--business-date", type=date.fromisoformat, help="by default, today"
    )
    return parser


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of extracts."""
    query = discover_queries()[args.name]
    options = {
        name: vars(args)[name]
        for name in ("business_date", "year", "month", "category")
    }
    query_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := set(query_kwargs) - set(inspect.signature(query).parameters):
        raise SystemExit(f"{args.name} takes no {', '.join(sorted(unsupported))}")
    result_df = query(spark, args.data_dir, **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show_result(result_df)


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create any missing warehouse tables."""
    job = tables.attach_extracts if args.in_place else tables.create_tables
    _apply_job(spark, args, job, args.source)


def _copy(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with rows read from a relational database."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    job_args = (
        Database(args.url, properties),
        args.table,
        args.slices,
        args.source_table,
    )
    _apply_job(spark, args, tables.copy_from_database, *job_args)


def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Cluster the product and order tables for fast lookups."""
    _apply_job(spark, args, tables.cluster_for_lookups)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Set orphaned foreign keys to null or quarantine their rows."""
    _show_result(_apply_job(spark, args, repairs.repair_references).report("repairs"))


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append typed rows batch by batch, and list their violations."""
    job_args = (args.table, spark.read.parquet(args.rows), args.business_date)
    result = _apply_job(spark, args, batch_loads.append_batches, *job_args)
    _show_result(result.report("rows").filter("violations != ''"))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append a folder of XLSX or CSV files to a table, and list those that failed."""
    job_args = (args.folder, args.table, args.format, args.business_date)
    result = _apply_job(spark, args, file_loads.ingest_folder, *job_args)
    _show_result(
        result.report("files")
        .filter("outcome != 'loaded'")
        .select("file_name", "reason")
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the reports and print their output paths."""
    selected_exports = [
        export for export in exports.EXPORTS if args.report in (None, export.name)
    ]
    result = _apply_job(
        spark,
        args,
        exports.export_reports,
        selected_exports,
        args.format or list(FileFormat),
    )
    print(json.dumps(result.entry.exports, indent=2))


def _update(spark: SparkSession, args: Namespace) -> None:
    """Reprice, give tenure raises and restock."""
    inbox = ExtractReader(spark, args.inbox)
    warehouse = Warehouse(spark, args.warehouse)
    inputs = inbox.read("work_requests"), inbox.read("shipments")
    run = maintenance.run_data_updates(warehouse, *inputs, args.business_date)
    _finish_run(run, maintenance.get_updated_cells(run))


def _delete(spark: SparkSession, args: Namespace) -> None:
    """Purge inactive customers, delete requested orders and reset the audit log."""
    inbox = ExtractReader(spark, args.inbox)
    warehouse = Warehouse(spark, args.warehouse)
    run = maintenance.run_data_deletions(
        warehouse, inbox.read("work_requests"), args.business_date
    )
    _finish_run(run, maintenance.summarize_deletions(run))


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Truncate master tables and reload them from the uploaded sheets."""
    inbox = ExtractReader(spark, args.inbox)
    warehouse = Warehouse(spark, args.warehouse)
    sheet_rows_df = inbox.read("sheet_rows")
    run = maintenance.reload_master_tables(
        warehouse, sheet_rows_df, args.business_date, args.tables
    )
    _finish_run(run, maintenance.summarize_reloads(run))


def _close(spark: SparkSession, args: Namespace) -> None:
    """Apply the nightly uploads and requests, and refresh the exports."""
    inbox = ExtractReader(spark, args.inbox)
    warehouse = Warehouse(spark, args.warehouse)
    inputs = inbox.read("sheet_rows"), inbox.read("work_requests")
    run = nightly.nightly_close(warehouse, *inputs, args.business_date, args.year_end)
    _finish_run(run, run.log())


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the files that arrive in the inbox."""
    start_query, sources = STREAMS[args.name]
    if start_query is feeds.load_payments:
        start_query = partial(start_query, business_date=args.business_date)
    streams = [
        ExtractReader(spark, args.inbox).stream(name, args.files_per_batch)
        for name in sources
    ]
    start_query(
        Warehouse(spark, args.warehouse), *streams, interval=args.interval
    ).awaitTermination()


def _apply_job(
    spark: SparkSession, args: Namespace, job: Callable[..., None], *job_args: object
) -> Receipt:
    label = args.label or f"{job.__name__}-{uuid4().hex}"
    return Warehouse(spark, args.warehouse).apply(label, job, *job_args)


def _finish_run(run: Run, report_df: DataFrame) -> None:
    _show_result(report_df)
    if run.refusals:
        raise Refused(
            "; ".join(f"{step}: {reason}" for step, reason in run.refusals.items())
        )


def _show_result(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
