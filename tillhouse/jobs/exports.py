"""Export reports as folders of CSV files or XLSX workbooks, written by the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.reports.customers import customer_totals
from tillhouse.reports.sales import store_totals
from tillhouse.scratch import materialize
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.extracts import TableProvider
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.formats import FileFormat
from tillhouse.sources.warehouse import Snapshot, Step
from tillhouse.sources.workbooks import read_workbooks, write_workbooks


@dataclass(frozen=True)
class Export:
    """An exportable (id, name, amount) report, with its output file name and sheet name."""

    name: str
    sheet_name: str
    report: Callable[[TableProvider], DataFrame]

    def file_name(self, file_format: FileFormat) -> str:
        return f"{self.name}.{file_format.lower()}"


# This export contains all-time revenue, despite the "monthly" name that consumers know it by.
STORE_REVENUE = Export(
    "monthly_revenue_per_store",
    "Store Revenue",
    lambda stored: store_totals(stored.read("stores"), stored.read("store_orders")),
)
CUSTOMER_SPENDING = Export(
    "customer_total_spending",
    "Customer Spending",
    lambda stored: customer_totals(
        stored.read("customers"), stored.read("store_orders")
    ),
)
EXPORTS = (STORE_REVENUE, CUSTOMER_SPENDING)


def export_reports(
    step: Step,
    exports: Iterable[Export] = EXPORTS,
    file_formats: Iterable[str] = tuple(FileFormat),
) -> None:
    """Compute each report once and write it in each format, sorted by amount descending.

    Exports are always published to ``exports/<name>.<format>`` under the warehouse root. New files
    are staged and then moved into place, and the previous files are archived in the step's folder.
    An empty report writes nothing but still unpublishes the previous files. An unknown format is
    an error.
    """
    formats = list(dict.fromkeys(map(FileFormat.parse, file_formats)))

    def publish_export(export: Export) -> None:
        report_df = materialize(export.report(step))
        sorted_df = report_df.orderBy(desc(report_df.columns[-1]), report_df.columns[0])
        is_empty = report_df.isEmpty()
        for file_format in formats:
            name = export.file_name(file_format)
            staging_path = f"{step.folder}/drafts/{name}"
            published_path = f"{step.root}/exports/{name}"
            if is_empty:
                step.after.exports.pop(name, None)
            else:
                step.after.exports[name] = published_path
                if file_format is FileFormat.CSV:
                    write_csv(sorted_df, staging_path)
                else:
                    write_workbooks(sorted_df, staging_path, export.sheet_name)
            Folder(step.spark, published_path).move_to(f"{step.folder}/replaced/{name}")
            Folder(step.spark, staging_path).move_to(published_path)

    map_concurrently(step.spark, publish_export, exports)


def read_export(stored: Snapshot, export: Export, file_format: str) -> DataFrame:
    """Read an export's current files, or return an empty DataFrame if nothing was exported."""
    parsed_format = FileFormat.parse(file_format)
    report_df = export.report(stored)
    folder = stored.export_folder(export.file_name(parsed_format))
    if folder is None:
        return report_df.limit(0)
    reader = read_csv if parsed_format is FileFormat.CSV else read_workbooks
    return reader(stored.spark, folder, report_df.schema.toNullable())
