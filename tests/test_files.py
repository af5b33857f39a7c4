"""Tests for reading and writing CSV and XLSX files. All names, emails and corrupt files are synthetic."""

import csv
from datetime import date
from decimal import Decimal
from io import BytesIO
from itertools import product
from pathlib import Path
from zipfile import ZipFile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.support.awkward_chain import EDGE_CASE_TEXTS
from tests.support.tables import TODAY, assert_same_rows, collect_rows
from tillhouse.jobs.exports import (
    CUSTOMER_SPENDING,
    STORE_REVENUE,
    export_reports,
    read_export,
)
from tillhouse.jobs.file_loads import ingest_folder
from tillhouse.jobs.tables import truncate_table
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.workbooks import read_workbooks, write_workbooks
from tillhouse.sources.xlsx import read_first_sheet, write_sheet

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_office_workbook(rows_xml, shared_strings, properties=""):
    """Build Office-style XLSX bytes with shared strings and a tab order that differs from the sheet IDs."""
    buffer = BytesIO()
    with ZipFile(buffer, "w") as workbook:
        workbook.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr {properties}/><sheets>'
            '<sheet name="Orders" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
            "</sheets></workbook>",
        )
        workbook.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships><Relationship Id="a" Type="{RELATIONSHIPS_NS}/worksheet" Target="notes.xml"/>'
            f'<Relationship Id="b" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/>'
            "</Relationships>",
        )
        items_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
        workbook.writestr(
            "xl/strings.xml", f'<sst xmlns="{SPREADSHEET_NS}">{items_xml}</sst>'
        )
        workbook.writestr(
            "xl/worksheets/sheet2.xml",
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        )
    return buffer.getvalue()


def list_files(folder, pattern):
    return sorted(Path(folder.removeprefix("file:")).glob(pattern))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.text() | st.sampled_from([*EDGE_CASE_TEXTS, "_x0041\x01", "_x005F_"]),
            max_size=30,
        )
    )
)
def test_xlsx_round_trip_preserves_arbitrary_text(rows):
    buffer = BytesIO()
    assert write_sheet(buffer, "Sheet", rows) == len(rows)
    assert list(read_first_sheet(buffer)) == rows


def test_reads_all_xlsx_cell_types_as_text():
    rows_xml = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2"><v>1.0049999999999999</v></c></row>'
        '<row r="4"><c><v>5.551234E+9</v></c><c t="b"><v>1</v></c><c t="e"><v>#REF!</v></c>'
        '<c t="str"><f>A1</f><v>made</v></c><c t="d"><v>2025-01-01T00:00:00</v></c><c s="1"/></row>'
    )
    rich_text = "<r><t>two </t></r><r><rPr/><t>runs</t></r><rPh><t>hint</t></rPh>"
    assert list(
        read_first_sheet(BytesIO(build_office_workbook(rows_xml, [rich_text])))
    ) == [
        ["two runs", None, "1.005"],
        [],
        ["5551234000", "TRUE", "#REF!", "made", "2025-01-01", None],
    ]


@pytest.mark.parametrize("file_format", ["csv", "xlsx"])
def test_round_trip_preserves_values(spark, tmp_path, file_format):
    amounts = [
        Decimal("0.10"),
        Decimal("-5.00"),
        Decimal("123456789012345678901234.56"),
        None,
    ]
    rows = [
        (2**63 - 1 - i, text, amounts[i % 4])
        for i, text in enumerate([*EDGE_CASE_TEXTS, "\r", '"', None])
    ]
    source_df = spark.createDataFrame(
        rows, "id bigint, name string, amount decimal(38,2)"
    )
    output_dir = str(tmp_path / "out 100%")
    if file_format == "csv":
        write_csv(source_df, output_dir)
        assert_same_rows(read_csv(spark, output_dir, source_df.schema), rows)
    else:
        assert write_workbooks(source_df, output_dir, "Values") == len(rows)
        assert_same_rows(read_workbooks(spark, output_dir, source_df.schema), rows)


def test_special_character_combinations_are_written_as_standard_csv(spark, tmp_path):
    combinations = product(
        ["a", " ", '"', ",", "\\", "\n", "\r", "\x00", "\ufeff"], repeat=3
    )
    rows = [(str(index), "".join(chars)) for index, chars in enumerate(combinations)]
    source_df = spark.createDataFrame(rows, "id string, text string").coalesce(1)
    output_dir = str(tmp_path / "out")
    write_csv(source_df, output_dir)
    assert collect_rows(read_csv(spark, output_dir, source_df.schema)) == rows
    with list_files(output_dir, "*.csv")[0].open(
        newline="", encoding="utf-8"
    ) as csv_file:
        assert list(map(tuple, csv.reader(csv_file))) == [("id", "text"), *rows]


def test_splits_workbooks_at_row_limit_and_preserves_order(spark, tmp_path):
    write_workbooks(
        spark.range(0, 200, 1, 2), str(tmp_path), "Numbers", rows_per_sheet=50
    )
    sheets = [list(read_first_sheet(path)) for path in list_files(str(tmp_path), "*")]
    assert [(sheet[0], len(sheet)) for sheet in sheets] == [(["id"], 51)] * 4
    assert [int(row[0]) for sheet in sheets for row in sheet[1:]] == list(range(200))
    with pytest.raises(FileExistsError):
        write_workbooks(spark.range(1), str(tmp_path), "Numbers")


def test_task_retry_leaves_no_partial_or_duplicate_workbooks(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    source_df = spark.range(0, 2000, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    assert (
        write_workbooks(source_df, str(tmp_path), "Numbers", rows_per_sheet=300) == 2000
    )
    actual_df = read_workbooks(spark, str(tmp_path), source_df.schema)
    assert_same_rows(actual_df, [(number,) for number in range(2000)])


def test_exports_are_sorted_standard_files_and_overwritten_on_rerun(warehouse_with):
    warehouse = warehouse_with(
        stores=[(1, "Quay", "")],
        customers=[(1, ' say "hi", \\ '), (2, ""), (3, "two\nlines")],
        store_orders=[(1, 3, 1, TODAY, "7.50")],
    )
    warehouse.apply("first", export_reports)
    warehouse.apply("second", export_reports, [CUSTOMER_SPENDING], [" csv "])

    assert [
        str(f.parent)
        for f in list_files(warehouse.root, "exports/customer*.csv/_SUCCESS")
    ] == [f"{warehouse.root}/exports/customer_total_spending.csv".removeprefix("file:")]
    exported_rows = []
    for path in list_files(
        warehouse.export_folder("customer_total_spending.csv"), "*.csv"
    ):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == ["customer_id", "customer_name", "total_spending"]
        exported_rows += rows
    assert exported_rows == [
        ["3", "two\nlines", "7.50"],
        ["1", ' say "hi", \\ ', "0.00"],
        ["2", "", "0.00"],
    ]

    [workbook] = list_files(
        warehouse.export_folder("monthly_revenue_per_store.xlsx"), "*"
    )
    assert b'name="Store Revenue"' in ZipFile(workbook).read("xl/workbook.xml")
    header = ["store_id", "store_name", "total_revenue"]
    assert list(read_first_sheet(workbook)) == [header, ["1", "Quay", "7.5"]]


def test_export_writes_nothing_for_unknown_format_or_empty_report(warehouse_with):
    warehouse = warehouse_with(stores=[(1, "Quay", "")])
    with pytest.raises(ValueError, match="pdf"):
        warehouse.apply("bad", export_reports, file_formats=["csv", "pdf"])
    assert list_files(warehouse.root, "**/*.csv") == []

    warehouse.apply("full", export_reports, file_formats=["CSV"])
    warehouse.apply("empty", truncate_table, "stores")
    warehouse.apply("again", export_reports)
    assert list_files(warehouse.root, "exports/*") == []
    assert collect_rows(read_export(warehouse, STORE_REVENUE, "csv")) == []


def test_xlsx_ingestion_maps_columns_by_header_and_reports_rejection_reasons(
    warehouse_with, tmp_path
):
    warehouse = warehouse_with(customers=[(7,)])
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shared_strings = [
        f"<t>{name}</t>"
        for name in ("Order_Date", "store_id", " order_id ", "total_amount")
    ]
    header_xml = (
        "".join(f'<c t="s"><v>{index}</v></c>' for index in range(4)) + '<c s="1"/>'
    )
    cells_xml = '<c r="A2"><v>45658</v></c><c r="C2"><v>1</v></c><c r="D2"><v>12.345000000000001</v></c>'
    rows_xml = f"<row>{header_xml}</row><row>{cells_xml}</row>"
    (input_dir / "a é+1%.XLSX").write_bytes(
        build_office_workbook(rows_xml, shared_strings)
    )
    (input_dir / "b.xlsx").write_bytes(build_office_workbook(rows_xml, shared_strings))
    (input_dir / "c.xlsx").write_bytes(b"not a workbook")
    (input_dir / "d.xlsx").write_bytes(
        build_office_workbook(rows_xml, shared_strings, 'date1904="1"')
    )
    (input_dir / "zero.xlsx").write_bytes(b"")
    (input_dir / "notes.txt").write_text("ignored")
    for name, sheet in {
        "_jan": [["order_id"], [9]],
        "e": [["order_id", "colour"], [2, "red"]],
        "f": [["order_id", "customer_id"], [2, 7], [3, 8]],
        "g": [["order_id"], [2], [], [3]],
        "h": [["order_id", "customer_id"], [2, 7]],
    }.items():
        write_sheet(input_dir / f"{name}.xlsx", "Sheet", sheet)

    ingest_args = (ingest_folder, str(input_dir), "store_orders", "xlsx", TODAY)
    files_df = warehouse.apply("load", *ingest_args).report("files")
    assert dict(collect_rows(files_df, "file_name", "reason")) == {
        "a é+1%.XLSX": None,
        "b.xlsx": "duplicate: an earlier file",
        "c.xlsx": "unreadable: File is not a zip file",
        "d.xlsx": "unreadable: the workbook counts dates from 1904",
        "e.xlsx": "bad_header: colour",
        "f.xlsx": "orphan: customers",
        "g.xlsx": "missing_value: order_id",
        "h.xlsx": None,
        "_jan.xlsx": None,
        "zero.xlsx": "unreadable: the file is empty",
    }
    warehouse.apply("load again", *ingest_args)
    assert_same_rows(
        warehouse.read("store_orders"),
        [
            (1, None, None, date(2025, 1, 1), Decimal("12.35"), None),
            (2, 7, None, TODAY, None, None),
            (9, None, None, TODAY, None, None),
        ],
    )


def test_csv_ingestion_maps_columns_by_header_per_file(warehouse_with, tmp_path):
    warehouse = warehouse_with()
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, text in {
        "a b.csv": '\ufeffstore_id,name,location\r\n1," Quay, ""East"" ",Dock\r\n',
        "c.csv": 'LOCATION, Name ,store_id,manager_id\n"two\nlines",é\\,2.0,5,surplus\n',
        "d.csv": "store_id,name,location,\n3,Mill,Lane,\n",
        "e.csv": "store_id,name,location,manager_id,notes\n4,Mill,Lane,,\n",
        "f.csv": "store_id,name,location\n5,Mill,Lane\n,,\n",
    }.items():
        (input_dir / name).write_bytes(text.encode())
    result = warehouse.apply(
        "load", ingest_folder, str(input_dir), "stores", "CSV", TODAY
    )
    files_df = result.report("files")
    assert dict(
        collect_rows(files_df.filter("outcome != 'loaded'"), "file_name", "reason")
    ) == {
        "d.csv": "bad_header: ?",
        "e.csv": "bad_header: notes",
        "f.csv": "missing_value: store_id",
    }
    expected = [(1, ' Quay, "East" ', "Dock", None), (2, "é\\", "two\nlines", 5)]
    assert_same_rows(warehouse.read("stores"), expected)


def test_csv_ingestion_reports_each_file_once_and_preserves_quoted_newlines(
    warehouse_with, tmp_path
):
    warehouse = warehouse_with()
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    header = b"store_id,name,location\r\n"
    cases = {
        "_under.csv": (header + b'1,"a\r\nb","c\rd"\r\n', 1, None),
        "zero.csv": (b"", 0, "unreadable: the file is empty"),
        "good header.csv": (header, 0, None),
        "bad header.csv": (b"colour\n", 0, "bad_header: colour"),
        "latin.csv": (
            header + "2,José,Lane\n".encode("latin-1"),
            0,
            "unreadable: not UTF-8",
        ),
        "open quote.csv": (
            header + b'3,"Mill',
            0,
            "unreadable: unexpected end of data",
        ),
    }
    for name, (content, *_) in cases.items():
        (input_dir / name).write_bytes(content)
    result = warehouse.apply(
        "load", ingest_folder, str(input_dir), "stores", "csv", TODAY
    )
    files_df = result.report("files").select("file_name", "row_count", "reason")
    assert_same_rows(
        files_df, [(name, *expected) for name, (_, *expected) in cases.items()]
    )
    assert collect_rows(warehouse.read("stores")) == [(1, "a\r\nb", "c\rd", None)]


def test_large_csv_without_multiline_fields_is_read_in_splits(
    warehouse_with, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 4000})
    warehouse = warehouse_with()
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "big.csv").write_text(
        "name,location,store_id\n" + "".join(f"a,b,{i}\n" for i in range(2000))
    )
    warehouse.apply(
        "load", ingest_folder, str(input_dir), "stores", "csv", TODAY, line_breaks=False
    )
    assert_same_rows(
        warehouse.read("stores"), [(i, "a", "b", None) for i in range(2000)]
    )


def test_ingestion_rejects_unknown_table(warehouse_with, tmp_path):
    with pytest.raises(ValueError, match="unknown table"):
        warehouse_with().apply(
            "load", ingest_folder, str(tmp_path), "stores; --", "csv", TODAY
        )
