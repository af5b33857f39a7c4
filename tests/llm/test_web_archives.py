"""Test ZIP directory parsing against zipfile, and WARC round trips. All pages are synthetic."""

import gzip
import hashlib
import json
import zipfile
from datetime import UTC, datetime
from io import BytesIO

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.tables import assert_same_rows, collect_rows
from tillhouse.llm.queries import archived_pages
from tillhouse.llm.warc import decode_records, encode_record
from tillhouse.llm.web_archives import locate_records, read_records, write_archives
from tillhouse.llm.zip_directory import read_members

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIXED_TIMESTAMP = datetime(2026, 1, 1, tzinfo=UTC)


def build_zip(members, deflated=(), comment=b""):
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data in members.items():
            archive.writestr(
                name, data, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return buffer.getvalue()


def resource(url):
    return encode_record(
        {"WARC-Type": "resource", "WARC-Target-URI": url}, url.encode()
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_read_members_parses_zip_and_zip64_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    members = {
        "a": b"x" * 99,
        "é/b": b"",
        "c": b"PK\x05\x06" + bytes(18),
        "d": b"short",
    }
    content = build_zip(members, comment=b"PK\x05\x06" + b"a misleading comment" * 9)
    assert (b"PK\x06\x06" in content) == zip64
    entries = read_members(pa.BufferReader(content))
    assert {
        entry.name: content[entry.start :][: entry.size] for entry in entries
    } == members
    assert list(read_members(pa.BufferReader(build_zip({})))) == []
    for corrupted in (b"", content[:-30], content[5:]):
        with pytest.raises(ValueError):
            list(read_members(pa.BufferReader(corrupted)))


def test_decode_records_unfolds_headers_and_rejects_truncated_records():
    record = b"WARC/1.0\r\nNote: one\r\n two\r\ncontent-length: 4\r\n\r\nbody\r\n\r\n"
    expected = ({"note": "one two", "content-length": "4"}, {}, b"body")
    assert list(decode_records(BytesIO(record * 2))) == [expected] * 2
    with pytest.raises(ValueError, match="cut short"):
        list(decode_records(BytesIO(record[:-6])))


def test_reads_third_party_archives_by_index_or_full_scan(spark, tmp_path):
    def make_index_line(url, offset, filename):
        location = {
            "url": url,
            "offset": str(offset),
            "length": str(len(resource(url))),
        }
        return f"key 2026 {json.dumps({**location, 'filename': filename})}\n".encode()

    members = {
        "archive/one.warc.gz": b"never read" + resource("a"),
        "archive/two.warc.gz": resource("b"),
        "archive/plain.warc": gzip.decompress(resource("c") + resource("d")),
        "indexes/one.cdx.gz": gzip.compress(
            b"!meta 0 {}\n" + make_index_line("a", 10, "one.warc.gz")
        ),
        "indexes/two.cdxj": make_index_line("b", 0, "two.warc.gz"),
    }
    (tmp_path / "é 100%.wacz").write_bytes(
        build_zip(members, deflated=["indexes/two.cdxj"])
    )
    locations_df = locate_records(spark, str(tmp_path))
    payloads_df = read_records(locations_df).select("url", "payload")
    assert_same_rows(payloads_df, [(url, url.encode()) for url in "abcd"])
    assert collect_rows(read_records(locations_df.filter("url = 'b'")), "payload") == [
        (b"b",)
    ]

    (tmp_path / "bad.zip").write_bytes(build_zip(members, deflated=members))
    with pytest.raises(PySparkException, match="bad.zip is not a sound archive"):
        locate_records(spark, str(tmp_path)).count()


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path
):
    bodies = [
        *EDGE_CASE_TEXTS,
        "WARC/1.1\r\n\r\n" * 300_000,
        *["é" * 500, "x" * 999] * 3,
    ]
    urls = [None, "", "http://a.test/a b\r\nWARC-Type: forged", "https://www.é.test"]
    rows = [(index - 3, urls[index % 4], body) for index, body in enumerate(bodies)]
    pages_df = spark.createDataFrame(
        [*rows, *rows[:4], (5, None, "a"), (None, None, "b")], PAGES_SCHEMA
    )
    with_conflicting_columns(pages_df, "text digest count original").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, _, body in rows:
        payload = (body or "").encode()
        type_and_original_id = (
            ("revisit", 9) if page_id in (5, 7) else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_original_id,
            )
        )
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected)


def test_written_archives_have_valid_checksums_and_respect_record_limit(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(n, f"http://a.test/{n}", "page") for n in range(25)], PAGES_SCHEMA
    )
    write_archives(
        pages_df.coalesce(1), str(tmp_path), FIXED_TIMESTAMP, records_per_archive=10
    )
    record_counts = []
    for archive in map(zipfile.ZipFile, sorted(tmp_path.glob("*.wacz"))):
        for entry in json.loads(archive.read("datapackage.json"))["resources"]:
            assert (
                entry["hash"][7:]
                == hashlib.sha256(archive.read(entry["path"])).hexdigest()
            )
        record_counts.append(
            gzip.decompress(archive.read("archive/data.warc.gz")).count(b"WARC/1.1")
        )
    assert record_counts == [10, 10, 5]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path), FIXED_TIMESTAMP)


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "out"), FIXED_TIMESTAMP
    )
    assert read_records(locate_records(spark, str(tmp_path / "out"))).isEmpty()
