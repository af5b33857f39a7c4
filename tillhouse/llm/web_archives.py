"""Write web archives packaged as ZIP files (WACZ), and read them without extraction.

An archive contains WARC files as stored (uncompressed) members, and CDXJ indexes of record offsets.
One task reads an archive's central directory and indexes to produce a table of byte ranges.
The ranges are repartitioned so that many tasks read a large archive in parallel, and filtering
the table reads only the matching records. A WARC member with no index entries is scanned in full.

Edge cases: null html becomes an empty payload, and html may be of any length. A page without a URL
uses its record id instead, and whitespace in URLs is percent-encoded. Pages with a null id are
dropped, and duplicate page ids keep the maximum html. An empty table produces no archives, and an
empty folder no records. Other columns are ignored. A corrupt archive fails the job with an error
that includes its path.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import IO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import warc
from tillhouse.llm.arrays import iter_text_chunks
from tillhouse.llm.frames import (
    salted_lookup_join,
    deduplicate_by_key,
    require_empty_folder,
    workspace,
)
from tillhouse.llm.zip_directory import DEFLATED, STORED, Member, read_members
from tillhouse.scratch import materialize
from tillhouse.session import get_default_task_count
from tillhouse.sources.filesystem import open_input_file, task_output

MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 200_000
RECORD_ID = "<urn:page:{}>"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_BYTES_PER_READ_CHUNK = _BYTES_PER_BATCH = 4 << 20
_LOCATION_FIELDS = {
    "archive": pa.string(),
    "member": pa.string(),
    "offset": pa.int64(),
    "url": pa.string(),
}
_RANGE_SCHEMA = pa.schema({**_LOCATION_FIELDS, "length": pa.int64()})
_RECORD_SCHEMA = pa.schema(
    {
        **_LOCATION_FIELDS,
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def locate_records(spark: SparkSession, path: str) -> DataFrame:
    """Return archive, member, offset, url and length of the records in the archives at ``path``."""

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for rows in batched(
            chain.from_iterable(map(_list_record_ranges, paths)), 10_000
        ):
            yield pa.RecordBatch.from_pylist(list(rows), _RANGE_SCHEMA)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(path)
    )
    return files_df.select("path").mapInArrow(
        list_ranges, from_arrow_schema(_RANGE_SCHEMA)
    )


def read_records(ranges_df: DataFrame) -> DataFrame:
    """Read the byte ranges from ``locate_records``, adding headers, http_headers and payload."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in _read_record_ranges(
            row for batch in batches for row in batch.to_pylist()
        ):
            rows.append(row)
            batch_bytes += len(row["payload"]) + 1000
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    chunk_id = floor(col("offset") / _BYTES_PER_READ_CHUNK)
    return (
        ranges_df.select("archive", "member", "offset", "length")
        .repartition(
            get_default_task_count(ranges_df.sparkSession), "archive", chunk_id
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest page_id stores the
    payload and the others become revisit records. A retried task overwrites its files in full,
    and ``_SUCCESS`` is written last.
    """
    spark = pages.sparkSession
    folder = require_empty_folder(spark, path)
    output_path = folder.path
    captured_at_utc = captured_at.astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        indexed_rows = enumerate(
            row for chunk in iter_text_chunks(batches) for row in chunk.to_pylist()
        )
        for file_index, group in groupby(
            indexed_rows, lambda item: item[0] // records_per_archive
        ):
            archive_path = (
                f"{output_path}/part-{partition_id:06d}-{file_index:04d}.wacz"
            )
            with task_output(archive_path) as file:
                _write_archive(file, map(itemgetter(1), group), captured_at_utc)
            yield pa.record_batch({"archive": [archive_path]})

    with workspace(spark):
        selected_df = pages.select(col("page_id").cast("bigint"), "url", "html")
        payloads_df = deduplicate_by_key(selected_df, "page_id", "html").selectExpr(
            "page_id", "url", "binary(coalesce(html, '')) AS text"
        )
        payloads_df = payloads_df.withColumn(
            "digest", expr("concat(sha1(text), xxhash64(text))")
        )
        duplicates_df = materialize(
            payloads_df.where(F.length("text") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(count("*").alias("count"), F.max("page_id").alias("original"))
            .where("count > 1")
        )
        joined_df = salted_lookup_join(
            payloads_df, duplicates_df, "digest", "page_id", "left"
        )
        sorted_df = joined_df.sortWithinPartitions("page_id").drop("count")
        sorted_df.mapInArrow(write_partition, "archive string").write.format(
            "noop"
        ).mode("append").save()
    folder.publish_text("_SUCCESS", "")


def _write_archive(
    file: IO[bytes], pages: Iterable[dict], captured_at: datetime
) -> None:
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines, bytes_written, checksum = [], 0, hashlib.sha256()
    with zipfile.ZipFile(file, "w") as archive:
        with archive.open(_WARC_MEMBER, "w", force_zip64=True) as member:
            for page in pages:
                url, record = _encode_page(page, warc_date)
                byte_range = {"offset": bytes_written, "length": len(record)}
                entry = {
                    "url": url,
                    **byte_range,
                    "filename": posixpath.basename(_WARC_MEMBER),
                }
                index_lines.append(
                    f"{_surt_key(url)} {cdx_timestamp} {json.dumps(entry)}\n"
                )
                bytes_written += member.write(record)
                checksum.update(record)
        index_bytes = "".join(sorted(index_lines)).encode()
        archive.writestr(zipfile.ZipInfo(_INDEX_MEMBER), index_bytes)
        resources = [
            {
                "name": posixpath.basename(name),
                "path": name,
                "hash": f"sha256:{sha}",
                "bytes": size,
            }
            for name, sha, size in [
                (_WARC_MEMBER, checksum.hexdigest(), bytes_written),
                (
                    _INDEX_MEMBER,
                    hashlib.sha256(index_bytes).hexdigest(),
                    len(index_bytes),
                ),
            ]
        ]
        package = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        archive.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(package))


def _encode_page(page: dict, warc_date: str) -> tuple[str, bytes]:
    record_id = RECORD_ID.format(page["page_id"])
    payload = page["text"]
    url = re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: quote(match[0]),
        page["url"] or record_id[1:-1],
    )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{page['digest'][:40]}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] not in (None, page["page_id"]):
        payload = b""
        headers["WARC-Type"], headers["WARC-Profile"] = "revisit", _REVISIT_PROFILE
        headers["WARC-Refers-To"] = RECORD_ID.format(page["original"])
    block = warc.encode_head("HTTP/1.1 200 OK", http_headers) + payload
    return url, warc.encode_record(headers, block)


def _surt_key(url: str) -> str:
    """Return the SURT form of a URL (host labels reversed), used as the index sort key."""
    host, _, rest = re.sub(r"^[a-z]+://(www\.)?|#.*", "", url.lower()).partition("/")
    return f"{','.join(reversed(host.split('.')))})/{rest}"


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    try:
        with open_input_file(path) as file:
            yield file
    except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"{path} is not a sound archive: {error}") from error


def _list_record_ranges(path: str) -> Iterator[dict]:
    def build_range_row(
        member: Member, offset: int, length: int, url: str | None
    ) -> dict:
        if member.method != STORED:
            raise ValueError(
                f"{member.name} is compressed by the ZIP file, and has no ranges"
            )
        if not 0 <= offset <= offset + length <= member.size:
            raise ValueError(f"an index points outside {member.name}")
        range_fields = {"offset": member.start + offset, "length": length, "url": url}
        return {"archive": path, "member": member.name, **range_fields}

    with _open_archive(path) as file:
        members = list(read_members(file))
        unindexed = {
            member for member in members if re.search(r"\.warc(\.gz)?$", member.name)
        }
        warcs_by_name = {
            posixpath.basename(member.name): member for member in unindexed
        }
        for index_member in members:
            if re.search(r"\.cdxj?(\.gz)?$", index_member.name):
                for entry in _read_index_entries(file, index_member):
                    member = warcs_by_name[posixpath.basename(entry["filename"])]
                    unindexed.discard(member)
                    offset, length = int(entry["offset"]), int(entry["length"])
                    yield build_range_row(member, offset, length, entry.get("url"))
        yield from (
            build_range_row(member, 0, member.size, None)
            for member in sorted(unindexed)
        )


def _read_index_entries(file: pa.NativeFile, index_member: Member) -> Iterator[dict]:
    stream = io.BufferedReader(
        file.get_stream(index_member.start, index_member.size), 1 << 20
    )
    if index_member.method == DEFLATED:
        stream = io.BytesIO(zlib.decompress(stream.read(), -zlib.MAX_WBITS))
    elif index_member.method != STORED:
        return
    if index_member.name.endswith(".gz"):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    for line in stream:
        fields = line.split(b" ", 2)
        if (
            len(fields) == 3
            and fields[2].startswith(b"{")
            and not line.startswith(b"!")
        ):
            yield json.loads(fields[2])


def _read_record_ranges(ranges: Iterable[dict]) -> Iterator[dict]:
    for path, archive_ranges in groupby(ranges, itemgetter("archive")):
        with _open_archive(path) as file:
            for byte_range in archive_ranges:
                stream = file.get_stream(byte_range["offset"], byte_range["length"])
                for record in warc.decode_records(stream):
                    url = record.headers.get("warc-target-uri")
                    yield {**byte_range, "url": url, **record._asdict()}
