"""WARC archives as a Spark data source.

``use_warc(spark)`` makes the format ``warc`` known to a session, to write pages as
records and to read archives back. A write's files count once the
whole write has succeeded: its list of files is written last, and reading goes by
these lists, so what a lost or repeated task left is ignored. A folder without such
lists is read file by file. Paths may have any scheme that Arrow's file systems open.

Readers get one partition a file. Records are read headers first: tests of the
record's type and of the columns taken from headers are applied to these, and a
payload is only decoded for a record that passes and if ``payload`` is among the
columns asked for by ``schema()``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from vigencia.llm.frames import BROADCAST_ROWS, broadcast_if_small

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
_HEADERS = {
    "record_id": b"warc-record-id", "record_type": b"warc-type", "target_uri": b"warc-target-uri",
    "refers_to": b"warc-refers-to", "payload_digest": b"warc-payload-digest",
}
_DATE = "1970-01-01T00:00:00Z"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "file:///" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, kind: str, uri: str | None, refers_to: str | None, digest: str, payload: bytes, date: str = _DATE) -> bytes:
    """One WARC record with the HTTP response; a revisit has the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if uri is not None:
        lines.append("WARC-Target-URI: " + quote(uri, safe="".join(map(chr, range(33, 127)))))
    lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    if kind == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{refers_to}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _header_lines(file: io.BufferedIOBase) -> tuple[dict[bytes, bytes], int]:
    """Headers up to the empty line, by lower-cased name, and the bytes read."""
    out, size = {}, 0
    while line := file.readline():
        size += len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, _, value = line.partition(b":")
        out[name.strip().lower()] = value.strip()
    return out, size


@dataclass
class _File(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


class WarcDataSource(DataSource):
    """Options: ``path``, and for writing ``compress`` (``true``: a gzip member for each record)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"], self.options.get("compress", "true").lower() == "true")


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.tests = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes equality, IN and not-null tests of the columns that headers hold."""
        for x in filters:
            if isinstance(x, (EqualTo, In, IsNotNull)) and len(x.attribute) == 1 and x.attribute[0] in _HEADERS:
                values = None if isinstance(x, IsNotNull) else {x.value} if isinstance(x, EqualTo) else set(x.value)
                self.tests.append((x.attribute[0], values))
            else:
                yield x

    def partitions(self) -> list[_File]:
        system, root = _open(self.path)
        names = [x.path for x in system.get_file_info(fs.FileSelector(root)) if x.is_file]
        lists = [x for x in names if x.rsplit("/", 1)[-1].startswith("_files-")]
        if lists:
            names = [f"{root}/{name}" for x in lists for name in json.loads(system.open_input_stream(x).read())]
        return [_File(x) for x in sorted(names) if x.endswith((".warc", ".warc.gz"))]

    def read(self, partition: _File | None) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        system, _ = _open(self.path)
        with system.open_input_file(partition.path) as raw:
            file = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if partition.path.endswith(".gz") else io.BufferedReader(raw)
            while version := file.readline():
                if not version.strip():
                    continue
                if not version.startswith(b"WARC/"):
                    raise ValueError(f"{partition.path}: a record starts with {version[:40]!r}")
                head, _ = _header_lines(file)
                left = int(head[b"content-length"])
                row = {}
                for column, name in _HEADERS.items():
                    value = head.get(name)
                    row[column] = None if value is None else value.decode().removeprefix("sha1:").strip("<>")
                if all(row[c] is not None and (values is None or row[c] in values) for c, values in self.tests):
                    if {"payload", "payload_bytes"} & {*self.columns}:
                        if head.get(b"content-type", b"").startswith(b"application/http"):
                            http, size = _header_lines(file)
                            left -= size
                            row["payload_bytes"] = int(http.get(b"content-length", left))
                        else:
                            row["payload_bytes"] = left
                        if "payload" in self.columns and row["record_type"] != "revisit":
                            row["payload"], left = file.read(left), 0
                    yield tuple(row.get(c) for c in self.columns)
                while left > 0:  # not decoded, and never whole in memory
                    left -= len(file.read(min(left, 1 << 20))) or left


class WarcWriter(DataSourceArrowWriter):
    """Takes the columns record_id, record_type, target_uri, refers_to and payload."""

    def __init__(self, path: str, compress: bool):
        self.path, self.compress = path, compress

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        system, root = _open(self.path)
        name, out = f"{uuid.uuid4().hex}.warc" + ".gz" * self.compress, None
        for batch in batches:
            if out is None and batch.num_rows:
                system.create_dir(root, recursive=True)
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            columns = [batch[c] for c in ("record_id", "record_type", "target_uri", "refers_to", "payload")]
            for record_id, kind, uri, refers_to, payload in zip(*columns):
                body = payload.as_py() or b""
                data = record(record_id.as_py(), kind.as_py(), uri.as_py(), refers_to.as_py(), payload_digest(body), body)
                out.write(gzip.compress(data, 3, mtime=0) if self.compress else data)
        if out is not None:
            out.close()
        return _Written(name if out is not None else None)

    def commit(self, messages: list[_Written | None]) -> None:
        system, root = _open(self.path)
        system.create_dir(root, recursive=True)
        with system.open_output_stream(f"{root}/_files-{uuid.uuid4().hex}.json", compression=None) as out:
            out.write(json.dumps([m.name for m in messages if m and m.name]).encode())

    def abort(self, messages: list[_Written | None]) -> None:
        system, root = _open(self.path)
        for m in messages:
            if m and m.name:
                system.delete_file(f"{root}/{m.name}")


def use_warc(spark: SparkSession) -> None:
    """Registers the format and turns on filters for data sources written in Python."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(
    pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> None:
    """Writes a WARC record for each row of ``pages`` to ``folder``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the
    smallest id is a response and the others revisit it; smaller payloads are all
    responses. A null html is an empty payload and a null URL leaves its header out.
    Rows that repeat the smallest id are all responses; so are equal payloads of
    which none has an id. Record ids are ``urn:page:`` and the row's id.
    """
    use_warc(pages.sparkSession)
    pages = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    html = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.unhex(F.sha1(html))
    rows = pages.select(F.col("page").alias("id"), digest.alias("_digest"), F.octet_length(html).alias("n")).where(F.col("n") >= least_bytes)
    first = rows.groupBy("_digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1 and first is not null")
    again = rows.join(first, "_digest").where("not id <=> first").select("id", "_digest", "first").distinct()
    named = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    # Pages can share an id, or have none, and differ in payload. With a digest, rows are twice as wide.
    same = F.col("page").eqNullSafe(F.col("id")) & (digest == F.col("_digest"))
    records = pages.join(broadcast_if_small(again, BROADCAST_ROWS // 2), same, "left").select(
        named("page").alias("record_id"), F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(F.col("first").isNotNull(), named("first")).alias("refers_to"), html.alias("payload"),
    )
    records.write.format("warc").mode("append").save(folder)


def read_archive(spark: SparkSession, folder: str, columns: str = SCHEMA) -> DataFrame:
    """The records of the archives in ``folder``; ``columns`` is the part of ``SCHEMA`` wanted."""
    use_warc(spark)
    return spark.read.format("warc").schema(columns).load(folder)
