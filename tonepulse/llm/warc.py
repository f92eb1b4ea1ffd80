"""WARC archives: write pages as records, and read records back as a table.

Writing goes through Spark's text writer, so archives land on any file system
that Spark can write, committed task by task. Of pages with equal payloads the
one with the smallest id becomes a ``response`` record; the others become
``revisit`` records that name it and carry only their HTTP header.

Reading is a Python data source named ``warc``. It plans one partition per group
of files, reads a record's headers first, and skips the block of any record that
the filters reject or whose payload nobody asked for. Options:

* ``path``: folder or file; any address that pyarrow's file systems know.
* ``record_type``, ``header.<Name>``: keep only records with this type or header value.
* ``payload``: ``false`` leaves the payload column null and skips its bytes.

The same tests reach the reader from ``where("record_type = ...")`` and
``where("record_id = ...")``. Spark refuses a source that takes filters unless
``spark.sql.python.filterPushdown.enabled`` is on; ``read_archive`` turns it on.

A null html is an empty payload. A null url leaves out the target header.
A page without an id is stored in full under a record id without a number.
Repeated rows give repeated records with the same id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, InputPartition

from tonepulse.sources.tables import table_path
from tonepulse.workspace import new_run_folder

RECORD_SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length bigint, payload binary, headers map<string,string>"
HEADER_OF = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "refers_to": "WARC-Refers-To"}
BASE32, HEX32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_base32(text: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a string's UTF-8 bytes: five hex digits make four of base 32."""
    digest = F.sha1(text.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), HEX32, BASE32)


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page; payloads below ``min_revisit_bytes`` are always stored in full."""
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"), sha1_base32(html).alias("digest"))
    slim = rows.where(F.octet_length("html") >= min_revisit_bytes).select("digest", "id")
    first = slim.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("digest", "first").checkpoint()
    revisits = slim.join(first, "digest").where("id <> first").select("id", "first").distinct()
    records = rows.join(revisits, "id", "left")
    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    # Characters that would break a header line are percent-encoded.
    safe_url = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "%", "%25"), "\r", "%0D"), "\n", "%0A")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), safe_url), F.lit("")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"),
    )
    # The writer ends each line with a newline, the last byte of a record's closing blank lines.
    records.select(F.concat(header, block, F.lit("\r\n\r"))).write.option("compression", "gzip").text(folder)


@dataclass
class FileGroup(InputPartition):
    """Files that one task reads."""

    paths: list[str]


class _Stream:
    """A forward reader over a plain or gzip-compressed file that can skip bytes without keeping them."""

    def __init__(self, raw, chunk: int = 1 << 20):
        self.raw, self.chunk, self.buffer, self.at = raw, chunk, b"", 0
        first = raw.read(chunk)
        self.inflate = zlib.decompressobj(31) if first[:2] == b"\x1f\x8b" else None
        self.buffer = self._plain(first)

    def _plain(self, data: bytes) -> bytes:
        if self.inflate is None:
            return data
        parts = []
        while data:
            parts.append(self.inflate.decompress(data))
            data = self.inflate.unused_data
            if self.inflate.eof:  # archives may hold one gzip member per record
                self.inflate = zlib.decompressobj(31)
        return b"".join(parts)

    def _more(self) -> bool:
        data = self.raw.read(self.chunk)
        if not data:
            return False
        self.buffer, self.at = self.buffer[self.at :] + self._plain(data), 0
        return True

    def until(self, mark: bytes) -> bytes | None:
        """The bytes before the next mark, which is passed over; None at the end of the file."""
        seen = self.at
        while (found := self.buffer.find(mark, seen)) < 0:
            seen = max(len(self.buffer) - self.at - len(mark), 0)
            if not self._more():
                return None
        data, self.at = self.buffer[self.at : found], found + len(mark)
        return data

    def take(self, n: int, keep: bool = True) -> bytes:
        parts = []
        while n > 0:
            part = self.buffer[self.at : self.at + n]
            self.at, n = self.at + len(part), n - len(part)
            if keep:
                parts.append(part)
            if n and not self._more():
                raise ValueError("the archive ends inside a record")
        return b"".join(parts)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")
    return {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k and _}


def read_records(raw, wanted: dict[str, str], payloads: bool) -> Iterator[tuple]:
    """Rows of ``RECORD_SCHEMA`` from one open archive; ``wanted`` gives header values to insist on."""
    stream = _Stream(raw)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        headers = _headers(head.lstrip(b"\r\n"))
        if not headers:  # the blank lines that close a record
            continue
        length = int(headers.get("Content-Length", 0))
        if any(headers.get(k) != v for k, v in wanted.items()):
            stream.take(length, keep=False)
            continue
        payload, full = None, length
        if "application/http" in headers.get("Content-Type", ""):
            http = stream.until(b"\r\n\r\n") or b""
            length -= len(http) + 4
            full = int(_headers(http).get("Content-Length", length))
        if payloads and headers.get("WARC-Type") != "revisit":
            payload = stream.take(length)
        else:
            stream.take(length, keep=False)
        target = headers.get("WARC-Target-URI")
        digest = headers.get("WARC-Payload-Digest", "").rpartition(":")[2] or None
        yield headers.get("WARC-Record-ID"), headers.get("WARC-Type"), target and unquote(target), headers.get("WARC-Refers-To"), digest, full, payload, headers


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.group_bytes = options["path"], int(options.get("group_bytes", 128 << 20))
        self.payloads = str(options.get("payload", "true")).lower() != "false"
        self.wanted = {"WARC-Type": options["record_type"]} if "record_type" in options else {}
        self.headers = {k.partition(".")[2].lower(): v for k, v in options.items() if k.lower().startswith("header.")}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            header = HEADER_OF.get(f.attribute[0]) if isinstance(f, EqualTo) and len(f.attribute) == 1 else None
            if header and self.wanted.setdefault(header, f.value) == f.value:
                continue
            yield f

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(self.path)
        info = system.get_file_info(root)
        files = [info] if info.type == fs.FileType.File else system.get_file_info(fs.FileSelector(root, recursive=True))
        groups, size = [], self.group_bytes
        for f in sorted((f for f in files if f.type == fs.FileType.File and f.base_name[0] not in "._"), key=lambda f: f.path):
            if size + f.size > self.group_bytes:
                groups.append(FileGroup([]))
                size = 0
            groups[-1].paths.append(f.path)
            size += f.size
        return groups or [FileGroup([])]

    def read(self, partition: FileGroup) -> Iterator[tuple]:
        from pyarrow import fs

        system, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with system.open_input_stream(path, compression=None) as raw:
                for row in read_records(raw, self.wanted, self.payloads):
                    found = {k.lower(): v for k, v in row[-1].items()} if self.headers else {}
                    if all(found.get(k) == v for k, v in self.headers.items()):
                        yield row


class WarcDataSource(DataSource):
    """``spark.read.format("warc")`` once registered with ``spark.dataSource.register``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(dict(self.options))


def read_archive(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """The records of an archive folder; ``options`` as listed above."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").options(**options).load(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list the archive: payload size, digest, and which record a revisit repeats.

    Size and digest of a response are taken from the payload that was read back,
    those of a revisit from its headers.
    """
    folder = new_run_folder(spark, "warc")
    write_archive(spark.read.parquet(table_path(data_dir, "pages")), folder)
    records = read_archive(spark, folder, group_bytes=str(16 << 20))
    page = lambda c: F.nullif(F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1), F.lit("")).cast("long")
    payload = F.col("payload")
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length(payload), "payload_length").cast("long").alias("payload_bytes"),
        F.coalesce(sha1_base32(payload), "payload_digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )
