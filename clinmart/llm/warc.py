"""Web archives (WARC, one gzip member per record) as a Spark data source.

The reader makes a partition of each file, takes conditions on record_type,
target_uri and payload_digest from the query, inflates only a record's headers
first, and leaves the payloads of unwanted records compressed: the writer notes
each member's length in its gzip header, so a reader can jump over it. Archives
without that note are read too, by inflating past what isn't wanted.

The writer stores equal payloads once. The page with the smallest id holds the
payload, and the others refer to it as revisits.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from clinmart.llm.text import read_table
from clinmart.sources.sinks import checkpoint_root

MIN_REVISIT_BYTES = 0
SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string,"
    " payload_bytes long, refers_to string, payload binary"
)
_PUSHED = ("record_type", "target_uri", "payload_digest")
_HEAD_BYTES = 4096


def open_store(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    return FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(data: bytes) -> bytes:
    """A gzip member that names its own length in the extra field "sl"."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sH", 12, b"sl", 8)
    return head + struct.pack("<II", len(head) + 16 + len(body), len(data)) + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def record(page_id: int | None, url: str | None, payload: bytes, length: int, digest: str, refers_to: int | None) -> bytes:
    """One archive record: a response, or a revisit if it refers to another page. length and digest are the full payload's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return _member(head.encode() + b"\r\n" + block + b"\r\n\r\n")


def write_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> int:
    """Archives pages (page_id, url, html) under folder, one file per partition; returns the number of records.

    A NULL html is an empty payload. Pages that share page_id and payload are all
    responses if theirs is the smallest id; a page without an id is always one. A
    task that runs twice replaces its own file.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sizes = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    sizes = sizes.where((F.col("bytes") >= min_revisit_bytes) & F.col("page_id").isNotNull())
    firsts = sizes.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first <> last")
    revisits = sizes.join(firsts, "digest").where("page_id <> first").select("page_id", "digest", "first").distinct()
    rows = (
        pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
        .join(revisits, ["page_id", "digest"], "left")
        .select("page_id", "url", "payload", "first")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        own, count = f"{root}/.{name}.{uuid.uuid4().hex}", 0
        with store.open_output_stream(own, compression=None) as out:
            for batch in batches:
                for page_id, url, data, first in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(record(page_id, url, data, len(data), payload_digest(data), first))
                    count += 1
        store.move(own, f"{root}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array([count], pa.int64())], ["records"])

    return rows.mapInArrow(write, "records long").agg(F.sum("records")).first()[0] or 0


def _headers(data: bytes) -> tuple[dict[str, str], int]:
    """Header fields by lower-case name, and where the content after them starts."""
    end = data.index(b"\r\n\r\n") + 4
    lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}, end


class ArchiveFile(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            name = ".".join(f.attribute) if isinstance(f, (EqualTo, In)) else ""
            if name not in _PUSHED:
                yield f
                continue
            values = set(f.value) if isinstance(f, In) else {f.value}
            self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[InputPartition]:
        store, root = open_store(self.folder)
        files = store.get_file_info(FileSelector(root, recursive=True))
        return [ArchiveFile(f.path) for f in files if f.is_file and f.base_name.endswith(".warc.gz") and f.base_name[0] != "."]

    def _row(self, head: dict[str, str]) -> list:
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        return [head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri"), digest, None,
                head.get("warc-refers-to"), None]

    def _accepts(self, row: list) -> bool:
        found = dict(zip(("record_id", "record_type", "target_uri", "payload_digest"), row))
        return all(found[name] in values for name, values in self.wanted.items())

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        store, _ = open_store(self.folder)
        with store.open_input_file(partition.path) as file:
            at, size = 0, file.size()
            while at < size:
                file.seek(at)
                start = file.read(_HEAD_BYTES)
                noted = start[3] == 4 and start[12:14] == b"sl"
                inflate = zlib.decompressobj(31)
                data = inflate.decompress(start)
                while b"\r\n\r\n" not in data and not inflate.eof:
                    data += inflate.decompress(file.read(_HEAD_BYTES))
                head, end = _headers(data)
                row = self._row(head)
                accepted = self._accepts(row)
                if noted and not (accepted and self.with_payload):
                    length = struct.unpack("<I", start[16:20])[0]
                else:
                    parts = [data]
                    while not inflate.eof and (more := file.read(1 << 16)):
                        parts.append(inflate.decompress(more))
                    data = b"".join(parts)
                    length = file.tell() - at - len(inflate.unused_data)
                at += length
                if not accepted:
                    continue
                block = data[end : end + int(head["content-length"])]
                if head.get("content-type", "").startswith("application/http"):
                    http, body = _headers(block)
                    row[4] = int(http.get("content-length", len(block) - body))
                    block = block[body:]
                if self.with_payload and row[1] != "revisit":
                    row[6] = block
                    if row[3] and payload_digest(block) != row[3]:
                        raise ValueError(f"{partition.path}: the payload of {row[0]} doesn't match its digest")
                yield tuple(row)


class WarcDataSource(DataSource):
    """spark.read.format("warc").load(folder); with option payload=false no payload is inflated."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records under folder. Turns on filter pushdown for Python data sources in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all stored pages in a new shared folder and lists the records that read back from it."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/pages-{uuid.uuid4().hex}"
    write_pages(read_table(spark, data_dir, "pages"), folder)
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, 'page:(-?[0-9]+)>', 1) AS long)")
    return read_archives(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"),
    )
