"""Web archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Files are gzipped WARC 1.1, one gzip member per record. Each member's header
states its length, so a reader inflates a record's first kilobytes, decides by
its headers, and skips what the query's filters exclude without inflating it.
Files from elsewhere that lack these lengths are read too, at full cost.
"""

from __future__ import annotations

import io
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage

from handsetiq.llm.columns import column, text_or_empty
from handsetiq.llm.storage import materialized, open_store

SCHEMA = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARROW_FIELDS = [*[(c, pa.string()) for c in HEADERS], ("payload_bytes", pa.int64()), ("payload", pa.binary())]
END = b"\r\n\r\n"
PEEK = 2048
BATCH_BYTES = 8_000_000


def _line_safe(value: object) -> str:
    return " ".join(str(value).split())


def encode_record(row: dict, date: str) -> bytes:
    """One record as a gzip member whose extra field ``sl`` holds its compressed and plain length."""
    payload = row["payload"] or b""
    size = row["payload_bytes"] if row["payload_bytes"] is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode() + END
    block = http + (b"" if row["record_type"] == "revisit" else payload)
    lines = [f"{name}: {_line_safe(row[c])}" for c, name in HEADERS.items() if row[c] is not None]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += [f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    plain = "\r\n".join(["WARC/1.1", *lines]).encode() + END + block + END
    deflate = zlib.compressobj(5, zlib.DEFLATED, -15)
    body = deflate.compress(plain) + deflate.flush()
    lengths = (24 + len(body) + 8).to_bytes(4, "little") + (len(plain) & 0xFFFFFFFF).to_bytes(4, "little")
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + (12).to_bytes(2, "little") + b"sl" + (8).to_bytes(2, "little") + lengths
    return head + body + zlib.crc32(plain).to_bytes(4, "little") + (len(plain) & 0xFFFFFFFF).to_bytes(4, "little")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(source: io.BufferedReader, wanted, payloads: bool = True) -> Iterator[dict]:
    """The records whose headers ``wanted`` accepts, as rows of ``SCHEMA``."""
    at = 0
    while first := source.read(24):
        length = int.from_bytes(first[16:20], "little") if first[3:4] == b"\x04" and first[12:14] == b"sl" else None
        inflate, plain, taken = zlib.decompressobj(31), b"", 0
        chunk = first + source.read(PEEK)
        while True:
            taken += len(chunk)
            plain += inflate.decompress(chunk)
            if END in plain or inflate.eof or not (chunk := source.read(PEEK)):
                break
        head, _, block = plain.partition(END)
        fields = _fields(head)
        row = {c: fields.get(name.lower()) for c, name in HEADERS.items()}
        accepted = wanted(row)
        has_http = fields.get("content-type", "").startswith("application/http")
        pieces = [block]
        if length is None or (accepted and (payloads or (has_http and END not in block))):
            while not inflate.eof and (chunk := source.read(1 << 16)):
                taken += len(chunk)
                pieces.append(inflate.decompress(chunk))
        at += length if length is not None else taken - len(inflate.unused_data)
        source.seek(at)
        if accepted:
            block = b"".join(pieces)[: int(fields.get("content-length", 0))]
            http, _, payload = block.partition(END) if has_http else (b"", b"", block)
            stated = _fields(http).get("content-length") if has_http else fields.get("content-length")
            row["payload_bytes"] = int(stated) if stated and stated.isdigit() else len(payload)
            row["payload"] = payload if payloads and row["record_type"] != "revisit" else None
            yield row


@dataclass
class ArchiveFile(InputPartition):
    name: str


@dataclass
class Written(WriterCommitMessage):
    name: str


class ArchiveWriter(DataSourceArrowWriter):
    """One file per task; a commit lists the files of the tasks that finished, so others are never read."""

    def __init__(self, path: str):
        self._path, self._date = path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = open_store(self._path)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/{name}", compression=None) as sink:
            for batch in iterator:
                for at in range(batch.num_rows):
                    sink.write(encode_record(batch.slice(at, 1).to_pylist()[0], self._date))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = open_store(self._path)
        with store.open_output_stream(f"{folder}/commit-{uuid.uuid4().hex}.json") as sink:
            sink.write(json.dumps([m.name for m in messages if m]).encode())


class ArchiveReader(DataSourceReader):
    """One partition per file. Equality and IN filters on header columns are settled from the headers."""

    def __init__(self, path: str, payloads: bool):
        self._path, self._payloads = path, payloads
        self._allowed: list[tuple[str, frozenset | None]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 else None
            if name not in HEADERS:
                yield f
            else:
                self._allowed.append((name, None if isinstance(f, IsNotNull) else frozenset(f.value if isinstance(f, In) else [f.value])))

    def partitions(self) -> list[ArchiveFile]:
        store, folder = open_store(self._path)
        names = [f.base_name for f in store.get_file_info(fs.FileSelector(folder))]
        commits = [n for n in names if n.startswith("commit-")]
        if commits:
            names = []
            for commit in commits:
                with store.open_input_stream(f"{folder}/{commit}") as source:
                    names += json.loads(source.read())
        return [ArchiveFile(n) for n in sorted(names) if n.endswith(".warc.gz")]

    def _wanted(self, row: dict) -> bool:
        return all(row[c] is not None and (values is None or row[c] in values) for c, values in self._allowed)

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not isinstance(partition, ArchiveFile):  # a folder without files
            return
        store, folder = open_store(self._path)
        schema, rows, held = pa.schema(ARROW_FIELDS), [], 0
        with store.open_input_file(f"{folder}/{partition.name}") as file, io.BufferedReader(file, 1 << 20) as source:
            for row in read_records(source, self._wanted, self._payloads):
                rows.append(row)
                held += len(row["payload"] or b"") + 500
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    """``path`` names the folder; the option ``payloads`` set to false leaves all payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("payloads", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"])


def register_archives(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let Spark hand filters to Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", revisit_from: int = 100) -> DataFrame:
    """Pages as archive records, each repeated payload stored once.

    Of payloads equal by SHA-256 and at least ``revisit_from`` bytes long, the
    page with the smallest key is a response and the others revisit it. Shorter
    ones are all responses. Null html is an empty payload. Rows that repeat the
    first page's key are responses too; a null key revisits any page that has a
    key. Other columns are ignored, and an empty table gives no records.
    """
    rows = pages.select(column(key).alias("key"), column(url).cast("string").alias("target_uri"), F.encode(text_or_empty(html), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.length("payload").cast("long"))
    repeated = rows.where(F.col("payload_bytes") >= revisit_from).groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("pages"))
    # Written first, so that the join below can split a payload that very many pages share.
    repeated = materialized(repeated.where("pages > 1").select("digest", "first"), "repeated-payloads")
    again = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))
    return rows.join(repeated, "digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.concat(F.lit("<urn:page:"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(">")).alias("record_id"),
        "target_uri",
        F.when(again, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write records of ``SCHEMA`` as archives into a shared folder."""
    register_archives(records.sparkSession)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records below ``path``; filters on header columns are applied before payloads are inflated."""
    register_archives(spark)
    return spark.read.format("warc").option("payloads", str(payloads)).load(path)
