"""Token ids on disk as seekable Zstandard files.

A file holds one independent frame per document, then two skippable frames: the
documents' keys, and the seek table of the Zstandard seekable format (each
frame's compressed and decompressed size and checksum). Any Zstandard reader can
decompress the file; this one finds single documents without touching the rest.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from handsetiq.llm.columns import column, text_or_empty
from handsetiq.llm.storage import open_store
from handsetiq.llm.word_tokens import slices, word_tokenizer

# Magic numbers of the Zstandard formats: a skippable frame, one with the seek table, and the table's end.
KEYS_FRAME, TABLE_FRAME, TABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
KEY = np.dtype([("key", "<i8"), ("null", "u1")])
FOOTER = 9
BATCH_BYTES = 16_000_000


def _skippable(magic: int, payload: bytes) -> bytes:
    return np.array([magic, len(payload)], "<u4").tobytes() + payload


def _checksum(ids: bytes) -> int:
    return xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents in the order given."""

    def __init__(self, sink):
        self._sink, self._keys, self._entries = sink, [], []
        self._compress = zstandard.ZstdCompressor(level=1).compress
        self.tokens = 0

    def add(self, key: int | None, ids: bytes) -> None:
        frame = self._compress(ids)
        self._sink.write(frame)
        self._keys.append((key or 0, key is None))
        self._entries.append((len(frame), len(ids), _checksum(ids)))
        self.tokens += len(ids) // 4

    def finish(self) -> int:
        """Write the trailing frames; returns the number of documents."""
        self._sink.write(_skippable(KEYS_FRAME, np.array(self._keys, KEY).tobytes()))
        footer = len(self._entries).to_bytes(4, "little") + bytes([WITH_CHECKSUMS]) + TABLE_END.to_bytes(4, "little")
        self._sink.write(_skippable(TABLE_FRAME, np.array(self._entries, ENTRY).tobytes() + footer))
        return len(self._entries)


class TokenFileReader:
    """Reads single documents of a token file through its trailing tables."""

    def __init__(self, source):
        self._source = source
        end = source.size()
        footer = source.read_at(FOOTER, end - FOOTER)
        if int.from_bytes(footer[5:], "little") != TABLE_END:
            raise ValueError("not a seekable Zstandard file")
        count = int.from_bytes(footer[:4], "little")
        table = end - FOOTER - count * ENTRY.itemsize
        self.entries = np.frombuffer(source.read_at(count * ENTRY.itemsize, table), ENTRY)
        keys = table - 8 - count * KEY.itemsize
        found = np.frombuffer(source.read_at(count * KEY.itemsize, keys), KEY)
        self.keys = [None if null else int(key) for key, null in found.tolist()]
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["stored"], dtype=np.int64)])
        self.starts = np.concatenate([[0], np.cumsum(self.entries["size"] // 4, dtype=np.int64)])
        self._decompress = zstandard.ZstdDecompressor().decompress

    def document(self, n: int) -> bytes:
        """The ids of the n-th document; fails if they don't match their checksum."""
        stored, size, checksum = self.entries[n].tolist()
        ids = self._decompress(self._source.read_at(stored, int(self.offsets[n])), max_output_size=size)
        if _checksum(ids) != checksum:
            raise ValueError(f"document {n} is damaged")
        return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write them below ``path``, a new shared folder, in ascending key order.

    Each task writes one key range to one file. A repeated attempt writes a file
    of its own, and ``manifest.json`` names only the files of finished tasks, so
    lost executors leave no double or half documents. Null keys come first;
    rows with equal keys are ordered by their texts' hash and all written. Null
    texts count as empty. Other columns are ignored.
    """
    if docs.schema[key].dataType != T.LongType():
        raise TypeError(f"{key} must be a bigint column")
    rows = docs.select(column(key).alias("key"), text_or_empty(text).alias("text")).withColumn("tie", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer, end_id)
        order = TaskContext.get().partitionId()
        name = f"tokens-{order:06d}-{uuid.uuid4().hex}.zst"
        store, folder = open_store(path)
        with store.open_output_stream(f"{folder}/{name}", compression=None) as sink:
            writer = TokenFileWriter(sink)
            for batch in batches:
                for part in slices(batch):
                    for k, ids in zip(part["key"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                        writer.add(k, ids)
            documents = writer.finish()
        yield pa.RecordBatch.from_pylist([{"part": order, "name": name, "documents": documents, "tokens": writer.tokens}])

    ordered = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")
    files = ordered.mapInArrow(write, "part bigint, name string, documents bigint, tokens bigint").collect()
    store, folder = open_store(path)
    with store.open_output_stream(f"{folder}/manifest.json") as sink:
        sink.write(json.dumps([f.asDict() for f in sorted(files)]).encode())


def read_token_files(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """The documents below ``path``: ``key``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before this one, over all files.
    With ``keys``, only those documents are read from disk and decompressed.
    """
    store, folder = open_store(path)
    with store.open_input_stream(f"{folder}/manifest.json") as source:
        files = json.loads(source.read())
    start = 0
    for f in files:
        f["start"], start = start, start + f["tokens"]
    wanted = None if keys is None else set(keys)
    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        for batch in batches:
            for n in batch["id"].to_pylist():
                with store.open_input_file(f"{folder}/{files[n]['name']}") as source:
                    reader, found, held = TokenFileReader(source), [], 0
                    for i, key in enumerate(reader.keys):
                        if wanted is None or key in wanted:
                            ids = reader.document(i)
                            found.append((key, files[n]["start"] + int(reader.starts[i]), len(ids) // 4, ids))
                            held += len(ids)
                        if found and (held > BATCH_BYTES or i == len(reader.keys) - 1):
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                            found, held = [], 0

    tasks = spark.range(0, len(files), 1, max(1, len(files)))
    return tasks.mapInArrow(read, "key bigint, start bigint, n_tokens bigint, ids binary")
