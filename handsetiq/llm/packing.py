"""Harmonic packing of tokenised documents into training sequences.

Lengths fall into reciprocal-capacity classes: a piece of class j is at most
capacity / j tokens long, and a sequence of that class takes exactly j pieces.
No sequence ever waits for a better fit, so each task packs its own documents
in one pass, without a shuffle and with at most one open sequence per class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from handsetiq.llm.columns import column, text_or_empty
from handsetiq.llm.word_tokens import slices, word_tokenizer

PIECE = [("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]


def harmonic_pieces(length: int, capacity: int, slack: int) -> Iterator[tuple[int, int]]:
    """``(piece length, class)`` for one document.

    A length stays whole if a sequence of its class would be at most ``slack``
    tokens short. Otherwise the longest piece that fills the next class is cut off.
    """
    while length:
        if length >= capacity:
            piece, fits = capacity, 1
        else:
            piece, fits = length, capacity // length
            if capacity - piece * fits > slack:
                fits += 1
                piece = capacity // fits
        yield piece, fits
        length -= piece


class HarmonicPacker:
    """Packs one task's documents; a piece is ``[key, start, length, doc_tokens, ids]``."""

    def __init__(self, first_sequence: int, capacity: int, slack: int):
        self._next, self._capacity, self._slack = first_sequence, capacity, slack
        self._open: dict[int, list[list]] = {}

    def _close(self, pieces: Iterable[list]) -> Iterator[tuple]:
        offset = 0
        for key, start, length, total, ids in pieces:
            yield key, start, length, total, self._next, offset, ids
            offset += length
        self._next += 1

    def add(self, key, ids: bytes) -> Iterator[tuple]:
        """Cut one document; returns the pieces of the sequences that it completes."""
        total, start = len(ids) // 4, 0
        for length, fits in harmonic_pieces(total, self._capacity, self._slack):
            waiting = self._open.setdefault(fits, [])
            waiting.append([key, start, length, total, ids[4 * start : 4 * (start + length)]])
            start += length
            if len(waiting) == fits:
                yield from self._close(self._open.pop(fits))

    def finish(self) -> Iterator[tuple]:
        """The unfinished sequences, fewer than one per class, joined end to end.

        They are cut at the capacity; what is left at the end is cut into
        sequences of power-of-two lengths, so none of these needs padding.
        """
        waiting = [p for fits in sorted(self._open) for p in self._open[fits]]
        self._open.clear()
        left = sum(p[2] for p in waiting)
        sizes = [self._capacity] * (left // self._capacity)
        sizes += [1 << b for b in reversed(range(left.bit_length())) if (left % self._capacity) >> b & 1]
        waiting.reverse()
        for size in sizes:
            filled = []
            while size:
                key, start, length, total, ids = waiting.pop()
                if length > size:
                    waiting.append([key, start + size, length - size, total, ids[4 * size :]])
                    length, ids = size, ids[: 4 * size]
                filled.append([key, start, length, total, ids])
                size -= length
            yield from self._close(filled)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", capacity: int = 4096, slack: int = 64) -> DataFrame:
    """Documents as token sequences of at most ``capacity`` tokens with little padding.

    One row per piece of a document: the key, ``start`` (the document's tokens
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` as little-endian unsigned 32-bit integers. Every
    token, the end id after each document included, lies in exactly one piece.

    Null and empty texts have the end id alone. Rows that repeat a key are
    packed as separate documents. Other columns are ignored. An empty table
    gives an empty result. A document of any length is cut, never dropped.
    """
    if docs.schema[key].dataType != T.LongType():
        raise TypeError(f"{key} must be a bigint column")
    rows = docs.select(column(key).alias("key"), text_or_empty(text).alias("text"))
    schema = pa.schema([("key", pa.int64()), *PIECE])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer, end_id)
        packer = HarmonicPacker(TaskContext.get().partitionId() << 40, capacity, slack)
        as_batch = lambda pieces: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces), schema)], schema=schema)
        for batch in batches:
            for part in slices(batch):
                done = [p for k, ids in zip(part["key"].to_pylist(), encoder.encode(part["text"].to_pylist())) for p in packer.add(k, ids)]
                if done:
                    yield as_batch(done)
        if done := list(packer.finish()):
            yield as_batch(done)
        # The worker lives on for other tasks, which need the room.
        pa.default_memory_pool().release_unused()

    out = rows.mapInArrow(pack, "key bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
    return out.withColumnRenamed("key", key)
