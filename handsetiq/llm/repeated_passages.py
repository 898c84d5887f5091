"""Removing passages that an earlier document already holds, byte for byte, by merging Burrows-Wheeler transforms.

A passage is every run of bytes covered by ``LENGTH``-byte strings that also
start in a document with a smaller key.

Equal strings have to meet without sorting all suffixes of the corpus. Every
string picks one of its 16-byte substrings, its anchor: the one with the smallest
hash. Equal strings pick equal anchors, and neighbouring strings mostly the same,
so texts fall into short fragments. Fragments whose anchor occurs in one text
only can't repeat and stay at home. The others are dealt out by anchor, and those
whose bytes around the anchor occur once need no search either. Each task builds
the transforms of two shards of the rest and merges them by refining how they
interleave, two leading bytes a step. After ``LENGTH`` bytes the intervals
that the steps did not part are exactly the repeated strings.

Where a task reads one fragment in several texts, it sends on that of the smallest
document only: the others are repeated for certain.

A passage in very many texts gives its anchors more fragments than one task can
take, all different where the surroundings differ. The strings of such busy
anchors are dealt out one by one instead, and of equal ones that a task reads
together only those of the smallest document are sent on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handsetiq.llm.columns import column, text_or_empty
from handsetiq.llm.storage import materialized

LENGTH, ANCHOR = 50, 16
# A string's anchor may start at this many places in it; they are checked in runs of REACH.
PLACES, REACH = LENGTH - ANCHOR + 1, 12
SLICE_BYTES = 4_000_000
# Anchors are chosen in pieces of so many bytes, whatever the length of a text.
PIECE_BYTES = 1 << 19
# Anchors with more fragments than BUSY are busy, as far as every SAMPLE-th text shows. This decides who compares strings, not the result.
BUSY, SAMPLE = 4096, 32
# Eight-byte words at these places cover a string.
WORDS = (*range(0, LENGTH - 8, 8), LENGTH - 8)
NO_DOCUMENT = np.iinfo(np.int64).max
COMPRESSOR, DECOMPRESSOR = zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()
ODD, BASE = np.uint64(0x9E3779B97F4A7C15), 0xD6E8FEB86659FD93


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def fragments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor, in texts that lie end to end: text number, first start, strings, anchor's place after that start, anchor hash."""
    found = [(np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),)]
    for at in range(0, len(data) - LENGTH + 1, PIECE_BYTES):
        # Pieces overlap, so that every string lies whole in the piece that it starts in.
        stop = min(at + PIECE_BYTES + LENGTH - 1, len(data))
        low, high = np.searchsorted(ends, [at, stop - 1], side="right")
        text, first, *rest = _fragments(data[at:stop], np.minimum(ends[low : high + 1], stop) - at)
        found.append((text + low, first + at, *rest))
    return tuple(map(np.concatenate, zip(*found)))


def _fragments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    hashes, width = (data.astype(np.uint64) + np.uint64(1)) * ODD, 1
    while width < ANCHOR:  # twice as many bytes a step
        hashes = hashes[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + hashes[width:]
        width *= 2
    hashes = (hashes ^ (hashes >> np.uint64(31))) * ODD
    # Half the hash decides, then the place: equal strings choose alike wherever they lie.
    place = np.uint64(0xFFFFFFFF)
    ranked = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (_slide(ranked, PLACES) & place).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    inside = text[: len(chosen)] == text[LENGTH - 1 :]
    first = np.flatnonzero(inside & np.r_[True, (chosen[1:] != chosen[:-1]) | ~inside[:-1] | (text[1 : len(chosen)] != text[: len(chosen) - 1])])
    stop = np.r_[first[1:], len(chosen)]
    inner = np.cumsum(np.r_[0, inside])
    return text[first], first, inner[stop] - inner[first], chosen[first] - first, hashes[chosen[first]]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(np.r_[0, sizes[:-1]]), sizes)


def shard_transform(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all rotations of the shard's strings by ``LENGTH`` bytes, and the two bytes before each: its transform."""
    base, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    offset = np.arange(len(data)) - base
    ahead = lambda n: base + (offset + n) % size
    rank = data.astype(np.uint64)
    for width in (1, 2, 4):
        rank = (rank << np.uint64(8 * width)) | rank[ahead(width)]
    rank = np.unique(rank, return_inverse=True)[1]
    for known, wanted in ((8, 16), (16, 32), (32, LENGTH)):
        rank = np.unique(rank * (len(data) + 1) + rank[ahead(wanted - known)], return_inverse=True)[1]
    order = np.argsort(rank, kind="stable")
    return order, (data[ahead(-2)].astype(np.uint16) << 8 | data[ahead(-1)])[order]


def repeated_intervals(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All rotations of two shards in merged order, and where intervals with ``LENGTH`` common bytes begin.

    ``second`` says for each place of the merged order whether its next rotation
    comes from the second shard. Each step moves it to the order of two more
    leading bytes.
    """
    middle = int(starts[len(starts) // 2])
    half = len(starts) // 2
    orders, transforms = zip(*[shard_transform(data[low:high], starts[own] - low, sizes[own]) for low, high, own in ((0, middle, slice(half)), (middle, len(data), slice(half, None))) if high > low])
    transform = np.concatenate(transforms)
    second = np.arange(len(data)) >= middle
    interval, taken = np.zeros(len(data), np.int32), np.arange(len(data), dtype=np.int32)
    for _ in range(LENGTH // 2):
        before = transform[taken]
        moved = np.argsort(before, kind="stable")
        before, interval, second = before[moved], interval[moved], second[moved]
        begins = np.r_[True, (before[1:] != before[:-1]) | (interval[1:] != interval[:-1])]
        interval = np.cumsum(begins, dtype=np.int32)
        behind = np.cumsum(second, dtype=np.int32)
        taken = np.where(second, middle - 1 + behind, np.arange(len(data), dtype=np.int32) - behind)
    return np.concatenate([orders[0], *(o + middle for o in orders[1:])] if middle else orders)[taken], begins


def may_repeat(texts: list[bytes], places: list[int]) -> np.ndarray:
    """Which distinct fragments can share a string, judged by the bytes around their anchors.

    A string that has its anchor at one of ``REACH`` neighbouring places covers a
    certain window around it. Where no other fragment has that window's bytes,
    none has the string.
    """
    found = np.zeros(len(texts), bool)
    for low in range(0, PLACES, REACH):
        high = min(low + REACH, PLACES) - 1
        windows = [t[p - low : p - high + LENGTH] if low <= p <= len(t) + high - LENGTH else None for t, p in zip(texts, places)]
        counts = Counter(windows)
        found |= np.fromiter((w is not None and counts[w] > 1 for w in windows), bool, len(windows))
    return found


def first_documents(texts: list[bytes], documents: np.ndarray) -> np.ndarray:
    """For every string start of each fragment in turn, the smallest document that holds the same string."""
    if not texts:
        return np.empty(0, np.int64)
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(np.r_[0, sizes[:-1]])
    # Ends are marked by a byte that UTF-8 never uses.
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    rotation, begins = repeated_intervals(data, starts, sizes)
    whole = (np.arange(len(data)) - np.repeat(starts, sizes)) < np.repeat(sizes - LENGTH, sizes)
    holder = np.where(whole, np.repeat(documents, sizes), NO_DOCUMENT)[rotation]
    least = np.empty(len(data), np.int64)
    at = np.flatnonzero(begins)
    least[rotation] = np.repeat(np.minimum.reduceat(holder, at), np.diff(np.r_[at, len(data)]))
    return least[whole]


def held_before(data: np.ndarray, starts: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strings at ``starts``, and which of them equal one of a smaller document there."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = np.zeros(len(starts), np.uint64)
    for at in WORDS:
        hashes = (hashes ^ words[starts + at]) * ODD
        hashes ^= hashes >> np.uint64(32)
    order = np.lexsort((documents, hashes))
    begins = np.r_[True, np.diff(hashes[order]) != 0]
    least = order[np.flatnonzero(begins)[np.cumsum(begins) - 1]]
    held = documents[order] > documents[least]
    for at in WORDS:  # equal hashes alone prove nothing
        held &= words[starts[order] + at] == words[starts[least] + at]
    found = np.empty(len(starts), bool)
    found[order] = held
    return hashes, found


def later_fragments(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Which fragments equal one of a smaller document there."""
    whole, least = data.tobytes(), {}
    found = [whole[a:b] for a, b in zip(starts.tolist(), (starts + sizes).tolist())]
    for fragment, document in zip(found, documents.tolist()):
        if document < least.get(fragment, NO_DOCUMENT + 1):
            least[fragment] = document
    return documents > np.fromiter((least[f] for f in found), np.int64, len(found))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows in slices of bounded text size, with their bytes end to end and where each text ends."""
    for batch in batches:
        rows = batch.to_pandas()
        size = rows["bytes"].map(len).to_numpy(np.int64)
        for _, part in rows.groupby((np.cumsum(size) - size) // SLICE_BYTES):
            yield part, np.frombuffer(b"".join(part["bytes"]), np.uint8), np.cumsum(part["bytes"].map(len).to_numpy(np.int64))


def _by_text(doc: np.ndarray, row: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    """One line per text with its values as bytes."""
    order = np.lexsort((row, doc))
    doc, row, values = doc[order], row[order], values[order]
    at = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (row[1:] != row[:-1])]) if len(doc) else np.empty(0, np.int64)
    return pd.DataFrame({"doc": doc[at], "row": row[at], "found": [v.tobytes() for v in np.split(values, at[1:])] if len(at) else []})


def _packed(values: bytes) -> bytes:
    return COMPRESSOR.compress(values)


def _unpacked(values: pd.Series) -> bytes:
    return b"".join(DECOMPRESSOR.decompress(v) for v in values if v)


def _wire(parts: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One line per destination task, each column as the compressed bytes of its values."""
    order = np.argsort(parts, kind="stable")
    at = np.flatnonzero(np.r_[True, np.diff(parts[order]) != 0]) if len(parts) else np.empty(0, np.int64)
    cut = lambda v: [_packed(x.tobytes()) for x in np.split(v[order], at[1:])] if len(at) else []
    return pd.DataFrame({"part": parts[order][at]} | {c: cut(v) for c, v in columns.items()})


def _short(anchor: np.ndarray) -> np.ndarray:
    """Half of an anchor's hash; the other half chose its task. A chance match only costs a comparison."""
    return (anchor >> np.uint64(32)).astype(np.uint32)


def _read(values: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(_unpacked(values), kind)


def _per_text(found: DataFrame, name: str) -> DataFrame:
    return found.groupBy("doc", "row").agg(F.collect_list("found").alias(name))


def busy_anchors(texts: DataFrame, parts: int) -> np.ndarray:
    """Hashes of the anchors with more than ``BUSY`` fragments, by a sample of the texts."""
    least = BUSY // SAMPLE
    schema = pa.schema([("part", pa.int64()), ("anchors", pa.binary()), ("counts", pa.binary())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, ends in _slices(batches):
            anchor, count = np.unique(fragments(data, ends)[-1], return_counts=True)
            yield pa.RecordBatch.from_pandas(_wire((anchor % np.uint64(parts)).astype(np.int64), {"anchors": anchor, "counts": count}), schema=schema, preserve_index=False)

    def frequent(group: pd.DataFrame) -> pd.DataFrame:
        anchor, which = np.unique(_read(group["anchors"], np.uint64), return_inverse=True)
        return pd.DataFrame({"anchors": [anchor[np.bincount(which, _read(group["counts"], np.int64)) > least].tobytes()]})

    sample = texts.where(F.pmod("row", F.lit(SAMPLE)) == 0).mapInArrow(counted, "part bigint, anchors binary, counts binary")
    found = sample.groupBy("part").applyInPandas(frequent, "anchors binary").collect()
    return np.frombuffer(b"".join(r["anchors"] for r in found), np.uint64)


def dealt_fragments(rows: DataFrame, texts: DataFrame, parts: int) -> DataFrame:
    """Fragments of those ``rows`` that are among ``texts``, where others have their anchor: one line per task and destination ``part``.

    ``settled`` has the document, row, start and end of passages that need no more search.
    """
    busy = busy_anchors(texts, parts)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in _slices(batches):
            text, *_, anchor = fragments(data, ends)
            once = np.unique(np.stack([text.astype(np.uint64), anchor], axis=1), axis=0) if len(text) else np.empty((0, 2), np.uint64)
            text, anchor = once[:, 0].astype(np.int64), once[:, 1]
            doc, row = rows["doc"].to_numpy(np.int64)[text], rows["row"].to_numpy(np.int64)[text]
            # Busy anchors are shared for certain, so any task can say so.
            part = np.where(np.isin(anchor, busy), row % parts, (anchor % np.uint64(parts)).astype(np.int64))
            yield pa.RecordBatch.from_pandas(_wire(part, {"docs": doc, "rows": row, "anchors": _short(anchor)}), preserve_index=False)

    def shared(group: pd.DataFrame) -> pd.DataFrame:
        doc, row, anchor = _read(group["docs"], np.int64), _read(group["rows"], np.int64), _read(group["anchors"], np.uint32)
        order = np.argsort(anchor)
        doc, row, anchor = doc[order], row[order], anchor[order]
        same = anchor[1:] == anchor[:-1]
        several = np.r_[False, same] | np.r_[same, False] | np.isin(anchor, _short(busy))
        return _by_text(doc[several], row[several], anchor[several])

    sent = ("docs", "rows", "starts", "sizes", "places", "held", "settled")
    schema = pa.schema([("part", pa.int64()), *[(c, pa.binary()) for c in sent]])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in _slices(batches):
            text, first, strings, place, anchor = fragments(data, ends)
            mixed = lambda text, short: text.astype(np.uint64) << np.uint64(32) | short
            known = [np.frombuffer(b"".join(found), np.uint32) for found in rows["shared"]]
            known = mixed(np.repeat(np.arange(len(known)), [len(k) for k in known]), np.concatenate(known))
            kept = np.isin(mixed(text, _short(anchor)), known)
            text, first, strings, place, anchor = text[kept], first[kept], strings[kept], place[kept], anchor[kept]
            docs, numbers, begin = rows["doc"].to_numpy(np.int64), rows["row"].to_numpy(np.int64), np.r_[0, ends]
            crowded = np.isin(anchor, busy)
            if crowded.any():
                each = np.where(crowded, strings, 1)
                which, step = np.repeat(np.arange(len(text)), each), _ranges(np.zeros(len(text), np.int64), each)
                text, first, strings, place, anchor, crowded = text[which], first[which] + step, np.where(crowded, 1, strings)[which], place[which] - step, anchor[which], crowded[which]
            held = np.zeros(len(text), bool)
            if crowded.any():
                anchor[crowded], held[crowded] = held_before(data, first[crowded], docs[text[crowded]])
            held[~crowded] = later_fragments(data, first[~crowded], strings[~crowded] + LENGTH - 1, docs[text[~crowded]])
            if held.any():
                owner, start, end = text[held], first[held], first[held] + strings[held] + LENGTH - 1
                at = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (start[1:] > end[:-1])])
                owner, start, end = owner[at], start[at], end[np.r_[at[1:], len(end)] - 1]
                spans = np.stack([docs[owner], numbers[owner], start - begin[owner], end - begin[owner]], axis=1)
                yield pa.RecordBatch.from_pandas(_wire(numbers[owner] % parts, {"settled": spans}).assign(**dict.fromkeys(sent[:-1], b"")), schema=schema, preserve_index=False)
                text, first, strings, place, anchor = text[~held], first[~held], strings[~held], place[~held], anchor[~held]
            part = (anchor % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            text, first, strings, place, part, anchor = text[order], first[order], strings[order], place[order], part[order], anchor[order]
            sizes = strings + LENGTH - 1
            wire = _wire(part, {"docs": docs[text], "rows": numbers[text], "starts": first - begin[text], "sizes": sizes.astype(np.uint8), "places": place.astype(np.uint8)})
            held, edges = data[_ranges(first, sizes)], np.cumsum(np.r_[0, sizes])
            at = np.searchsorted(part, wire["part"].to_numpy()) if len(wire) else np.empty(0, np.int64)
            wire["held"] = [_packed(held[edges[a] : edges[b]].tobytes()) for a, b in zip(at, np.r_[at[1:], len(part)])]
            yield pa.RecordBatch.from_pandas(wire.assign(settled=b""), schema=schema, preserve_index=False)

    dealt = texts.mapInArrow(anchors, "part bigint, docs binary, rows binary, anchors binary")
    known = _per_text(dealt.groupBy("part").applyInPandas(shared, "doc bigint, row bigint, found binary"), "shared")
    return rows.join(known, ["doc", "row"]).mapInArrow(contexts, "part bigint, " + ", ".join(f"{c} binary" for c in sent))


def repeated_spans(rows: DataFrame, texts: DataFrame, parts: int) -> DataFrame:
    """``doc``, ``row`` and ``spans`` (pairs of start and end, as bytes) for those ``rows`` that are among ``texts``."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        doc, row, start, size = _read(group["docs"], np.int64), _read(group["rows"], np.int64), _read(group["starts"], np.int64), _read(group["sizes"], np.uint8).astype(np.int64)
        held, edges = _unpacked(group["held"]), np.cumsum(np.r_[0, size])
        # Equal fragments enter the transforms once, for the smallest document.
        number: dict[bytes, int] = {}
        which = np.array([number.setdefault(held[a:b], len(number)) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], np.int64)
        holders, places, lengths = np.full(len(number), NO_DOCUMENT), np.empty(len(number), np.uint8), np.empty(len(number), np.int64)
        np.minimum.at(holders, which, doc)
        places[which], lengths[which] = _read(group["places"], np.uint8), size - LENGTH + 1
        meets = may_repeat(list(number), places.tolist())
        least = np.repeat(holders, lengths)
        least[np.repeat(meets, lengths)] = first_documents([t for t, m in zip(number, meets.tolist()) if m], holders[meets])
        strings = lengths[which]
        flat = _ranges(np.cumsum(np.r_[0, lengths[:-1]])[which], strings)
        gone = least[flat] < np.repeat(doc, strings)
        place = _ranges(start, strings)[gone]
        owner = np.repeat(np.arange(len(doc)), strings)[gone]
        new = np.r_[True, (np.diff(place) != 1) | (np.diff(owner) != 0)] if len(place) else np.empty(0, bool)
        at = np.flatnonzero(new)
        spans = np.stack([place[at], place[np.r_[at[1:], len(place)] - 1] + LENGTH], axis=1) if len(at) else np.empty((0, 2), np.int64)
        settled = _read(group["settled"], np.int64).reshape(-1, 4)
        return _by_text(np.r_[doc[owner[at]], settled[:, 0]], np.r_[row[owner[at]], settled[:, 1]], np.concatenate([spans, settled[:, 2:]]))

    return _per_text(dealt_fragments(rows, texts, parts).groupBy("part").applyInPandas(merge, "doc bigint, row bigint, found binary"), "spans")


def merged_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    if not len(spans):
        return []
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    begins = np.flatnonzero(np.r_[True, spans[1:, 0] > reach[:-1]])
    return list(zip(spans[begins, 0].tolist(), reach[np.r_[begins[1:], len(spans)] - 1].tolist()))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", parts: int | None = None) -> DataFrame:
    """One row per document: the key, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    Texts are compared as UTF-8 bytes; matches never cross documents, and strings
    are judged on the input. Null and empty texts keep their zero bytes. A null
    key counts as larger than any other. Documents with one key don't remove each
    other's passages. Other columns are ignored; an empty table gives an empty one.

    Of identical texts only the smallest document takes part in the search; the
    others are removed whole if they are long enough. ``parts`` is the number of
    groups into which the merging is split, by default four per shuffle partition
    so that a group's arrays stay far below a worker's memory.
    """
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = text_or_empty(text)
    rows = docs.select(
        F.coalesce(column(key).cast("long"), F.lit(int(NO_DOCUMENT))).alias("doc"), F.xxhash64(whole).alias("row"), F.encode(whole, "UTF-8").alias("bytes")
    )
    digests = rows.where(F.length("bytes") >= LENGTH).select("doc", "row", F.sha2("bytes", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").select("digest", "first")
    copies = digests.join(materialized(firsts, "copied-texts"), "digest").where(F.col("doc") > F.col("first")).select("doc", "row", F.lit(True).alias("copy")).distinct()
    copies = materialized(copies, "later-copies")
    # Both joins that need texts take them in this form, so Spark shuffles them once.
    spans = repeated_spans(rows, rows.join(copies, ["doc", "row"], "left_anti"), parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, data, found, copy in zip(*(batch[c].to_pylist() for c in ("key", "bytes", "spans", "copy"))):
                spans = merged_spans(np.frombuffer(b"".join(found or []), np.int64).reshape(-1, 2)) if not copy else [(0, len(data))]
                edges = [0, *(edge for span in spans for edge in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((key, len(data), len(data) - len(kept), len(spans), kept))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(spans, ["doc", "row"], "left").join(copies, ["doc", "row"], "left").select(
        F.when(F.col("doc") < int(NO_DOCUMENT), F.col("doc")).alias("key"), "bytes", "spans", F.coalesce("copy", F.lit(False)).alias("copy")
    )
    return joined.mapInArrow(cut, "key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("key", key)
