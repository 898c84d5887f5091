"""Near-duplicate documents by SimHash fingerprints and a byte-position inverted index.

Fingerprints have eight bytes. Two that differ in at most ``max_bits`` bits agree
in at least ``8 - max_bits`` bytes at the same positions. The index therefore
lists fingerprints under every choice of that many positional bytes: a pair that
meets in a list has reached the guaranteed number of matches, and no pair with
fewer is ever formed. What remains is to verify the bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handsetiq.llm.columns import column, text_or_empty, whole_row
from handsetiq.llm.storage import materialized
from handsetiq.operators.components import connected

SEED = 42
BYTES = 8
BLOCK = 1024


def fingerprint_of(text: str | None, words: int = 3) -> int:
    """SimHash over the XXH64 hashes of all shingles, repeats included; 0 for a text without words."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined, lengths = b" ".join(found), np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    width = min(words, len(found))
    starts, stops = (ends - lengths)[: len(found) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[i:j], SEED) for i, j in zip(starts, stops)]), np.uint8).reshape(-1, BYTES)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, words: int = 3) -> Column:
    """The 64-bit fingerprint as a bigint with the same bits; null counts as empty."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def _close_groups(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of one index list, the smallest one that verified links lead to."""
    root = np.arange(len(values))
    while True:
        before = root.copy()
        for at in range(0, len(values), BLOCK):
            near = np.bitwise_count(values[at : at + BLOCK, None] ^ values[None, :]) <= max_bits
            root[at : at + BLOCK] = np.where(near, root, len(values)).min(axis=1)
        root = root[root]
        if np.array_equal(root, before):
            return values[root]


def linked_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints within ``max_bits`` of each other, directly or in steps.

    ``distinct`` holds each fingerprint once. As a list fixes all but
    ``max_bits`` bytes, it holds at most 256 ** max_bits fingerprints whatever
    the size of the table. Each list yields one link per fingerprint at most.
    """
    masks = [sum(0xFF << 8 * p for p in kept) for kept in combinations(range(BYTES), BYTES - max_bits)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    value = F.col("fingerprint")
    postings = distinct.select(
        "fingerprint", F.explode(F.array(*[F.struct(F.lit(i).alias("positions"), value.bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)])).alias("term")
    )
    lists = postings.groupBy("term.positions", "term.bytes").agg(F.collect_list("fingerprint").alias("found")).where(F.size("found") > 1)

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = []
            for found in batch["found"]:
                values = np.sort(np.asarray(found, np.int64)).view(np.uint64)
                root = _close_groups(values, max_bits)
                linked = root != values
                links.append(np.stack([values[linked], root[linked]], axis=1))
            pairs = np.concatenate(links).view(np.int64) if links else np.empty((0, 2), np.int64)
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return lists.select("found").mapInPandas(verify, "a bigint, b bigint")


def _grouped(docs: DataFrame, key: str, text: str, words: int, max_bits: int) -> DataFrame:
    """Every document's key, text hash and fingerprint, the first fingerprint of its group and the group's smallest key."""
    whole = text_or_empty(text)
    found = materialized(docs.select(column(key).alias("key"), F.xxhash64(whole).alias("text_hash"), fingerprint(whole, words).alias("fingerprint")), "fingerprints")
    first = found.groupBy("fingerprint").agg(F.min("key").alias("first"))
    groups = connected(linked_fingerprints(first.select("fingerprint"), max_bits))
    placed = materialized(
        first.join(groups, first["fingerprint"] == groups["id"], "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")),
        "fingerprint-groups",
    )
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    # Written, so that the join below can split a fingerprint that very many documents share.
    outcome = materialized(placed.join(smallest, "component").select("fingerprint", "component", "component_id"), "fingerprint-components")
    return found.join(outcome, "fingerprint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: the key, its ``fingerprint`` and ``component_id``.

    ASCII letters are lower-cased and words split at ASCII white space. Documents
    whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest key that links lead to. Null and empty texts
    have fingerprint 0 and link like any other. A null key gets its group's
    smallest key, or null if there is none. Repeated rows give repeated results,
    other columns are ignored, and an empty table gives an empty result.

    Documents with one fingerprint are one entry of the index, so a large group
    of copies costs no more than a single document.
    """
    return _grouped(docs, key, text, words, max_bits).select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 2) -> DataFrame:
    """The input rows with one row left of each group of near duplicates, that with the smallest key; all columns stay."""
    order = F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_hash")
    stays = _grouped(docs, key, text, words, max_bits).groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.key").alias("kept_key"), F.col("first.text_hash").alias("kept_hash"))
    stays = materialized(stays, "near-duplicates-kept")
    rows = docs.select(whole_row(docs).alias("row"), column(key).alias("key"), F.xxhash64(text_or_empty(text)).alias("text_hash"))
    same = rows["key"].eqNullSafe(stays["kept_key"]) & (rows["text_hash"] == stays["kept_hash"])
    return rows.join(stays, same, "left_semi").groupBy("key", "text_hash").agg(F.first("row").alias("row")).select("row.*")
