"""Hard negatives: rows of another label that score nearly as high with an anchor as its own positives.

Every vector is rotated and stored with a one-bit code, the signs of its
coordinates, and its alignment, the inner product of vector and code. An anchor is
rounded to a few bits a coordinate, so that counting common bits estimates its
inner product with any code. Whatever of a vector its code misses can add no more
than the Cauchy-Schwarz inequality allows. This gives each pair an interval that
surely holds its score. Only pairs whose interval reaches the best scores found
are scored in full, in whole numbers.

Anchors and rows meet in blocks of bounded size, one task each. A first pass finds
the positives, a second one the negatives that their scores admit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from handsetiq.llm.columns import column
from handsetiq.llm.storage import materialized

SCALE = 256
ROW_BLOCK, ANCHOR_BLOCK = 8192, 2048
QUERY_BITS = 6
#: Room for rounding errors in the intervals, relative to the longest vectors.
SLACK = 1e-9
FOUND = "anchor_id long, wanted long, id long, score long"


def rotation(width: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]


def encode(vectors: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's one-bit code, its alignment with that code, and the length of what the code misses."""
    rotated = vectors @ turned
    bits = np.packbits(rotated > 0, axis=1)
    codes = np.zeros((len(vectors), -(-bits.shape[1] // 8) * 8), np.uint8)
    codes[:, : bits.shape[1]] = bits
    aligned = np.abs(rotated).sum(axis=1) / np.sqrt(vectors.shape[1])
    missed = np.sqrt(np.maximum((vectors**2).sum(axis=1) - aligned**2, 0))
    return codes.view(np.uint64), aligned, missed


def score_intervals(anchors: np.ndarray, turned: np.ndarray, codes: np.ndarray, aligned: np.ndarray, missed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the inner product of every anchor with every coded vector."""
    rotated, width = anchors @ turned, anchors.shape[1]
    low = rotated.min(axis=1, keepdims=True)
    step = np.maximum((rotated.max(axis=1, keepdims=True) - low) / (2**QUERY_BITS - 1), 1e-300)
    levels = np.rint((rotated - low) / step).astype(np.uint8)
    rounding = np.linalg.norm(rotated - (low + step * levels), axis=1, keepdims=True)
    common = np.zeros((len(anchors), len(codes)))
    for bit in range(QUERY_BITS):
        packed = np.packbits(levels >> bit & 1, axis=1)
        plane = np.zeros((len(anchors), codes.shape[1] * 8), np.uint8)
        plane[:, : packed.shape[1]] = packed
        for word, part in enumerate(plane.view(np.uint64).T):
            common += np.bitwise_count(part[:, None] & codes[None, :, word]) * float(2**bit)
    ones = np.bitwise_count(codes).sum(axis=1)
    total = (low * width + step * levels.sum(axis=1, keepdims=True))
    along = (2 * (low * ones + step * common) - total) / np.sqrt(width)
    length = np.linalg.norm(anchors, axis=1, keepdims=True)
    across = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(along) - rounding, 0) ** 2, 0))
    reach = aligned * rounding + missed * across + SLACK * length * (aligned + missed)
    return aligned * along - reach, aligned * along + reach


def whole_scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers."""
    if len(vectors) and np.abs(vectors).max() * np.abs(anchor).sum() >= 2**53:
        return np.array([sum(int(x) * int(y) for x, y in zip(v, anchor)) for v in vectors], np.int64)
    return (vectors @ anchor).astype(np.int64)


class Scored:
    """One anchor beside the rows of a block: bounds of their scores, and the scores of those already scored in full."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray):
        self._vectors, self._ids, self._anchor, self._low, self._high = vectors, ids, anchor, low, high
        self._scores, self._done = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)

    def _best(self, rows: np.ndarray, wanted: int, floor: float, ceiling: float) -> tuple[np.ndarray, np.ndarray]:
        new = rows[~self._done[rows]]
        self._scores[new], self._done[new] = whole_scores(self._vectors[new], self._anchor), True
        scores = self._scores[rows]
        fits = (scores >= floor) & (scores <= ceiling)
        rows, scores = rows[fits], scores[fits]
        order = np.lexsort((self._ids[rows], -scores))[:wanted]
        return rows[order], scores[order]

    def best(self, eligible: np.ndarray, wanted: int, floor: float = -np.inf, ceiling: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the best eligible rows that score from ``floor`` to ``ceiling``, ties to smaller ids."""
        rows = np.flatnonzero(eligible & (self._high >= floor) & (self._low <= ceiling))
        if len(rows) > 8 * wanted:
            # The likeliest rows are scored first; the last of their best is the score to beat.
            middle = np.maximum(self._low[rows], floor) + np.minimum(self._high[rows], ceiling)
            _, scores = self._best(rows[np.argpartition(-middle, 4 * wanted)[: 4 * wanted]], wanted, floor, ceiling)
            if len(scores) == wanted:
                rows = rows[self._high[rows] >= scores[-1]]
        return self._best(rows, wanted, floor, ceiling)


def _search_block(rows: pd.DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, share: tuple[int, int]) -> Iterator[tuple]:
    """Each anchor's best rows of one block: positives if ``anchors.scores`` is missing, else negatives for each of these scores."""
    vectors, ids, labels = np.stack(rows["vector"]), rows["id"].to_numpy(), rows["label"].to_numpy()
    codes = np.frombuffer(b"".join(rows["code"]), np.uint64).reshape(len(rows), -1)
    aligned, missed, turned = rows["aligned"].to_numpy(), rows["missed"].to_numpy(), rotation(vectors.shape[1])
    asked = np.stack(anchors["vector"])
    for at in range(0, len(anchors), 64):
        part = anchors.iloc[at : at + 64]
        lows, highs = score_intervals(asked[at : at + 64], turned, codes, aligned, missed)
        for anchor, label, vector, scores, low, high in zip(part["id"], part["label"], asked[at:], part["scores"], lows, highs):
            scored = Scored(vectors, ids, vector, low, high)
            if scores is None:
                found, got = scored.best((labels == label) & (ids != anchor), positives)
                yield from zip([anchor] * len(found), [0] * len(found), ids[found].tolist(), got.tolist())
                continue
            for score in scores:
                # In whole numbers: share[0] * score <= 100 * negative <= share[1] * score.
                floor, ceiling = -(-share[0] * int(score) // 100), share[1] * int(score) // 100
                if floor <= ceiling:
                    found, got = scored.best(labels != label, negatives, floor, ceiling)
                    yield from zip([anchor] * len(found), [int(score)] * len(found), ids[found].tolist(), got.tolist())


def hard_negatives(
    rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: int = SCALE,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    ``is_anchor`` is a condition on the table's columns. Components are scaled and
    rounded down to whole numbers, and scores are inner products of these, which
    have to fit in 64 bits. An anchor's positives are the best-scored other rows
    of its label. Their negatives are the best-scored rows of other labels whose
    score lies between the two shares, in percent, of the positive's. Ties go to
    the smaller key. Positives without such a row give no rows.

    Rows with a null key or label, and vectors that are null or hold null or
    non-finite components, take no part, nor do those that differ in length from
    most. Repeated keys count as different rows except beside an anchor of the same
    key. Other columns are ignored; an empty table gives an empty result.
    """
    spark = rows.sparkSession
    parts = column(vector)
    usable = column(key).isNotNull() & column(label).isNotNull() & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(parts) > 0)
    scaled = F.transform(parts, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    taken = rows.where(usable).select(column(key).cast("long").alias("id"), column(label).cast("long").alias("label"), scaled.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    lengths = taken.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

    def with_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turned = rotation(lengths["size"])
        for batch in batches:
            if len(batch):
                codes, aligned, missed = encode(np.stack(batch["vector"]), turned)
                yield batch.assign(code=[c.tobytes() for c in codes], aligned=aligned, missed=missed)

    coded = taken.where(F.size("vector") == lengths["size"]).mapInPandas(with_codes, "id long, label long, vector array<double>, asks boolean, code binary, aligned double, missed double")
    coded = materialized(coded, "coded-vectors")
    row_blocks = -(-lengths["count"] // ROW_BLOCK)
    anchor_blocks = -(-coded.where("asks").count() // ANCHOR_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    placed = coded.select("id", "label", "vector", "code", "aligned", "missed", block(row_blocks).alias("row_block")).withColumn("anchor_block", every(anchor_blocks))

    def search(anchors: DataFrame, wanted: int) -> DataFrame:
        asked = anchors.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks))

        def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
            found = _search_block(rows, anchors, positives, negatives, share) if len(rows) and len(anchors) else []
            return pd.DataFrame(found, columns=["anchor_id", "wanted", "id", "score"])

        met = placed.groupBy("row_block", "anchor_block").cogroup(asked.groupBy("row_block", "anchor_block")).applyInPandas(run, FOUND)
        order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "id")
        return materialized(met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted), "scored-vectors")

    anchors = coded.where("asks").select(*[F.col(c).alias(c) for c in ("id", "label", "vector")])
    near = search(anchors.withColumn("scores", F.lit(None).cast("array<long>")), positives)
    reached = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("scores"))
    far = search(anchors.join(reached, "id"), negatives)
    pairs = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("wanted"))
    return pairs.join(far, ["anchor_id", "wanted"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("wanted").alias("positive_score"), F.col("score").alias("negative_score")
    )
