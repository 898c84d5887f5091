"""Nearest vectors by inner product through low-dimensional stable projections.

Vectors get one more coordinate that gives all of them the same length, which
turns the largest inner product into the smallest Euclidean distance. Projecting
them on a few Gaussian directions is 2-stable: the squared projected distance,
over the squared true one, follows a chi-square distribution. A kd-tree over the
projections yields neighbours outwards from the query; each is verified on its
original vector, and the search stops once a chi-square test says that anything
further out would, with probability ``confidence``, not be among the best found.

The tree has two levels. The upper one, built on a sample, deals vectors out to
cells, one task each; every cell has a tree of its own. A query first searches its
home cell, and then the cells that the stopping test cannot rule out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from handsetiq.llm.columns import column
from handsetiq.llm.storage import materialized

PROJECTIONS = 8
CELL_ROWS = 2048
LEAF_ROWS = 64
SAMPLE_ROWS = 100_000
QUERY_BLOCK = 50_000
QUERIES_AT_ONCE = 1024


def chi_square_quantile(p: float, freedom: int = PROJECTIONS) -> float:
    """The value that a chi-square variable with an even number of degrees stays below with probability ``p``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        term = total = 1.0
        for i in range(1, freedom // 2):
            term *= x / 2 / i
            total += term
        low, high = (x, high) if 1 - np.exp(-x / 2) * total < p else (low, x)
    return high


@dataclass
class KdTree:
    """Median splits of a point set; each leaf is a box that may reach to infinity."""

    low: np.ndarray
    high: np.ndarray
    members: list[np.ndarray]
    #: For every split the side, the middle, and what lies below and above it: another split, or leaf n as -1 - n.
    splits: list[tuple[int, float, int, int]]

    @classmethod
    def build(cls, points: np.ndarray, leaf_rows: int) -> KdTree:
        width = points.shape[1]
        boxes, splits, waiting = [], [], [(np.arange(len(points)), np.full(width, -np.inf), np.full(width, np.inf), None)]
        while waiting:
            rows, low, high, parent = waiting.pop()
            held = points[rows]
            side = int(np.argmax(np.ptp(held, axis=0))) if len(rows) else 0
            middle = float(np.median(held[:, side])) if len(rows) else 0.0
            left = held[:, side] < middle
            is_leaf = len(rows) <= leaf_rows or not left.any()
            if parent:
                splits[parent[0]][parent[1]] = -1 - len(boxes) if is_leaf else len(splits)
            if is_leaf:
                boxes.append((low, high, rows))
                continue
            up, down = low.copy(), high.copy()
            up[side] = down[side] = middle
            waiting += [(rows[left], low, down, (len(splits), 2)), (rows[~left], up, high, (len(splits), 3))]
            splits.append([side, middle, 0, 0])
        return cls(np.array([b[0] for b in boxes]), np.array([b[1] for b in boxes]), [b[2] for b in boxes], splits)

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to every leaf."""
        total = np.zeros((len(points), len(self.members)))
        for low, high, at in zip(self.low.T, self.high.T, points.T[:, :, None]):
            total += np.maximum(np.maximum(low - at, at - high), 0) ** 2
        return total

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf that holds each point."""
        place = np.zeros(len(points), np.int64) if self.splits else np.full(len(points), -1)
        side, middle, below, above = (np.array(c) for c in zip(*self.splits)) if self.splits else (np.empty(0),) * 4
        while (inner := np.flatnonzero(place >= 0)).size:
            at = place[inner]
            place[inner] = np.where(points[inner, side[at]] < middle[at], below[at], above[at])
        return -1 - place


class StableProjection:
    """Gaussian projections of vectors brought to one length."""

    def __init__(self, dimensions: int, longest: float, seed: int = 5):
        self._directions = np.random.default_rng(seed).normal(size=(dimensions + 1, PROJECTIONS))
        self._longest = longest

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self._longest**2 - (vectors**2).sum(axis=1), 0))
        return vectors @ self._directions[:-1] + np.outer(rest, self._directions[-1])

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors * (self._longest / np.linalg.norm(vectors, axis=1, keepdims=True)) @ self._directions[:-1]

    def squared_distance(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """True squared distance between queries of these lengths and rows with these inner products."""
        return np.maximum(2 * self._longest * (self._longest - scores / lengths), 0.0)


def search_cell(rows: pd.DataFrame, queries: pd.DataFrame, projection: StableProjection, wanted: int, stop: float) -> pd.DataFrame:
    """Each query's best rows of one cell, verified leaf by leaf until the stopping test holds.

    ``queries.bound`` is the score that a row has to reach, -inf at first. All
    queries take a step together; those at one leaf are scored in one matrix product.
    """
    vectors, ids = np.stack(rows["vector"]).astype(np.float64), rows["id"].to_numpy()
    tree, asked, bounds = KdTree.build(projection.rows(vectors), LEAF_ROWS), np.stack(queries["vector"]).astype(np.float64), queries["bound"].to_numpy()
    # Products of matrices are rounded differently from place to place; what they let through is scored again, row by row.
    slack = 1e-12 * np.linalg.norm(vectors, axis=1).max()
    found = []
    for at in range(0, len(asked), QUERIES_AT_ONCE):
        part, bound = asked[at : at + QUERIES_AT_ONCE], bounds[at : at + QUERIES_AT_ONCE].copy()
        gaps, lengths = tree.gaps(projection.queries(part)), np.linalg.norm(part, axis=1)
        order, best = np.argsort(gaps, axis=1, kind="stable"), np.full((len(part), wanted), -np.inf)
        active, near = np.arange(len(part)), []
        for step in range(len(tree.members)):
            leaf = order[active, step]
            open_still = gaps[active, leaf] <= stop * projection.squared_distance(bound[active], lengths[active])
            active, leaf = active[open_still], leaf[open_still]
            for number in np.unique(leaf):
                asking, members = active[leaf == number], tree.members[number]
                scores = part[asking] @ vectors[members].T
                query, row = np.nonzero(scores >= bound[asking, None] - slack * lengths[asking, None])
                near.append((asking[query], members[row]))
                best[asking] = np.partition(np.concatenate([best[asking], scores], axis=1), -wanted, axis=1)[:, -wanted:]
                bound[asking] = np.maximum(bound[asking], best[asking, 0])
        query, row = (np.concatenate(c) for c in zip(*near)) if near else (np.empty(0, np.int64),) * 2
        # The bounds have risen since the first leaves were scored.
        scores = np.concatenate([np.empty(0), *((part[query[i : i + 65536]] * vectors[row[i : i + 65536]]).sum(axis=1) for i in range(0, len(query), 65536))])
        kept = scores >= bound[query] - 2 * slack * lengths[query]
        query, row, scores = query[kept], row[kept], scores[kept]
        order = np.lexsort((ids[row], -scores, query))
        query, row, scores = query[order], row[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        taken = rank < wanted
        found.append(pd.DataFrame({"query": queries["query"].to_numpy()[at + query[taken]], "id": ids[row[taken]], "score": scores[taken]}))
    return pd.concat(found)


def nearest_by_inner_product(
    vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", neighbours: int = 20, confidence: float = 0.98
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's nearest rows but itself.

    ``is_query`` is a condition on the table's columns. Scores are inner products
    in double precision; ties go to the smaller key. Rows with a null key, and
    vectors that are null, zero, hold null or non-finite components, or differ in
    length from most others take no part. Of equal vectors only the smallest keys
    can be among the nearest, so no more than needed are kept as candidates, and
    equal queries are searched for once. An empty table gives an empty result.
    """
    spark, wanted = vectors.sparkSession, neighbours + 1
    parts = F.transform(column(vector), lambda x: x.cast("double"))
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    rows = vectors.where(column(key).isNotNull() & usable).select(column(key).cast("long").alias("id"), column(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("rows"), F.max(square).alias("square")).orderBy(F.desc("rows"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes["size"])
    projection, stop = StableProjection(sizes["size"], float(np.sqrt(sizes["square"]))), chi_square_quantile(confidence)

    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    held = materialized(rows.select("id", "vector").withColumn("nth", first).where(F.col("nth") <= wanted).drop("nth"), "vectors")
    count = held.count()
    sampled = F.pmod(F.xxhash64("vector"), F.lit(-(-count // SAMPLE_ROWS))) == 0
    sample = np.array([r["vector"] for r in held.where(sampled).select("vector").collect()]).reshape(-1, sizes["size"])
    cells = KdTree.build(projection.rows(sample), max(16, CELL_ROWS * len(sample) // count))
    # The sample bounds the number of cells; in larger tables the rows of a cell are dealt out in shares.
    shares = -(-count // (4 * CELL_ROWS * len(cells.members)))

    @F.pandas_udf("int")
    def home(values: pd.Series) -> pd.Series:
        return pd.Series(cells.leaves(projection.rows(np.stack(values))), dtype="int32")

    @F.pandas_udf("int")
    def query_home(values: pd.Series) -> pd.Series:
        return pd.Series(cells.leaves(projection.queries(np.stack(values))), dtype="int32")

    @F.pandas_udf("array<int>")
    def other_cells(values: pd.Series, bounds: pd.Series) -> pd.Series:
        asked, out = np.stack(values), []
        for at in range(0, len(asked), QUERIES_AT_ONCE):
            part = slice(at, at + QUERIES_AT_ONCE)
            points, lengths = projection.queries(asked[part]), np.linalg.norm(asked[part], axis=1)
            near = cells.gaps(points) <= stop * projection.squared_distance(bounds.to_numpy()[part], lengths)[:, None]
            near[np.arange(len(near)), cells.leaves(points)] = False
            out += [np.flatnonzero(row).astype("int32") for row in near]
        return pd.Series(out)

    def search(queries: DataFrame) -> DataFrame:
        run = lambda rows, queries: search_cell(rows, queries, projection, wanted, stop) if len(rows) and len(queries) else pd.DataFrame({"query": [], "id": [], "score": []})
        queries = queries.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
        return placed.groupBy("cell", "share", "block").cogroup(queries.groupBy("cell", "share", "block")).applyInPandas(run, "query long, id long, score double")

    asked = materialized(rows.where("asks").groupBy("vector").agg(F.min("id").alias("query")), "query-vectors")
    # Queries meet a cell in blocks of bounded size, each with its own copy of the cell.
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"))
    placed = held.withColumn("cell", home("vector")).withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    near = materialized(search(asked.withColumn("cell", query_home("vector")).withColumn("bound", F.lit(float("-inf")))), "near-vectors")
    reached = near.groupBy("query").agg(F.when(F.count("id") >= wanted, F.min("score")).otherwise(F.lit(float("-inf"))).alias("bound"))
    onwards = asked.join(reached, "query", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
    far = search(onwards.withColumn("cell", F.explode(other_cells("vector", "bound"))))

    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    found = near.union(far).withColumn("nth", best).where(F.col("nth") <= wanted)
    lists = found.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("nth", "id", "score"))).alias("found"))
    lists = materialized(asked.join(lists, "query").select("vector", "found"), "nearest-vectors")
    answers = rows.where("asks").select("id", "vector").join(lists, "vector")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("id")), 1, neighbours)
    return answers.select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), F.col("hit.score").alias("score")
    )
