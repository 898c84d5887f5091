"""Connected components by randomised contraction.

In each round every vertex points to whichever of itself and its neighbours has
the smallest hash, drawn anew each round. It follows these pointers for four steps
and joins the vertex found there; each group becomes one vertex. The
graph shrinks by a constant factor a round whatever its shape, so the rounds
grow with the logarithm of its size, long chains included, and the later ones
move little data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handsetiq.session import Scratch


def _two_steps(pointers: DataFrame) -> DataFrame:
    """Each vertex with the one that its pointer's own pointer leads to."""
    onwards = pointers.select(F.col("a").alias("into"), F.col("into").alias("next"))
    return pointers.join(onwards, "into").select("a", F.col("next").alias("into"))


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every end of a link between different ids.

    ``links`` has two columns of one type. Directions, repeated links, links to
    itself and links with a null end don't matter. Every round starts from written
    tables: Spark then plans joins by the files' sizes (estimates of a chain of
    joins would be multiplied from round to round), and adaptive execution can
    split the rows of a vertex that has very many links. Minima are taken partly
    before any shuffle.
    """
    rounds, result = Scratch(links.sparkSession, "component-rounds"), Scratch(links.sparkSession, "components")
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.where(a != b).select(a.alias("a"), b.alias("b"))
    edges = rounds.write(edges.union(edges.select("b", "a")).distinct())
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        drawn = lambda c: F.struct(F.xxhash64(F.lit(len(merges)), c).alias("draw"), F.col(c).alias("id"))
        pointers = edges.groupBy("a").agg(F.min(drawn("b")).alias("least")).select("a", F.least("least", drawn("a"))["id"].alias("into"))
        merge = rounds.write(_two_steps(_two_steps(pointers)))
        merges.append(merge)
        edges = rounds.write(
            edges.join(merge, "a").select(F.col("into").alias("x"), F.col("b").alias("a"))
            .join(merge, "a").where(F.col("x") != F.col("into")).select(F.col("x").alias("a"), F.col("into").alias("b"))
            .distinct()
        )
    if not merges:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    root = merges.pop()
    while merges:
        later = root.select(F.col("a").alias("into"), F.col("into").alias("last"))
        root = rounds.write(merges.pop().join(later, "into", "left").select("a", F.coalesce("last", "into").alias("into")))
    smallest = rounds.write(root.groupBy("into").agg(F.min("a").alias("component")))
    found = result.write(root.join(smallest, "into").select(F.col("a").alias("id"), "component"))
    rounds.drop()
    return found
