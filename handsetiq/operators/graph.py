"""The call graph: vertices with stable ids, weighted edges, degrees, components, PageRank.

Iterative algorithms run as a loop of DataFrame joins and aggregations; each
iteration's state is checkpointed to the shared checkpoint folder so lineage
stays short and a lost executor only costs the current iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handsetiq.functions import cdr as cf
from handsetiq.operators.components import connected
from handsetiq.session import Scratch, ensure_checkpoint_dir


def vertices(calls: DataFrame) -> DataFrame:
    """Each distinct calling number with its 64-bit id."""
    return calls.select("send").distinct().select(cf.hash_id(F.col("send")).alias("vertex_id"), "send")


def edges(durations: DataFrame) -> DataFrame:
    """Directed (send, receive) edges with call counts and total talk time."""
    g = durations.groupBy("send", "receive").agg(
        F.count(F.lit(1)).alias("calls"), F.coalesce(F.sum("duration_s"), F.lit(0)).cast("bigint").alias("total_duration_s")
    )
    return g.select(
        "send", "receive", cf.hash_id(F.col("send")).alias("src_id"), cf.hash_id(F.col("receive")).alias("dst_id"),
        "calls", "total_duration_s",
    )


def degrees(edge_pairs: DataFrame) -> DataFrame:
    """Distinct numbers called (out) and calling (in) for every number in the graph."""
    pairs = edge_pairs.select("send", "receive").distinct()
    out_d = pairs.groupBy(F.col("send").alias("number")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = pairs.groupBy(F.col("receive").alias("number")).agg(F.count(F.lit(1)).alias("in_degree"))
    j = out_d.join(in_d, "number", "full")
    return j.select("number", F.coalesce("out_degree", F.lit(0)).alias("out_degree"), F.coalesce("in_degree", F.lit(0)).alias("in_degree"))


def mutual_pairs(edge_table: DataFrame) -> DataFrame:
    """Unordered pairs (a < b) with edges in both directions, and both call counts."""
    ab = edge_table.select(F.col("send").alias("number_a"), F.col("receive").alias("number_b"), F.col("calls").alias("calls_ab"))
    ba = edge_table.select(F.col("receive").alias("number_a"), F.col("send").alias("number_b"), F.col("calls").alias("calls_ba"))
    j = ab.where(F.col("number_a") < F.col("number_b")).join(ba, ["number_a", "number_b"])
    return j.select("number_a", "number_b", "calls_ab", "calls_ba")


def _all_vertices(edge_pairs: DataFrame) -> DataFrame:
    return edge_pairs.select(F.col("send").alias("id")).union(edge_pairs.select(F.col("receive").alias("id"))).distinct()


def connected_components(edge_pairs: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its undirected component.

    The pairs are written first, so that whatever they derive from is computed once.
    """
    steps, result = Scratch(edge_pairs.sparkSession, "linked-numbers"), Scratch(edge_pairs.sparkSession, "number-components")
    pairs = steps.write(edge_pairs.select("send", "receive").distinct())
    joined = _all_vertices(pairs).join(connected(pairs), "id", "left")
    found = result.write(joined.select(F.col("id").alias("number"), F.coalesce("component", "id").alias("component")))
    steps.drop()
    return found


def pagerank(
    edge_pairs: DataFrame, damping: float = 0.85, tol: float = 2e-5,
    num_partitions: int | None = None, checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank over distinct directed edges between different numbers.

    Dangling vertices (no out-edges) spread their rank evenly over all vertices,
    so ranks stay positive and sum to 1. Power iteration stops when no rank
    changes by more than ``tol`` relative to itself in one step; the error
    left is then at most about tol * damping / (1 - damping), below 6 * tol.

    Edges are hash-partitioned by source once and kept persisted, and ranks are
    kept persisted with the same partitioning, so each iteration joins them
    without moving either; only the per-destination messages (partially summed
    map-side) are shuffled. Every ``checkpoint_every`` iterations the ranks are
    checkpointed to the shared folder, which bounds the work a lost executor
    can cost, and then re-partitioned (a shuffle of one row per vertex).
    """
    from pyspark import StorageLevel

    spark = edge_pairs.sparkSession
    ensure_checkpoint_dir(spark)
    verts = _all_vertices(edge_pairs)
    e = edge_pairs.where(F.col("send") != F.col("receive")).select(F.col("send").alias("src"), F.col("receive").alias("dst")).distinct()
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    e = e.join(outdeg, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")).checkpoint()
    # Edges, ranks and the message aggregation share one partition count, so the
    # aggregated messages line up with the ranks without another exchange.
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = e.repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    has_out = outdeg.select(F.col("src").alias("id"), F.lit(False).alias("dangling"))
    start = verts.join(has_out, "id", "left").select("id", F.coalesce("dangling", F.lit(True)).alias("dangling")).checkpoint()
    n = start.count()
    if n == 0:
        e.unpersist()
        return spark.createDataFrame([], "number string, rank double")
    held = start.withColumn("rank", F.lit(1.0 / n)).repartition(parts, "id").persist(StorageLevel.MEMORY_AND_DISK)
    base = (1.0 - damping) / n
    # Rank held by dangling vertices; each step's check returns the next one.
    dangling_mass = held.where("dangling").select(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for it in count():
        ranks = held.select("id", "dangling", "rank")
        contrib = e.join(ranks.select(F.col("id").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("w")).alias("_in")
        )
        new = ranks.join(contrib, ranks["id"] == contrib["dst"], "left").select(
            "id", "dangling",
            (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank"),
            F.col("rank").alias("_prev"),
        )
        if (it + 1) % checkpoint_every == 0:
            new = new.checkpoint().repartition(parts, "id")
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        check = new.select(
            F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank")).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dangling_mass"),
        ).first()
        held.unpersist()
        held = new
        dangling_mass = check["dangling_mass"]
        if check["delta"] is None or check["delta"] < tol:
            break
    result = held.select(F.col("id").alias("number"), "rank").checkpoint()
    held.unpersist()
    e.unpersist()
    return result
