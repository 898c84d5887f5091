"""A trie of conversation prefixes with totals over every subtree, for sharing the work on common openings.

A node is a distinct sequence of first turns. Its key combines one digest per
turn, each taken with the turn's position, by exclusive or: a prefix of any
length is keyed from partial results, and taking the last digest out again
gives the parent's key.

Totals are rolled up in bands of ``BAND`` levels. Neighbouring bands share the
nodes on their border, and those border nodes form a tree that is ``BAND`` times
less deep. Each node adds to its ancestors within one band only; the totals of
border nodes come from the smaller tree, found in the same way. A node is thus
copied ``BAND`` times at most for each size of tree, and the number of sizes grows
with the logarithm of the longest conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from handsetiq.llm.columns import column, text_or_empty
from handsetiq.llm.storage import materialized
from handsetiq.operators.ranking import positions_in_order

BAND = 16
IDS_PER_CHUNK = 4096
TOTALS = ["n_leaves", "saved_bytes"]


def _node(depth: Column, x: Column, y: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), x.cast("long").alias("x"), y.cast("long").alias("y"))


def _running_keys(turns: DataFrame, longest: int, band: int) -> DataFrame:
    """``turns`` (conv, at, x, y, ...) with ``kx`` and ``ky``: the exclusive or of x and y up to each turn.

    Long conversations are cut into blocks of ``band`` turns; what lies before a
    block is found in the same way from the blocks' own results.
    """
    block = F.floor(F.col("at") / band)
    inside = Window.partitionBy("conv", block).orderBy("at")
    keyed = turns.withColumn("kx", F.bit_xor("x").over(inside)).withColumn("ky", F.bit_xor("y").over(inside))
    if longest <= band:
        return keyed
    blocks = turns.groupBy("conv", block.alias("at")).agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    before = _running_keys(blocks, -(-longest // band), band).select("conv", F.col("at").alias("block"), F.col("kx").bitwiseXOR(F.col("x")).alias("bx"), F.col("ky").bitwiseXOR(F.col("y")).alias("by"))
    joined = keyed.withColumn("block", block).join(before, ["conv", "block"])
    return joined.withColumn("kx", F.col("kx").bitwiseXOR(F.col("bx"))).withColumn("ky", F.col("ky").bitwiseXOR(F.col("by"))).drop("block", "bx", "by")


def _subtree_totals(steps: DataFrame, values: DataFrame, deepest: int, band: int) -> DataFrame:
    """``node`` and the sums of ``TOTALS`` over its subtree, itself included.

    ``steps`` holds the way down of every conversation (conv, depth, node,
    parent), ``values`` each node once with its own values.
    """
    on_way = Window.partitionBy("conv", F.floor((F.col("depth") - 1) / band)).orderBy("depth")
    ways = steps.where("depth > 0").withColumn("above", F.collect_list("parent").over(on_way))
    above = materialized(ways.groupBy("node").agg(F.first("depth").alias("depth"), F.first("above").alias("above")), "trie-ways")
    placed = values.join(above, "node", "left")
    if deepest > band:
        border = F.col("depth").isNull() | (F.col("depth") % band == 0)
        top = F.when(border, F.col("node")).otherwise(F.col("above")[0])
        tops = placed.groupBy(top.alias("node")).agg(*[F.sum(c).alias(c) for c in TOTALS])
        jumps = ways.where(F.col("depth") % band == 0).select("conv", (F.col("depth") / band).cast("long").alias("depth"), "node", F.col("above")[0].alias("parent"))
        totals = _subtree_totals(jumps, materialized(tops, "trie-bands"), deepest // band, band).select(F.col("node").alias("top"), *[F.col(c).alias(f"all_{c}") for c in TOTALS])
        # Border nodes are complete now, so nothing more is added to the one on top of each band.
        below = F.slice("above", 2, band).alias("above")
        placed = placed.join(totals, border & (F.col("node") == F.col("top")), "left").select("node", below, *[F.coalesce(f"all_{c}", c).alias(c) for c in TOTALS])
    reached = F.explode(F.concat(F.array("node"), F.coalesce("above", F.array().cast(dict(placed.dtypes)["above"]))))
    return materialized(placed.select(reached.alias("node"), *TOTALS).groupBy("node").agg(*[F.sum(c).alias(c) for c in TOTALS]), "trie-totals")


def _hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, read chunk by chunk in order, however many there are."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(batch["depth"], batch["x"], batch["y"], batch["ids"]):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["depth", "x", "y", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["depth", "x", "y", "ends_sha256"])


def _ends(steps: DataFrame) -> DataFrame:
    """For each node where conversations end, the hash of their ids in ascending order."""
    last = steps.groupBy("conv").agg(F.max("node").alias("node"))
    chunks = last.groupBy("node", F.floor(F.col("conv") / IDS_PER_CHUNK).alias("chunk")).agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    sorted_chunks = chunks.select("node.*", "chunk", "ids").repartition("depth", "x", "y").sortWithinPartitions("depth", "x", "y", "chunk")
    hashed = sorted_chunks.select("depth", "x", "y", "ids").mapInPandas(_hash_ids, "depth long, x long, y long, ends_sha256 string")
    return hashed.select(_node(F.col("depth"), F.col("x"), F.col("y")).alias("node"), "ends_sha256")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text", band: int = BAND,
) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0.

    ``conv_id`` is the smallest conversation that starts with it, and with
    ``depth`` names the node; ``parent_conv_id`` is null for the root. ``n_convs``
    counts the conversations that start with it, ``n_children`` the ways in which
    they go on. Over the subtree, ``n_leaves`` counts nodes without children and
    ``saved_bytes`` the bytes of text that needn't be processed again when
    each node's last text is processed once. ``ends_sha256`` is the hash of the
    comma-joined ids of the conversations that end there.

    Turns are ordered by ``turn``, null first; those that share a number follow in
    a fixed order of their contents, and repeated rows are turns of their own. A
    null role or text counts as empty. Rows without a conversation take no part,
    and other columns are ignored. ``conversations`` may list further ids under
    the same column name, which then count as conversations without turns. Empty
    tables give an empty result.
    """
    digest = F.sha2(F.to_json(F.struct(text_or_empty(role).alias("role"), text_or_empty(text).alias("text"))), 256)
    slim = turns.where(column(conversation).isNotNull()).select(
        column(conversation).cast("long").alias("conv"), column(turn).alias("turn"), digest.alias("digest"), F.octet_length(text_or_empty(text)).cast("long").alias("bytes")
    )
    placed = positions_in_order(slim, ["conv"], [F.col("turn").asc_nulls_first(), F.col("digest").asc()])
    half = lambda i: F.conv(F.substring("mark", 16 * i + 1, 16), 16, -10).cast("long")
    marked = placed.withColumn("mark", F.sha2(F.concat_ws(":", "pos", "digest"), 256)).select("conv", F.col("pos").alias("at"), half(0).alias("x"), half(1).alias("y"), "bytes")
    marked = materialized(marked, "trie-turns")
    deepest = (marked.agg(F.max("at")).first()[0] or 0) + 1
    depth = F.col("at") + 1
    down = _running_keys(marked, deepest, band).select(
        "conv", depth.alias("depth"), _node(depth, F.col("kx"), F.col("ky")).alias("node"),
        _node(F.col("at"), F.col("kx").bitwiseXOR(F.col("x")), F.col("ky").bitwiseXOR(F.col("y"))).alias("parent"), "bytes",
    )
    ids = marked.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where(column(conversation).isNotNull()).select(column(conversation).cast("long")))
    zero = F.lit(0).cast("long")
    root = ids.distinct().select("conv", zero.alias("depth"), _node(zero, zero, zero).alias("node"), F.lit(None).cast(down.schema["parent"].dataType).alias("parent"), zero.alias("bytes"))
    steps = materialized(down.union(root), "trie-steps")

    met = steps.groupBy("node").agg(F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("bytes").alias("bytes"), F.max("parent").alias("parent"))
    nodes = materialized(met, "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = materialized(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero)), "trie-counts")
    own = counted.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"))
    totals = _subtree_totals(steps, own, deepest, band)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Written before, so that this join can split a node with very many children.
    return (
        counted.join(totals, "node").join(_ends(steps), "node", "left").join(parents, "parent", "left")
        .withColumn("depth", F.col("node.depth")).withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS, "ends_sha256")
    )
