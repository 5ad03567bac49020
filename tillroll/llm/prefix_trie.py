"""Prefix trie of conversations: how many share each beginning, and what a cache of it would save.

A node is a distinct sequence of first turns, named by two running hashes, so equal
beginnings meet in one aggregate and no conversation is compared with another.

Totals over subtrees are rolled up by depth bands. The trie is cut into bands of a fixed
height. Within its band, every node adds what it holds to each of its ancestors, which are at
most as many as a band is high. A band's top nodes then hold all of their band below them;
band by band, from the deepest up, their completed totals go to the ancestors in the band
above. So the number of rounds is the number of bands, and no node is ever listed under
all of its ancestors. Bands are as high as the square root of the greatest depth, which
keeps both small.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import stored

MIN_BAND = 8
#: Conversation ids that are written into one string at a time.
IDS_AT_ONCE = 1 << 16

SUMS = ("n_children", "n_leaves", "saved_tokens")


def paths(turns: DataFrame, conversations: DataFrame | None = None, band: int = MIN_BAND) -> DataFrame:
    """One row per conversation and depth, from 0 (no turn yet): ``node``, the nodes above it, and its last text's size.

    ``trail`` ends in the node itself and holds up to ``band`` nodes above it.
    """
    empty = F.lit("")
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("said"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    ids = said.select("conv_id") if conversations is None else said.select("conv_id").union(conversations.select("conv_id"))
    tops = ids.where("conv_id IS NOT NULL").distinct().select("conv_id", F.lit(0).alias("said"), F.lit(None).alias("turn"), empty.alias("role"), empty.alias("text"))
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "role", "text")
    placed = said.union(tops).select(
        "conv_id", "said", "turn", "role", "text", (F.row_number().over(order) - 1).alias("depth"), F.lead("said").over(order).isNull().alias("ends")
    )

    def running(seed: int):
        own = F.when(F.col("said") == 1, F.xxhash64(F.lit(seed), "depth", "role", "text")).otherwise(F.lit(0).cast("long"))
        return F.bit_xor(own).over(order.rowsBetween(Window.unboundedPreceding, 0))

    named = placed.withColumn("node", F.struct(running(1).alias("a"), running(2).alias("b")))
    trail = F.collect_list("node").over(order.rowsBetween(-band, 0))
    return named.select("conv_id", F.col("depth").cast("long").alias("depth"), "node", trail.alias("trail"), "ends", F.octet_length("text").cast("long").alias("size"))


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("node").agg(*[F.sum(c).cast("long").alias(c) for c in SUMS])


def roll_up(nodes: DataFrame, band: int) -> DataFrame:
    """``SUMS`` over the subtree of every node, from what each holds itself.

    ``nodes`` has ``node``, ``depth``, ``trail``, ``is_leaf`` and ``saved``.
    """
    level = F.col("depth") % band
    above = F.slice("trail", -(level + 1).cast("int"), (level + 1).cast("int"))  # the node's band down to itself
    spread = nodes.select("depth", F.posexplode(F.reverse(above)).alias("up", "node"), "is_leaf", "saved")
    within = stored(_summed(spread.select(
        "node", (F.col("up") == 1).cast("long").alias("n_children"), F.col("is_leaf").cast("long").alias("n_leaves"), F.col("saved").alias("saved_tokens")
    )), "trie-bands")

    tops = nodes.where((level == 0) & (F.col("depth") > 0)).join(within, "node")
    tops = cut_lineage(tops.select("node", "depth", F.slice("trail", 1, band).alias("above"), "n_leaves", "saved_tokens"))
    deepest = tops.agg(F.max("depth")).first()[0] or 0
    completed, below = [], None
    for depth in range(deepest, 0, -band):
        here = tops.where(F.col("depth") == depth)
        if below is not None:
            more = [(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in SUMS[1:]]
            here = cut_lineage(here.join(below, "node", "left").select("node", "above", *more))
        completed.append(here.select("above", *SUMS[1:]))
        below = here.groupBy(F.col("above")[0].alias("node")).agg(*[F.sum(c).alias(f"more_{c}") for c in SUMS[1:]])
    if not completed:
        return within
    passed = reduce(DataFrame.union, completed).select(F.posexplode("above").alias("place", "node"), *SUMS[1:])
    child = (F.col("place") == band - 1).cast("long").alias("n_children")
    return _summed(within.select("node", *SUMS).union(passed.select("node", child, *SUMS[1:])))


def end_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids are first joined in chunks of neighbouring ids, in parallel. A digest can only be
    taken in order, so one task reads a node's chunks one after the other, however many
    copies of a conversation end there; it holds one chunk at a time.
    """
    chunk = F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("chunk")
    chunks = rows.where("ends").groupBy("node", chunk).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    in_order = chunks.select("node.a", "node.b", "chunk", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "chunk")

    def digest(batches):
        key, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) != key:
                    if sha:
                        done.append((*key, sha.hexdigest()))
                    key, sha = (a, b), hashlib.sha256(ids.encode())
                else:
                    sha.update(f",{ids}".encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), d)) for d in done], schema)
        if sha:
            yield pa.RecordBatch.from_pylist([{"a": key[0], "b": key[1], "ends_sha256": sha.hexdigest()}], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return in_order.mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is named by its smallest member (``conv_id``) and ``depth``; ``parent_conv_id`` is
    its parent's, null for the root. ``n_convs`` conversations start with it, ``n_children``
    nodes follow it, ``n_leaves`` nodes of its subtree (itself included) have none.
    ``saved_tokens`` are the UTF-8 bytes in the last turns of its subtree that a shared cache
    would not compute again. ``ends_sha256`` tells which conversations end here.

    Turns go by number, null first, then by role and text; repeated rows are repeated turns.
    A null role or text is an empty one, and rows without ``conv_id`` are left out.
    ``conversations`` adds ids that may have no turn at all. No rows give no nodes.
    """
    if band is None:
        longest = turns.where("conv_id IS NOT NULL").groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
        band = max(MIN_BAND, math.isqrt(longest) + 1)
    rows = stored(paths(turns, conversations, band), "trie-paths")
    nodes = stored(
        rows.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"), F.first("trail").alias("trail"),
            (F.count_if("ends") == F.count("*")).alias("is_leaf"), ((F.count("*") - 1) * F.max("size")).alias("saved"),
        ), "trie-nodes",
    )
    # the root has the most children, so its id is looked up once and not joined
    first = nodes.where("depth = 0").select("conv_id").scalar()
    named = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_id"))
    inner = nodes.withColumn("parent", F.when(F.col("depth") > 1, F.try_element_at("trail", F.lit(-2)))).join(named, "parent", "left")
    return (
        inner.join(roll_up(nodes, band), "node").join(end_digests(rows), "node", "left")
        .select(
            "conv_id", "depth", F.when(F.col("depth") == 1, first).otherwise(F.col("parent_id")).alias("parent_conv_id"), "n_convs", *SUMS,
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
