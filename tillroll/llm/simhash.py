"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found with the pigeonhole principle:
the 64 bits are cut into five blocks, two differing bits touch at most two of
them, so a close pair agrees on three whole blocks. Joining on every choice of
three blocks finds all close pairs; the Hamming distance is then verified.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import free_names, stored
from .components import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bits per block; they add up to 64.
BLOCK_BITS = (13, 13, 13, 13, 12)

#: Blocks that hold more different fingerprints than this are linked through midpoints.
LARGE_BLOCK = 256

#: Shingle hashes that are summed at a time, which bounds memory on very long texts.
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text: a bit is set if over half of the shingle hashes have it.

    Words are split at ASCII white space and A-Z are lower-cased. A text of fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(size))))
    total, counts = len(words) - size + 1, np.zeros(64, np.int64)
    while chunk := [xxhash.xxh64_intdigest(s, 42) for s in itertools.islice(shingles, HASHES_AT_ONCE)]:
        octets = np.array(chunk, ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def fingerprint_column(text, shingle_words: int = 3):
    """Column with the fingerprint of a text column, as a signed long."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text)


def _masks(max_bits: int) -> list[int]:
    """Signed bit masks, one for each choice of blocks that a close pair leaves whole."""
    ends = list(itertools.accumulate(BLOCK_BITS))
    blocks = [((1 << n) - 1) << (end - n) for n, end in zip(BLOCK_BITS, ends)]
    masks = [sum(c) for c in itertools.combinations(blocks, len(blocks) - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int = 2, large_block: int = LARGE_BLOCK) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints within ``max_bits`` (0 to 2) bits.

    ``prints`` has one row per fingerprint: ``id``, ``fp``. Fingerprints of a normal
    block are compared in pairs. Comparing all pairs of a large block would grow with
    the square of its size, so there every fingerprint is listed under itself and its
    64 one-bit neighbours (its midpoints): two fingerprints share a midpoint exactly
    if they differ in at most two bits, at most 65 share one, and linking those to the
    smallest id keeps everything connected that is close.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    masks = F.array(*(F.struct(F.lit(i).alias("no"), F.lit(m).alias("mask")) for i, m in enumerate(_masks(max_bits))))
    keyed = prints.select("id", "fp", F.explode(masks).alias("m")).select(
        "id", "fp", F.col("m.no").alias("no"), F.col("fp").bitwiseAND(F.col("m.mask")).alias("block")
    )
    sizes = keyed.groupBy("no", "block").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keyed.join(sizes, ["no", "block"]), "simhash-blocks")

    small = shared.where(F.col("size") <= large_block)
    left = small.select("no", "block", F.col("id").alias("a"), F.col("fp").alias("fp_a"))
    right = small.select("no", "block", F.col("id").alias("b"), F.col("fp").alias("fp_b"))
    pairs = left.join(right, ["no", "block"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_bits)
    )

    flips = F.array(*map(F.lit, [0, *(1 << i for i in range(63)), -(1 << 63)]))
    # for one bit only, what is close is a fingerprint and its own neighbours
    hub = F.min("id") if max_bits == 2 else F.min(F.when(F.col("flip") == 0, F.col("id")))
    midpoints = (
        shared.where((F.col("size") > large_block) & F.lit(max_bits > 0))
        .select("id", "fp").distinct()
        .select("id", "fp", F.explode(flips).alias("flip"))
        .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("midpoint"))
        .agg(hub.alias("a"), F.collect_list("id").alias("ids"))
        .select("a", F.explode("ids").alias("b"))
        .where("a <> b")
    )
    return pairs.select("a", "b").union(midpoints).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits. Texts without words (null, empty, blank) have
    fingerprint zero and are linked like any other. Repeated rows give repeated rows;
    rows without a ``doc_id`` are left out, as they cannot be named.
    """
    prints = stored(
        docs.where("doc_id IS NOT NULL").select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp")),
        "simhash-fingerprints",
    )
    firsts = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "simhash-distinct")
    components = connected_components(close_pairs(firsts, max_bits))
    classes = stored(
        firsts.join(components, F.col("id") == F.col("node"), "left")
        .select("fp", F.coalesce("component", "id").alias("component_id")),
        "simhash-classes",
    )
    return prints.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near-duplicates.

    Columns stay as they are. Rows without a ``doc_id`` stay, as nothing links them, and
    so do repeated rows of a ``doc_id`` that stays.
    """
    (gone,) = free_names(docs, "_gone")
    drop = (
        near_duplicates(docs, shingle_words, max_bits)
        .where("doc_id <> component_id").select(F.col("doc_id").alias(gone)).distinct()
    )
    return docs.join(drop, F.col("doc_id") == F.col(gone), "left_anti")
