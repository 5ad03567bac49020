"""Search for benchmark items that leaked into documents, edited copies included.

Edit distance is hard to index, so texts are mapped to a space where it becomes
Hamming distance: a pointer walks over the words, and at every step a coin that
depends on the step and on the word under the pointer decides whether it moves on.
A hash of a few sampled steps is equal for two texts that have the same words there.
Walks are short and start at every word, so a copy of any length is found by some part
of it that was left alone. How many walks items of a size need follows from the recall
that is wanted. The pairs that share a hash are verified by their exact edit distance.
"""

from __future__ import annotations

import itertools
import string
import sys
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import free_names, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Share of edited copies to find, if as large a share of their words is edited as of their characters may be.
RECALL = 0.99
#: Items of one size class, this many words or more up to the next, use the same number of walks.
SIZES = (8, 16, 32, 64, 128)
#: Steps of a walk, steps that its hash samples, and the most walks from a word.
STEPS, SAMPLED_STEPS, MOST_WALKS = 8, 4, 64
#: Slots of the filter that tells which hashes any item has, as a power of two.
FILTER_BITS = 24
#: Words whose walks are made at a time (few enough for a processor's cache), and words that are searched as one text.
STARTS_AT_ONCE = 1 << 14
TEXT_WORDS = 1 << 18

PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words; ASCII punctuation separates like white space."""
    return (text or "").lower().encode("utf-8", "replace").translate(PUNCTUATION).split()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def walk_hashes(symbols: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the walk from every word, the last place that it reads, and how many places it reads."""
    sampled = {0, *(np.random.default_rng(walk).choice(STEPS - 1, SAMPLED_STEPS - 1, replace=False) + 1).tolist()}
    padded = np.concatenate([symbols, np.zeros(STEPS, np.uint64)])
    coins = _mix(padded + np.uint64((walk + 1) * 1_000_003)).view(np.int64)
    at, last = np.arange(len(symbols)), np.full(len(symbols), -1)
    keys, places = np.full(len(symbols), walk + 1, np.uint64), np.zeros(len(symbols), np.int8)
    for step in range(max(sampled) + 1):
        if step in sampled:
            keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + padded[at])
            places += at != last
            last = at
        at = at + ((coins[at] >> step) & 1)
    return keys, last, places


def run_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from every word on; fewer at the end."""
    padded = np.concatenate([symbols, np.zeros(n, np.uint64)])
    keys = np.full(len(symbols), MOST_WALKS + n, np.uint64)
    for i in range(n):
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + padded[i : i + len(symbols)])
    return keys


def _least_places(size: int) -> int:
    """Words that a hash of an item must read, so that ordinary text seldom has it."""
    return 3 if size < SIZES[1] else SAMPLED_STEPS


@lru_cache
def walks_needed(size: int, edited: float) -> int:
    """Walks with which ``RECALL`` of the copies of items of a size class are found.

    Counted on random items with the given share of their words edited.
    """
    rng = np.random.default_rng(size)
    lengths = rng.integers(size, 2 * size, 2000)
    ends = np.cumsum(lengths)
    items = rng.integers(1, 1 << 62, ends[-1]).astype(np.uint64)
    copies = items.copy()
    for end, n in zip(ends, lengths):
        changed = end - n + rng.choice(n, int(np.ceil(n * edited)), replace=False)
        copies[changed] = rng.integers(1, 1 << 62, len(changed)).astype(np.uint64)
    own, found = np.repeat(np.arange(len(lengths)), lengths), np.zeros(len(lengths), bool)
    for walk in range(MOST_WALKS):
        keys, last, places = walk_hashes(items, walk)
        same = (keys == walk_hashes(copies, walk)[0]) & (last < ends[own]) & (places >= _least_places(size))
        found[own[same]] = True
        if found.mean() >= RECALL:
            return walk + 1
    raise ValueError(f"copies with {edited:.0%} of their words edited can't be found")


def _slot(keys: np.ndarray, shift: int) -> np.ndarray:
    return ((keys >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def _symbols(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


ITEMS = pa.schema([("item_id", pa.int64()), ("item", pa.string()), ("n_words", pa.int32()), ("offsets", pa.list_(pa.int32())), ("keys", pa.list_(pa.int64()))])


def _item_hasher(walks: dict[int, int]):
    """Function from batches of items to their words and hashes; ``walks`` has the number of walks by size class."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                size = max((s for s in walks if s <= len(words)), default=None)
                offsets, hashes = [], []
                for walk in range(walks[size] if size else 0):
                    keys, last, places = walk_hashes(_symbols(words), walk)
                    usable = np.flatnonzero((last < len(words)) & (places >= _least_places(size)))
                    offsets += usable.tolist()
                    hashes += keys[usable].view(np.int64).tolist()
                if words and not size:  # too short for walks: only whole copies are found
                    offsets, hashes = [0], run_hashes(_symbols(words), len(words))[:1].view(np.int64).tolist()
                rows.append({"item_id": item_id, "item": b" ".join(words).decode(), "n_words": len(words), "offsets": offsets, "keys": hashes})
            yield pa.RecordBatch.from_pylist(rows, schema=ITEMS)

    return hash_items


PASSAGES = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("words", pa.string()), ("places", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])


def _passage_finder(walks: int, short: list[int], known_bits: bytes, longest: int):
    """Function from batches of documents to their passages that share hashes with some item."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(np.frombuffer(zlib.decompress(known_bits), np.uint8)).view(bool)

        def search(ids: list, lengths: list, words: list[bytes]) -> Iterator[pa.RecordBatch]:
            ends, symbols = np.cumsum(lengths), _symbols(words)
            places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for first in range(0, len(words), STARTS_AT_ONCE):
                part = symbols[first : first + STARTS_AT_ONCE + STEPS]
                walked = (walk_hashes(part, walk)[0] for walk in range(walks))
                for own in itertools.chain(walked, (run_hashes(part, n) for n in short)):
                    own = own[:STARTS_AT_ONCE]
                    at = np.flatnonzero(known[_slot(own, 0)])
                    at = at[known[_slot(own[at], 32)]]
                    places.append(at + first)
                    keys.append(own[at])
            at, key = np.concatenate(places), np.concatenate(keys).view(np.int64)
            order = np.argsort(at, kind="stable")
            at, key = at[order], key[order]
            doc = np.searchsorted(ends, at, "right")
            # near places share a passage, so that no word is sent for each of them
            new = np.flatnonzero((np.diff(doc) != 0) | (np.diff(at // (4 * longest)) != 0)) + 1 if len(at) else []
            rows = []
            for a, b in zip([0, *new], [*new, len(at)]) if len(at) else ():
                end = int(ends[doc[a]])
                start = end - lengths[doc[a]]
                first = max(start, int(at[a]) - longest)
                text = b" ".join(words[first : min(end, int(at[b - 1]) + longest)]).decode()
                rows.append((ids[doc[a]], first - start, text, at[a:b] - start, key[a:b]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PASSAGES)], schema=PASSAGES)

        # texts are searched one after the other as one long text, as short arrays are slow
        ids, lengths, words = [], [], []
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                own = words_of(text.as_py())
                ids.append(doc_id.as_py())
                lengths.append(len(own))
                words += own
                if len(words) >= TEXT_WORDS:
                    yield from search(ids, lengths, words)
                    ids, lengths, words = [], [], []
        if words:
            yield from search(ids, lengths, words)

    return find


def leaked_items(docs: DataFrame, items: DataFrame, max_edits: float = 0.2, min_words: int = 1) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``start``, ``edits``.

    A document leaks an item if some run of as many words as the item has is within
    ``max_edits`` edits for each character of the item, both lower-cased and without
    ASCII punctuation. ``start`` is the number of words before the best such run, the
    first of equals. Items of fewer than 8 words must be there word by word, and those
    of fewer than ``min_words`` are not searched for. Null and empty texts hold nothing; rows without an id are left out.

    Of the copies with a share of ``max_edits`` of their words edited, at least about
    ``RECALL`` are found, whatever their length. A copy in which nearly every word has an
    edit isn't found, also if these are few of its characters.

    Hashes no item has are dropped where the documents are read, by a filter of fixed
    size, so only passages that look like an item are shuffled. Items may be many: they
    are joined by hash, never collected.
    """
    walks = {size: walks_needed(size, max_edits) for size in SIZES}
    hashed = stored(
        items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text").mapInArrow(_item_hasher(walks), _ddl(ITEMS)),
        "benchmark-hashes",
    ).where(F.col("n_words") >= min_words)
    is_short = F.col("n_words") < SIZES[0]
    longest, shortest, short = hashed.where("size(keys) > 0").agg(
        F.max("n_words"), F.min(F.when(~is_short, F.col("n_words"))), F.array_sort(F.collect_set(F.when(is_short, F.col("n_words"))))
    ).first()
    used = max(n for size, n in walks.items() if 2 * size > shortest or size == SIZES[-1]) if shortest else 0
    hashes = hashed.select("item_id", "n_words", F.explode(F.arrays_zip("offsets", "keys")).alias("h")).select("item_id", "n_words", "h.offsets", F.col("h.keys").alias("key"))
    # at most 2^24 slots, however many items there are
    mask = F.lit((1 << FILTER_BITS) - 1)
    slots = hashes.select(F.explode(F.array(F.col("key").bitwiseAND(mask), F.shiftrightunsigned("key", 32).bitwiseAND(mask))).alias("slot")).distinct()
    known = np.zeros(1 << FILTER_BITS, bool)
    known[slots.select(F.col("slot").cast("int")).toArrow()["slot"].to_numpy()] = True
    finder = _passage_finder(used, short, zlib.compress(np.packbits(known).tobytes(), 1), longest or 1)
    passages = stored(
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(finder, _ddl(PASSAGES)),
        "benchmark-passages",
    )
    candidates = (
        passages.select("doc_id", "first", F.explode(F.arrays_zip("places", "keys")).alias("h"))
        .select("doc_id", "first", "h.places", F.col("h.keys").alias("key"))
        .join(hashes, "key")
        .select("doc_id", "first", "item_id", "n_words", F.greatest(F.col("places") - F.col("offsets"), F.lit(0)).alias("start"))
        .distinct()
    )
    run = F.slice(F.split("words", " "), (F.col("start") - F.col("first") + 1).cast("int"), F.col("n_words"))
    limit = F.when(is_short, 0).otherwise(F.floor(F.length("item") * max_edits)).cast("int")
    return (
        candidates.join(passages.select("doc_id", "first", "words"), ["doc_id", "first"])
        .select("doc_id", "item_id", "start", F.array_join(run, " ").alias("words"))
        .join(hashed.select("item_id", "item", "n_words").distinct(), "item_id")
        .withColumn("limit", limit)
        .where(F.abs(F.length("words") - F.length("item")) <= F.col("limit"))
        .select("doc_id", "item_id", "start", F.expr("levenshtein(words, item, limit)").alias("edits"))
        .where("edits >= 0")
        .groupBy("doc_id", "item_id")
        .agg(F.min(F.struct("edits", "start")).alias("best"))
        .select("doc_id", "item_id", "best.start", "best.edits")
    )


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.list_(pa.int32()): "array<int>", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)


def without_leaks(docs: DataFrame, items: DataFrame, max_edits: float = 0.2, min_words: int = 5) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; columns stay as they are.

    Items of fewer than ``min_words`` words are left out, as ordinary text holds them.
    """
    (leaking,) = free_names(docs, "_leaking")
    found = leaked_items(docs, items, max_edits, min_words).select(F.col("doc_id").alias(leaking)).distinct()
    return docs.join(found, docs["doc_id"] == F.col(leaking), "left_anti")
