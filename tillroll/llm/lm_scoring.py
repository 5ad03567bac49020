"""Language-model scores of documents: stupid backoff over the n-grams of the whole corpus.

Nearly every n-gram of a corpus is rare, so a row for each of them costs far more than
the n-gram itself. Here documents are dealt into blocks by a hash of id and text, and a
row holds all n-grams of one block that fall into one bucket of hashes, each once with its
count. Buckets add up the counts of all blocks, and every block gets back what the other
blocks hold of its own n-grams. Frequent n-grams come once from each block, so no bucket
is hot. A block sends nothing to buckets it has no n-gram for, so there are never more
rows than n-grams, however large the corpus.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Characters of text in a block, and in the share of the corpus that a bucket counts.
BLOCK_CHARS = 12 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(text: str | None, order: int) -> list[np.ndarray]:
    """Hashes of the n-grams of the lower-cased words of a text, by n from 0 to ``order``.

    There is one empty n-gram for each word, so that its count is the number of words.
    """
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    grams = [np.zeros(len(words), np.uint64), np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))]
    for n in range(1, order):
        grams.append(_mix(grams[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + grams[1][n:]))
    return grams


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit integers: first the lowest byte of each, then the next one and so on."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: pa.Scalar) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(columns.T).view(np.int64).ravel()


def _count_block(order: int, buckets: int):
    limits = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def count(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        found = [g for t in docs["text"].to_pylist() for g in ngram_hashes(t, order)]
        hashes, counts = np.unique(np.concatenate(found), return_counts=True)
        bucket, start = np.unique(np.searchsorted(limits, hashes, side="right"), return_index=True)
        return pa.table({
            "bucket": pa.array(bucket, pa.int64()),
            "block": pa.array([key[0].as_py()] * len(bucket), pa.int64()),
            "gaps": pa.array([_pack(np.diff(h, prepend=np.uint64(0))) for h in np.split(hashes, start[1:])], pa.binary()),
            "counts": pa.array([_pack(c.astype(np.int64)) for c in np.split(counts, start[1:])], pa.binary()),
        })

    return count


def _add_up(rows: pa.Table) -> pa.Table:
    """What other blocks hold of each n-gram in one bucket, in the order in which a block listed them."""
    hashes = [np.cumsum(_unpack(g).view(np.uint64)) for g in rows["gaps"]]
    counts = np.concatenate([_unpack(c) for c in rows["counts"]])
    _, place = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.zeros(place.max() + 1, np.int64)
    np.add.at(totals, place, counts)
    elsewhere = np.split(totals[place] - counts, np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({"bucket": rows["bucket"], "block": rows["block"], "elsewhere": pa.array(map(_pack, elsewhere), pa.binary())})


def backoff_score(seen: list[np.ndarray], backoff: float) -> float:
    """Sum of the logarithms of the stupid-backoff scores of a text's words.

    ``seen`` has how often the other texts hold each n-gram of the text, by n from 0.
    """
    words = np.maximum(seen[0], 1)
    score = np.log(np.where(seen[1] > 0, seen[1], backoff) / words)
    for n in range(2, len(seen)):
        known = seen[n] > 0
        context = seen[n - 1][:-1]
        score[n - 1 :] = np.where(known, np.log(np.maximum(seen[n], 1) / np.maximum(context, 1)), np.log(backoff) + score[n - 1 :])
    return float(score.sum())


def _score_block(order: int, backoff: float):
    def score(docs: pa.Table, counted: pa.Table) -> pa.Table:
        grams = [ngram_hashes(t, order) for t in docs["text"].to_pylist()]
        none = np.zeros(0, np.int64)
        flat = [g for own in grams for g in own]
        _, place, here = np.unique(np.concatenate(flat or [none]), return_inverse=True, return_counts=True)
        totals = here + np.concatenate([_unpack(e) for e in counted.sort_by("bucket")["elsewhere"]] or [none])
        places = iter(np.split(place, np.cumsum([len(g) for g in flat])[:-1]) if flat else [])
        scores, in_text = [], np.zeros(len(totals), np.int64)
        for own in grams:
            seen = []
            for at in [next(places) for _ in own]:
                np.add.at(in_text, at, 1)
                seen.append(totals[at] - in_text[at])
                in_text[at] = 0
            scores.append(backoff_score(seen, backoff) if len(own[0]) else 0.0)
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array([len(g[0]) for g in grams], pa.int64()), "log_score": pa.array(scores, pa.float64())})

    return score


def score_documents(docs: DataFrame, order: int = 3, backoff: float = 0.4) -> DataFrame:
    """How likely each text is given all others: ``doc_id``, ``n_words``, ``log_score``, ``mean_log_score``.

    The score of a word after the ``order`` - 1 words before it is the share of these
    words' occurrences that the word follows. If it never does, it is ``backoff`` times
    the score after one word less, and a word that no other text has counts as
    ``backoff`` occurrences. A text's own n-grams don't count for it; those of its copies
    do. A text without words has score 0 and no mean. Repeated rows are texts of their own.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // BLOCK_CHARS))
    dealt = docs.select(F.col("doc_id").cast("long"), "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("long").alias("block"))
    listed = dealt.groupBy("block").applyInArrow(_count_block(order, blocks), "bucket long, block long, gaps binary, counts binary")
    totals = listed.groupBy("bucket").applyInArrow(_add_up, "bucket long, block long, elsewhere binary")
    scored = dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _score_block(order, backoff), "doc_id long, n_words long, log_score double"
    )
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
