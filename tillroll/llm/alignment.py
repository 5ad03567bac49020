"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes. Where both end a token, a group ends; tokens of one group
correspond, and each pair of them is a link. A pair of ids counts as often as there are
documents that link it.

There are hundreds of links in each document, far too many to shuffle as rows. They are
counted in runs instead. Documents are dealt into chunks; the links of a chunk are sorted by
first id, cut by that id into a fixed number of buckets, and each part is written compressed,
its pairs apart from the documents that hold them. A task merges the pairs of many runs of one
bucket through a heap. As they come out sorted by first id, the highest count of each id
is known as soon as its pairs are. With the totals at hand, each run is read once more and
gives back what its pairs contribute to its documents.
"""

from __future__ import annotations

import heapq
import itertools
import os
import re
import sys
from array import array
from collections import Counter
from hashlib import sha256
from operator import itemgetter
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tokens
from .common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Links that a task gathers before it writes runs, about 60 MB while they are sorted.
LINKS_AT_ONCE = 2_000_000
#: Parts that ids of the first tokenizer are dealt into.
BUCKETS = 32
#: Runs that one task merges.
RUNS_AT_ONCE = 64
#: Word alignments that are remembered, about 120 MB; beyond that the memory is filled anew.
REMEMBERED = 300_000
LONGEST_REMEMBERED = 100
#: Links that a group may list one by one.
WRITTEN_OUT = 64

#: White space and the word after it. Neither tokenizer merges across its start, unless that is a
#: carriage return: marks and the return behind them can be one token, so the word goes on.
WORD = re.compile(r"[ \t-\r]+[^ \t-\r]*(?:\r[ \t-\r]*[^ \t-\r]*)*")
#: Other white space, which can be one token with the white space beside it.
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
DOCUMENT = "doc_id long, place int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
CELL = f"chunk long, bucket int, pairs binary, holders binary, {DOCUMENT}"


def piece_model(name: str, folder: str | None = None) -> bytes:
    """A sentencepiece model file; the folder defaults to the one in ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def byte_level_alphabet() -> dict[str, int]:
    """The characters that byte-level tokenizers write bytes as: printable ones as themselves, others from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns both tokenizers' tokens of a text, word by word; words repeat, so most are looked up."""

    def __init__(self, vocabulary: str, model: bytes):
        self.first = tokens.TextEncoder(vocabulary)
        tokenizer, alphabet = self.first.tokenizer, byte_level_alphabet()
        spelled = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        self.first_bytes = {i: bytes(alphabet[c] for c in t) for i, t in spelled.items() if all(c in alphabet for c in t)}
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.second_bytes = []
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i)
            self.second_bytes.append(bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode())
        self.space = [self.second.piece_to_id("▁")]
        self.known: dict[str, tuple | None] = {}

    def second_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of words where they stand. The tokenizer puts a space in front, which some have and others must lose again."""
        found = self.second.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        return [(ids or self.space) if w[0] == " " else ids[1:] for w, ids in zip(words, found)]

    def align_word(self, word: str, b: list[int]) -> tuple | None:
        """Groups as text, links as ``first id << 32 | second id``, how often each counts, and four counts.

        None if bytes were lost. How often is None where each link counts once.
        """
        a = array("I", self.first._word(word)).tolist()
        a_bytes, b_bytes = [self.first_bytes.get(i, b"") for i in a], [self.second_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == word.encode():
            return None
        groups, links, numbers, n_links = [], [], None, 0
        i = j = a_from = b_from = 0
        a_end, b_end = len(a_bytes[0]), len(b_bytes[0])
        while True:
            if a_end < b_end:
                i += 1
                a_end += len(a_bytes[i])
                continue
            if b_end < a_end:
                j += 1
                b_end += len(b_bytes[j])
                continue
            i, j = i + 1, j + 1
            if i - a_from == j - b_from == 1:
                groups.append(f"{a[a_from]}|{b[b_from]}")
                links.append(a[a_from] << 32 | b[b_from])
                n_links += 1
            else:
                left, right = a[a_from:i], b[b_from:j]
                groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
                n_links += len(left) * len(right)
                if len(left) * len(right) <= WRITTEN_OUT:
                    links += [x << 32 | y for x in left for y in right]
                else:  # a long group repeats few ids: count its links instead of listing them
                    numbers = (numbers or []) + [1] * (len(links) - len(numbers or []))
                    lefts, rights = Counter(left), Counter(right)
                    links += [x << 32 | y for x in lefts for y in rights]
                    numbers += [n * m for n in lefts.values() for m in rights.values()]
            if i == len(a):
                break
            a_from, b_from = i, j
            a_end += len(a_bytes[i])
            b_end += len(b_bytes[j])
        if numbers:
            numbers = array("Q", numbers + [1] * (len(links) - len(numbers))).tobytes()
        return ";".join(groups), array("Q", links).tobytes(), numbers, len(a), len(b), len(groups), n_links

    def align(self, text: str | None) -> tuple[tuple[int, ...], str, np.ndarray, np.ndarray]:
        """Counts, digest of the groups, and the distinct links of a text with their numbers.

        A text that is null or empty, or whose bytes a tokenizer doesn't keep, has no tokens.
        """
        spaced = f" {text}" if text else ""
        words = [spaced] if OTHER_SPACE.search(spaced) else WORD.findall(spaced)
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.first.parts.clear()
        known = self.known
        new = [word for word in set(words) if word not in known]
        for word, ids in zip(new, self.second_ids(new)) if text else ():
            known[word] = self.align_word(word, ids)
        found = [known[word] for word in words] if text else []
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                known.pop(word, None)
        if not found or None in found:
            return (0, 0, 0, 0), "", np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        groups, links, numbers, *counts = zip(*found)
        pairs = np.frombuffer(b"".join(links), np.uint64)
        if any(numbers):
            ones = (n or array("Q", [1] * (len(own) // 8)).tobytes() for n, own in zip(numbers, links))
            pairs, place = np.unique(pairs, return_inverse=True)
            # sums of whole numbers below 2**53 are exact as doubles
            sums = np.bincount(place, np.frombuffer(b"".join(ones), np.uint64)).astype(np.uint64)
        else:
            pairs, sums = np.unique(pairs, return_counts=True)
        return tuple(map(sum, counts)), sha256(";".join(groups).encode()).hexdigest(), pairs, sums


def worker_aligner(vocabulary: str, model: bytes) -> Aligner:
    """This Python worker's aligner, which remembers words from task to task."""
    kept = sys.modules.setdefault("tillroll_aligners", ModuleType("tillroll_aligners")).__dict__
    key = sha256(vocabulary.encode() + model).hexdigest()
    if key not in kept:
        kept[key] = Aligner(vocabulary, model)
    return kept[key]


def pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(c.astype(np.uint64).tobytes() for c in columns), 1)


def unpack(packed: bytes) -> np.ndarray:
    """The two columns that were packed together."""
    return np.frombuffer(zstandard.decompress(packed), np.uint64).reshape(2, -1)


def runs_of(chunk: int, found: list[tuple[np.ndarray, np.ndarray]]) -> list[dict]:
    """Sorted runs of a chunk's links, one for each bucket that has any.

    ``pairs`` are the different pairs and how many documents hold each; ``holders`` are those
    documents, pair after pair, with their number of links.
    """
    pairs, links = map(np.concatenate, zip(*found))
    place = np.repeat(np.arange(len(found), dtype=np.uint32), [len(p) for p, _ in found])
    order = np.lexsort((pairs, (pairs >> np.uint64(32)) % np.uint64(BUCKETS)))
    pairs, links, place = pairs[order], links[order], place[order]
    cuts = np.searchsorted((pairs >> np.uint64(32)) % np.uint64(BUCKETS), np.arange(BUCKETS + 1))
    runs = []
    for bucket, (start, end) in enumerate(itertools.pairwise(cuts)):
        if start < end:
            different, counts = np.unique(pairs[start:end], return_counts=True)
            runs.append({"chunk": chunk, "bucket": bucket, "pairs": pack(different, counts), "holders": pack(place[start:end], links[start:end])})
    return runs


def _cells(vocabulary: str, model: bytes):
    """Turns documents into rows of ``CELL``: one for each document and one for each run."""
    schema = pa.schema([
        ("chunk", pa.int64()), ("bucket", pa.int32()), ("pairs", pa.binary()), ("holders", pa.binary()), ("doc_id", pa.int64()), ("place", pa.int32()),
        *[(m, pa.int64()) for m in MEASURES], ("groups_sha256", pa.string()),
    ])

    def cells(batches):
        aligner = worker_aligner(vocabulary, model)
        chunk, found, waiting = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                counts, digest, pairs, links = aligner.align(text.as_py())
                rows.append(dict(zip(MEASURES, counts), chunk=chunk, doc_id=doc_id.as_py(), place=len(found), groups_sha256=digest))
                found.append((pairs, links))
                waiting += len(pairs)
                if waiting >= LINKS_AT_ONCE:
                    yield from (pa.RecordBatch.from_pylist([run], schema) for run in runs_of(chunk, found))
                    chunk, found, waiting = chunk + 1, [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)
        if found:
            yield from (pa.RecordBatch.from_pylist([run], schema) for run in runs_of(chunk, found))

    return cells


def merge_runs(runs: pa.Table) -> pa.Table:
    """How many documents of all ``runs`` of a bucket hold each pair, by a merge through a heap."""
    heads = (zip(*unpack(r).tolist()) for r in runs["pairs"].to_pylist())
    totals = {pair: sum(n for _, n in same) for pair, same in itertools.groupby(heapq.merge(*heads), itemgetter(0))}
    bucket = runs["bucket"][0].as_py()
    return pa.table({"bucket": pa.array([bucket] * len(totals), pa.int32()), "pair": pa.array(totals, pa.int64()), "n": pa.array(totals.values(), pa.int64())})


def contributions(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """What the pairs of each run add to its documents: links with the highest count, and the sum of counts."""
    given = {"chunk": [], "given": []}
    if len(runs):
        pairs, n = (totals[c].to_numpy().astype(np.uint64) for c in ("pair", "n"))
        order = np.argsort(pairs)
        pairs, n = pairs[order], n[order]
        first = pairs >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
        highest = n == np.repeat(np.maximum.reduceat(n, starts), np.diff(np.r_[starts, len(n)]))
    for chunk, own, holders in zip(*(runs[c].to_pylist() for c in ("chunk", "pairs", "holders"))):
        different, counts = unpack(own)
        place, links = unpack(holders).astype(np.int64)
        at = np.repeat(np.searchsorted(pairs, different), counts.astype(np.int64))
        best, sums = np.zeros((2, place.max() + 1), np.int64)
        np.add.at(best, place, links * highest[at])
        np.add.at(sums, place, links * n[at].astype(np.int64))
        given["chunk"].append(chunk)
        given["given"].append(pack(best, sums))
    return pa.table(given, pa.schema([("chunk", pa.int64()), ("given", pa.binary())]))


def _finish(docs: pa.Table, given: pa.Table) -> pa.Table:
    """Rows of a chunk's documents with all that its runs gave them."""
    totals = np.zeros((2, len(docs)), np.int64)
    for packed in given["given"].to_pylist():
        part = unpack(packed).astype(np.int64)
        totals[:, : part.shape[1]] += part
    at = docs["place"].to_numpy()
    columns = {c: docs[c] for c in ("doc_id", *MEASURES)}
    return pa.table(columns | {"n_best": totals[0][at], "count_sum": totals[1][at], "groups_sha256": docs["groups_sha256"]})


def align_tokenizers(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): how both tokenizers' tokens of it correspond.

    ``vocabulary`` is a byte-level tokenizer file, ``model`` a sentencepiece model. ``n_best``
    counts links to the second tokenizer's id that goes with the first one's in the most
    documents, ties included; ``count_sum`` adds up the documents over all links.
    ``groups_sha256`` covers the groups as ``a1,a2|b1;a3|b2``. Texts without tokens (null,
    empty, or not kept byte for byte) have zeros and an empty digest. Repeated rows are
    documents of their own. Empty tables give no rows.
    """
    cells = stored(docs.select("doc_id", "text").mapInArrow(_cells(vocabulary, model), CELL), "alignment-runs")
    runs = cells.where("bucket IS NOT NULL").select("chunk", "bucket", "pairs", "holders")
    chunks = runs.select("chunk").distinct().count()
    parts = max(1, -(-chunks // RUNS_AT_ONCE))
    part = F.pmod(F.xxhash64("chunk"), F.lit(parts)).cast("int").alias("part")
    merged = runs.select("bucket", part, "pairs").groupBy("bucket", "part").applyInArrow(merge_runs, "bucket int, pair long, n long")
    totals = stored(merged.groupBy("bucket", "pair").agg(F.sum("n").alias("n")), "alignment-totals")
    everywhere = totals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    given = (
        runs.select("*", part).groupBy("bucket", "part").cogroup(everywhere.groupBy("bucket", "part"))
        .applyInArrow(contributions, "chunk long, given binary")
    )
    rows = cells.where("bucket IS NULL").select("chunk", *[c.split()[0] for c in DOCUMENT.split(", ")])
    return rows.groupBy("chunk").cogroup(given.groupBy("chunk")).applyInArrow(
        _finish, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
