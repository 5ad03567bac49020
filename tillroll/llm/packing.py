"""Packing of documents into training sequences of several context sizes."""

from __future__ import annotations

import sys
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tokens

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Context sizes, longest first; each is a power of two.
CONTEXTS = (2048, 1024, 512, 256)

#: Tokens that are packed together; they bound a task's memory, and each such pool may end in one padded sequence.
POOL_TOKENS = 1 << 21

#: Documents whose texts are encoded at a time.
TEXTS_AT_ONCE = 256

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("context", pa.int32()), ("step", pa.int64()), ("ids", pa.binary()),
])


def plan_sequences(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences for documents of these lengths: (context, pieces), a piece being (document, start, length).

    Documents go to the context sizes in two steps: whole windows of the longest size,
    then the rest to the smallest size that holds it. Each rest, longest first, opens a
    window of its size. The gap is filled with the longest shorter pieces that fit, and
    at last with the head of one that is cut, so windows end full. Only the very last
    window can stay short; it is cut into smaller full ones and a rest of fewer tokens
    than the smallest size, which is padded to the longest.
    """
    longest, sequences, pool = contexts[0], [], []
    for doc, n in enumerate(lengths):
        whole = n - n % longest
        sequences += ((longest, [(doc, at, longest)]) for at in range(0, whole, longest))
        if n > whole:
            pool.append((n - whole, doc, whole))
    pool.sort()
    while pool:
        n, doc, start = pool.pop()
        context = min(c for c in contexts if c >= n)
        pieces, gap = [(doc, start, n)], context - n
        while gap and pool:
            fits = bisect_right(pool, gap, key=lambda piece: piece[0])
            n, doc, start = pool.pop(fits - 1 if fits else 0)
            if n > gap:
                insort(pool, (n - gap, doc, start + gap))
                n = gap
            pieces.append((doc, start, n))
            gap -= n
        if not gap:
            sequences.append((context, pieces))
            continue
        for size in (*(c for c in contexts if c <= context - gap), longest):
            while pieces and (size == longest or sum(n for *_, n in pieces) >= size):
                window, room = [], size
                while pieces and room:
                    doc, start, n = pieces.pop(0)
                    if n > room:
                        pieces.insert(0, (doc, start + room, n - room))
                        n = room
                    window.append((doc, start, n))
                    room -= n
                sequences.append((size, window))
    return sequences


def _packer(vocabulary: str, end_id: int, contexts: tuple[int, ...], step_tokens: int):
    def packed(pool: list, first_sequence: int, first_step: int) -> tuple[pa.RecordBatch, int, int]:
        sequences = plan_sequences([len(ids) // 4 for _, ids in pool], contexts)
        # longest first, dealt in turn: steps get as many sequences of each size, and so of tokens
        sequences.sort(key=lambda s: -s[0])
        steps = -(-sum(context for context, _ in sequences) // step_tokens)
        rows = []
        for no, (context, pieces) in enumerate(sequences):
            offset = 0
            for doc, start, n in pieces:
                doc_id, ids = pool[doc]
                rows.append((doc_id, start, n, len(ids) // 4, first_sequence + no, offset, context, first_step + no % steps, ids[4 * start : 4 * (start + n)]))
                offset += n
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)
        return batch, first_sequence + len(sequences), first_step + steps

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokens.worker_encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        sequence = step = TaskContext.get().partitionId() << 33  # as monotonically_increasing_id numbers rows
        pool, held = [], 0
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    pool.append((doc_id, ids + end))
                    held += len(ids) // 4 + 1
                if held >= POOL_TOKENS:
                    out, sequence, step = packed(pool, sequence, step)
                    yield out
                    pool, held = [], 0
        if pool:
            yield packed(pool, sequence, step)[0]

    return pack


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = 1 << 17) -> DataFrame:
    """Documents as pieces of training sequences, one row per piece.

    A document is the ids of its text (none if it is null) and ``end_id``. A piece has
    ``doc_id``, ``start`` and ``length`` in its document of ``doc_tokens`` ids, its
    ``ids`` as little-endian unsigned 32-bit integers, and its place: ``sequence_id``,
    ``offset``, the sequence's ``context`` size and the training ``step`` that takes it.
    Steps hold about ``step_tokens`` tokens each and a like mix of sizes.

    Every task packs what it reads, so neither texts nor ids are shuffled. Repeated rows
    are packed each; a row without ``doc_id`` is packed under null.
    """
    ddl = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, context int, step long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_packer(vocabulary, end_id, contexts, step_tokens), ddl)
