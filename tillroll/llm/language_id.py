"""Language identification of texts that may mix languages."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: First code point of each script range, in order; common scripts only, the rest are grouped between them.
SCRIPT_STARTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "indic": 0x0900, "thai": 0x0E00, "tibetan": 0x0F00, "georgian": 0x10A0, "hangul jamo": 0x1100, "ethiopic": 0x1200,
    "latin extended": 0x1E00, "greek extended": 0x1F00, "kana": 0x3040, "han": 0x3400, "hangul": 0xAC00, "other": 0xD7B0,
}
#: Ranges that belong to the same script as another one.
SAME_SCRIPT = {"latin extended": "latin", "greek extended": "greek", "hangul jamo": "hangul"}

TRIGRAM_SLOTS = 1 << 16
LETTER = re.compile(r"[^\W\d_]")
#: A language is a candidate for words in a script that makes up this share of its letters.
SCRIPT_SHARE = 0.001
#: Words and characters that are worked on at a time.
WORDS_AT_ONCE, CHARS_AT_ONCE = 1 << 20, 1 << 18


class Letters:
    """Tables over the basic plane: what is a letter, and its script."""

    def __init__(self):
        points = np.arange(1 << 16)
        self.is_letter = np.array([chr(p).isalpha() for p in points])
        names = list(SCRIPT_STARTS)
        own = np.array([names.index(SAME_SCRIPT.get(n, n)) for n in names], np.int64)
        self.script = own[np.searchsorted(list(SCRIPT_STARTS.values()), points, "right") - 1]

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Trigram slot of every letter, and the code points; other characters count as a space."""
        points = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), "<u4")
        points = np.where(self.is_letter[np.minimum(points, 0xFFFF)] | (points > 0xFFFF), points, 32).astype(np.uint64)
        mixed = (points[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (points[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (points[2:] * np.uint64(0x165667B19E3779F9))
        slots = ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(np.int64)
        return slots, np.minimum(points[1:-1], np.uint64(0xFFFF)).astype(np.int64)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters, counts = Letters(), {}
    n = TRIGRAM_SLOTS + len(SCRIPT_STARTS)
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            slots, points = letters.read(text)
            inside = points != 32
            own = counts.setdefault(lang, np.zeros(n, np.int64))
            own[:TRIGRAM_SLOTS] += np.bincount(slots[inside], minlength=TRIGRAM_SLOTS)
            own[TRIGRAM_SLOTS:] += np.bincount(letters.script[points[inside]], minlength=len(SCRIPT_STARTS))
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(own[used])], ["lang", "slot", "n"])


def learn(docs: DataFrame, sample_docs: int = 20_000) -> dict[str, np.ndarray]:
    """Model from ``docs`` (``doc_id``, ``text``, ``lang``): log-probability of trigrams and use of scripts, by language.

    It is fitted on about ``sample_docs`` documents, drawn by a hash of ``doc_id``; all of
    them if there are fewer. Rows without text or language are left out. The model has a
    fixed size for each language.
    """
    usable = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, sample_docs / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    counted = drawn.select("lang", "text").mapInArrow(_count_trigrams, "lang string, slot long, n long")
    counts: dict[str, np.ndarray] = {}
    for lang, slot, n in counted.groupBy("lang", "slot").agg(F.sum("n")).toLocalIterator():
        counts.setdefault(lang, np.zeros(TRIGRAM_SLOTS + len(SCRIPT_STARTS)))[slot] = n
    model = {}
    for lang, n in sorted(counts.items()):
        trigrams, scripts = n[:TRIGRAM_SLOTS] + 0.5, n[TRIGRAM_SLOTS:]
        candidate = np.where(scripts >= SCRIPT_SHARE * scripts.sum(), 0.0, -np.inf)
        model[lang] = np.concatenate([np.log(trigrams / trigrams.sum()), candidate]).astype(np.float32)
    return model


def best_labels(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of many texts at once.

    ``scores`` has a row for each word, text after text, and a column for each label. The
    labels of a text maximise the sum of its scores less ``penalty`` for every change.
    """
    order = np.argsort(-lengths, kind="stable")
    first, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    going = np.searchsorted(-lengths, -np.arange(steps), "left")  # texts with a word at this step come first
    stays, best = np.ones(scores.shape, bool), np.zeros(len(scores), np.uint16)
    total = np.zeros((len(lengths), scores.shape[1]))
    for step in range(steps):
        n = going[step]
        at = first[:n] + step
        if step:
            before = total[:n]
            top = before.argmax(axis=1)
            changed = before[np.arange(n), top][:, None] - penalty
            stays[at], best[at] = before >= changed, top
            total[:n] = np.maximum(before, changed)
        total[:n] += scores[at]
    labels, now = np.zeros(len(scores), np.uint16), total.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        n = going[step]
        at = first[:n] + step
        labels[at] = now[:n]
        now[:n] = np.where(stays[at, now[:n]], now[:n], best[at])
    return labels


def _labeller(model: dict[str, np.ndarray], penalty: float):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, names = Letters(), list(model)
        table = np.stack([model[n] for n in names], axis=1) if names else np.zeros((TRIGRAM_SLOTS + len(SCRIPT_STARTS), 0), np.float32)

        def word_scores(text: str) -> np.ndarray:
            slots, points = letters.read(text)
            inside = points != 32
            starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
            if not len(starts) or not names:
                return np.zeros((0, len(names)), np.float32)
            parts = []
            # word by word sums; a block ends where a word starts
            for words in np.split(starts, np.searchsorted(starts, np.arange(CHARS_AT_ONCE, len(slots), CHARS_AT_ONCE))):
                if len(words):
                    after = np.searchsorted(starts, words[-1], "right")
                    end = starts[after] if after < len(starts) else len(slots)
                    rows = table[slots[words[0] : end]] * inside[words[0] : end, None]
                    parts.append(np.add.reduceat(rows, words - words[0], axis=0))
            scores = np.concatenate(parts)
            narrowed = scores + table[TRIGRAM_SLOTS + letters.script[points[starts]]]
            known = np.isfinite(narrowed).any(axis=1)  # a script that no language uses rules out none
            return np.where(known[:, None], np.maximum(narrowed, -1e6), scores)

        def rows(ids: list, scores: list) -> pa.RecordBatch:
            lengths = np.array([len(s) for s in scores])
            labels = best_labels(np.concatenate(scores), lengths, penalty)
            out = []
            for doc_id, end, n in zip(ids, np.cumsum(lengths), lengths):
                if not n:
                    out.append((doc_id, "und", 0.0, []))
                    continue
                own = labels[end - n : end]
                starts = np.flatnonzero(np.diff(own.astype(np.int32), prepend=-1))
                counts = np.bincount(own, minlength=len(names))
                spans = [{"lang": names[own[a]], "first_word": int(a), "n_words": int(b - a)} for a, b in zip(starts, [*starts[1:], n])]
                out.append((doc_id, names[counts.argmax()], float(counts.max() / n), spans))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), LABELLED.types)], schema=LABELLED)

        ids, scores, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                text = text.as_py()
                ids.append(doc_id.as_py())
                scores.append(word_scores(text if text and LETTER.search(text) else ""))
                held += len(scores[-1])
                if held >= WORDS_AT_ONCE:
                    yield rows(ids, scores)
                    ids, scores, held = [], [], 0
        if ids:
            yield rows(ids, scores)

    return label


LABELLED = pa.schema([
    ("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))),
])


def label_languages(docs: DataFrame, model: dict[str, np.ndarray], penalty: float = 12.0) -> DataFrame:
    """Languages of every text: ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    A word's script leaves the languages that use it as candidates, and its trigrams score
    them. The best sequence of labels, at ``penalty`` for each change, gives the spans:
    runs of words (of letters) in one language. ``lang_pred`` has most words, the first by
    name of equals, and ``score`` is its share of them. A text that is null or has no
    letter is ``und`` with score 0; so is every text if the model is empty.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _labeller(model, penalty),
        "doc_id long, lang_pred string, score double, spans array<struct<lang string, first_word long, n_words long>>",
    )
