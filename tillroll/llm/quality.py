"""Quality rules for documents and for the hosts they come from."""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import free_names, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 8
BLANKS, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"

#: Bounds of the prior's weight in documents. With the least, one document rejects no host.
LEAST_WEIGHT, MOST_WEIGHT = 4.0, 1000.0

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Rules that a document must meet itself.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
#: Further signs that count against a host only.
HOST_RULES = BASE_RULES | {
    "symbols": "n_symbols > 0.1 * word_chars",
    "repeated_lines": "5 * n_dup_lines > n_words",
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in an 8-word window found at least twice in the text, the first one included.

    Windows are compared by 64-bit hashes of word numbers, which are exact within the text.
    """
    if len(words) <= WINDOW:
        return 0
    number = dict(zip(words, itertools.count(1)))
    ids = np.fromiter(map(number.__getitem__, words), np.uint64, len(words))
    ids = (ids ^ (ids << np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    ids ^= ids >> np.uint64(29)
    n = len(words) - WINDOW + 1
    hashes = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n]
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    found = np.zeros(n, bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += found
    edges[WINDOW:] -= found
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; words are split at ASCII white space."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measures(text: Column | str) -> Column:
    """Struct column with the measures of a text column; a null text has no words."""

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def measured(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(MEASURES), MEASURES)

    return measured(text)


def _prior_weight(seen, rule: str) -> float:
    """Documents that the prior counts for, from the correlation of failures within hosts.

    The sum of squares between hosts, weighted by size, is what chance alone would give plus
    a part that grows with that correlation (the moment estimate of a beta-binomial).
    """
    if not seen["docs"]:
        return MOST_WEIGHT
    share = seen[rule] / seen["docs"]
    chance, room = seen["hosts"] - 1, seen["docs"] - seen["squares"] / seen["docs"] - (seen["hosts"] - 1)
    if room <= 0 or not 0 < share < 1:
        return MOST_WEIGHT  # one document each, or no host differs: nothing tells hosts apart
    between = (seen[f"{rule}_squares"] - seen[rule] * share) / (share * (1 - share))
    correlation = (between - chance) / room
    return min(max(1 / correlation - 1, LEAST_WEIGHT), MOST_WEIGHT) if correlation > 0 else MOST_WEIGHT


def rejected_hosts(measured: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Hosts whose documents break some rule at a rate over ``max_rate``: ``host``, ``rates``.

    Rates are shrunk towards the mean of all hosts by a beta prior. The prior weighs as much
    as hosts are alike: their rates differ by chance too, all the more the fewer documents
    they have, and only what they differ beyond that speaks against it. A host is never
    rejected for a single document, unless most hosts break the rule. Rows without a host
    are not judged.
    """
    fails = [F.count_if(F.expr(rule)).alias(name) for name, rule in HOST_RULES.items()]
    hosts = stored(
        measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n"), *fails),
        "host-rule-failures",
    )
    sums = [f for r in HOST_RULES for f in (F.avg(F.col(r) / F.col("n")).alias(f"{r}_mean"), F.sum(r).alias(r), F.sum(F.col(r) * F.col(r) / F.col("n")).alias(f"{r}_squares"))]
    seen = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("docs"), F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"), *sums).first()
    rates = []
    for rule in HOST_RULES:
        mean, weight = seen[f"{rule}_mean"] or 0.0, _prior_weight(seen, rule)
        rates.append(((F.col(rule) + mean * weight) / (F.col("n") + weight)).alias(rule))
    return (
        hosts.select("host", F.struct(*rates).alias("rates"))
        .where(F.greatest(*(F.col(f"rates.{r}") for r in HOST_RULES), F.lit(0.0)) > max_rate)
    )


def base_failed() -> Column:
    return F.expr(" OR ".join(f"({rule})" for rule in BASE_RULES.values()))


def judge(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, the measures, ``base_failed`` and ``kept``.

    A document is kept if it meets the base rules and its host is not rejected.
    """
    measured = stored(
        docs.select("doc_id", F.col(host).alias("host"), measures("text").alias("m")).select("doc_id", "host", "m.*"),
        "document-measures",
    )
    rejected = stored(rejected_hosts(measured, "host", max_rate).select("host", F.lit(True).alias("rejected")), "rejected-hosts")
    return measured.join(rejected, "host", "left").select(
        "doc_id", *MEASURES, base_failed().alias("base_failed"),
        (~base_failed() & F.col("rejected").isNull()).alias("kept"),
    )


def keep_good(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps; columns stay as they are.

    Texts are measured again instead of being shuffled to meet their verdicts.
    """
    m, bad = free_names(docs, "_measures", "_bad_host")
    own = docs.select(F.col(host).alias("host"), measures("text").alias("m")).select("host", "m.*")
    rejected = stored(rejected_hosts(own, "host", max_rate).select(F.col("host").alias(bad)), "rejected-hosts")
    fine = docs.withColumn(m, measures("text")).withColumns({})
    rule = " OR ".join(f"({r})" for r in BASE_RULES.values())
    for name in MEASURES:
        rule = rule.replace(name, f"{m}.{name}")
    return fine.where(~F.expr(rule)).drop(m).join(rejected, F.col(host) == F.col(bad), "left_anti")
