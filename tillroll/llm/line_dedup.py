"""Removal of lines that many documents share, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import free_names, stored

#: The characters of [\x20\x09-\x0D].
BLANKS = " \t\n\x0b\x0c\r"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(BLANKS))
    # lower() also changes other letters, but is much faster where there are none
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _without(lines: Column, dropped: Column) -> Column:
    """The lines at positions that are not in ``dropped``, joined again."""
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    # a one-element array binds the split lines to a name, so they are split once a text
    bound = F.array(F.struct(lines.alias("lines"), kept.alias("kept")))
    return F.transform(
        bound, lambda b: F.array_join(F.transform(b["kept"], lambda i: F.get(b["lines"], i)), "\n")
    )[0]


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 2, min_chars: int = 10, counts: tuple[str, str] | None = None
) -> DataFrame:
    """``docs`` with shared lines removed from ``text``; other columns and all rows stay.

    Lines whose key has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents go from every document but the smallest ``doc_id`` that
    holds them. ``counts`` names two columns to add: lines before, and lines dropped.
    A text that loses nothing is returned unchanged, null included; one that loses all
    lines becomes empty. Rows with the same ``doc_id`` count as one document, and rows
    without one are not compared.
    """
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    # two hashes of a key, as 64 bits are too few for the lines of a very large corpus
    hashes = [F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2")]
    places = stored(
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", text_key.alias("text_key"), F.posexplode(lines_of(F.col("text"))).alias("place", "line"))
        .select("doc_id", "text_key", "place", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_key", "place", *hashes),
        "line-places",
    )
    shared = stored(
        places.select("h1", "h2", "doc_id").distinct()
        .groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min("doc_id").alias("keeper"))
        .where(F.col("n") >= min_docs).drop("n"),
        "shared-lines",
    )
    key, doc, dropped = free_names(docs, "_text_key", "_doc", "_dropped")
    drops = (
        places.join(shared, ["h1", "h2"]).where("doc_id <> keeper")
        .groupBy(F.col("doc_id").alias(doc), F.col("text_key").alias(key))
        .agg(F.collect_set("place").alias(dropped))
    )
    joined = docs.join(drops, (F.col("doc_id") == F.col(doc)) & (text_key == F.col(key)), "left")
    lines = lines_of(docs["text"])
    out = {"text": F.when(F.col(dropped).isNull(), docs["text"]).otherwise(_without(lines, F.col(dropped)))}
    extra = []
    if counts:
        n_dropped = F.when(F.col(dropped).isNull(), 0).otherwise(F.size(dropped))
        extra = [F.size(lines).cast("long").alias(counts[0]), n_dropped.cast("long").alias(counts[1])]
    return joined.select(*(out[c].alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns), *extra)
