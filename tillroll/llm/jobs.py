"""The corpus operators as jobs over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from . import alignment, decontamination, html_text, language_id, line_dedup, lm_scoring, packing, pii, quality, simhash, token_files, tokens
from .common import read


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place and edit distance."""
    return decontamination.leaked_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the text that stays."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs, counts=("n_lines", "n_dropped"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it and its host pass the rules."""
    return quality.judge(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of up to 2048 tokens, with a digest of their ids."""
    pieces = packing.pack_documents(read(spark, tables_dir, "documents"), tokens.vocabulary("byte_bpe_50k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step"
    )


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files, and return place, length and digest as read back."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(read(spark, tables_dir, "documents"), path, tokens.vocabulary("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", token_files.ids_checksum("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is, given the n-grams of all others."""
    return lm_scoring.score_documents(read(spark, tables_dir, "documents"))


def personal_data_replacement(spark: SparkSession, tables_dir: str, key: str = "replace-this-key") -> DataFrame:
    """Every document's text with personal data replaced; keep ``key`` secret in production."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, key, count="n_replaced")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, and which ones the model has not seen.

    Documents whose id has remainder 1 (its checksum modulo 3) are held out of learning.
    """
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.learn(docs.where(~held_out))
    return language_id.label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer's tokens correspond in every document."""
    docs = read(spark, tables_dir, "documents")
    return alignment.align_tokenizers(docs, tokens.vocabulary("byte_bpe_50k.json"), alignment.piece_model("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read(spark, tables_dir, "pages"))
