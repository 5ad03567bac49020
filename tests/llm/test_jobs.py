"""Every corpus job and the pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline
import pytest

from tillroll.llm import jobs

#: Jobs that give one row per document.
PER_DOCUMENT = [
    jobs.shared_line_removal, jobs.document_quality, jobs.token_file_round_trip, jobs.near_duplicate_documents, jobs.language_model_scores,
    jobs.personal_data_replacement, jobs.document_languages, jobs.tokenizer_alignment,
]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_one_row_per_document(spark, sf001, job):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect()
    assert sorted(r.doc_id for r in job(spark, sf001).select("doc_id").collect()) == sorted(r.doc_id for r in docs)


def test_pages_pieces_and_leaks(spark, sf001):
    pages = jobs.page_texts(spark, sf001)
    assert pages.count() == spark.read.parquet(f"{sf001}/pages.parquet").count() and pages.where("n_chars > 0").count() > 0
    pieces = jobs.packed_sequences(spark, sf001)
    assert pieces.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).where("`sum(length)` <> `max(doc_tokens)`").isEmpty()
    assert jobs.leaked_benchmark_items(spark, sf001).columns == ["doc_id", "item_id", "start", "edits"]


def test_pipeline_packs_what_its_stages_keep(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
    packed = corpus_pipeline.run(spark, sf001)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids and ids < {r.doc_id for r in docs.collect()}
