"""The corpus pipeline from documents to sequences. All texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import known_language
from tests.llm.conftest import prose


def test_unlabelled_texts_with_a_letter_are_kept(spark, documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    expected = sum(any(c.isalpha() for c in r["text"] or "") for r in documents.collect())
    assert known_language(spark, unlabelled, "").count() == expected == known_language(spark, documents, "").count()


def test_chosen_languages_are_kept_and_told(spark):
    rows = [(i, prose(i, 60, lang), lang if i < 60 else None, "x") for i in range(80) for lang in ("en", "es")]
    docs = spark.createDataFrame(rows + [(99, None, "en", "x")], "doc_id long, text string, lang string, lang_pred string")
    kept = known_language(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 160
    assert {r.text: r.lang for r in kept.collect()} == {prose(i, 60, lang): lang for i in range(80) for lang in ("en", "es")}
    spanish = known_language(spark, docs, "", languages=("es",)).collect()
    assert len(spanish) == 80 and {r.lang for r in spanish} == {"es"}


@pytest.fixture
def folder(spark, documents, tmp_path):
    """The odd rows of the corpus with columns whose names the stages use too, and a benchmark item that one text holds."""
    extra = [F.lit(i).alias(name) for i, name in enumerate(("row", "part", "key", "document", "kept", "hub"))]
    documents.select("*", *extra).write.parquet(f"{tmp_path}/documents.parquet")
    leaked = documents.where("doc_id = 7").first()["text"]
    spark.createDataFrame([(1, leaked), (2, None), (3, "one")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_whole_pipeline_on_odd_rows(spark, documents, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in pieces}
    assert not ids & {7, 400, 401, 402, 407}  # leaked, null, empty, white space, no letter
    assert {0, 4, 404, 408, 409, 410} - {404} <= ids and len(ids & {403, 404}) == 1  # "one" and "One" have equal words
    assert not ids & set(range(100, 140)), "exact copies of documents with smaller ids"
    assert not ids & set(range(300, 306)), "near copies of document 30"
    used = {}
    for r in pieces:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in used.values():
        ends = [offset + length for offset, length in sorted(own)]
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(own)] and ends[-1] <= corpus_pipeline.SEQUENCE_TOKENS


def test_pipeline_without_documents(spark, no_documents, folder, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
