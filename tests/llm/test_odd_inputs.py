"""Every operator and pipeline stage on odd rows and on an empty table."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tabulon.llm import bpe, contamination, fertility, language, near_duplicates, pii, quality, repeats, urls


@pytest.fixture(scope="module")
def tables(spark, scratch):
    folder = os.path.join(scratch, "llm-odd")
    items = [(1, "one small item of the benchmark"), (2, None), (None, "no id"), (3, ""), (4, "word")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def judged(docs, vocabularies):
    measured = fertility.measure_texts(docs, os.path.join(vocabularies, "piece_bpe_32k.model"))
    return fertility.judge_texts(measured)


ONE_ROW_EACH = {
    "language": lambda d, v: language.identify_languages(d, language.fit_language_model(d)),
    "tokens": lambda d, v: bpe.encode_and_decode(d, os.path.join(v, "word_bpe_49k.json")),
    "rules": judged,
    "grades": lambda d, v: quality.grade_texts(d, quality.fit_grades(d, grade="n_chars")),
    "personal data": lambda d, v: pii.find_personal_data(d, pii.fit_detector(d)),
    "classes": lambda d, v: near_duplicates.classify_documents(d),
    "urls": lambda d, v: urls.judge_urls(d.withColumnRenamed("text", "url")),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_every_row_stays(odd_docs, vocabularies, name):
    assert len(ONE_ROW_EACH[name](odd_docs, vocabularies).collect()) == odd_docs.count()
    assert ONE_ROW_EACH[name](odd_docs.limit(0), vocabularies).collect() == []


def test_repeats_of_odd_rows(odd_docs):
    found = {r["doc_id"]: r["repeated_words"] for r in repeats.repeated_passages(odd_docs).collect()}
    assert found == {1: 80, 2: 80}
    assert repeats.repeated_passages(odd_docs.limit(0)).collect() == []


def test_leaks_of_odd_rows(spark, odd_docs, tables):
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = contamination.find_leaks(odd_docs, items)
    assert {r["doc_id"] for r in found.where("size(leaks) > 0").collect()} == {6}
    assert found.count() == odd_docs.count()
    assert contamination.find_leaks(odd_docs, items.limit(0)).where("size(leaks) > 0").count() == 0


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows(spark, odd_docs, tables, stage):
    function = dict(corpus_pipeline.STAGES)[stage]
    kept = function(spark, odd_docs, tables)
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert ids >= {1, 8, 10, None}
    if stage != "tokens":
        assert kept.columns == odd_docs.columns
        own = odd_docs.columns[odd_docs.columns.index("n_chars") + 1 :]
        assert {tuple(r) for r in kept.select(own).collect()} == {("x",) * len(own)}
    assert function(spark, odd_docs.limit(0), tables).collect() == []
