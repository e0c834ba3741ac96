"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tabulon.llm import search
from tabulon.llm.search import search_documents
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plainly(texts: list[tuple[int, str | None]], items: list[tuple[int, str]]) -> list[tuple]:
    held = {i: Counter(terms(t)) for i, t in texts if terms(t)}
    n, total = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in held.items():
            m = 10 + 90 * counts.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in set(terms(text))
                if t in counts
            )
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    return rows


def test_matches_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "SEGMENT_POSTINGS", 4096)
    monkeypatch.setattr(search, "SUMMARY_ENTRIES", 3000)
    rng = random.Random(1)
    words = prose(1, 600).split()
    topics = [rng.sample(words, 40) for _ in range(12)]
    texts = [(i, " ".join(rng.choices(rng.choice(topics), k=rng.randint(1, 120)) + rng.choices(words, k=20))) for i in range(1500)]
    texts += [(2000, None), (2001, ""), (2002, "... !!"), (2003, texts[5][1]), (2004, texts[5][1].upper()), (2005, "É été 42,5 x_y")]
    items = [(i, " ".join(rng.choices(rng.choice(topics), k=rng.randint(1, 30)))) for i in range(30)]
    items += [(40, "absent-word-xyz"), (41, ""), (42, "42 5 É Y"), (43, "the of and")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    found = search_documents(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(plainly(texts, items))


def test_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, "word"), (2, None), (None, "word"), (3, "absentword")], "item_id bigint, text string")
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in search_documents(odd_docs, items).collect()] == [(1, 1, 6)]
    assert search_documents(odd_docs.limit(0), items).collect() == []
    assert search_documents(odd_docs, items.limit(0)).collect() == []


def test_queries_in_turns(spark, monkeypatch):
    texts = [(i, prose(i, 30)) for i in range(50)]
    items = [(i, prose(i, 8)) for i in range(20)]
    monkeypatch.setattr(search, "QUERY_CHARS", 200)
    found = search_documents(spark.createDataFrame(texts, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(plainly(texts, items))
