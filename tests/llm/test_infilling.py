"""Fill-in-the-middle examples against a plain version that matches the units one by one."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabulon.llm.infilling import ChunkMemory, CountedTexts, make_infilling, restore
from tests.llm.conftest import prose

UNIT = re.compile("[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def plainly(doc_id, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts() -> list[str | None]:
    rng = random.Random(4)
    texts = [prose(i, rng.randint(1, 900)) for i in range(60)]
    texts += ["".join(rng.choices(" \n\té字😀ab", k=rng.randint(0, 3000))) for _ in range(60)]
    texts += [None, "", " ", "word", " word ", "a<P>b", "x" * 70_000, " " * 70_000, "é" * 40_000 + " end", texts[0] * 40]
    return texts + texts[:40]


def test_matches_plain_version_and_comes_back(spark):
    rows = list(enumerate(odd_texts())) + [(None, "a text without an id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    made = make_infilling(docs).withColumn("back", restore(F.col("output"), F.col("form")))
    found = {r["doc_id"]: r for r in made.collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        row = found[doc_id]
        assert (row["n_units"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == plainly(doc_id, text)
        assert row["back"] == (text or "")


def test_every_cut_is_at_the_end_of_a_unit():
    memory = ChunkMemory()
    texts = [t or "" for t in odd_texts() if len(t or "") < 5000]
    counted = CountedTexts(pa.array(texts), memory)
    for i, text in enumerate(texts):
        ends = np.cumsum([0, *(len(u) for u in UNIT.findall(text))]).tolist()
        assert counted.units[i] == len(ends) - 1
        for k in {0, 1, len(ends) // 2, len(ends) - 1} & set(range(len(ends))):
            size, chars = counted.cut(i, k)
            assert (chars, text.encode()[:size].decode()) == (ends[k], text[: ends[k]])


def test_shared_passages_share_chunks():
    memory = ChunkMemory()
    passage = prose(1, 4000)
    CountedTexts(pa.array([prose(2, 50) + " " + passage]), memory)
    before = memory.size
    CountedTexts(pa.array([prose(3, 90) + " " + passage]), memory)
    assert memory.size - before < len(passage) / 4


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "some text here", "x", "y")], "doc_id bigint, text string, draws string, form string")
    assert make_infilling(docs.limit(0)).collect() == []
    row = make_infilling(docs).first()
    assert (row["draws"], row["text"]) == ("x", "some text here") and row["form"] in ("plain", "psm", "spm")
