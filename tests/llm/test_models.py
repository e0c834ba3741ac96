"""Models on held-out rows, and the plain rules beside them against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabulon.llm import familiarity, fertility, language, pii, quality, urls
from tabulon.llm import texts as text_helpers
from tests.llm.conftest import ENGLISH, FRENCH, prose


def test_held_out_language_accuracy(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, mid_dir).join(docs, "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows) > 0
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_lookup_tables_equal_plain_convolution():
    texts = [prose(i, 60, FRENCH if i % 2 else ENGLISH) for i in range(30)]
    model = language.train(texts, ["fr" if i % 2 else "en" for i in range(30)], passes=1)
    *places, _ = language.place_windows(pa.array(texts))
    windows = language.read_windows(*places)
    found = model.probabilities(windows, model.pair_tables())
    for row, window in zip(found, windows):
        seen = model.embed[window]
        pooled = [
            max((seen[at : at + width].ravel() @ weights[:, i]) for at in range(language.WINDOW - 3))
            for width, weights in zip((2, 3, 4), model.filters)
            for i in range(weights.shape[1])
        ]
        raw = np.maximum(np.array(pooled) + model.bias, 0) @ model.out + model.out_bias
        assert np.allclose(row, np.exp(raw - raw.max()) / np.exp(raw - raw.max()).sum(), atol=1e-4)


def test_likeness_of_long_texts_equals_that_of_one_block(monkeypatch):
    texts = pa.array([prose(1, 500), "", "x", prose(2, 300), "é"])
    logs = np.random.default_rng(1).random((2, 1 << 16))
    whole = familiarity.likeness(texts, logs).to_pylist()
    monkeypatch.setattr(familiarity, "BLOCK", 7)
    assert np.allclose(familiarity.likeness(texts, logs).to_pylist(), whole)
    assert whole[1] == whole[2] == [0, 0]


def test_copies_do_not_crowd_out_other_examples(spark):
    rows = [("the same text", "en")] * 20_000 + [(f"text number {i}", "en") for i in range(500)]
    sample = language.sample_texts(spark.createDataFrame(rows, "text string, lang string"), per_language=400)
    assert 350 <= sample.distinct().count() <= 450


def test_languages_without_examples_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("lang IS NOT NULL AND text RLIKE '[a-z]'")
    docs = docs.where("doc_id % 3 = 0").withColumn("source", docs["lang"])
    unlabelled = docs.withColumn("lang", F.expr("nullif(lang, 'fr')"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    before, after = ({r[0]: r[1] for r in d.groupBy("source").count().collect()} for d in (docs, kept))
    assert after.pop("fr", 0) <= 0.05 * before.pop("fr")
    assert sum(after.values()) >= 0.97 * sum(before.values())


def test_features_of_long_texts_equal_those_of_one_piece(monkeypatch):
    texts = pa.array([prose(1, 400) + " LOUD 12:30", "", None, prose(2, 200).title()]).fill_null("")
    whole = [x.tolist() for x in quality.features(texts)]
    for module in (quality, text_helpers):
        monkeypatch.setattr(module, "BLOCK_BYTES", 100)
    assert [x.tolist() for x in quality.features(texts)] == whole


def test_held_out_grades(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rated = docs.join(labels, "doc_id").selectExpr("doc_id", "text", "quality + 1 - toxic AS grade")
    model = quality.fit_grades(rated.where("doc_id % 4 != 0"))
    assert list(model.thresholds) == sorted(model.thresholds)
    rows = quality.grade_texts(rated.where("doc_id % 4 = 0"), model).collect()
    assert sum(r["selected"] == (r["grade"] == 2) for r in rows) >= 0.9 * len(rows) > 0


def test_url_rules_and_model(spark):
    rows = [(f"https://site{i}.example.com/en/{i}",) for i in range(60)]
    rows += [(f"https://www.example.com/en/{i}",) for i in range(60)] + [(f"https://good{i}.com/news/{i}",) for i in range(60)]
    special = {
        "HTTP://WWW.Example.COM/en/a?b": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://x.net/es/1#f": ("x.net", "/es/1", "net/es/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, None),
        "no scheme": ("", "", None, None),
        "https://good7.org/news/8": ("good7.org", "/news/8", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(rows + [(u,) for u in special], "url string")
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages).collect()}
    for url, expected in special.items():
        assert found[url][:3] == expected[:3]
        assert expected[3] in (None, found[url][3])


def test_url_scores_match_brute_force(spark):
    """Every context keeps its own count, however many there are."""
    rng = random.Random(3)
    # Made-up URLs of random letters, so that nearly every context is new.
    names = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=60)) for _ in range(4000)]
    rows = [(f"http://{n}", ("allow", "block", None)[i % 3]) for i, n in enumerate(names)]
    pages = spark.createDataFrame(rows, "url string, verdict string")
    calibrating = {r["url"] for r in pages.where(urls.is_calibrating(pages["url"])).collect()}
    seen = {"allow": Counter(), "block": Counter()}
    for url, verdict in rows:
        if verdict and url not in calibrating:
            padded = "\0" * urls.ORDER + url
            for at in range(urls.ORDER, len(padded)):
                for order in range(urls.ORDER + 1):
                    seen[verdict].update([(padded[at - order : at], ""), (padded[at - order : at], padded[at])])

    def likelihood(url, counts):
        padded, total = "\0" * urls.ORDER + url, 0.0
        for at in range(urls.ORDER, len(padded)):
            chance = 1 / 256
            for order in range(urls.ORDER + 1):
                context = padded[at - order : at]
                if counts[context, ""] >= urls.LEAST_SEEN:
                    chance = (counts[context, padded[at]] + urls.BACKOFF * chance) / (counts[context, ""] + urls.BACKOFF)
            total += math.log(chance)
        return total / len(url)

    found = {r["url"]: r["difference"] for r in urls.score_urls(pages)[0].collect()}
    assert len(found) == len(rows)
    for url, _ in rows[:200]:
        assert found[url] == pytest.approx(likelihood(url, seen["block"]) - likelihood(url, seen["allow"]), abs=1e-9)


STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, hit: str) -> bool:
    digits = re.sub("[^0-9]", "", hit)
    if kind == "ip":
        return all(int(part) <= 255 for part in hit.split("."))
    if kind == "card":
        doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


# Made-up personal data: reserved domains, test card numbers and numbers in use by nobody.
PERSONAL = [
    "a@b.example_x@d.example +1 (555) 010-0199.9 1.2.3.4.5.6.7.8",
    "é +44 20 7946 0958 ü 4111 1111 1111 1111 😀 x@y.example 256.1.1.1 1.1.1.256 001.2.3.4",
    "4111111111111112 5500-0000-0000-0004,4 1+1 2+",
    "@@ a@b a@b. .@b.c 1.2.3 +1-2 +1-----2345678",
    "9" * 5000 + " " + "a" * 5000 + "@" + "b." * 2000,
    "",
]


def test_strict_spans_match_plain_patterns(spark):
    docs = spark.createDataFrame([(t,) for t in PERSONAL], "text string")
    for row in pii.find_personal_data(docs, None).collect():
        found = [(pii.KINDS[s["kind"]], s["start"], s["end"]) for s in row["confirmed"]]
        plain = [(k, m.start(), m.end()) for k, p in STRICT.items() for m in re.finditer(p, row["text"]) if is_valid(k, m[0])]
        assert found == plain


def test_trees_add_spans_like_confirmed_ones(spark):
    # Made-up addresses; one in 40 is written with a space before the sign, which the strict pattern does not take.
    rows = [(f"write to user{i}{' ' if i % 40 == 0 else ''}@mail{i}.example today or order 12-34-{i:04d}-99",) for i in range(2000)]
    docs = spark.createDataFrame(rows, "text string")
    found = pii.find_personal_data(docs, pii.fit_detector(docs))
    missed = found.where("size(confirmed) = 0")
    assert missed.count() == 50
    assert missed.where("size(private) > 0").count() >= 45
    assert found.where("exists(private, s -> s.kind != 0)").count() == 0


def test_redaction(spark):
    docs = spark.createDataFrame([("é a@b.example, 1.2.3.4!",), ("nothing",)], "text string")
    found = pii.find_personal_data(docs, None)
    assert [r[0] for r in found.select(pii.redact(found["text"], found["private"])).collect()] == ["é [email], [ip]!", "nothing"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_text_counts_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    texts = Counter(r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect())
    found = Counter(tuple(r)[1:7] for r in fertility.document_quality_rules(spark, tables).collect())
    expected = Counter()
    for text, rows in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        row = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), failed)
        expected[row] += rows
    assert found == expected


def test_tokenizer_bands_keep_prose_and_reject_noise(spark, vocabularies):
    from tests.llm.conftest import prose

    noise = " ".join("ക്ഷ്" for _ in range(30)) + " " + " ".join(chr(0x1F300 + i) for i in range(60))
    rows = [(i, prose(i, 200), "en") for i in range(300)] + [(999, noise, "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    judged = fertility.judge_texts(fertility.measure_texts(docs, f"{vocabularies}/piece_bpe_32k.model"))
    assert {r["doc_id"] for r in judged.where("not kept").collect()} == {999}


def test_one_rare_character_rejects_no_clean_text(spark, vocabularies):
    from tests.llm.conftest import prose

    rows = [(i, prose(i, 200), "en") for i in range(300)] + [(999, prose(999, 200) + " \U0001fae0", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    measured = fertility.measure_texts(docs, f"{vocabularies}/piece_bpe_32k.model")
    assert measured.where("byte_share > 0").count() == 1
    assert fertility.judge_texts(measured).where("not kept").count() == 0


def test_letterless_texts_have_no_language(spark):
    model = language.train(["hello there world"] * 5 + ["bonjour le monde"] * 5, ["en"] * 5 + ["fr"] * 5, passes=2)
    docs = spark.createDataFrame([("123 !",), (None,), ("hello",)], "text string")
    found = {r["text"]: r["lang_pred"] for r in language.identify_languages(docs, model).collect()}
    assert found["123 !"] == found[None] == "und" and found["hello"] in ("en", "fr")
    assert pa.array(model.languages).to_pylist() == ["en", "fr"]


def test_detector_learns_from_all_texts(spark):
    """A few proposals among very many texts without any are enough to learn from."""
    # Made-up addresses; a fifth are written with a space before the sign.
    rows = spark.range(200_000).selectExpr(
        "CASE WHEN id % 4000 > 0 THEN concat('text ', id) WHEN id % 20000 = 0 THEN concat('to u', id, ' @m.example') "
        "ELSE concat('to u', id, '@m.example') END AS text"
    )
    detector = pii.fit_detector(rows)
    found = pii.find_personal_data(rows.where("text LIKE '%@%'"), detector)
    assert detector and found.where("size(private) > 0").count() > found.where("size(confirmed) > 0").count()
