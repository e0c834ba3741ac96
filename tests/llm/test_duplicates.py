"""Near duplicates, repeated passages and leaked benchmark items against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tabulon.llm.contamination import ItemIndex, find_leaks
from tabulon.llm.near_duplicates import band_keys, classify_documents, drop_near_duplicates, finer_pairs, registers
from tabulon.llm.near_duplicates import distances, remaining_pairs, shared_buckets
from tabulon.llm.repeats import repeated_passages
from tabulon.llm.texts import map_texts
from tests.llm.conftest import prose


def changed(text: str, edits: int, seed: int) -> str:
    rng = random.Random(seed)
    words = text.split()
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"new{seed}x{at}"
    return " ".join(words)


def test_registers_estimate_probability_jaccard():
    keys = np.arange(1, 301, dtype=np.uint64) * np.uint64(7919)
    owner = np.repeat([0, 1], 200)
    both = np.concatenate([keys[:200], keys[100:]])
    found = registers(owner, both, np.ones(400, np.int64), 2, size=2000)
    assert abs((found[0] == found[1]).mean() - 1 / 3) < 0.05


def test_classes_match_brute_force(spark):
    texts = []
    for group in range(12):
        base = prose(group, 150)
        texts += [base, *(changed(base, edits, group * 50 + edits) for edits in range(0, 12))]
    texts += [prose(100 + i, 3) for i in range(5)] + ["two words", "two words"]
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))})
    parent = list(range(len(texts)))

    def root(x: int) -> int:
        return x if parent[x] == x else root(parent[x])

    for a, b in combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r[0]: r[1] for r in classify_documents(docs).collect()} == {i: root(i) for i in range(len(texts))}
    assert {r[0] for r in drop_near_duplicates(docs).collect()} == {root(i) for i in range(len(texts))}


def test_repeats_match_brute_force(spark):
    shared = [prose(900 + i, 45 + 3 * i) for i in range(8)]
    rng = random.Random(5)
    texts = []
    for i in range(60):
        parts = [prose(i, rng.randint(0, 80)), rng.choice(shared), prose(500 + i, rng.randint(0, 80)), rng.choice(shared)]
        texts.append(" ".join(parts))
    where: dict[tuple, set[int]] = {}
    for doc, text in enumerate(texts):
        words = text.split()
        for i in range(len(words) - 49):
            where.setdefault(tuple(words[i : i + 50]), set()).add(doc)
    expected = set()
    for doc, text in enumerate(texts):
        words = text.split()
        for i in range(len(words) - 49):
            if len(where[tuple(words[i : i + 50])]) > 1:
                expected.update((doc, k) for k in range(i, i + 50))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = repeated_passages(docs).collect()
    assert {(r["doc_id"], k) for r in rows for p in r["passages"] for k in range(p["begin"], p["end"])} == expected


def test_no_repeat_is_lost_in_a_crowd(spark):
    """Two documents share a passage around a stretch that many others hold in other surroundings."""
    common = prose(1, 30)
    near_left, near_right = prose(2, 12).split(), prose(3, 12).split()
    texts = [" ".join([prose(10, 40), *near_left, common, *near_right, prose(11, 40)])]
    texts += [" ".join([prose(12, 40), *near_left, common, *near_right, prose(13, 40)])]
    for i in range(12):
        texts.append(" ".join([prose(20 + i, 60), common, *near_right, f"w{i}", prose(50 + i, 40)]))
        texts.append(" ".join([prose(80 + i, 60), *near_left, common, prose(110 + i, 40)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: [tuple(p) for p in r["passages"]] for r in repeated_passages(docs).collect()}
    assert found == {0: [(40, 94)], 1: [(40, 94)]}


def test_edited_items_are_found(spark):
    items = [prose(i, 15 + i) for i in range(40)]
    index = ItemIndex(list(range(40)), items)
    rng = random.Random(8)
    texts = []
    for trial in range(400):
        item = trial % 40
        words = items[item].split()
        for _ in range(len(words) // 10):
            at = rng.randrange(len(words))
            words[at : at + rng.choice([0, 1])] = rng.choice([[], ["other"]])
        texts.append(" ".join([prose(1000 + trial, 30), *words, prose(2000 + trial, 30)]))
    leaks = index.find(pa.array(texts))
    assert sum(i % 40 in [leak["item_id"] for leak in found] for i, found in enumerate(leaks)) >= 0.97 * 400
    clean = pa.array([prose(3000 + i, 300) for i in range(50)])
    assert not any(index.find(clean))


def test_edited_items_of_any_length_are_found():
    """No item is lost, however its edits are spread."""
    lengths = [10, 19, 59, 100, 200, 400, 800]
    index = ItemIndex(lengths, [prose(n, n) for n in lengths])
    rng = random.Random(5)
    for trial in range(6):
        texts = []
        for n in lengths:
            words = prose(n, n).split()
            for at in sorted(rng.sample(range(n), n // 10), reverse=True):
                words[at : at + rng.choice([0, 1])] = rng.choice([[], ["other"]])
            texts.append(" ".join([prose(5000 + trial, 30), *words, prose(6000 + trial, 30)]))
        assert [[leak["item_id"] for leak in found] for found in index.find(pa.array(texts))] == [[n] for n in lengths]


def fewest_edits(item: list[str], text: list[str]) -> int:
    """Edits between the item and the nearest run of words of the text, one word at a time."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (word != other)))
    return min(row)


def test_leaks_equal_edit_distances_over_all_windows():
    """Every pair of a text and an item is compared in full; edits reach past the limit in both directions."""
    rng = random.Random(11)
    items = [prose(i, rng.randint(1, 45)) for i in range(30)]
    texts = []
    for trial in range(120):
        words = items[trial % 30].split()
        for _ in range(rng.randint(0, len(words) // 10 + 2)):
            at = rng.randrange(len(words) + 1)
            words[at : at + rng.choice([0, 1])] = rng.choice([[], ["other"]])
        texts.append(" ".join([prose(1000 + trial, rng.randint(0, 20)), *words, prose(2000 + trial, rng.randint(0, 20))]))
    expected = set()
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            edits = fewest_edits(item.split(), text.split())
            if edits <= len(item.split()) // 10:
                expected.add((t, i, edits))
    found = {(t, x["item_id"], x["edits"]) for t, leaks in enumerate(ItemIndex(range(30), items).find(pa.array(texts))) for x in leaks}
    assert {pair[:2] for pair in found} <= {pair[:2] for pair in expected}
    assert len(found & expected) >= 0.98 * len(expected)


def test_place_of_a_leak(spark):
    docs = spark.createDataFrame([(1, "a b c d the item has these words e f"), (2, "a b c")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "the item has these words")], "item_id bigint, text string")
    leaks = {r["doc_id"]: [tuple(x) for x in r["leaks"]] for r in find_leaks(docs, items).collect()}
    assert leaks == {1: [(7, 4, 9, 0)], 2: []}


def test_outlying_copies_in_a_crowd_are_linked(spark):
    """Two copies too far from the original of a crowd, but near each other, make one class."""
    base = prose(1, 300)
    texts = [base, *(changed(base, 2, 10 + i) for i in range(30))]
    far = changed(base, 16, 99)
    texts += [far, *(changed(far, 1, 200 + i) for i in range(3))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r[0]: r[1] for r in classify_documents(docs).collect()}
    assert found == {i: 0 if i <= 30 else 31 for i in range(len(texts))}


def test_a_crowd_is_not_compared_pair_by_pair(spark):
    """Copies of one text, all too far apart to be linked, meet a few others each and not all in their buckets."""
    base = prose(1, 300)
    texts = [base, *(changed(base, 14, 10 + i) for i in range(800))]
    named = spark.createDataFrame([(t, t) for t in texts], "node string, text string")
    nodes = map_texts(named, band_keys, "buckets array<bigint>", keep=["node"])
    shared = shared_buckets(nodes)
    assert shared.selectExpr("sum(size)").first()[0] > 200 * len(texts)
    groups = spark.createDataFrame([], "node string, label string")
    assert 0 < finer_pairs(shared, nodes, groups).count() < 10 * len(texts)


def test_repeated_shingles_hide_no_copy(spark):
    """Texts with the same shingles are found alike, however often one of them repeats half of its own."""
    texts = []
    for i in range(40):
        half, other = prose(2 * i, 60), prose(2 * i + 1, 60)
        texts += [f"{half} {half} {other}", " ".join([half] * 300 + [other])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r[0]: r[1] for r in classify_documents(docs).collect()}
    assert sum(found[i] == found[i + 1] for i in range(0, 80, 2)) >= 38


def test_no_link_is_lost_in_a_large_bucket(spark):
    """Of texts that all share a bucket, every similar pair in different groups is proposed, and few others."""
    base = prose(7, 300)
    texts = [changed(base, edits, 70 + i) for i, edits in enumerate([1, 2, 3, 4, 5, 6] * 4 + [30] * 40)]
    sets = [sorted({hash(tuple(text.split()[i : i + 5])) for i in range(296)}) for text in texts]
    similar = {(a, b) for a, b in combinations(range(len(sets)), 2)
               if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    shared = spark.createDataFrame([(1, i, len(sets)) for i in range(len(sets))], "bucket bigint, node bigint, size bigint")
    groups = spark.createDataFrame([(i, 0) for i in range(4)], "node bigint, label bigint")
    shingles = spark.createDataFrame(list(enumerate(sets)), "node bigint, shingles array<bigint>")
    pairs = distances(remaining_pairs(shared, shingles, groups), shingles).collect()
    found = {(r["a"], r["b"]) for r in pairs if r["distance"] <= 0.2 + 1e-9}
    assert found == {(a, b) for a, b in similar if b > 3} and len(found) > 20
    assert not any(a >= 24 for a, _ in ((r["a"], r["b"]) for r in pairs))
