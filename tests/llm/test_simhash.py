"""SimHash groups against brute force over all pairs of fingerprints."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash

from tabulon.llm import simhash
from tabulon.llm.simhash import close_links, close_pairs, fingerprint, group_documents
from tests.llm.conftest import prose


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(None) if (text or "").isascii() else (text or "").split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: list[int], ids: list[int]) -> dict[int, int]:
    parent = {i: i for i in ids}

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, i), (b, j) in combinations(zip(values, ids), 2):
        if (a ^ b).bit_count() <= 2:
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    return {i: root(i) for i in ids}


def near_values(rng: random.Random, n: int, centres: int) -> list[int]:
    """Made-up fingerprints: some far from all others, some in chains and crowds around a few centres."""
    values = [rng.getrandbits(64) for _ in range(centres)]
    while len(values) < n:
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(0, 3)):
            value ^= 1 << bit
        values.append(value)
    return values


def test_close_pairs_match_brute_force():
    values = np.array(near_values(random.Random(1), 300, 40), np.uint64)
    for radius in (1, 2, 3, 5):
        expected = {(i, j) for i, j in combinations(range(300), 2) if (int(values[i]) ^ int(values[j])).bit_count() <= radius}
        assert set(zip(*(x.tolist() for x in close_pairs(values, radius)))) == expected


def test_fingerprint_of_texts():
    texts = ["", " \n", "One", "two Words", "Three words here", prose(1, 400), prose(2, 30).title(), "Été À part la"]
    assert [fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = prose(5, 3000)
    whole = fingerprint(text.encode())
    monkeypatch.setattr("tabulon.llm.texts.BLOCK_BYTES", 100)
    assert fingerprint(text.encode()) == whole


def links(spark, values: list[int]) -> dict[int, int]:
    nodes = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in set(values)], "node bigint")
    return {(r["src"], r["dst"]) for r in close_links(nodes).collect()}


def test_small_and_large_buckets_link_alike(spark, monkeypatch):
    """The same groups come from blocks and from meeting points."""
    values = sorted(set(near_values(random.Random(2), 500, 30)))
    signed = [v - (v >> 63 << 64) for v in values]
    expected = components(values, signed)
    for block in (simhash.BLOCK, 8, 0):
        monkeypatch.setattr(simhash, "BLOCK", block)
        parent = {v: v for v in signed}

        def root(x: int) -> int:
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in links(spark, values):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        assert {v: root(v) for v in signed} == expected


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "lone", "Lone"]
    for group in range(12):
        words = prose(group, 400).split()
        for _ in range(10):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"w{rng.random()}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    values = [plain_fingerprint(t) for t in texts]
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in group_documents(docs).collect()}
    groups = components(values, list(range(len(texts))))
    assert found == {i: (f"{values[i]:016x}", groups[i]) for i in range(len(texts))}
    assert group_documents(docs.limit(0)).collect() == []
