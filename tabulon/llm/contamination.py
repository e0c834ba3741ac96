"""Benchmark decontamination: documents that hold a benchmark item, give or take a few words.

At most a tenth of an item's words may be edited.  Random walks embed the
windows of texts and items (the CGK embedding): each step reads the word it
stands on, and a bit drawn from that word and the step's number decides whether
it moves on.  Walks over windows that differ by an insertion or a deletion soon
fall into step again, so few edits become few differing places.  Keys made of a
sample of those places therefore agree for many windows a few edits apart.

Items are embedded in overlapping windows, one from every word on, so a long
item has more chances and length does not lower recall.  Wherever a text and an
item share a key, the words they have in common and then the exact edit distance
decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.texts import map_texts, mix, owners, words
from tabulon.sources.tables import read_table

# Share of an item's words that may be inserted, deleted or replaced.
MOST_EDITED = 0.1

# Walks over every window, and samples of places taken from each walk.
WALKS = 3
SAMPLES = 2

# Lengths of the walks in steps; a walk passes about half as many words.
STEPS = (1, 2, 4, 8, 12, 16)

# Chance of a place to be in a sample.
SAMPLED = 0.6

# Words of items looked up in texts at once.
WORDS_AT_ONCE = 1 << 20

# Characters of benchmark text sent to the executors at once; a larger benchmark is searched in blocks.
BLOCK_CHARS = 8 << 20

LEAK = "struct<item_id bigint, start_word bigint, end_word bigint, edits bigint>"


def _sampling() -> tuple[np.ndarray, np.ndarray]:
    """The seed of each walk, and the factor of each step in each sample: odd, or 0 where it is left out."""
    rng = np.random.default_rng(20)
    seeds = rng.integers(1, 1 << 63, WALKS, np.uint64)
    factors = rng.integers(1, 1 << 63, (WALKS, SAMPLES, STEPS[-1]), np.uint64) | np.uint64(1)
    left_out = rng.random(factors.shape) >= SAMPLED
    left_out[..., 0] = False
    return seeds, np.where(left_out, np.uint64(0), factors)


SEEDS, FACTORS = _sampling()


def embed(hashes: np.ndarray, walk: int) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """For each length of a walk: its steps, the keys of the window at every word, and the last word each walk reads.

    A walk of n steps is one step followed by a walk of n - 1 from the word it
    leads to.  Built up in this order, one pass over the words per step embeds
    all windows at once, in every length.  The arrays are reused: take what you
    need before the next length.
    """
    chance = mix(hashes ^ SEEDS[walk])
    keys = [np.zeros(len(hashes) + 1, np.uint64) for _ in range(SAMPLES)]
    last = np.arange(len(hashes) + 1)
    here = last[:-1].copy()
    for step in range(STEPS[-1]):
        onto = here + ((chance & np.uint64(1 << step)) != 0)
        for key, factor in zip(keys, FACTORS[walk, :, step]):
            key[:-1] = key[onto] + hashes * factor if factor else key[onto]
        if step:
            last[:-1] = last[onto]
        if step + 1 in STEPS:
            yield step + 1, [key[:-1] for key in keys], last[:-1]


class ItemIndex:
    """Benchmark items ready to be found by the keys of their windows."""

    def __init__(self, ids: list[int], texts: list[str]):
        _, self.hashes, first = words(pa.array(texts, pa.string()))
        lengths = np.diff(first)
        used = np.flatnonzero(lengths)
        self.ids = np.array(ids, np.int64)[used] if len(used) else np.zeros(0, np.int64)
        self.start, self.length = first[:-1][used], lengths[used]
        self.limit = (self.length * MOST_EDITED).astype(np.int64)
        windows = [np.zeros((3, 0), np.int64)]
        self.steps = set()
        for walk in range(WALKS):
            wanted = self._walk_lengths(walk)
            for steps, keys, _ in embed(self.hashes, walk):
                at = np.flatnonzero(wanted == steps)
                if len(at):
                    self.steps.add(steps)
                    item = np.searchsorted(self.start, at, side="right") - 1
                    windows += [np.stack([key[at].view(np.int64), item, at - self.start[item]]) for key in keys]
        keys, item, offset = np.concatenate(windows, axis=1)
        order = np.argsort(keys.view(np.uint64))
        self.keys, self.item, self.offset = keys.view(np.uint64)[order], item[order], offset[order]
        self.slots = np.uint64((1 << max(16, int(len(keys) * 16).bit_length())) - 1)
        self.seen = np.zeros(int(self.slots) + 1, bool)
        self.seen[self.keys & self.slots] = True

    def _walk_lengths(self, walk: int) -> np.ndarray:
        """The steps of the walk to take from each word of the items, 0 for none.

        However its edits lie, an item keeps a run of some words whole; its
        walks have the length that passes about so many.  Walks that leave the
        item are not taken, but its first word has the longest one that does not.
        """
        item, place = _spread(np.arange(len(self.length)), self.length)
        whole = -(-(self.length - self.limit) // (self.limit + 1))
        fitting = np.array(STEPS)[np.searchsorted(STEPS, np.maximum(2 * whole - 2, 1), side="right") - 1][item]
        result = np.zeros(len(self.hashes), np.int64)
        for steps, _, last in embed(self.hashes, walk):
            inside = last < (self.start + self.length)[item]
            result[inside & ((steps == fitting) | (place == 0) & (steps < fitting))] = steps
        return result

    def places(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and expected start of the item, wherever a window of a text shares a key with an item."""
        found = [np.zeros((3, 0), np.int64)]
        for walk in range(WALKS):
            for steps, samples, _ in embed(hashes, walk):
                for keys in samples if steps in self.steps else ():
                    at = np.flatnonzero(self.seen[keys & self.slots])
                    place, entry = _matches(self.keys, keys[at])
                    text = np.searchsorted(first, at[place], side="right") - 1
                    found.append(np.stack([text, self.item[entry], at[place] - self.offset[entry]]))
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))

    def share_words(self, hashes: np.ndarray, first: np.ndarray, text: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether each text lacks no more of the item's words than may be edited."""
        wanted = np.zeros(len(first) - 1, bool)
        wanted[text] = True
        owner = owners(first)
        rows = wanted[owner]
        held = np.unique(hashes[rows] ^ mix(owner[rows] + 1))
        result = np.zeros(len(text), bool)
        block = np.cumsum(self.length[item]) // WORDS_AT_ONCE
        for pairs in np.split(np.arange(len(text)), np.flatnonzero(np.diff(block)) + 1):
            pair, number = _spread(pairs, self.length[item[pairs]])
            keys = self.hashes[self.start[item[pair]] + number] ^ mix(text[pair] + 1)
            lacking = held[np.minimum(np.searchsorted(held, keys), len(held) - 1)] != keys
            result[pairs] = np.bincount(pair - pairs[0], lacking, len(pairs)) <= self.limit[item[pairs]]
        return result

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the items it holds with where and how many edits away, the best place of each."""
        result: list[list[dict]] = [[] for _ in range(len(texts))]
        _, hashes, first = words(texts)
        text, item, start = self.places(hashes, first)
        if not len(text):
            return result
        new = np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0))
        near = self.share_words(hashes, first, text[new], item[new])[np.cumsum(new) - 1]
        text, item, start, new = text[near], item[near], start[near], new[near]
        # Places whose surroundings overlap are searched as one.
        heads = np.flatnonzero(new | (np.diff(start, prepend=0) > self.length[item] + 2 * self.limit[item]))
        tails = np.append(heads, len(text))[1:] - 1
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for t, i, begin, last in zip(*(x.tolist() for x in (text[heads], item[heads], start[heads], start[tails]))):
            limit, origin = int(self.limit[i]), int(first[t])
            if best.get((t, i), (limit + 1,))[0] == 0:
                continue
            wanted = self.hashes[self.start[i] : self.start[i] + self.length[i]]
            low, high = max(begin - limit, origin), min(last + len(wanted) + limit, int(first[t + 1]))
            edits, stop = closest(wanted, hashes[low:high])
            if edits <= limit:
                place = (edits, max(low + stop - len(wanted), low) - origin, low + stop - origin)
                best[t, i] = min(place, best.get((t, i), place))
        for (t, i), (edits, begin, stop) in sorted(best.items()):
            result[t].append({"item_id": int(self.ids[i]), "start_word": begin, "end_word": stop, "edits": edits})
        return result


def _spread(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value as often as its count says, and the number of each repetition from 0 on."""
    return np.repeat(values, counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _matches(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in ``wanted``, place in the sorted ``keys``) of equal values."""
    low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
    place, number = _spread(np.arange(len(wanted)), high - low)
    return place, number + low[place]


def closest(wanted: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``wanted`` into some run of words of ``text``, and where that run ends."""
    place = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(wanted, 1):
        new = np.minimum(row + 1, np.append(i, row[:-1] + (text != word)))
        row = np.minimum.accumulate(new - place) + place
    return int(row.min()), int(row.argmin())


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items that each whole text holds.

    Each leak names the item, its place in words and its edits, at most a
    tenth of the item's words.  ``benchmark`` has ``item_id`` and ``text``;
    null texts and texts without a word are found nowhere and hold nothing.  A
    benchmark of any size is searched, block by block.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").dropna()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    found = docs if keep is None else docs.select(*dict.fromkeys([*keep, text]))
    names = [f"_leaks_{i}" for i in range(blocks)]
    for i, name in enumerate(names):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).distinct().collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r[0] for r in rows], [r[1] for r in rows]))
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_id", "start_word", "end_word", "edits")]))

        def compute(texts: pa.Array, index=index, kind=kind) -> list[pa.Array]:
            return [pa.array(index.value.find(texts), kind)]

        found = map_texts(found, compute, f"{name} array<{LEAK}>", text=text)
    kept = [c for c in (docs.columns if keep is None else keep) if c != "leaks"]
    return found.select(*kept, F.concat(*names).alias("leaks"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and its edits."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return find_leaks(docs, benchmark, keep=["doc_id"]).select("doc_id", F.inline("leaks"))
