"""Ranked lexical search with posting lists in blocks of similar documents.

The index holds, for every document, the terms that some query asks for.  A
task works through its share of the documents in segments.  In a segment each
term has its posting list, cut into blocks of documents that are alike, and
each block keeps the greatest impact of every term in any of its documents.
Those maxima bound the score of a whole block, so a block is passed over only
when none of its documents can enter the result.  The best documents of all
tasks are then ranked together; no list of a frequent term meets in one place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.texts import map_texts, pieces, raw_texts
from tabulon.operators.lineage import cut_lineage
from tabulon.sources.tables import read_table

# Documents returned for each query.
BEST = 10

# Part of a score that follows the length of a document, in percent.
LENGTH_SHARE = 90

# Documents in a block of a posting list, on average.
BLOCK_DOCUMENTS = 32

# Postings in a segment and entries of block summaries made at once; both bound the memory of a task.
SEGMENT_POSTINGS, SUMMARY_ENTRIES = 1 << 19, 1 << 22

# Places for terms in the summary of a block.
COORDINATES = 4096

# One in this many documents is searched first, to know what score the result will take at least.
OPENING = 64

# Characters of queries sent to the executors at once; more are searched in turns.
QUERY_CHARS = 8 << 20

# Dimensions in which documents of a posting list are compared.
_SKETCH = 16

# Letters, digits and everything beyond ASCII make terms; A-Z count as a-z.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms(raw: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    for piece in pieces(raw.translate(_TERM_BYTES)):
        yield piece.split()


@dataclass(frozen=True)
class Queries:
    """Numbered queries over a numbered vocabulary: the terms of query ``i`` are ``term[start[i]:start[i + 1]]``."""

    ids: list[int]
    vocabulary: dict[bytes, int]
    start: np.ndarray
    term: np.ndarray

    @classmethod
    def read(cls, rows: list[tuple[int, str]]) -> Queries:
        vocabulary: dict[bytes, int] = {}
        found = []
        for _, text in rows:
            words = {w for part in terms(text.encode()) for w in part}
            found.append(sorted(vocabulary.setdefault(w, len(vocabulary)) for w in sorted(words)))
        start = np.cumsum([0, *map(len, found)])
        return cls([r[0] for r in rows], vocabulary, start, np.array([t for f in found for t in f], np.int64))


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int], *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, length, terms, counts)`` of every document with a term.

    ``length`` counts all terms; ``terms`` and ``counts`` list those of the
    vocabulary in ascending order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(texts: pa.Array) -> list[pa.Array]:
        lengths, sizes, found, counts = [], [0], [], []
        number = shared.value.get
        for raw in raw_texts(texts):
            seen: Counter = Counter()
            for words in terms(raw):
                seen.update(map(number, words))
            lengths.append(seen.total())
            seen.pop(None, None)
            mine = sorted(seen)
            found += mine
            counts += map(seen.__getitem__, mine)
            sizes.append(len(found))
        ends = pa.array(sizes, pa.int32())
        lists = (pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (found, counts))
        return [pa.array(lengths, pa.int64()), *lists]

    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_texts(named, compute, "length bigint, terms array<int>, counts array<int>", keep=["doc_id"]).where("length > 0")


class Segment:
    """Some documents with their impacts, document by document in order of the term."""

    def __init__(self, ids: np.ndarray, start: np.ndarray, term: np.ndarray, impact: np.ndarray, vocabulary: int):
        self.ids, self.start, self.term, self.impact, self.vocabulary = ids, start, term, impact, vocabulary
        self.doc = np.repeat(np.arange(len(ids)), np.diff(start))
        self.coordinate = term % COORDINATES
        self.by_term = np.argsort(term, kind="stable")
        self.list_start = np.searchsorted(term[self.by_term], np.arange(vocabulary + 1))
        self.highest = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.highest, term, impact)

    def postings(self, term: int) -> np.ndarray:
        """The documents that hold a term."""
        return self.doc[self.by_term[self.list_start[term] : self.list_start[term + 1]]]

    def sketches(self, signs: np.ndarray) -> np.ndarray:
        """A short vector for each document; documents alike in their terms have vectors alike."""
        total = np.zeros((len(self.ids), _SKETCH), np.float32)
        filled = np.flatnonzero(np.diff(self.start))
        if len(filled):
            weighted = signs[self.term] * self.impact[:, None].astype(np.float32)
            total[filled] = np.add.reduceat(weighted, self.start[filled], axis=0)
        return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all terms of ``docs``, and how many each of them has."""
        held = self.start[docs + 1] - self.start[docs]
        return np.arange(held.sum()) + np.repeat(self.start[docs] - np.cumsum(held) + held, held), held

    def scores(self, docs: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Exact scores of ``docs`` for a query with a weight for every term of the vocabulary."""
        entry, held = self.entries(docs)
        return np.add.reduceat(self.impact[entry] * weight_of[self.term[entry]], np.cumsum(held) - held)


class BlockedLists:
    """Posting lists of some terms, cut into blocks of similar documents with the greatest impact of every term.

    Terms share ``COORDINATES`` places, which the greatest of their impacts
    fills; so the bounds hold for a vocabulary of any size.
    """

    def __init__(self, segment: Segment, wanted: list[int], sketches: np.ndarray):
        docs, sizes, self.blocks = [], [0], {}
        for term in wanted:
            own, first = segment.postings(term), len(sizes) - 1
            if len(own) <= BLOCK_DOCUMENTS:
                sizes.append(len(own))
            else:
                nearest = (sketches[own] @ sketches[own[::BLOCK_DOCUMENTS]].T).argmax(axis=1)
                own = own[np.argsort(nearest, kind="stable")]
                sizes += np.unique(nearest, return_counts=True)[1].tolist()
            docs.append(own)
            self.blocks[term] = (first, len(sizes) - 1)
        self.docs = np.concatenate(docs)
        self.start = np.cumsum(sizes)
        block = np.repeat(np.arange(len(sizes) - 1), np.diff(self.start))
        entry, held = segment.entries(self.docs)
        self.highest = np.zeros((len(sizes) - 1, COORDINATES), np.int64)
        np.maximum.at(self.highest.ravel(), np.repeat(block * COORDINATES, held) + segment.coordinate[entry], segment.impact[entry])

    def bounds(self, blocks: np.ndarray, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The score that no document of each block exceeds."""
        return self.highest[blocks[:, None], term % COORDINATES] @ weight

    def members(self, blocks: np.ndarray) -> np.ndarray:
        """The documents of some blocks, each once."""
        return np.unique(np.concatenate([self.docs[self.start[b] : self.start[b + 1]] for b in blocks.tolist()]))


class Search:
    """The best documents of each query so far, and the scores they need at least."""

    def __init__(self, queries: Queries, weights: np.ndarray, floors: np.ndarray, best: int):
        self.best, self.floors = best, floors.copy()
        self.signs = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (len(weights), _SKETCH))
        self.queries = []
        for i in range(len(queries.ids)):
            term = queries.term[queries.start[i] : queries.start[i + 1]]
            term = term[weights[term] > 0]
            self.queries.append((term, weights[term]))
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]

    def add(self, segment: Segment) -> None:
        """Search a segment: only the lists that can lift a document over the floor, and of those only such blocks."""
        needed: dict[int, list[int]] = {}
        for i, (term, weight) in enumerate(self.queries):
            most = segment.highest[term] * weight
            order = np.argsort(most)
            enough = np.cumsum(most[order]) >= self.floors[i]
            for t in term[order[enough & (most[order] > 0)]].tolist():
                needed.setdefault(t, []).append(i)
        sketches = segment.sketches(self.signs)
        entries = np.diff(segment.start)
        group, size = [], 0
        for t in sorted(needed):
            more = int(entries[segment.postings(t)].sum()) + COORDINATES * (1 + len(segment.postings(t)) // BLOCK_DOCUMENTS)
            if group and size + more > SUMMARY_ENTRIES:
                self._search_lists(segment, BlockedLists(segment, group, sketches), needed)
                group, size = [], 0
            group.append(t)
            size += more
        if group:
            self._search_lists(segment, BlockedLists(segment, group, sketches), needed)

    def _search_lists(self, segment: Segment, lists: BlockedLists, needed: dict[int, list[int]]) -> None:
        asked: dict[int, list[np.ndarray]] = {}
        for t, (first, last) in lists.blocks.items():
            for i in needed[t]:
                asked.setdefault(i, []).append(np.arange(first, last))
        weight_of = np.zeros(segment.vocabulary, np.int64)
        for i, parts in asked.items():
            term, weight = self.queries[i]
            weight_of[term] = weight
            blocks = np.concatenate(parts)
            bounds = lists.bounds(blocks, term, weight)
            order = np.argsort(-bounds)
            blocks, bounds, step = blocks[order], bounds[order], 4
            while len(blocks) and bounds[0] >= self.floors[i]:
                docs = lists.members(blocks[:step][bounds[:step] >= self.floors[i]])
                self._keep(i, segment.ids[docs], segment.scores(docs, weight_of))
                blocks, bounds, step = blocks[step:], bounds[step:], step * 2
            weight_of[term] = 0

    def _keep(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        high = scores >= self.floors[i]
        ids, scores = (np.concatenate([old, new[high]]) for old, new in zip(self.found[i], (ids, scores)))
        order = np.lexsort((ids, -scores))
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])][: self.best]
        self.found[i] = ids[order], scores[order]
        if len(order) == self.best:
            self.floors[i] = max(self.floors[i], self.found[i][1][-1])


def _segments(batches: Iterator[pa.RecordBatch], vocabulary: int) -> Iterator[Segment]:
    """Segments of growing size, so that the first ones set the floors for the others."""
    parts, size, limit = [], 0, SEGMENT_POSTINGS // 32
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            parts.append(part)
            size += len(part.column("terms").flatten())
            if size >= limit:
                yield _segment(parts, vocabulary)
                parts, size, limit = [], 0, min(2 * limit, SEGMENT_POSTINGS)
    if parts:
        yield _segment(parts, vocabulary)


def _segment(parts: list[pa.RecordBatch], vocabulary: int) -> Segment:
    rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    found, counts = (rows.column(c) for c in ("terms", "counts"))
    sizes = found.value_lengths().to_numpy()
    count = counts.flatten().to_numpy().astype(np.int64)
    impact = 1_000_000_000 * count // (1000 * count + 8 * np.repeat(rows.column("norm").to_numpy(), sizes))
    term = found.flatten().to_numpy().astype(np.int64)
    return Segment(rows.column("doc_id").to_numpy(), np.append(0, np.cumsum(sizes)), term, impact, vocabulary)


def _best_of_tasks(index: DataFrame, queries: Queries, weights: np.ndarray, floors: np.ndarray, best: int) -> DataFrame:
    """``(query, doc_id, score)`` of the best documents of every task."""
    shared = index.sparkSession.sparkContext.broadcast((queries, weights, floors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, floors = shared.value
        search = Search(queries, weights, floors, best)
        for segment in _segments((b for b in batches if b.num_rows), len(weights)):
            search.add(segment)
        for i, (ids, scores) in enumerate(search.found):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i)), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    return index.mapInArrow(run, "query bigint, doc_id bigint, score bigint")


def search_documents(
    docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", best: int = BEST
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` documents for the text of each item, highest score first.

    Terms weigh more the fewer documents hold them, count less with every
    repetition, and count less in long documents.  Only documents with a score
    above 0 are ranked; equal scores go by the smaller id.  Null texts hold no
    term; rows without an id are neither searched for nor found, and of rows
    that repeat an id the best one is ranked.  Items of any number are
    searched, in turns of ``QUERY_CHARS`` characters.
    """
    asked = items.select(F.col(item_id).cast("bigint").alias("item_id"), F.col(text).alias("text")).dropna()
    turns = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    results = []
    for turn in range(turns):
        mine = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).distinct()
        results.append(_search(named, Queries.read(sorted(map(tuple, mine.collect()))), best))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, queries: Queries, best: int) -> DataFrame:
    index = cut_lineage(index_documents(docs, queries.vocabulary))
    n, total = index.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = np.zeros(len(queries.vocabulary), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.floor(1000 * np.log((2 * n + 2) / (2 * held + 1))).astype(np.int64)
    norm = F.expr(f"{100 - LENGTH_SHARE} + (CAST({LENGTH_SHARE} * length AS DECIMAL(38, 0)) * {n} DIV {max(total, 1)})")
    ready = index.select("doc_id", norm.alias("norm"), "terms", "counts")

    floors = np.ones(len(queries.ids), np.int64)
    opening = _best_of_tasks(ready.where(F.pmod(F.xxhash64("doc_id"), F.lit(OPENING)) == 0), queries, weights, floors, best)
    for query, score in _ranked(opening, best).where(F.col("rank") == best).select("query", "score").collect():
        floors[query] = score
    names = docs.sparkSession.createDataFrame([(i, int(x)) for i, x in enumerate(queries.ids)], "query bigint, item_id bigint")
    return _ranked(_best_of_tasks(ready, queries, weights, floors, best), best).join(F.broadcast(names), "query")


def _ranked(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.groupBy("query", "doc_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return search_documents(docs, benchmark)
