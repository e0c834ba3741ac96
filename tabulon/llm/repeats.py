"""Passages that repeat across documents, found with a sparse suffix array.

A full suffix array sorts the text from every word on.  This one keeps only
the suffixes at places that the words themselves select: where the hash of the
next words is the smallest of its surroundings.  Wherever a passage of the
wanted length repeats, both copies hold such a place, and it is the same one.
The suffixes are sorted, neighbours are compared, and each match is extended
to the left and to the right.  Where more suffixes begin alike than are
compared, the stretches of the wanted length around them are matched as wholes,
so no shared passage is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.texts import map_texts, mix, owners, runs, words
from tabulon.operators.lineage import cut_lineage
from tabulon.sources.tables import read_table

# Words of the shortest passage that counts.
PASSAGE_WORDS = 50

# Words hashed at each place; the smallest hash among the places of a passage selects one.
KEY_WORDS = 25

# Words kept on either side of a key: what a passage of the wanted length can have there.
SIDE_WORDS = PASSAGE_WORDS - KEY_WORDS

# Each suffix is compared with so many that follow it.
FOLLOWING = 4

# ``low`` and ``high`` bound the passages that select a place, where these have to be matched as wholes.
_SUFFIX = "doc bigint, place int, key bigint, after binary, before binary, low int, high int"
_MATCH = f"doc bigint, begin int, end int, edge boolean, passage bigint, {_SUFFIX.split(', ', 1)[1]}"

# Factors of the words after and before a key in the hash of a passage.
_FACTORS = mix(np.arange(1, 2 * SIDE_WORDS + 1, dtype=np.uint64)).reshape(2, SIDE_WORDS) | np.uint64(1)


_COLUMNS = [column.split()[0] for column in _SUFFIX.split(", ")]


def selections(keys: np.ndarray) -> np.ndarray:
    """For a passage beginning at each word: the place of its smallest key."""
    span = SIDE_WORDS + 1
    if len(keys) < span:
        return np.zeros(0, np.int64)
    return np.lib.stride_tricks.sliding_window_view(keys, span).argmin(axis=1) + np.arange(len(keys) - span + 1)


def selected(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the smallest key in some passage of one text, and their keys."""
    keys = runs(hashes, KEY_WORDS)
    lowest = selections(keys)
    owner = owners(first)
    inside = owner[: len(lowest)] == owner[PASSAGE_WORDS - 1 : PASSAGE_WORDS - 1 + len(lowest)]
    places = np.unique(lowest[inside])
    return places, keys[places]


def _anchors(texts: pa.Array) -> list[pa.Array]:
    _, hashes, first = words(texts)
    places, keys = selected(hashes, first)
    offsets = np.searchsorted(places, first).astype(np.int32)
    owner = np.searchsorted(first, places, side="right") - 1
    inside = (places - first[owner]).astype(np.int32)
    around = _surroundings(hashes, places, first[owner], first[owner + 1])
    order = np.lexsort((keys, owner))
    again = np.flatnonzero((keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1]))
    own = order[np.union1d(again, again + 1)]
    around[own] = mix(around[own] + inside[own].astype(np.uint64))
    return [pa.ListArray.from_arrays(offsets, x) for x in (keys.view(np.int64), inside, around.view(np.int64))]


def _surroundings(hashes: np.ndarray, places: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words on both sides of each key, up to the ends of its text."""
    sides = runs(hashes, SIDE_WORDS)
    if not len(places):
        return np.zeros(0, np.uint64)
    left = np.maximum(places - SIDE_WORDS, first)
    right = np.minimum(places + KEY_WORDS, end - SIDE_WORDS)
    return mix(sides[left] + mix(sides[right] + mix(((places - left) * PASSAGE_WORDS + right - places).astype(np.uint64))))


def _sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words on both sides of every place of a document, nearest first, as 4-byte hashes."""
    for batch in batches:
        for row in range(batch.num_rows):
            part = batch.slice(row, 1)
            places = np.array(part.column("places").flatten().field("place"), np.int64)
            keys = part.column("places").flatten().field("key")
            crowded = np.array(part.column("places").flatten().field("crowded"), bool)
            _, hashes, _ = words(part.column("text"))
            short = np.concatenate([np.zeros(SIDE_WORDS), hashes >> np.uint64(32) | np.uint64(1), np.zeros(SIDE_WORDS)])
            near = np.arange(SIDE_WORDS)
            at = places[:, None] + SIDE_WORDS
            sides = (short[at + KEY_WORDS + near].astype(">u4"), short[at - 1 - near].astype(">u4"))
            binary = [pa.array([r.tobytes() for r in side], pa.binary()) for side in sides]
            lowest = selections(runs(hashes, KEY_WORDS))
            bounds = [pa.array(np.where(crowded, np.searchsorted(lowest, places, s), 0), pa.int32()) for s in ("left", "right")]
            doc = pa.array(np.repeat(part.column("doc")[0].as_py(), len(places)), pa.int64())
            yield pa.RecordBatch.from_arrays([doc, pa.array(places, pa.int32()), keys, *binary, *bounds], _COLUMNS)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches between neighbours of one sorted part; its first and last rows are handed on as edges."""
    held, opening = None, True
    for batch in batches:
        batch = batch.select(_COLUMNS)
        yield from _whole_passages(batch)
        rows = pa.Table.from_batches([batch] if held is None else [held, batch])
        rows = rows.combine_chunks().to_batches(max_chunksize=None)
        if not rows:
            continue
        rows = rows[0]
        yield _matches(rows)
        if opening:
            yield _edge(rows.slice(0, FOLLOWING))
            opening = False
        held = rows.slice(max(0, rows.num_rows - FOLLOWING))
    if held is not None:
        yield _edge(held)


def _matches(rows: pa.RecordBatch) -> pa.RecordBatch:
    """For each suffix that a following or preceding one matches at length: where its passage begins and ends."""
    n = rows.num_rows
    doc, key, place = (np.array(rows.column(c)) for c in ("doc", "key", "place"))
    after, before = _side_words(rows)
    begin, end = place.copy(), place.copy()
    for step in range(1, FOLLOWING + 1):
        a = np.flatnonzero((key[step:] == key[:-step]) & (doc[step:] != doc[:-step]))
        right, left = (_agreeing(side[a], side[a + step]) for side in (after, before))
        long = left + right + KEY_WORDS >= PASSAGE_WORDS
        for x in (a[long], a[long] + step):
            begin[x] = np.minimum(begin[x], place[x] - left[long])
            end[x] = np.maximum(end[x], place[x] + KEY_WORDS + right[long])
    found = end > begin
    return _result([pa.array(doc[found]), pa.array(begin[found], pa.int32()), pa.array(end[found], pa.int32())], None)


def _side_words(rows: pa.RecordBatch) -> list[np.ndarray]:
    """The words after and before each key, one row for each suffix."""
    joined = (b"".join(rows.column(c).to_pylist()) for c in ("after", "before"))
    return [np.frombuffer(x, np.uint32).reshape(rows.num_rows, SIDE_WORDS) for x in joined]


def _whole_passages(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Every passage between ``low`` and ``high`` of a suffix, with a hash of its words."""
    rows = rows.filter(pa.array(np.array(rows.column("high")) > np.array(rows.column("low"))))
    for start in range(0, rows.num_rows, 4096):
        part = rows.slice(start, 4096)
        low, high, place = (np.array(part.column(c)).astype(np.int64) for c in ("low", "high", "place"))
        row = np.repeat(np.arange(len(low)), high - low)
        begin = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        sums = []
        for side, factors in zip(_side_words(part), _FACTORS):
            total = np.zeros((len(low), SIDE_WORDS + 1), np.uint64)
            np.cumsum(side * factors, axis=1, out=total[:, 1:])
            sums.append(total)
        left = place[row] - begin
        key = np.array(part.column("key")).view(np.uint64)[row]
        passage = mix(key + mix(sums[0][row, SIDE_WORDS - left] + mix(sums[1][row, left] + left.astype(np.uint64))))
        found = [pa.array(np.array(part.column("doc"))[row])]
        found += [pa.array(x, pa.int32()) for x in (begin, begin + PASSAGE_WORDS)]
        yield _result(found, None, pa.array(passage.view(np.int64)))


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words agree in each row; nothing agrees with the space beyond a text."""
    same = np.ones((len(a), SIDE_WORDS + 1), bool)
    same[:, :-1] = (a == b) & (a != 0)
    same[:, -1] = False
    return same.argmin(axis=1)


def _edge(rows: pa.RecordBatch) -> pa.RecordBatch:
    none = pa.nulls(rows.num_rows, pa.int32())
    return _result([rows.column("doc"), none, none], rows)


def _result(found: list[pa.Array], rows: pa.RecordBatch | None, passage: pa.Array | None = None) -> pa.RecordBatch:
    n = len(found[0])
    types = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.int32()]
    rest = [pa.nulls(n, t) if rows is None else rows.column(c) for c, t in zip(_COLUMNS[1:], types)]
    edge = pa.array(np.full(n, rows is not None))
    passage = pa.nulls(n, pa.int64()) if passage is None else passage
    names = ["doc", "begin", "end", "edge", "passage", *_COLUMNS[1:]]
    return pa.RecordBatch.from_arrays([*found, edge, passage, *rest], names)


def repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, passages, repeated_words)`` of the documents that share a passage with another.

    ``passages`` are the stretches of at least 50 words, as ``begin`` and
    ``end`` in words, that occur in another document too, joined where they
    overlap.  Rows of equal id and text are one document.  A null, empty or
    short text shares nothing, nor does a text that only repeats itself.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    named = named.withColumn("doc", F.xxhash64("doc_id", "text"))
    found = map_texts(named, _anchors, "keys array<bigint>, at array<int>, around array<bigint>", keep=["doc"])
    anchors = found.select("doc", F.inline(F.arrays_zip("keys", "at", "around"))).toDF("doc", "key", "place", "around")
    # With equal surroundings all suffixes of a key match their neighbours at full length, however many they are.
    crowded = (F.count("*") > FOLLOWING + 1) & (F.min("around") < F.max("around"))
    shared = anchors.groupBy("key").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), crowded.alias("crowded"))
    places = anchors.join(shared.where("low < high").select("key", "crowded"), "key")
    places = places.groupBy("doc").agg(F.collect_set(F.struct("place", "key", "crowded")).alias("places"))
    one_each = named.join(places, "doc").dropDuplicates(["doc"])
    suffixes = one_each.select("doc", "text", "places").mapInArrow(_sides, _SUFFIX)
    ordered = suffixes.repartitionByRange("key", "after", "before", "doc", "place")
    found = cut_lineage(_compare_sorted(ordered))
    edges = found.where("edge").select(*_COLUMNS[:-2], F.lit(0).alias("low"), F.lit(0).alias("high"))
    across = _compare_sorted(edges.distinct().coalesce(1))
    whole = found.where("passage IS NOT NULL").select("doc", "begin", "end", "passage")
    twice = whole.groupBy("passage").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    neighbours = found.where("passage IS NULL").unionByName(across).where("not edge").select("doc", "begin", "end")
    matches = neighbours.unionByName(whole.join(twice, "passage", "left_semi").select("doc", "begin", "end")).groupBy("doc")
    passages = _joined(F.array_sort(F.collect_set(F.struct("begin", "end"))))
    length = F.aggregate("passages", F.lit(0), lambda total, p: total + p["end"] - p["begin"])
    merged = matches.agg(passages.alias("passages")).withColumn("repeated_words", length)
    return named.select("doc", "doc_id").distinct().join(merged, "doc").drop("doc")


def _compare_sorted(suffixes: DataFrame) -> DataFrame:
    """Sort the suffixes of each partition and compare the neighbours."""
    return suffixes.sortWithinPartitions("key", "after", "before", "doc", "place").mapInArrow(_compare, _MATCH)


def _joined(stretches: Column) -> Column:
    """Sorted stretches with those that overlap or touch made one."""

    def add(done: Column, new: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], new["end"]).alias("end"))
        grown = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        apart = (F.size(done) == 0) | (last["end"] < new["begin"])
        return F.when(apart, F.concat(done, F.array(new))).otherwise(grown)

    return F.aggregate(stretches, F.array().cast("array<struct<begin:int,end:int>>"), add)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share a passage of at least 50 words with another document, and where."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
