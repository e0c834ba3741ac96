"""Quality classifier: ordinal regression on graded ratings.

Texts become sets of hashed features (words and marks).  One weight for each
feature, shared by all grades, and ordered thresholds between the grades give
the chance of every grade: the cumulative-link model.  Documents are selected
by the chance that their grade reaches a wanted one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.texts import BLOCK_BYTES, map_texts, mix, pieces, raw_texts, text_bytes
from tabulon.sources.tables import read_table

# Slots for hashed features.
SLOTS = 1 << 18

# Rated texts the model is fitted to, at most about this many of each grade; a bound on the training sample only.
TEXTS_PER_GRADE = 2_000

# Chance of reaching the wanted grade from which a text is selected.
SELECT_FROM = 0.3

# Kinds of characters: white space, letters, digits, marks. Bytes of other scripts count as letters.
_KIND = np.full(256, 3, np.uint8)
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_KIND[0x30:0x3A] = 2

# Capital letters read as small ones; each is also a feature of its own kind.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

# Digits read as one, so that numbers of a length are one feature.
_LOWER[0x30:0x3A] = 0x30


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature slots of each text: the texts they belong to, and the slots, in order.

    A feature is a run of letters, digits or marks whatever its case, and
    for words of two capitals or more also the fact that they are written so.
    Very long texts are read in pieces.
    """
    if len(text_bytes(texts)[0]) <= 2 * BLOCK_BYTES:
        return _features(texts)
    found = [np.zeros(0, np.int64)]
    for i, raw in enumerate(raw_texts(texts)):
        found += (i * SLOTS + _features(pa.array([piece], pa.binary()))[1] for piece in pieces(raw))
    return np.divmod(np.unique(np.concatenate(found)), SLOTS)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = _KIND[data]
    change = np.insert(kind[1:] != kind[:-1], 0, True)
    change[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(change)
    inside = np.arange(len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
    scale = np.uint64(0x100000001B3) ** np.minimum(inside, 63).astype(np.uint64)
    key = np.add.reduceat((_LOWER[data].astype(np.uint64) + np.uint64(1)) * scale, start)
    capitals = np.add.reduceat((data >= 0x41) & (data <= 0x5A), start, dtype=np.int64) >= 2
    used = kind[start] > 0
    owner = np.searchsorted(offsets, start, side="right") - 1
    slots = (mix(key) % np.uint64(SLOTS - 1)).astype(np.int64)
    keys = np.concatenate([owner[used] * SLOTS + slots[used], owner[capitals] * SLOTS + SLOTS - 1])
    return np.divmod(np.unique(keys), SLOTS)


@dataclass(frozen=True)
class GradeModel:
    """Feature weights and the ordered thresholds between neighbouring grades."""

    grades: tuple[int, ...]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """For each text, the chance of a grade above the first, above the second, and so on."""
        owner, slots = features(texts)
        score = np.bincount(owner, self.weights[slots], len(texts))
        return _sigmoid(score[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(
    owner: np.ndarray, slots: np.ndarray, ratings: np.ndarray, *, steps: int = 300, penalty: float = 5e-4
) -> GradeModel:
    """Fit weights and thresholds to rated texts by gradient descent (Adam) on the likelihood of their grades.

    The texts are given by their :func:`features`.

    Every grade weighs the same, however many texts have it.  ``penalty`` is
    the gain in likelihood below which a feature gets no weight at all, so
    that only telling ones count; features of a single text never do.
    """
    grades = tuple(np.unique(ratings).tolist())
    level = np.searchsorted(grades, ratings)
    share = 1 / np.bincount(level)[level] / len(grades)
    used, seen = np.unique(slots, return_counts=True)
    used = used[seen > 1]
    told = np.isin(slots, used)
    owner, place = owner[told], np.searchsorted(used, slots[told])
    weights, gaps = np.zeros(len(used)), np.zeros(len(grades) - 1)
    moments = [np.zeros((2, len(p))) for p in (weights, gaps)]
    rows = np.arange(len(ratings))
    for step in range(1, steps + 1 if len(grades) > 1 else 1):
        cuts = _ordered(gaps)
        score = np.bincount(owner, weights[place], len(ratings))
        above = _sigmoid(score[:, None] - cuts)
        edge = np.pad(above, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        chance = np.maximum(edge[rows, level] - edge[rows, level + 1], 1e-9)
        slope = edge * (1 - edge)
        by_score = -share * (slope[rows, level] - slope[rows, level + 1]) / chance
        by_cut = np.zeros((len(ratings), len(grades) + 1))
        by_cut[rows, level] = share * slope[rows, level] / chance
        by_cut[rows, level + 1] = -share * slope[rows, level + 1] / chance
        cut_sum = by_cut[:, 1:-1].sum(axis=0)
        by_gap = np.cumsum(cut_sum[::-1])[::-1].copy()
        by_gap[1:] *= np.exp(gaps[1:])
        by_weight = np.bincount(place, by_score[owner], len(used))
        for p, g, m in zip((weights, gaps), (by_weight, by_gap), moments):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.001 * (g * g - m[1])
            size = 0.05 / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
            p -= size * m[0] / (1 - 0.9**step)
            if p is weights:
                p[:] = np.sign(p) * np.maximum(np.abs(p) - size * penalty, 0)
    full = np.zeros(SLOTS, np.float32)
    full[used] = weights
    return GradeModel(grades, full, _ordered(gaps))


def _ordered(gaps: np.ndarray) -> np.ndarray:
    """Thresholds from the first one and the logarithms of the steps between them, so that they stay in order."""
    return np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))


def _chances(rated: DataFrame) -> Column:
    """With which chance a row is an example, by its grade."""
    chance = F.lit(0.0)
    for value, count in rated.groupBy("grade").count().collect():
        chance = F.when(F.col("grade") == value, F.lit(min(1.0, TEXTS_PER_GRADE / count))).otherwise(chance)
    return chance


def _draw(name: str) -> Column:
    """A number from 0 to 1 that depends on the value of a column alone."""
    return F.pmod(F.xxhash64(name), F.lit(1 << 30)) / F.lit(float(1 << 30))


def fit_grades(rated: DataFrame, *, text: str = "text", grade: str = "grade") -> GradeModel | None:
    """Fit to a sample of about ``TEXTS_PER_GRADE`` texts of each grade; rows with a null are no examples.

    Only the features of the texts leave the executors.  ``None`` when there
    is no example.
    """
    rows = rated.select(F.col(text).alias("text"), F.col(grade).cast("int").alias("grade")).dropna()

    def compute(texts: pa.Array) -> list[pa.Array]:
        owner, slots = features(texts)
        ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, slots.astype(np.int32))]

    drawn = rows.where(_draw("text") < _chances(rows)).distinct().withColumn("draw", F.xxhash64("text"))
    found = map_texts(drawn, compute, "slots array<int>", keep=["grade", "draw"])
    examples = found.toArrow().sort_by([("draw", "ascending"), ("grade", "ascending")])
    if not examples.num_rows:
        return None
    slots = examples["slots"].combine_chunks()
    owner = np.repeat(np.arange(len(slots)), slots.value_lengths().to_numpy())
    return train(owner, slots.flatten().to_numpy(), examples["grade"].to_numpy())


def grade_texts(docs: DataFrame, model: GradeModel | None, *, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``expected_grade``, ``top_chance`` (chance of the highest grade) and ``selected``.

    A null or empty text has no features and gets what the thresholds alone
    say, but is never selected.  Without a model all three are null.
    """
    added = "expected_grade double, top_chance double, selected boolean"

    def compute(texts: pa.Array) -> list[pa.Array]:
        if model is None:
            return [pa.nulls(len(texts), t) for t in (pa.float64(), pa.float64(), pa.bool_())]
        tails = model.tails(texts)
        expected = model.grades[0] + tails @ np.diff(model.grades).astype(float)
        top = tails[:, -1] if tails.shape[1] else np.ones(len(texts))
        filled = np.diff(text_bytes(texts)[1]) > 0
        return [pa.array(expected), pa.array(top), pa.array((top >= SELECT_FROM) & filled)]

    return map_texts(docs, compute, added, text=text, keep=keep)


def rating(quality: Column, toxic: Column) -> Column:
    """How many of two judgements speak for a text: 2 for good and harmless, 0 for bad and toxic."""
    return quality + 1 - toxic


def rated_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rated documents as ``text`` and ``grade``, about ``TEXTS_PER_GRADE`` of each grade.

    The ratings are sampled before their texts are looked up, so the texts of
    all other documents stay where they are.  Repeated ratings count once.
    """
    rated = labels.select("doc_id", rating(F.col("quality"), F.col("toxic")).alias("grade")).dropna().distinct()
    chosen = rated.where(_draw("doc_id") < _chances(rated))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade and selection of every document, learnt from a sample of the rated ones."""
    docs = read_table(spark, tables_dir, "documents")
    rated = rated_sample(docs, read_table(spark, tables_dir, "labels"))
    return grade_texts(docs, fit_grades(rated), keep=["doc_id"])
