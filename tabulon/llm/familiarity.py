"""Telling texts in a learnt language from texts in any other.

A classifier names the nearest of the languages it knows, however far that is.
Here each language has a profile, the chance of every byte after the one before
it, and a text belongs to the language only when it is about as likely under the
profile as labelled texts are that the profile has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.language import UNDETERMINED, LanguageModel, classifier, has_letter
from tabulon.llm.texts import free_name, map_texts, slices, text_bytes

# Share of the held-out texts that may be less likely than the bounds.
REJECTED = 0.01

# One in this many labelled texts sets the bounds instead of feeding the profiles.
HELD_OUT_FOLD = 5

# Added to the count of every pair of bytes.
UNSEEN = 0.01

# Bytes of text whose pairs are counted at once.
BLOCK = 1 << 18

# Likeness is told apart to one part in this many where bounds are set.
STEPS = 10_000

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.int64)


@dataclass(frozen=True)
class Profiles:
    """Log-chances of byte pairs for each language, and the least mean that a text of it has."""

    languages: tuple[str, ...]
    logs: np.ndarray
    bounds: tuple[float, ...]

    def accept(self, language: Column, likeness: Column) -> Column:
        """Whether a text of ``likeness`` (see :func:`measure_likeness`) is in ``language``."""
        accepted = language != UNDETERMINED
        for i, (name, bound) in enumerate(zip(self.languages, self.bounds)):
            accepted = F.when(language == name, likeness[i] >= bound).otherwise(accepted)
        return accepted


def _pairs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of neighbouring bytes, A-Z in lower case, and the text of each, block by block."""
    data, offsets = text_bytes(texts)
    for begin in range(0, len(data) - 1, BLOCK):
        end = min(begin + BLOCK + 1, len(data))
        first, last = np.searchsorted(offsets, begin, "right") - 1, np.searchsorted(offsets, end)
        owner = np.repeat(np.arange(first, last), np.diff(offsets[first : last + 1].clip(begin, end)))
        block = _LOWER[data[begin:end]]
        inside = owner[1:] == owner[:-1]
        yield (block[:-1] * 256 + block[1:])[inside], owner[:-1][inside]


def likeness(texts: pa.Array, logs: np.ndarray) -> pa.Array:
    """The mean log-chance of each whole text under every profile; 0 for texts of less than two bytes."""
    total, size = np.zeros((len(texts), len(logs))), np.zeros(len(texts))
    for pairs, owner in _pairs(texts):
        size += np.bincount(owner, minlength=len(texts))
        for i, table in enumerate(logs):
            total[:, i] += np.bincount(owner, table[pairs], len(texts))
    means = total / np.maximum(size, 1)[:, None]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(logs)), pa.array(means.ravel()))


def measure_likeness(docs: DataFrame, logs: np.ndarray, *, text: str = "text") -> DataFrame:
    """``docs`` with ``likeness``, see :func:`likeness`; a null text counts as empty."""
    return map_texts(docs, lambda texts: [likeness(texts, logs)], "likeness array<double>", text=text)


def keep_familiar(docs: DataFrame, model: LanguageModel | None, profiles: Profiles | None, *, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a learnt language, with their own columns only.

    Classifier and profiles see each text in one pass.  Texts without a letter
    go; one of a single byte has no pair to judge, so a lone letter stays.
    Without labelled examples nothing is familiar.
    """
    lang, score, like = (free_name(docs, name) for name in ("lang_pred", "score", "likeness"))
    classify, logs = classifier(model), profiles.logs if profiles else np.zeros((0, 1 << 16))
    added = f"`{lang}` string, `{score}` double, `{like}` array<double>"
    found = map_texts(docs, lambda texts: [*classify(texts), likeness(texts, logs)], added, text=text)
    accepted = profiles.accept(F.col(lang), F.col(like)) if profiles else F.lit(False)
    return found.where(accepted).select(docs.columns)


def count_pairs(labelled: DataFrame) -> DataFrame:
    """``(lang, pair, count)``: how often each pair of bytes occurs in all texts of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                names = part.column("lang").dictionary_encode()
                found = np.zeros(len(names.dictionary) << 16, np.int64)
                of = names.indices.to_numpy().astype(np.int64) << 16
                for pairs, owner in _pairs(part.column("text")):
                    found += np.bincount(of[owner] + pairs, minlength=len(found))
                for name, counts in zip(names.dictionary.to_pylist(), found.reshape(-1, 1 << 16)):
                    totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], names=["lang", "pair", "count"]
            )

    each = labelled.select("lang", "text").mapInArrow(run, "lang string, pair bigint, count bigint")
    return each.groupBy("lang", "pair").agg(F.sum("count").alias("count"))


def _quantile(values: np.ndarray, counts: np.ndarray, share: float) -> float:
    """The least value that, with those below it, makes up ``share`` of the counts."""
    order = np.argsort(values)
    reach = np.cumsum(counts[order])
    return float(values[order][np.searchsorted(reach, share * reach[-1])])


def fit_profiles(labelled: DataFrame) -> Profiles | None:
    """Profiles and bounds from ``text`` and ``lang`` of all labelled texts; ``None`` without an example.

    Rows with a null are no examples, nor are texts without a letter.  A bound
    lies below the median of the language's held-out texts, by a distance that
    nearly all held-out texts of all languages keep, so a few texts suffice.  A
    language without any accepts every text.
    """
    examples = labelled.select("text", "lang").where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    held_out = F.crc32(F.col("text").cast("binary")) % HELD_OUT_FOLD == 0
    seen = count_pairs(examples.where(~held_out)).toPandas()
    if seen.empty:
        return None
    languages, logs = [], []
    for name, rows in seen.groupby("lang"):
        counts = np.bincount(rows["pair"], rows["count"], 1 << 16).reshape(256, 256) + UNSEEN
        languages.append(name)
        logs.append(np.log(counts / counts.sum(axis=1, keepdims=True)).ravel())
    own = F.lit(None).cast("double")
    for i, name in enumerate(languages):
        own = F.when(F.col("lang") == name, F.col("likeness")[i]).otherwise(own)
    steps = measure_likeness(examples.where(held_out), np.stack(logs)).select("lang", F.floor(own * STEPS).alias("own"))
    measured = steps.dropna().groupBy("lang", "own").count().toPandas()
    bounds = dict.fromkeys(languages, float("-inf"))
    if not measured.empty:
        middle = {name: _quantile(*rows[["own", "count"]].to_numpy().T, 0.5) for name, rows in measured.groupby("lang")}
        below = (measured["own"] - measured["lang"].map(middle)).to_numpy()
        distance = _quantile(below, measured["count"].to_numpy(), REJECTED)
        bounds.update({name: (value + distance) / STEPS for name, value in middle.items()})
    return Profiles(tuple(languages), np.stack(logs), tuple(map(bounds.get, languages)))
