"""Quality rules: plain text counts, and how well a public tokenizer fits a text.

A tokenizer needs few tokens for text like that it was built from.  Damaged
text, symbol soup and endless repetition show in three measures: characters
per token, the share of tokens that fall back to single bytes, and the entropy
of the tokens.  For each language the bands of normal values come from the
quartiles over the whole corpus; texts outside a band are rejected.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.texts import map_texts, owners, runs, words
from tabulon.operators.lineage import cut_lineage
from tabulon.sources.tables import read_table

# Texts of fewer words fail the base rules.
LEAST_WORDS = 50

# Texts fail the base rules when more than this percentage of their words lies in repeated windows.
MOST_REPEATED = 50

# Words in a window that counts as repeated when the text holds it twice.
REPEAT_WINDOW = 3

# How many interquartile ranges beyond the quartiles a measure may lie.
BAND_REACH = 4.0

# The bands are never narrower than this share of the median on either side.
LEAST_BAND = 0.08

# The band of ``byte_share``, whose median is mostly 0, reaches at least this far: one rare
# character of four bytes rejects no text that has enough words.
LEAST_BYTE_BAND = 4 / LEAST_WORDS

MEASURES = ("chars_per_token", "byte_share", "token_entropy")

# Encoded words remembered by each Python worker; twice as many are held at most.
REMEMBERED = 250_000

_SYMBOLS = re.compile(rb"[#*$%&|<>]")

_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


class WordTokens:
    """Tokens of single words, remembered from text to text."""

    def __init__(self, vocabulary: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.kind = np.dtype(np.uint16 if len(self.is_byte) <= 1 << 16 else np.uint32)
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def encode(self, split: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.known) > REMEMBERED:
            self.before, self.known = self.known, {}
        new = list(set().union(*split) - self.known.keys())
        self.known.update((w, self.before[w]) for w in new if w in self.before)
        new = [w for w in new if w not in self.known]
        found = self.model.encode([w.decode() for w in new], num_threads=1) if new else []
        self.known.update((w, np.array(i, self.kind).tobytes()) for w, i in zip(new, found))
        data = [b"".join(map(self.known.__getitem__, ws)) for ws in split]
        return np.frombuffer(b"".join(data), self.kind), np.array([len(d) // self.kind.itemsize for d in data], np.int64)


@lru_cache(maxsize=2)
def word_tokens(vocabulary: str) -> WordTokens:
    return WordTokens(vocabulary)


def _sums(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(owner, values, n)


def repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, how many words lie in a window that the text holds at least twice."""
    owner = owners(first)
    covered = np.zeros(len(hashes), bool)
    windows = runs(hashes, REPEAT_WINDOW)
    if len(windows):
        own = owner[: len(windows)]
        inside = np.flatnonzero(own == owner[REPEAT_WINDOW - 1 :])
        keys = windows[inside] ^ (own[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = inside[order[np.append(same, False) | np.insert(same, 0, False)]]
        for k in range(REPEAT_WINDOW):
            covered[twice + k] = True
    return np.bincount(owner, covered, len(first) - 1).astype(np.int64)


def repeated_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def measure_texts(docs: DataFrame, vocabulary: str, *, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with the counts and the tokenizer measures of each whole text.

    Words are separated by ASCII white space.  Adds ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, and ``chars_per_token``, ``byte_share`` and
    ``token_entropy`` (in bits, as a share of the most that so many tokens can
    have).  A null text counts as empty: no words, measures null.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        n = len(texts)
        raw = texts.cast(pa.binary()).to_pylist()
        split = [t.split() for t in raw]
        _, hashes, first = words(texts)
        joined = pa.array([b"".join(ws) for ws in split], pa.binary()).cast(pa.string())
        chars = np.array(pa.compute.utf8_length(joined), np.int64)
        ids, counts = word_tokens(vocabulary).encode(split)
        owner = np.repeat(np.arange(n), counts)
        size = np.maximum(counts, 1)
        keys, times = np.unique(owner << 32 | ids, return_counts=True)
        of = keys >> 32
        entropy = np.log2(size) - _sums(times * np.log2(times), of, n) / size
        measures = [
            chars / size,
            _sums(word_tokens(vocabulary).is_byte[ids], owner, n) / size,
            entropy / np.maximum(np.log2(size), 1),
        ]
        symbols = [len(_SYMBOLS.findall(t)) for t in raw]
        plain = [np.diff(first), chars, symbols, [repeated_lines(t) for t in raw], repeated_words(hashes, first)]
        return [pa.array(x, pa.int64()) for x in plain] + [pa.array(x, mask=counts == 0) for x in measures]

    added = _COUNTS + "".join(f", {m} double" for m in MEASURES)
    return map_texts(docs, compute, added, text=text, keep=keep)


def fails_base_rules() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def judge_texts(measured: DataFrame, group: str = "lang") -> DataFrame:
    """``measured`` rows with ``base_failed`` and ``kept``.

    A text is kept when it passes the base rules and each measure lies in the
    band of its ``group`` (null forms a group of its own).  The bands span the
    quartiles over all texts of the group that pass the base rules, widened by
    ``BAND_REACH`` interquartile ranges, and by a least width where texts hardly differ.
    """
    named = measured.withColumns({"base_failed": fails_base_rules(), "_band": F.coalesce(F.col(group), F.lit(""))})
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"_{m}") for m in MEASURES]
    bands = named.where(~F.col("base_failed")).groupBy("_band").agg(*quartiles)
    inside = ~F.col("base_failed")
    for m in MEASURES:
        low, middle, high = (F.col(f"_{m}")[i] for i in range(3))
        least = F.lit(LEAST_BYTE_BAND) if m == "byte_share" else LEAST_BAND * middle
        reach = F.greatest(BAND_REACH * (high - low), least)
        inside &= F.col(m).between(low - reach, high + reach)
    judged = named.join(bands, "_band", "left").withColumn("kept", F.coalesce(inside, F.lit(False)))
    return judged.drop("_band", *(f"_{m}" for m in MEASURES))


def document_quality_rules(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Counts, base rules and verdict for every document, with its tokenizer measures.

    ``vocabulary`` defaults to the one with byte fallback in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents")
    measured = cut_lineage(measure_texts(docs, vocabulary, keep=["doc_id", "lang"]))
    return judge_texts(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES
    )
