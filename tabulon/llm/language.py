"""Language identification with a convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths slide
over the embedded bytes of a window, each keeps its strongest response, and a
softmax over those responses gives the language.  The network is trained in
numpy on labelled text; the whole text is judged by the mean over all of its
windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.texts import map_texts, text_bytes
from tabulon.sources.tables import read_table

# Bytes in a window.
WINDOW = 256

# Labelled texts the network is trained on, for each language; a bound on the training sample only.
TEXTS_PER_LANGUAGE = 400

# Pieces of each sampled text that training sees, drawn from anywhere in it, and characters in a piece.
PIECES, PIECE_CHARS = 3, 200

# Label of texts without a letter.
UNDETERMINED = "und"

_WIDTHS = (2, 3, 4)
_FILTERS = 12
_DEPTH = 8


@dataclass(frozen=True)
class LanguageModel:
    """Trained network: byte embeddings, filters of each width, and the softmax layer."""

    languages: tuple[str, ...]
    embed: np.ndarray
    filters: tuple[np.ndarray, ...]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses of all filters to the first two bytes under them, and to the two after those.

        A filter responds with a sum over its bytes, so two lookups by pairs
        of bytes replace its products.
        """
        a, b = np.divmod(np.arange(1 << 16), 256)
        single = [[self.embed @ w[k * _DEPTH : (k + 1) * _DEPTH] for k in range(n)] for n, w in zip(_WIDTHS, self.filters)]
        front = np.concatenate([s[0][a] + s[1][b] for s in single], axis=1)
        none = np.zeros((len(a), _FILTERS), np.float32)
        back = np.concatenate([sum((t[x] for t, x in zip(s[2:], (a, b))), none) for s in single], axis=1)
        return front, back

    def probabilities(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Chance of each language for each row of bytes; ``tables`` are the :meth:`pair_tables`."""
        front, back = tables
        pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        pooled = (front.take(pairs[:, :-2], axis=0) + back.take(pairs[:, 2:], axis=0)).max(axis=1)
        return _softmax(np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias)

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        seen = self.embed[windows]
        result = []
        for width, weights in zip(_WIDTHS, self.filters):
            n = windows.shape[1] - width + 1
            wide = np.concatenate([seen[:, k : k + n] for k in range(width)], axis=2)
            result.append((wide.reshape(-1, width * _DEPTH) @ weights).reshape(len(windows), n, _FILTERS))
        return result


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def place_windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of the texts, and of each window its start, its length and its text."""
    data, offsets = text_bytes(column)
    counts = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(column)), counts)
    order = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[owner] + order * WINDOW
    return data, start, np.minimum(offsets[owner + 1] - start, WINDOW), owner


def read_windows(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Some windows as rows of bytes, padded with zeros."""
    place = np.arange(WINDOW)
    windows = data[np.minimum(start[:, None] + place, len(data) - 1)]
    windows[place >= length[:, None]] = 0
    return windows


def train(texts: list[str], labels: list[str], *, passes: int = 6, seed: int = 7) -> LanguageModel:
    """Fit the network to labelled texts by gradient descent (Adam), the same for the same rows."""
    rng = np.random.default_rng(seed)
    languages = tuple(sorted(set(labels)))
    *places, owner = place_windows(pa.array(texts, pa.string()))
    windows = read_windows(*places)
    target = np.array([languages.index(x) for x in labels], dtype=np.int64)[owner]
    size = len(languages)
    shapes = [(256, _DEPTH), *((w * _DEPTH, _FILTERS) for w in _WIDTHS), (len(_WIDTHS) * _FILTERS, size)]
    embed, *filters, out = (rng.normal(0, (2 / s[0]) ** 0.5 if s[0] < 256 else 0.5, s).astype(np.float32) for s in shapes)
    params = [embed, *filters, np.zeros(len(_WIDTHS) * _FILTERS, np.float32), out, np.zeros(size, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(windows))
        for rows in np.array_split(order, max(1, len(order) // 64)):
            step += 1
            for p, g, (m, v) in zip(params, _gradients(_model(languages, params), windows[rows], target[rows]), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return _model(languages, params)


def _model(languages: tuple[str, ...], params: list[np.ndarray]) -> LanguageModel:
    return LanguageModel(languages, params[0], tuple(params[1:-3]), *params[-3:])


def _gradients(model: LanguageModel, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean cross-entropy; only the strongest place of each filter passes any on."""
    n = len(windows)
    peaks = [r.argmax(axis=1) for r in model._responses(windows)]
    inputs, pooled = [], []
    for width, weights, peak in zip(_WIDTHS, model.filters, peaks):
        seen = windows[np.arange(n)[:, None, None], peak[:, :, None] + np.arange(width)]
        inputs.append(seen)
        pooled.append(np.einsum("bfi,if->bf", model.embed[seen].reshape(n, _FILTERS, -1), weights))
    raw = np.concatenate(pooled, axis=1) + model.bias
    hidden = np.maximum(raw, 0)
    error = _softmax(hidden @ model.out + model.out_bias)
    error[np.arange(n), target] -= 1
    error /= n
    back = (error @ model.out.T) * (raw > 0)
    embed = np.zeros_like(model.embed)
    filters = []
    for i, (width, weights, seen) in enumerate(zip(_WIDTHS, model.filters, inputs)):
        part = back[:, i * _FILTERS : (i + 1) * _FILTERS]
        filters.append(np.einsum("bfi,bf->if", model.embed[seen].reshape(n, _FILTERS, -1), part))
        to_bytes = part[:, :, None] * weights.T[None]
        np.add.at(embed, seen.ravel(), to_bytes.reshape(-1, _DEPTH))
    return [embed, *filters, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def sample_texts(
    labelled: DataFrame, *, text: str = "text", lang: str = "lang", per_language: int = TEXTS_PER_LANGUAGE
) -> DataFrame | None:
    """``text`` and ``lang`` of about ``per_language`` distinct texts of each language; equal texts are drawn together.

    Rows without a text, a letter or a language are no examples.  ``None``
    when there is no example at all.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & has_letter(F.col("text"))
    )
    distinct = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
    counts = dict(map(tuple, distinct.collect()))
    if not counts:
        return None
    chance = F.lit(0.0)
    for name, count in counts.items():
        chance = F.when(F.col("lang") == name, F.lit(min(1.0, per_language / count))).otherwise(chance)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(draw < chance)


def draw_pieces(sample: DataFrame) -> DataFrame:
    """``PIECES`` pieces of each sampled text, from places that depend on the text alone."""
    places = F.greatest(F.lit(1), F.length("text") - PIECE_CHARS + 1)
    begins = [(F.pmod(F.xxhash64("text", F.lit(i)), places) + 1).cast("int") for i in range(PIECES)]
    pieces = F.array(*(F.substr("text", begin, F.lit(PIECE_CHARS)) for begin in begins))
    return sample.select(F.explode(F.array_distinct(pieces)).alias("text"), "lang")


def fit_language_model(
    labelled: DataFrame, *, text: str = "text", lang: str = "lang", per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel | None:
    """Train on the :func:`sample_texts` of ``labelled``; ``None`` when there is no example at all."""
    sample = sample_texts(labelled, text=text, lang=lang, per_language=per_language)
    examples = [] if sample is None else sorted(map(tuple, draw_pieces(sample).distinct().collect()))
    if not examples:
        return None
    return train(*map(list, zip(*examples)))


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def classifier(model: LanguageModel | None) -> Callable[[pa.Array], list[pa.Array]]:
    """Gives the language of each text and its score; see :func:`identify_languages`."""
    names = pa.array(model.languages if model else [UNDETERMINED], pa.string())
    tables: list[np.ndarray] = []

    def compute(texts: pa.Array) -> list[pa.Array]:
        lettered = np.array([any(map(str.isalpha, t)) for t in texts.to_pylist()], dtype=bool)
        total = np.zeros((len(texts), len(names)))
        if model:
            tables[:] = tables or model.pair_tables()
            data, start, length, owner = place_windows(texts)
            for i in range(0, len(start), 32):
                part = slice(i, i + 32)
                windows = read_windows(data, start[part], length[part])
                np.add.at(total, owner[part], model.probabilities(windows, tables) * length[part, None])
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        known = lettered & (model is not None)
        best = pa.array(total.argmax(axis=1), mask=~known)
        return [names.take(best).fill_null(UNDETERMINED), pa.array(np.where(known, total.max(axis=1), 0.0).clip(0, 1))]

    return compute


def identify_languages(docs: DataFrame, model: LanguageModel | None, *, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of each whole text.

    A null, empty or letterless text, and any text when there is no model, is
    ``und`` with score 0.  Equal texts get equal answers; columns named
    ``lang_pred`` or ``score`` are replaced.
    """
    return map_texts(docs, classifier(model), "lang_pred string, score double", text=text, keep=keep)


def is_held_out(doc_id: Column) -> Column:
    """The third of the documents that training never sees, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network trained on two thirds of them.

    ``held_out`` marks the documents that training never saw, so the accuracy
    on new text can be read off the result.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1))
    found = identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
