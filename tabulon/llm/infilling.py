"""Fill-in-the-middle examples: texts cut at two word ends and put in another order.

Where a text is cut depends on how many words it has, so every text must be
counted first.  A rolling hash cuts texts into chunks at places that depend on
their content only, so texts that share passages share chunks.  Each task keeps
a summary of the chunks it has seen: their characters, their words, and whether
a word may go on at either end.  Combining the summaries of a text gives its
length and the one chunk that holds a cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulon.llm.texts import BLOCK_BYTES, free_name, mix, slices, text_bytes
from tabulon.sources.tables import read_table

# Marks before the prefix, the suffix and the middle; a text that holds one stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Percent of the texts that are cut, and percent of those that begin with the suffix.
CUT, SUFFIX_FIRST = 50, 80

# Bytes that decide whether a chunk ends (the width of the hash), and bytes in a chunk on average, at least and at most.
_WINDOW, _AVERAGE, _LEAST, _MOST = 32, 512, 64, 8192

# Bytes of chunks whose summaries a task keeps; the memory starts anew when they are exceeded.
REMEMBERED_BYTES = 32 << 20

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_INK = np.ones(256, bool)
_INK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_CONTINUED = bytes(range(0x80, 0xC0))

ADDED = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks start in the joined texts: at every text, and where the bytes before say so."""
    found = [np.zeros(0, np.int64)]
    for begin in range(0, len(data), BLOCK_BYTES):
        low = max(begin - _WINDOW, 0)
        value = _GEAR[data[low : begin + BLOCK_BYTES]]
        width = 1
        while width < _WINDOW:
            value[width:] += value[:-width] << np.uint32(width)
            width *= 2
        hits = np.flatnonzero(value < np.uint32(2**32 // _AVERAGE)) + low + 1
        found.append(hits[(hits > begin) & (hits < len(data))])
    ends = np.concatenate(found)
    ends = ends[np.diff(ends, prepend=-_LEAST) >= _LEAST]
    starts = np.union1d(ends, offsets[:-1][np.diff(offsets) > 0])
    lengths = np.diff(np.append(starts, len(data)))
    parts = -(-lengths // _MOST)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + number * _MOST
    for _ in range(3):  # not inside a character
        starts = starts + ((data[np.minimum(starts, len(data) - 1)] & 0xC0) == 0x80)
    return np.unique(starts[starts < len(data)])


class ChunkMemory:
    """Characters and words of the chunks seen so far, found again by their whole content."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, int]] = {}
        self.size = 0

    def summary(self, chunk: bytes) -> tuple[int, int]:
        """Characters and words of ``chunk``."""
        found = self.known.get(chunk)
        if found is None:
            found = len(chunk.translate(None, _CONTINUED)), len(chunk.split())
            if self.size + len(chunk) > REMEMBERED_BYTES:
                self.known.clear()
                self.size = 0
            self.known[chunk] = found
            self.size += len(chunk)
        return found


class CountedTexts:
    """Texts of one slice with their units counted: words with the white space before them, and white space at the end."""

    def __init__(self, texts: pa.Array, memory: ChunkMemory):
        data, offsets = text_bytes(texts)
        self.raw, self.offsets = data.tobytes(), offsets
        self.starts = chunk_starts(data, offsets) if len(data) else np.zeros(0, np.int64)
        self.ends = np.append(self.starts[1:], len(data)).astype(np.int64)
        found = [memory.summary(self.raw[a:b]) for a, b in zip(self.starts.tolist(), self.ends.tolist())]
        chars, words = np.array(found, np.int64).reshape(-1, 2).T
        # A word that goes on in the next chunk of the text ends there.
        joined = np.zeros(len(found), np.int64)
        if len(found):
            same = ~np.isin(self.starts[1:], offsets)
            joined[:-1] = same & _INK[data[self.ends[:-1] - 1]] & _INK[data[self.starts[1:]]]
        self.chars_before = np.append(0, np.cumsum(chars))
        self.words_before = np.append(0, np.cumsum(words - joined))
        self.first = np.searchsorted(self.starts, offsets)
        self.words = np.diff(self.words_before[self.first])
        filled = np.diff(offsets) > 0
        blank_end = np.zeros(len(texts), bool)
        blank_end[filled] = ~_INK[data[offsets[1:][filled] - 1]]
        self.units = self.words + blank_end

    def cut(self, text: int, units: int) -> tuple[int, int]:
        """Bytes and characters of the first ``units`` units of a text."""
        low, high = self.first[text], self.first[text + 1]
        begin, origin = int(self.offsets[text]), self.chars_before[low]
        if units == 0:
            return 0, 0
        if units > self.words[text]:
            return int(self.offsets[text + 1]) - begin, int(self.chars_before[high] - origin)
        wanted = self.words_before[low] + units
        chunk = int(np.searchsorted(self.words_before[low + 1 : high + 1], wanted)) + int(low)
        start = int(self.starts[chunk])
        nth = int(wanted - self.words_before[chunk]) - 1
        end = next(islice(_WORD.finditer(self.raw, start, int(self.ends[chunk])), nth, None)).end()
        inside = len(self.raw[start:end].translate(None, _CONTINUED))
        return end - begin, int(self.chars_before[chunk] - origin) + inside

    def text(self, text: int) -> bytes:
        return self.raw[self.offsets[text] : self.offsets[text + 1]]


def rearrange(texts: pa.Array, draws: np.ndarray, memory: ChunkMemory, cut: int, suffix_first: int) -> list[pa.Array]:
    """The ``ADDED`` columns of the texts; each has four ``draws``: two cuts, whether to cut, and the order."""
    counted = CountedTexts(texts, memory)
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    forms, prefixes, middles, outputs = [], [], [], []
    for i, (one, two, cuts, order) in enumerate(draws.tolist()):
        text, n = counted.text(i), int(counted.units[i])
        if not text or cuts % 100 >= cut or any(m in text for m in marks):
            forms.append("plain")
            prefixes.append(None)
            middles.append(None)
            outputs.append(text)
            continue
        (a, first), (b, second) = (counted.cut(i, k) for k in sorted((one % (n + 1), two % (n + 1))))
        parts = [marks[0], text[:a], marks[1], text[b:], marks[2], text[a:b]]
        forms.append("psm")
        if order % 100 < suffix_first:
            forms[-1], parts[:4] = "spm", parts[2:4] + parts[:2]
        prefixes.append(first)
        middles.append(second - first)
        outputs.append(b"".join(parts))
    numbers = (pa.array(x, pa.int64()) for x in (prefixes, middles))
    return [pa.array(counted.units, pa.int64()), pa.array(forms, pa.string()), *numbers, pa.array(outputs, pa.binary()).view(pa.string())]


def make_infilling(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", keep=None, seed: int = 42, cut: int = CUT, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """``docs`` with the rearranged ``output`` of every whole text, and how it was made.

    ``form`` is ``plain`` (as it was), ``psm`` (prefix, suffix, middle) or
    ``spm`` (suffix, prefix, middle); ``prefix_chars`` and ``middle_chars`` are
    null for plain texts.  All chance comes from ``seed`` and the id, so reruns
    agree; a null id counts as empty.  A null text counts as empty, and empty
    texts stay plain.  ``keep`` names the columns passed through, by default
    all; columns with the names of the added ones are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)))
    new = StructType.fromDDL(ADDED)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    drawn = free_name(docs, "draws")
    source = docs.select(*[f"`{c}`" for c in dict.fromkeys([*kept, text])], draws.alias(drawn))
    schema = StructType([source.schema[c] for c in kept] + new.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = ChunkMemory()
        for batch in batches:
            for part in slices(batch, text):
                numbers = part.column(drawn).flatten().to_numpy().reshape(-1, 4)
                added = rearrange(part.column(text).fill_null(""), numbers, memory, cut, suffix_first)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *added], names=names)

    return source.mapInArrow(run, schema)


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix_first = F.concat(parts[1], parts[3], parts[2])
    return F.when(form == "plain", output).when(form == "psm", prefix_first).otherwise(F.concat(parts[2], parts[3], parts[1]))


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was rearranged, with checksums of the output and of the text rebuilt from it."""
    made = make_infilling(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
