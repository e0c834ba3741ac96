"""Running numpy work over the texts of a table, and hashing their words.

Spark partitions the rows and hands them to Python as Arrow batches; the
helpers here cut each batch into slices of bounded size and turn the words of
a slice into 64-bit hashes without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of text worked on at once; a single longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

# Bytes hashed at once inside a slice, so that long texts need no long temporaries.
BLOCK_BYTES = 1 << 20

# The white space that separates words: space and the ASCII control characters tab to return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    added: str,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with the columns ``added`` (a DDL string) that ``compute`` makes from the texts.

    ``compute`` gets the texts of one slice as an Arrow string array without
    nulls (a null text counts as empty) and returns one array per added
    column.  ``keep`` names the columns passed through, by default all; a kept
    column with the name of an added one gives way to it.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    source = docs.select(*[f"`{c}`" for c in dict.fromkeys([*kept, text])])
    schema = StructType([source.schema[c] for c in kept] + new.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                values = part.column(text).fill_null("")
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *compute(values)], names=names)

    return source.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows of about ``SLICE_BYTES`` of text each."""
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets where each text starts and the last ends."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_weights = mix(np.arange(1, 4097, dtype=np.uint64) * _STEP) | np.uint64(1)


def _position_weights(n: int) -> np.ndarray:
    global _weights
    if n > len(_weights):
        _weights = mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    return _weights


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and ownership of every word of the texts.

    Returns the byte offset of each word in the joined texts, its 64-bit hash,
    and ``first``: the words of text ``i`` are ``first[i]`` up to ``first[i + 1]``.
    """
    data, offsets = text_bytes(column)
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    at = 0
    while at < len(data):
        end = _cut(data, offsets, at)
        block = data[at:end]
        ink = ~_SPACE[block]
        begins = ink.copy()
        begins[1:] &= ~ink[:-1]
        heads = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        begins[heads] = ink[heads]
        own = np.flatnonzero(begins)
        if len(own):
            lengths = np.diff(np.append(own, len(block)))
            inside = np.arange(own[0], len(block)) - np.repeat(own, lengths)
            values = np.where(ink, block.astype(np.uint64) + np.uint64(1), np.uint64(0))[own[0] :]
            values *= _position_weights(int(lengths.max()))[inside]
            starts.append(own + at)
            hashes.append(mix(np.add.reduceat(values, own - own[0])))
        at = end
    start = np.concatenate(starts)
    return start, np.concatenate(hashes), np.searchsorted(start, offsets)


def _cut(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """Where the block that starts at ``at`` may end without cutting a word."""
    end = at + BLOCK_BYTES
    if end >= len(data):
        return len(data)
    limit = int(offsets[np.searchsorted(offsets, end)])
    while end < limit:
        gap = np.flatnonzero(_SPACE[data[end : min(end + 4096, limit)]])
        if len(gap):
            return end + int(gap[0])
        end = min(end + 4096, limit)
    return limit


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` values from each position on; shorter by ``length - 1`` than the input."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    n = len(hashes) - length + 1
    total, done, power, size = np.zeros(n, np.uint64), 0, hashes, 1
    while True:
        if length & size:
            total = total * np.uint64(pow(_BASE, size, 1 << 64)) + power[done : done + n]
            done += size
        if done == length:
            return mix(total)
        power = power[: len(power) - size] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:]
        size *= 2


def owners(first: np.ndarray) -> np.ndarray:
    """The text that each word belongs to, from the ``first`` of :func:`words`."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def raw_texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text."""
    data, offsets = text_bytes(column)
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[begin:end].tobytes()


def pieces(raw: bytes, separator: bytes = b" ") -> Iterator[bytes]:
    """``raw`` cut before separators into pieces of about ``BLOCK_BYTES``."""
    begin = 0
    while len(raw) - begin > BLOCK_BYTES:
        end = raw.find(separator, begin + BLOCK_BYTES)
        if end < 0:
            break
        yield raw[begin:end]
        begin = end
    yield raw[begin:]


def free_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, with as many underscores as it takes not to be a column of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
