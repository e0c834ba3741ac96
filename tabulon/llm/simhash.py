"""Near duplicates by SimHash: fingerprints of 64 bits that differ in two at most.

Fingerprints that differ in two bits agree in two of four quarters, so those
with equal pairs of quarters meet in a bucket.  Buckets are compared in blocks
with the bits stored vertically: one machine word holds the same bit of 64
fingerprints, and adding up differences with carries updates 64 distances at
once.  Fingerprints whose distances all exceed the radius drop out early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.texts import map_texts, pieces, raw_texts
from tabulon.operators.graph import connected_components
from tabulon.operators.lineage import cut_lineage
from tabulon.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42

# Bits in which linked fingerprints may differ.
RADIUS = 2

# Fingerprints of a bucket that are compared with each other; larger buckets are linked by meeting points.
BLOCK = 1024

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_QUARTERS = [0xFFFF << shift for shift in (0, 16, 32, 48)]


def fingerprint(raw: bytes) -> int:
    """Each bit is set if it is set in over half of the hashes of the shingles; 0 without a word."""
    ones, total, before = np.zeros(64, np.int64), 0, []
    for piece in pieces(raw.translate(_LOWER)):
        words = before + piece.split()
        text = b" ".join(words)
        ends = [n + i for i, n in enumerate(accumulate(map(len, words)))]
        starts = [0, *(e + 1 for e in ends)]
        hashes = [xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in zip(starts, ends[SHINGLE_WORDS - 1 :])]
        ones += _set_bits(hashes)
        total += len(hashes)
        before = words[-(SHINGLE_WORDS - 1) :]
    if total == 0 and before:
        ones, total = _set_bits([xxhash.xxh64_intdigest(b" ".join(before), SEED)]), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0]) if total else 0


def _set_bits(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each bit set."""
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
    return bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)


def close_pairs(values: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """All pairs ``i < j`` of fingerprints that differ in ``radius`` bits at most."""
    n, lanes = len(values), -(-len(values) // 64)
    bits = np.zeros((lanes * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    flips = np.where(bits[:n].T, np.uint64(2**64 - 1), np.uint64(0))
    # Only later fingerprints count; the others are over the radius from the start.
    column = np.arange(lanes * 64)
    over = np.packbits((column <= np.arange(n)[:, None]) | (column >= n), axis=1, bitorder="little").view("<u8")
    counters = [np.zeros_like(over) for _ in range(radius.bit_length())]
    live = np.arange(n)
    for plane in range(64):
        carry = planes[plane] ^ flips[plane][live, None]
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry | _above(counters, radius)
        if plane % 8 == 7:
            left = (over != np.uint64(2**64 - 1)).any(axis=1)
            if not left.all():
                live, over, counters = live[left], over[left], [c[left] for c in counters]
            if not len(live):
                break
    row, other = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little"))
    return live[row], other


def _above(counters: list[np.ndarray], limit: int) -> np.ndarray:
    """The lanes whose counter, lowest bit first, is greater than ``limit``."""
    above, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for i in reversed(range(len(counters))):
        if limit >> i & 1:
            equal &= counters[i]
        else:
            above |= equal & counters[i]
            equal &= ~counters[i]
    return above


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` numbers, the smallest that the pairs connect it to."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside blocks of whole buckets, each text with the first it is connected to; rows come in order of the bucket."""

    def links(bucket: np.ndarray, node: np.ndarray) -> Iterator[pa.RecordBatch]:
        heads = np.append(np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1)), len(bucket))
        begin = 0
        while begin < len(bucket):
            end = heads[np.searchsorted(heads, begin + BLOCK, side="right") - 1]
            block = np.unique(node[begin:end])
            first = smallest_linked(len(block), *close_pairs(block.view(np.uint64)))
            linked = np.flatnonzero(first != np.arange(len(block)))
            yield pa.RecordBatch.from_arrays([pa.array(block[first[linked]]), pa.array(block[linked])], names=["src", "dst"])
            begin = end

    rest = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([batch.column(c).to_numpy() for c in ("bucket", "node")])], axis=1)
        if rows.shape[1] == 0:
            continue
        last = int(np.flatnonzero(rows[0] != rows[0, -1])[-1]) + 1 if rows[0, 0] != rows[0, -1] else 0
        if last:
            yield from links(*rows[:, :last])
        rest = rows[:, last:]
    if rest.shape[1]:
        yield from links(*rest)


def close_links(nodes: DataFrame) -> DataFrame:
    """``(src, dst)`` links that connect all ``node`` fingerprints within the radius, directly or through others.

    Fingerprints in buckets too large for a block meet at points: two differ
    in two bits at most just when one value is a single flip, or none, away
    from both.  At most 65 distinct fingerprints can meet at a point.
    """
    masks = [a | b for a, b in combinations(_QUARTERS, 2)]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("node").bitwiseAND(F.lit(m - (m >> 63 << 64)))) for i, m in enumerate(masks)))
    buckets = nodes.select("node", F.explode(keys).alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = cut_lineage(buckets.join(sizes, "bucket"))
    small = shared.where(F.col("size") <= BLOCK).select("bucket", "node").repartition("bucket").sortWithinPartitions("bucket")
    found = small.mapInArrow(_link_buckets, "src bigint, dst bigint")

    flips = F.array(F.lit(0), *(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)))
    crowded = shared.where(F.col("size") > BLOCK).select("node").distinct()
    points = crowded.select("node", F.explode(flips).alias("flip")).select("node", F.col("node").bitwiseXOR(F.col("flip")).alias("point"))
    met = points.groupBy("point").agg(F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1)
    met = met.select(F.array_min("nodes").alias("src"), F.explode("nodes").alias("dst")).where("src != dst")
    return found.unionByName(met).distinct()


def group_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    ``component_id`` is the smallest id among the documents that links connect
    with this one.  Null texts and texts without a word have fingerprint zero
    and are linked like any other.  Null ids are never the smallest.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t) for t in raw_texts(texts)], np.uint64).view(np.int64))]

    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marked = cut_lineage(map_texts(named, compute, "node bigint", keep=["doc_id"]))
    nodes = cut_lineage(marked.groupBy("node").agg(F.min("doc_id").alias("least")))
    links = cut_lineage(close_links(nodes.select("node")))
    groups = connected_components(links, links.select(F.explode(F.array("src", "dst")).alias("node")).distinct())
    labelled = nodes.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = labelled.groupBy("label").agg(F.min("least").alias("component_id"))
    components = labelled.join(smallest, "label").select("node", "component_id")
    shown = F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return marked.join(components, "node").select("doc_id", shown, "component_id")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group of near duplicates it belongs to."""
    return group_documents(read_table(spark, tables_dir, "documents"))
