"""Token counts of the documents in flat token files.

Training corpora are often kept as files of nothing but token ids, with an
end-of-document id after each document and no index.  The files are read in
blocks that ignore where documents end.  A vectorised search finds the
separators of each block; a prefix scan over the blocks then carries the last
separator seen so far into the next block, which gives the length of documents
that reach across blocks, however many.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.operators.lineage import cut_lineage

# Bytes read at once.
BLOCK_BYTES = 8 << 20


def read_block(path: str, start: int, size: int) -> bytes:
    """``size`` bytes of a file from ``start`` on; ``path`` is a URI as Spark writes it."""
    store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    with store.open_input_file(name) as file:
        return file.read_at(size, start)


def count_tokens(
    spark: SparkSession, folder: str, separator: int, *, token_bytes: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``(path, document, start, n_tokens)`` of every document in the token files of ``folder``.

    Ids are little-endian numbers of ``token_bytes`` bytes.  ``document``
    counts from 0 within its file and ``start`` is the place of its first
    token.  The separator is not counted; two in a row make an empty document.
    Tokens after the last separator are a document too.  An empty file has
    none; a file that ends within a token fails the job.
    """
    block_bytes -= block_bytes % token_bytes
    kind = np.dtype(f"<u{token_bytes}")
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long")))
    blocks = files.withColumn("block", starts).repartition("path", "block")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, block in zip(*(c.to_pylist() for c in batch.columns)):
                if length % token_bytes:
                    raise ValueError(f"{path} ends within a token")
                ids = np.frombuffer(read_block(path, block, min(block_bytes, length - block)), kind)
                ends = np.flatnonzero(ids == separator) + block // token_bytes
                if block + block_bytes >= length and ids[-1] != separator:
                    ends = np.append(ends, length // token_bytes)
                row = [pa.array([path]), pa.array([block]), pa.array([ends.tolist()], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(row, ["path", "block", "ends"])

    scanned = cut_lineage(blocks.mapInArrow(scan, "path string, block bigint, ends array<bigint>"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = scanned.select("path", "block", F.array_max("ends").alias("last"), F.size("ends").alias("count"))
    carried = summary.select(
        "path",
        "block",
        F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(-1)).alias("previous"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("done"),
    )
    edges = F.concat(F.array("previous"), F.col("ends"))
    documents = scanned.join(carried, ["path", "block"]).select(
        "path", "done", F.posexplode(F.arrays_zip(edges.alias("previous"), F.col("ends").alias("end")))
    )
    start = F.col("col.previous") + 1
    return documents.where("col.end is not null").select(
        "path", (F.col("done") + F.col("pos")).alias("document"), start.alias("start"), (F.col("col.end") - start).alias("n_tokens")
    )
