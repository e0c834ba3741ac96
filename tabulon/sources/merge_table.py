"""A keyed parquet table that merges batches and keeps the latest version per key.

The table is partitioned by a column derived from each row (for sensor
readings, the date of measurement), so a batch rewrites only the partitions
it touches: those its rows belong to, and those that hold earlier versions of
its keys.

Nothing is ever overwritten.  A merge reads the current rows of the touched
partitions, merges the batch into them, and writes the result into a new
attempt folder (partitioned as the table).  It then appends one record to
the commit log naming the batch, its attempt and the partitions it holds.
The current table is, for every partition, the attempt of the newest
committed batch that touched it; reads list only those attempt folders and
keep each partition from its home attempt through a small broadcast
semi-join on the partition columns.

A job stopped anywhere is simply run again: a committed batch is skipped,
and any other batch is merged again into a new attempt; attempts that were
never committed are ignored.  Merging keeps the greatest version per key,
which does not depend on order or batch boundaries, so replaying a batch
cannot double a row.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.operators.latest import merge_latest
from tabulon.sources.sinks import new_folder_name

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
        T.StructField("note", T.StringType()),
        T.StructField("committed_at", T.LongType()),
    ]
)


class MergeTable:
    """A table at ``root`` holding the greatest version (by ``order``) of each ``keys`` value."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        order: Sequence[str],
        partition_name: str,
        partition_value: Column,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.partition_name = partition_name
        self.partition_value = partition_value
        self._committed: dict[int, Row] | None = None

    @property
    def attempts_path(self) -> str:
        return f"{self.root}/attempts"

    def _read_json(self, name: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).json(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def committed(self) -> dict[int, Row]:
        """The log's record of each committed batch (a small table: one row per commit).

        Read once per ``MergeTable`` object and then kept up to date by its
        own commits; one job owns a table at a time.
        """
        if self._committed is None:
            log = self._read_json("_log", _LOG_SCHEMA)
            records = [] if log is None else log.collect()
            self._committed = {r["batch"]: r for r in sorted(records, key=lambda r: r["committed_at"])}
        return self._committed

    def last_committed(self) -> int | None:
        """The greatest committed batch number, or None."""
        done = self.committed()
        return max(done) if done else None

    def last_note(self) -> str:
        """The note of the last committed batch; empty without one."""
        last = self.last_committed()
        return "" if last is None else self.committed()[last]["note"] or ""

    def next_batch(self) -> int:
        """A batch number that no commit has used."""
        last = self.last_committed()
        return 0 if last is None else last + 1

    def _current_files(self) -> DataFrame | None:
        """Rows of the attempts that hold each partition's current version (partition column kept).

        None while no batch has had a row: such batches leave no files to read.

        Only the attempt folders that still hold a current partition are
        listed, so reads do not slow down as superseded attempts pile up.
        The map from partition to attempt has one row per partition value.
        """
        homes = {part: r["attempt"] for _, r in sorted(self.committed().items()) for part in r["parts"]}
        live = sorted(set(homes.values()))
        if not live:
            return None
        files = self.spark.read.option("basePath", self.attempts_path).parquet(
            *[f"{self.attempts_path}/attempt={a}" for a in live]
        )
        part_type = files.schema[self.partition_name].dataType
        current = self.spark.createDataFrame(list(homes.items()), "_part string, _home string").select(
            "_home", F.col("_part").cast(part_type)
        )
        # Null-safe on the partition value: rows without one live in a partition of their own.
        match = (files["attempt"] == current["_home"]) & files[self.partition_name].eqNullSafe(current["_part"])
        return files.join(F.broadcast(current), match, "left_semi").drop("attempt")

    def read(self) -> DataFrame | None:
        """The current table without its partition column, or None before the first row."""
        files = self._current_files() if self.committed() else None
        return None if files is None else files.drop(self.partition_name)

    def merge(self, updates: DataFrame, batch: int, note: str = "") -> None:
        """Merge ``updates`` as batch number ``batch``; safe to repeat after a stop.

        ``updates`` is evaluated up to three times; persist it if reading it
        again costs more than a copy on disk.
        """
        if batch in self.committed():
            return
        rows = updates.withColumn(self.partition_name, self.partition_value)
        files = self._current_files() if self.committed() else None
        current = None
        if files is None:
            touched = {r[0] for r in rows.select(self.partition_name).distinct().collect()}
        else:
            key = self.keys[0]
            spans = rows.groupBy(self.partition_name).agg(F.min(key), F.max(key)).collect()
            # A new version may belong to another partition than the one that holds the old version.
            near = files.where(self._key_range([k for _, *span in spans for k in span if k is not None]))
            same = near.join(rows.select(*self.keys).distinct(), self.keys, "left_semi")
            touched = {r[0] for r in spans} | {r[0] for r in same.select(self.partition_name).distinct().collect()}
            current = files.where(self._in_partitions(touched)).select(*rows.columns)
        self.replace(merge_latest(current, rows, self.keys, self.order), touched, batch, note)

    def _key_range(self, keys: list) -> Column:
        """A filter for the rows whose first key is in the range of ``keys``.

        Keys that are given out in order of arrival lie close together in the
        files of a partition, so a scan passes over nearly all of them by
        their least and greatest key.
        """
        return F.col(self.keys[0]).between(F.lit(min(keys)), F.lit(max(keys))) if keys else F.lit(False)

    def _in_partitions(self, values: Iterable) -> Column:
        part = F.col(self.partition_name)
        inside = part.isin([p for p in values if p is not None])
        return inside | part.isNull() if None in values else inside

    def replace(self, rows: DataFrame, partitions: Iterable, batch: int, note: str = "") -> None:
        """Make ``rows`` all that the ``partitions`` hold, as batch number ``batch``; safe to repeat after a stop.

        ``rows`` has the partition column and may lack rows for some of the
        partitions, which are then empty.
        """
        if batch in self.committed():
            return
        attempt = new_folder_name(f"batch-{batch:012d}")
        (
            rows.hint("rebalance", self.partition_name)
            .write.mode("errorifexists")
            .partitionBy(self.partition_name)
            .parquet(f"{self.attempts_path}/attempt={attempt}")
        )
        self._commit(batch, attempt, [None if p is None else str(p) for p in partitions], note)

    def partitions_of(self, batch: int) -> list[str | None]:
        """The partitions that a committed batch has rewritten, as text."""
        return self.committed()[batch]["parts"]

    def read_partitions(self, partitions: Iterable) -> DataFrame:
        """The current rows of some partitions, with the partition column."""
        return self._current_files().where(self._in_partitions(partitions))

    def _commit(self, batch: int, attempt: str, parts: list[str], note: str) -> None:
        """Record the batch as committed, naming ``attempt`` as the home of ``parts``.

        The record is one small file written by one task, so it appears
        whole or not at all.
        """
        record = Row(batch=batch, attempt=attempt, parts=parts, note=note, committed_at=time.time_ns())
        self.spark.createDataFrame([record], _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_log")
        self.committed()[batch] = record
