"""Writing results, and tables that grow by committed versions.

Reports are lazy DataFrames; a caller that wants to keep one writes it with
``write_table``, which refuses to replace an existing folder.

Jobs that update a table in steps (stream outputs, state tables) use
``VersionedTable``.  Every step writes its rows into a new folder of its own
and then appends a record naming that folder to the table's commit log.
Readers take only folders named in the log, so a step that stops half way
is never seen; running it again writes another new folder and records that
one.  Nothing is overwritten or deleted.  Both the folders and the log are
written with Spark, so the same code works on a local disk and on a
cluster file system.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("committed_at", T.LongType()),
    ]
)


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the written table.

    By default an existing folder at ``path`` is an error, so earlier
    results are never replaced by accident; pass ``mode`` to choose otherwise.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def schema_report(df: DataFrame) -> DataFrame:
    """The columns of ``df`` as rows: position, column name, type and nullability."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def new_folder_name(prefix: str) -> str:
    """A folder name no earlier attempt can have used."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


class VersionedTable:
    """A parquet table made of committed versions, each in a folder of its own.

    Layout under ``root``: ``version-<n>-<id>/`` folders and ``_log/`` commit
    records ``(version, folder, note)``.  A version exists for readers once
    its record is in the log; when a version was committed more than once
    (a replayed step), the last record wins.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> DataFrame | None:
        """The commit records, or None when nothing was committed yet."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(f"{self.root}/_log")
        except AnalysisException:
            return None

    def _folders(self, below: int | None = None) -> dict[int, str]:
        """The committed folder of each version (one small row per commit)."""
        log = self.log()
        if log is None:
            return {}
        if below is not None:
            log = log.where(F.col("version") < below)
        rows = log.select("version", "committed_at", "folder").collect()
        latest: dict[int, tuple[int, str]] = {}
        for r in rows:
            if r["version"] not in latest or r["committed_at"] > latest[r["version"]][0]:
                latest[r["version"]] = (r["committed_at"], r["folder"])
        return {v: f"{self.root}/{folder}" for v, (_, folder) in latest.items()}

    def latest_version(self) -> int | None:
        folders = self._folders()
        return max(folders) if folders else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given version, by default the newest committed one, or None."""
        folders = self._folders()
        if not folders:
            return None
        version = max(folders) if version is None else version
        return self.spark.read.parquet(folders[version]) if version in folders else None

    def read_before(self, version: int) -> DataFrame | None:
        """The newest committed version older than ``version``, or None.

        A step that builds version ``n`` from the previous one reads it with
        this, so replaying step ``n`` reads the same input as the first try.
        """
        folders = self._folders(below=version)
        return self.spark.read.parquet(folders[max(folders)]) if folders else None

    def read_all(self) -> DataFrame | None:
        """Every committed version together, each once (for tables that grow by appends)."""
        folders = self._folders()
        if not folders:
            return None
        return self.spark.read.parquet(*[folders[v] for v in sorted(folders)])

    def commit(
        self, df: DataFrame, version: int, note: str = "", partition_by: list[str] | None = None
    ) -> DataFrame:
        """Write ``df`` as ``version`` in a new folder and record it; returns the written rows."""
        folder = new_folder_name(f"version-{version:012d}")
        write_table(df, f"{self.root}/{folder}", partition_by=partition_by)
        record = self.spark.createDataFrame([(version, folder, note, time.time_ns())], _LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.root}/_log")
        return self.spark.read.parquet(f"{self.root}/{folder}")
