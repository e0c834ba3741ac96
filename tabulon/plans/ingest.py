"""Keeping a clean readings table: removing copies, merging corrections, ingesting in batches.

Sensor readings are resent as exact copies and as corrections (same
``reading_id``, later ``ReceivedAt``, another ``ActualTemp``).  The readings
table keeps one row per ``reading_id``: the version received last, and among
versions received at the same time the greatest ``ActualTemp`` (a missing
temperature ranks lowest).  The remaining columns break any further tie, so
the table does not depend on the order or batching of its input.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.lineage import data_version, job_folder
from tabulon.plans.common import finish
from tabulon.sources.merge_table import MergeTable
from tabulon.sources.tables import Tables, table_path

READING_COLUMNS = (
    "reading_id", "BuildingID", "ReadingTime", "ReceivedAt", "SystemID", "SystemAge", "TargetTemp", "ActualTemp",
)
READING_KEY = ("reading_id",)
READING_ORDER = ("ReceivedAt", "ActualTemp")

# Reference SQL (DuckDB): every distinct reading once.
DEDUPE_READINGS_SQL = "SELECT DISTINCT * FROM hvac_readings"

# Reference SQL (DuckDB): the latest received version of each reading (ties on ReceivedAt
# go to the greatest ActualTemp, null lowest).  The ordering is the table's own rule.
LATEST_READINGS_SQL = """
SELECT reading_id, BuildingID, ReadingTime, ReceivedAt, SystemID, SystemAge, TargetTemp, ActualTemp
FROM (SELECT *, row_number() OVER (PARTITION BY reading_id
        ORDER BY ReceivedAt DESC, ActualTemp DESC NULLS LAST, BuildingID DESC NULLS LAST,
                 ReadingTime DESC NULLS LAST, SystemID DESC NULLS LAST, SystemAge DESC NULLS LAST,
                 TargetTemp DESC NULLS LAST) AS rn
      FROM hvac_readings)
WHERE rn = 1
"""

# Days of arrival per batch in the incremental ingest of the registered job.
DEFAULT_BATCH_DAYS = 30


def dedupe_readings(hvac: DataFrame) -> DataFrame:
    """Every distinct reading once; corrections differ in a column and are all kept."""
    return hvac.distinct()


def readings_table(spark: SparkSession, root: str) -> MergeTable:
    """The readings table at ``root``, keyed by reading_id and partitioned by date of measurement."""
    return MergeTable(
        spark, root, READING_KEY, READING_ORDER, "reading_date", F.to_date("ReadingTime")
    )


def upsert_readings(table: MergeTable, received: DataFrame, batch: int | None = None) -> DataFrame:
    """Merge ``received`` readings into ``table`` and return the table.

    Merging is safe to repeat, so by default every call merges what it is
    given.  A caller that numbers its batches can pass ``batch`` to have a
    committed one skipped.
    """
    table.merge(received.select(*READING_COLUMNS), table.next_batch() if batch is None else batch)
    return table.read().select(*READING_COLUMNS)


def arrival_batch(days: int) -> Column:
    """Arrival batch number of a reading: whole ``days``-long periods of ReceivedAt since 1970."""
    return F.floor(F.datediff(F.to_date("ReceivedAt"), F.lit("1970-01-01").cast("date")) / days).cast("bigint")


def in_arrival_batch(batch: int, days: int) -> Column:
    """True for readings received in arrival batch ``batch``.

    A plain range on ``ReceivedAt``, so the filter reaches the parquet scan:
    readings are stored in arrival order, and row groups outside the range
    are skipped from their min/max statistics instead of being read.
    """
    start = date(1970, 1, 1) + timedelta(days=batch * days)
    end = start + timedelta(days=days)
    received = F.col("ReceivedAt")
    return (received >= F.lit(f"{start} 00:00:00").cast("timestamp_ntz")) & (
        received < F.lit(f"{end} 00:00:00").cast("timestamp_ntz")
    )


def ingest_in_batches(
    table: MergeTable, readings: DataFrame, days: int = 1, max_batches: int | None = None
) -> int:
    """Merge ``readings`` into ``table`` period by period in arrival order; returns batches merged.

    Each commit notes the latest ``ReceivedAt`` it holds and how many readings
    arrived at that moment.  The next run goes on from there, so readings that
    arrive later in a period already begun are merged too, and a run that was
    stopped resumes where it stopped.  The filter is on ``ReceivedAt`` itself,
    which lets the scan skip what was merged before.  ``max_batches`` limits
    one run (a scheduler would run the job again for the rest).  The list of
    pending periods is one small row per period.
    """
    received = F.col("ReceivedAt")
    if note := table.last_note():
        latest, count = note.split("|")
        moment = F.lit(latest).cast("timestamp_ntz")
        known = readings.where(received == moment).count() == int(count)
        readings = readings.where(received > moment if known else received >= moment)
    last = dict(readings.groupBy(arrival_batch(days)).agg(F.max("ReceivedAt").cast("string")).collect())
    pending = sorted(last)[:max_batches]
    for period in pending:
        # Counting and merging go over a batch several times; its readings are read once and kept on disk meanwhile.
        batch = readings.where(in_arrival_batch(period, days)).select(*READING_COLUMNS).persist(StorageLevel.DISK_ONLY)
        try:
            count = batch.where(received == F.lit(last[period]).cast("timestamp_ntz")).count()
            table.merge(batch, table.next_batch(), note=f"{last[period]}|{count}")
        finally:
            batch.unpersist()
    return len(pending)


# Jobs over a folder of raw tables -------------------------------------------------------


def dedupe_hvac_readings_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct readings; with ``output_dir`` written as ``readings_deduplicated``."""
    return finish(dedupe_readings(Tables(spark, tables_dir).hvac_readings), output_dir, "readings_deduplicated")


def upsert_hvac_readings_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge all received readings into the readings table at ``target``.

    By default the table lives in the session's checkpoint folder, keyed by
    the input and its version: running the job again leaves it unchanged, and
    other data at the same place start a new table.
    """
    source = table_path(tables_dir, "hvac_readings")
    target = target or job_folder(spark, "upsert_hvac_readings", source, data_version(spark, source))
    table = readings_table(spark, target)
    return upsert_readings(table, Tables(spark, tables_dir).hvac_readings)


def incremental_hvac_ingest_job(
    spark: SparkSession, tables_dir: str, target: str | None = None, days: int = DEFAULT_BATCH_DAYS
) -> DataFrame:
    """Ingest the readings in arrival batches of ``days`` days and return the readings table.

    With a ``target`` the table there goes on from the last reading it holds;
    by default the table is keyed by the input and its version.
    """
    source = table_path(tables_dir, "hvac_readings")
    target = target or job_folder(spark, "incremental_hvac_ingest", source, data_version(spark, source), str(days))
    table = readings_table(spark, target)
    ingest_in_batches(table, Tables(spark, tables_dir).hvac_readings, days)
    return table.read().select(*READING_COLUMNS)
