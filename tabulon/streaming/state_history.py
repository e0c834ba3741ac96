"""The history of each building system: how long every reported state held.

Readings stream in late, twice and corrected, so an interval of the history may
be split, joined or moved long after it was first seen.  A reading only says
something about its own day, though.  The job keeps two tables, both by date of
measurement: the latest version of every reading, and the changes of state
within each day.  A batch rewrites the days that its readings belong to, or
belonged to before a correction, and no others.  Reading the history joins the
days: a change that only repeats the state of the day before is no change.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulon.plans.ingest import READING_COLUMNS, readings_table
from tabulon.sources.merge_table import MergeTable
from tabulon.streaming.runner import arrivals, run_until_caught_up

SYSTEM = ("BuildingID", "SystemID")
STATE = ("TargetTemp", "ActualTemp")

HISTORY = "BuildingID bigint, SystemID int, valid_from timestamp_ntz, valid_to timestamp_ntz, TargetTemp int, ActualTemp int"

# Reference SQL (DuckDB): the intervals of every system, from all readings at once.
BUILDING_STATE_HISTORY_SQL = """
WITH v AS (SELECT * FROM hvac_readings QUALIFY row_number() OVER (PARTITION BY reading_id
             ORDER BY ReceivedAt DESC, ActualTemp DESC NULLS LAST, BuildingID DESC, ReadingTime DESC, SystemID DESC,
                      SystemAge DESC, TargetTemp DESC NULLS LAST) = 1),
t AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY BuildingID, SystemID, ReadingTime
        ORDER BY ReceivedAt DESC, reading_id DESC) = 1),
c AS (SELECT * FROM t WINDOW s AS (PARTITION BY BuildingID, SystemID ORDER BY ReadingTime)
      QUALIFY lag(reading_id) OVER s IS NULL OR lag(TargetTemp) OVER s IS DISTINCT FROM TargetTemp
           OR lag(ActualTemp) OVER s IS DISTINCT FROM ActualTemp)
SELECT BuildingID, SystemID, ReadingTime AS valid_from,
       lead(ReadingTime) OVER (PARTITION BY BuildingID, SystemID ORDER BY ReadingTime) AS valid_to, TargetTemp, ActualTemp
FROM c
"""


def state_changes(readings: DataFrame, *within: str) -> DataFrame:
    """The readings whose state differs from that of the system's reading before, if any.

    Of readings of one system and moment the one received last counts, then
    that with the greatest id.  ``within`` names further columns inside which
    the reading before is looked for.
    """
    best = F.max(F.struct("ReceivedAt", "reading_id", *STATE)).alias("best")
    known = readings.groupBy(*SYSTEM, *within, "ReadingTime").agg(best)
    return _changes(known.select(*SYSTEM, *within, "ReadingTime", *(f"best.{c}" for c in STATE)), *within)


def _changes(states: DataFrame, *within: str) -> DataFrame:
    state = F.struct(*STATE)
    before = F.lag(state).over(Window.partitionBy(*SYSTEM, *within).orderBy("ReadingTime"))
    return states.withColumn("_before", before).where(~F.col("_before").eqNullSafe(state)).drop("_before")


def intervals(changes: DataFrame) -> DataFrame:
    """One row for every interval of a system; each lasts until the next begins, and the last one is open."""
    later = F.lead("ReadingTime").over(Window.partitionBy(*SYSTEM).orderBy("ReadingTime"))
    return _changes(changes).select(*SYSTEM, F.col("ReadingTime").alias("valid_from"), later.alias("valid_to"), *STATE)


def building_state_history_stream(
    spark: SparkSession, source_dir: str, schema: StructType, work_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Intervals during which each state of each building system held, after all that has arrived.

    Both tables record a batch under its number.  A run stopped between the
    two finds the readings merged when it starts again, and goes on with the
    changes of the same days.  A file without a reading changes no day.
    """
    readings = readings_table(spark, f"{work_dir}/readings")
    changes = MergeTable(spark, f"{work_dir}/changes", [*SYSTEM, "ReadingTime"], [], "reading_date", F.to_date("ReadingTime"))

    def update(batch: DataFrame, batch_id: int) -> None:
        # Merging goes over a batch several times; its files are read once and the readings kept on disk meanwhile.
        received = batch.select(*READING_COLUMNS).persist(StorageLevel.DISK_ONLY)
        try:
            readings.merge(received, batch_id)
        finally:
            received.unpersist()
        if days := readings.partitions_of(batch_id):
            changes.replace(state_changes(readings.read_partitions(days), "reading_date"), days, batch_id)

    run_until_caught_up(arrivals(spark, source_dir, schema, files_per_batch), f"{work_dir}/checkpoint", update)
    known = changes.read()
    return spark.createDataFrame([], HISTORY) if known is None else intervals(known)
