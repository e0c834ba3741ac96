"""When building systems were off target, and how the reported counts of it changed afterwards.

Readings arrive late, twice and corrected.  Both reports give the same rows
whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.numbers import exact_difference
from tabulon.operators.latest import latest_per_key
from tabulon.sources.tables import Tables

# Degrees between target and actual temperature that a system may have before it is off target.
TOLERANCE = 5

# Of several versions of a reading the greatest in these columns counts; the other columns break ties.
VERSION_ORDER = ["ReceivedAt", "ActualTemp"]

# Reference SQL (DuckDB): runs of off-target readings per system.
DEVIATION_INCIDENTS_SQL = """
WITH v AS (SELECT * FROM hvac_readings QUALIFY row_number() OVER (PARTITION BY reading_id
             ORDER BY ReceivedAt DESC, ActualTemp DESC NULLS LAST, BuildingID DESC, ReadingTime DESC, SystemID DESC,
                      SystemAge DESC, TargetTemp DESC NULLS LAST) = 1),
r AS (SELECT *, abs(TargetTemp::BIGINT - ActualTemp) AS gap FROM v WHERE TargetTemp IS NOT NULL AND ActualTemp IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY BuildingID, SystemID, ReadingTime ORDER BY ReceivedAt DESC, reading_id DESC) = 1),
n AS (SELECT *, gap > 5 AS off, min(CASE WHEN gap <= 5 THEN ReadingTime END) OVER (
        PARTITION BY BuildingID, SystemID ORDER BY ReadingTime ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended_at
      FROM r)
SELECT BuildingID, SystemID, min(ReadingTime) AS started_at, max(ReadingTime) AS last_seen_at, ended_at,
       count(*) AS reading_count, max(gap) AS worst_deviation
FROM n WHERE off GROUP BY BuildingID, SystemID, ended_at
"""

# Reference SQL (DuckDB): the count as known on each date of arrival, worked out anew, and its changes.
DEVIATION_COUNT_REVISIONS_SQL = """
WITH d AS (SELECT DISTINCT ReceivedAt::DATE AS known_on FROM hvac_readings),
v AS (SELECT known_on, h.* FROM d JOIN hvac_readings h ON h.ReceivedAt::DATE <= known_on
      QUALIFY row_number() OVER (PARTITION BY known_on, reading_id
        ORDER BY ReceivedAt DESC, ActualTemp DESC NULLS LAST, BuildingID DESC, ReadingTime DESC, SystemID DESC,
                 SystemAge DESC, TargetTemp DESC NULLS LAST) = 1),
b AS (SELECT BuildingID, Country, count(*) AS listed FROM buildings GROUP BY ALL),
c AS (SELECT Country, ReadingTime::DATE AS reading_date, known_on, sum(listed) AS n
      FROM v JOIN b USING (BuildingID) WHERE abs(TargetTemp::BIGINT - ActualTemp) > 5 GROUP BY ALL),
g AS (SELECT k.Country, k.reading_date, d.known_on, coalesce(c.n, 0) AS n
      FROM (SELECT DISTINCT Country, reading_date FROM c) k CROSS JOIN d
      LEFT JOIN c ON c.Country IS NOT DISTINCT FROM k.Country AND c.reading_date = k.reading_date AND c.known_on = d.known_on),
p AS (SELECT *, n - coalesce(lag(n) OVER (PARTITION BY Country, reading_date ORDER BY known_on), 0) AS change FROM g)
SELECT Country, reading_date, known_on, n::BIGINT AS flagged_count, change::BIGINT AS change FROM p WHERE change <> 0
"""


def deviation() -> Column:
    """Degrees between the target and the actual temperature; null when either is."""
    return F.abs(exact_difference("TargetTemp", "ActualTemp"))


def deviation_incidents(hvac: DataFrame) -> DataFrame:
    """One row for each run of readings in which a system stayed off target.

    An incident and the on-target reading that ends it have the same number of
    on-target readings before them, so one aggregate by that number finds both.
    The number is counted within each day and carried over from day to day,
    which keeps the readings of a busy system out of a single task.
    """
    system = ["BuildingID", "SystemID"]
    read = latest_per_key(hvac, ["reading_id"], VERSION_ORDER).withColumn("deviation", deviation())
    read = read.where("deviation IS NOT NULL").select(*system, "ReadingTime", "ReceivedAt", "reading_id", "deviation")
    read = latest_per_key(read, [*system, "ReadingTime"], ["ReceivedAt", "reading_id"])
    on_target = F.col("deviation") <= TOLERANCE
    read = read.select(*system, "ReadingTime", "deviation", on_target.alias("on_target"), F.to_date("ReadingTime").alias("day"))

    normal = F.count_if("on_target")
    within = Window.partitionBy(*system, "day").orderBy("ReadingTime").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*system).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = read.groupBy(*system, "day").agg(normal.alias("normal"))
    days = days.select(*system, "day", F.coalesce(F.sum("normal").over(earlier), F.lit(0)).alias("days_before"))
    numbered = read.withColumn("before", normal.over(within)).join(days, [*system, "day"])

    off, on = F.when(~F.col("on_target"), F.col("ReadingTime")), F.when(F.col("on_target"), F.col("ReadingTime"))
    incidents = numbered.groupBy(*system, (F.col("before") + F.col("days_before")).alias("number")).agg(
        F.min(off).alias("started_at"),
        F.max(off).alias("last_seen_at"),
        F.min(on).alias("ended_at"),
        F.count(off).alias("reading_count"),
        F.max("deviation").alias("worst_deviation"),
    )
    return incidents.where("reading_count > 0").drop("number")


def deviation_count_revisions(hvac: DataFrame, buildings: DataFrame) -> DataFrame:
    """Every change of the number of off-target readings per country and day of measurement.

    A version of a reading adds to the count on the day it arrives, and takes
    off what the version before it had added.  Only these steps are summed, so
    no day's state is ever worked out anew.
    """
    arrived = latest_per_key(hvac.withColumn("known_on", F.to_date("ReceivedAt")), ["reading_id", "known_on"], VERSION_ORDER)
    state = F.struct("BuildingID", F.to_date("ReadingTime").alias("reading_date"), (deviation() > TOLERANCE).alias("flagged"))
    in_order = Window.partitionBy("reading_id").orderBy("known_on")
    versions = arrived.select("reading_id", "known_on", state.alias("state")).withColumn("old", F.lag("state").over(in_order))
    steps = F.array(F.struct("state", F.lit(1).alias("change")), F.struct(F.col("old").alias("state"), F.lit(-1).alias("change")))
    steps = versions.select("known_on", F.explode(steps).alias("step")).where("step.state.flagged")
    per_building = steps.groupBy("step.state.BuildingID", "step.state.reading_date", "known_on").agg(F.sum("step.change").alias("change"))

    listed = buildings.groupBy("BuildingID", "Country").agg(F.count("*").alias("listed"))
    changes = per_building.where("change <> 0").join(listed, "BuildingID").groupBy("Country", "reading_date", "known_on").agg(
        F.sum(F.col("change") * F.col("listed")).alias("change")
    )
    so_far = Window.partitionBy("Country", "reading_date").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return changes.where("change <> 0").select(
        "Country", "reading_date", "known_on", F.sum("change").over(so_far).alias("flagged_count"), "change"
    )


# Jobs over a folder of raw tables -------------------------------------------------------


def deviation_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each building system was off target: from when to when, and how far."""
    return deviation_incidents(Tables(spark, tables_dir).hvac_readings)


def deviation_count_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the number of off-target readings per country and day changed as late readings arrived."""
    tables = Tables(spark, tables_dir)
    return deviation_count_revisions(tables.hvac_readings, tables.buildings)
