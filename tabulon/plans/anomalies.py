"""Readings far outside what their building reported over the 30 days before.

A moving window over a building's readings would bring all of them into one
task, and a busy building has a tenth of all readings.  Time is cut into days
instead.  The baseline of a reading is what the 30 days before its own hold,
and what its own day has had so far, less what has meanwhile become too old.
That takes the readings of two days, which meet in one running total, and the
totals of whole days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.sources.tables import Tables

# Hours of readings before a reading that make its baseline, and how many readings it takes at least.
BASELINE_HOURS = 720
LEAST_BASELINE = 10

# An anomaly is further from the mean than this many standard deviations, and a margin for rounding.
DEVIATIONS = 3
MARGIN = 0.000001

# Slots of time that make up the length of a baseline: days, for one of 30 days.
SLOTS = 30

_SUMS = ("readings", "total", "squares")

# Reference SQL (DuckDB): anomalous readings with their baselines, by a moving window.
TEMPERATURE_ANOMALIES_SQL = """
SELECT reading_id, BuildingID, SystemID, ReadingTime, ActualTemp, n AS baseline_count, m AS baseline_mean, d AS baseline_stddev
FROM (SELECT *, count(*) OVER w AS n, avg(ActualTemp) OVER w AS m, stddev_pop(ActualTemp) OVER w AS d
      FROM hvac_readings WHERE ActualTemp IS NOT NULL
      WINDOW w AS (PARTITION BY BuildingID ORDER BY ReadingTime
                   RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
WHERE n >= 10 AND abs(ActualTemp - m) > 3 * d + 0.000001
"""


def baselines(readings: DataFrame, hours: int = BASELINE_HOURS) -> DataFrame:
    """Every reading with the count, sum and sum of squares of its building's temperatures in the ``hours`` before it.

    ``readings`` has ``BuildingID``, ``moment`` (microseconds) and
    ``ActualTemp``; further columns are kept.  The readings of the moment
    itself stay out; those exactly ``hours`` before it are in.  Readings
    without a building or a moment have no baseline and are left out.
    """
    length = hours * 3_600_000_000
    width = F.lit(length // SLOTS)
    moment, temp, sign = F.col("moment"), F.col("ActualTemp").cast("bigint"), F.col("sign")
    slot = ((moment - F.pmod(moment, width)) / width).cast("bigint").alias("slot")

    # The whole slots that a baseline reaches back over from the start of its reading's slot.
    slots = readings.groupBy("BuildingID", slot).agg(
        F.count("*").alias("readings"), F.sum(temp).alias("total"), F.sum(temp * temp).alias("squares")
    )
    back = Window.partitionBy("BuildingID").orderBy("slot").rangeBetween(-SLOTS, -1)
    slots = slots.select("BuildingID", "slot", *(F.coalesce(F.sum(c).over(back), F.lit(0)).alias(f"{c}_before") for c in _SUMS))

    # Within the slot, a reading counts from just after its moment, and one of the earliest slot no longer does.
    entering = readings.withColumn("sign", F.lit(1))
    leaving = readings.select("BuildingID", (moment + length).alias("moment"), "ActualTemp", F.lit(-1).alias("sign"))
    changes = entering.unionByName(leaving, allowMissingColumns=True).select("*", slot)
    earlier = Window.partitionBy("BuildingID", "slot").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    running = changes.select(
        "*",
        F.sum(sign).over(earlier).alias("readings"),
        F.sum(sign * temp).over(earlier).alias("total"),
        F.sum(sign * temp * temp).over(earlier).alias("squares"),
    )
    return running.where(sign == 1).join(slots, ["BuildingID", "slot"]).select(
        *readings.columns, *((F.coalesce(c, F.lit(0)) + F.col(f"{c}_before")).alias(c) for c in _SUMS)
    )


def temperature_anomalies(hvac: DataFrame) -> DataFrame:
    """Readings more than three standard deviations from the mean of their building's last 30 days.

    Every stored row with a temperature counts, copies and corrections too,
    and the order of arrival does not matter.  Sums are kept as whole numbers,
    so the mean and the deviation carry no error from the running totals.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    read = hvac.where(F.col("ActualTemp").isNotNull()).select(
        "reading_id", "BuildingID", "SystemID", "ReadingTime", "ActualTemp",
        F.timestamp_diff("MICROSECOND", epoch, F.col("ReadingTime")).alias("moment"),
    )
    n = F.col("readings")
    spread = F.sqrt((n * F.col("squares") - F.col("total") * F.col("total")).cast("double")) / n
    known = baselines(read).where(n >= LEAST_BASELINE).select(
        "reading_id", "BuildingID", "SystemID", "ReadingTime", "ActualTemp",
        n.alias("baseline_count"), (F.col("total") / n).alias("baseline_mean"), spread.alias("baseline_stddev"),
    )
    return known.where(
        F.abs(F.col("ActualTemp") - F.col("baseline_mean")) > DEVIATIONS * F.col("baseline_stddev") + MARGIN
    )


def temperature_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far outside what their building reported over the 30 days before."""
    return temperature_anomalies(Tables(spark, tables_dir).hvac_readings)
