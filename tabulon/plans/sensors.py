"""Building temperature reports.

A sensor reading deviates when its target and actual temperatures differ by
more than 5 degrees.  The reports count deviating readings by the country of
the reading's building.  Readings are the largest table and one building can
carry a large share of them, so every report that ends in counts first
reduces the readings to one row per building (or per building and hour) with
a partial aggregate, and only then joins the much smaller result with the
buildings.  A building listed twice still counts its readings twice, exactly
as a row-by-row join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.rules import deviation_flag, temperature_change
from tabulon.operators.ranking import top_per_group
from tabulon.plans.common import finish
from tabulon.sources.catalog import register_functions, register_tables
from tabulon.sources.sinks import schema_report
from tabulon.sources.tables import Tables

FLAG = "TempChange"

# Reference SQL (DuckDB) for the country counts, over the raw tables as views.
DEVIATIONS_BY_COUNTRY_SQL = """
SELECT b.Country, count(*) AS OccurenceCount
FROM hvac_readings h JOIN buildings b ON h.BuildingID = b.BuildingID
WHERE abs(CAST(h.TargetTemp AS BIGINT) - CAST(h.ActualTemp AS BIGINT)) > 5
GROUP BY b.Country
"""

# Reference SQL (DuckDB) for the deviation share per country.
COUNTRY_DEVIATION_RATE_SQL = """
SELECT b.Country, count(*) AS readings,
       count(*) FILTER (WHERE abs(CAST(h.TargetTemp AS BIGINT) - CAST(h.ActualTemp AS BIGINT)) > 5) AS flagged,
       (count(*) FILTER (WHERE abs(CAST(h.TargetTemp AS BIGINT) - CAST(h.ActualTemp AS BIGINT)) > 5))::DOUBLE
         / count(*) AS deviation_rate
FROM hvac_readings h JOIN buildings b ON h.BuildingID = b.BuildingID
GROUP BY b.Country
"""

# Reference SQL (DuckDB) for the ten buildings with most flagged readings per country.
BUILDING_DEVIATION_RANKING_SQL = """
WITH bc AS (SELECT DISTINCT BuildingID, Country FROM buildings),
f AS (SELECT BuildingID, count(*) AS flagged_count FROM hvac_readings
      WHERE abs(CAST(TargetTemp AS BIGINT) - CAST(ActualTemp AS BIGINT)) > 5 GROUP BY BuildingID),
r AS (SELECT bc.Country, bc.BuildingID, f.flagged_count,
             row_number() OVER (PARTITION BY bc.Country ORDER BY f.flagged_count DESC, bc.BuildingID) AS rank
      FROM bc JOIN f ON bc.BuildingID = f.BuildingID)
SELECT Country, CAST(rank AS INTEGER) AS rank, BuildingID, flagged_count FROM r WHERE rank <= 10
"""

# Reference SQL (DuckDB) for flagged readings per country and hour.
HOURLY_DEVIATION_COUNTS_SQL = """
SELECT b.Country, date_trunc('hour', h.ReadingTime) AS hour_start, count(*) AS flagged_count
FROM hvac_readings h JOIN buildings b ON h.BuildingID = b.BuildingID
WHERE abs(CAST(h.TargetTemp AS BIGINT) - CAST(h.ActualTemp AS BIGINT)) > 5
GROUP BY ALL
"""

# Reference SQL (DuckDB) for the daily lateness audit.
LATE_READING_AUDIT_SQL = """
SELECT CAST(ReadingTime AS DATE) AS reading_date, count(*) AS reading_count,
       count(*) FILTER (WHERE ReceivedAt - ReadingTime > INTERVAL 1 HOUR) AS late_count,
       max(CAST(floor(epoch_us(ReceivedAt) / 1e6 - epoch_us(ReadingTime) / 1e6) AS BIGINT)) AS max_delay_seconds
FROM hvac_readings GROUP BY 1
"""

# Reference SQL (DuckDB) for readings of unknown buildings.
ORPHAN_HVAC_READINGS_SQL = """
SELECT BuildingID, count(*) AS reading_count, min(ReadingTime) AS first_reading,
       max(ReadingTime) AS last_reading
FROM hvac_readings h
WHERE NOT EXISTS (SELECT 1 FROM buildings b WHERE b.BuildingID = h.BuildingID)
GROUP BY BuildingID
"""

# Reference SQL (DuckDB) for the flagged readings.
FLAG_READINGS_SQL = """
SELECT *, CASE WHEN abs(CAST(TargetTemp AS BIGINT) - CAST(ActualTemp AS BIGINT)) > 5 THEN 1 ELSE 0 END AS TempChange
FROM hvac_readings
"""

# Reference SQL (DuckDB) for the nullable deviation test.
TEMPERATURE_CHANGE_SQL = """
SELECT reading_id, TargetTemp, ActualTemp,
       CAST(abs(CAST(TargetTemp AS BIGINT) - CAST(ActualTemp AS BIGINT)) > 5 AS INTEGER) AS temp_change
FROM hvac_readings
"""

# Reference SQL (DuckDB) for readings joined to their buildings.
LOCATED_READINGS_SQL = """
SELECT h.reading_id, h.BuildingID, h.ReadingTime, h.TargetTemp, h.ActualTemp, b.Country, b.BuildingMgr
FROM hvac_readings h JOIN buildings b ON h.BuildingID = b.BuildingID
"""


def flag_readings(hvac: DataFrame) -> DataFrame:
    """Every reading with an int ``TempChange``: 1 when more than 5 degrees off target, else 0."""
    return hvac.withColumn(FLAG, deviation_flag("TargetTemp", "ActualTemp"))


def is_flagged():
    """True for readings more than 5 degrees off target; null temperatures are not flagged."""
    return F.abs(F.col("TargetTemp").cast("bigint") - F.col("ActualTemp").cast("bigint")) > 5


def flagged_per_building(hvac: DataFrame, *extra_keys) -> DataFrame:
    """Count of flagged readings per building (and ``extra_keys``), reduced map-side first."""
    return (
        hvac.where(is_flagged())
        .groupBy("BuildingID", *extra_keys)
        .agg(F.count(F.lit(1)).alias("flagged"))
    )


def deviations_by_country(buildings: DataFrame, hvac: DataFrame) -> DataFrame:
    """Flagged readings per building country (``Country, OccurenceCount``).

    Each flagged reading counts once per buildings row of its building;
    readings of unknown buildings are dropped, and countries without a
    flagged reading are absent.
    """
    per_building = flagged_per_building(hvac)
    return (
        per_building.join(buildings.select("BuildingID", "Country"), "BuildingID")
        .groupBy("Country")
        .agg(F.sum("flagged").cast("bigint").alias("OccurenceCount"))
    )


def country_deviation_rate(buildings: DataFrame, hvac: DataFrame) -> DataFrame:
    """Readings, flagged readings and their share per building country."""
    per_building = hvac.groupBy("BuildingID").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(is_flagged(), 1)).alias("flagged"),
    )
    return (
        per_building.join(buildings.select("BuildingID", "Country"), "BuildingID")
        .groupBy("Country")
        .agg(F.sum("readings").cast("bigint").alias("readings"),
             F.sum("flagged").cast("bigint").alias("flagged"))
        .withColumn("deviation_rate", F.col("flagged") / F.col("readings"))
    )


def building_deviation_ranking(buildings: DataFrame, hvac: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` buildings with most flagged readings in each country, ranked 1..k.

    A building listed under two country spellings ranks in both.  Ties go to
    the smaller BuildingID.
    """
    located = buildings.select("BuildingID", "Country").distinct().join(
        flagged_per_building(hvac), "BuildingID"
    )
    ranked = top_per_group(
        located, ["Country"], [F.desc("flagged"), F.asc("BuildingID")], k, rank_name="rank"
    )
    return ranked.select(
        "Country", "rank", "BuildingID", F.col("flagged").cast("bigint").alias("flagged_count")
    )


def hourly_deviation_counts(buildings: DataFrame, hvac: DataFrame) -> DataFrame:
    """Flagged readings per building country and hour of measurement (as stored)."""
    # Taking off the minutes and seconds keeps the hour as stored; date_trunc would go through the session's zone.
    past_hour = F.expr("make_dt_interval(0, 0, minute(ReadingTime), extract(SECOND FROM ReadingTime))")
    per_building_hour = flagged_per_building(hvac, (F.col("ReadingTime") - past_hour).alias("hour_start"))
    return (
        per_building_hour.join(buildings.select("BuildingID", "Country"), "BuildingID")
        .groupBy("Country", "hour_start")
        .agg(F.sum("flagged").cast("bigint").alias("flagged_count"))
    )


def late_reading_audit(hvac: DataFrame) -> DataFrame:
    """Per date of measurement: readings, readings more than an hour late, and the largest delay."""
    delay_us = F.expr("timestampdiff(MICROSECOND, ReadingTime, ReceivedAt)")
    return hvac.groupBy(F.to_date("ReadingTime").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count(F.when(delay_us > 3_600_000_000, 1)).alias("late_count"),
        F.max(F.floor(delay_us / 1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def orphan_readings(buildings: DataFrame, hvac: DataFrame) -> DataFrame:
    """Readings whose building is not listed, per BuildingID, with first and last reading time."""
    per_building = hvac.groupBy("BuildingID").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("ReadingTime").alias("first_reading"),
        F.max("ReadingTime").alias("last_reading"),
    )
    return per_building.join(buildings.select("BuildingID"), "BuildingID", "left_anti")


def located_readings(buildings: DataFrame, hvac: DataFrame) -> DataFrame:
    """Every reading joined to each buildings row of its building: country and manager."""
    return hvac.select("reading_id", "BuildingID", "ReadingTime", "TargetTemp", "ActualTemp").join(
        buildings.select("BuildingID", "Country", "BuildingMgr"), "BuildingID"
    ).select("reading_id", "BuildingID", "ReadingTime", "TargetTemp", "ActualTemp", "Country", "BuildingMgr")


def temperature_change_check(hvac: DataFrame) -> DataFrame:
    """Per reading, the deviation test as a function: 1, 0, or null for a missing temperature."""
    return hvac.select(
        "reading_id", "TargetTemp", "ActualTemp",
        temperature_change("TargetTemp", "ActualTemp").alias("temp_change"),
    )


# The country counts in SQL, over the raw tables registered as views and the
# deviation test registered as the SQL function isTempChange.
DEVIATIONS_BY_COUNTRY_SPARK_SQL = """
SELECT b.Country, count(h.reading_id) AS OccurenceCount
FROM buildings AS b
JOIN (SELECT BuildingID, reading_id FROM hvac_readings WHERE isTempChange(TargetTemp, ActualTemp) = 1) AS h
  ON b.BuildingID = h.BuildingID
GROUP BY b.Country
"""


def deviations_by_country_sql(spark: SparkSession) -> DataFrame:
    """The country counts as a SQL user writes them, over registered views and SQL functions."""
    return spark.sql(DEVIATIONS_BY_COUNTRY_SPARK_SQL)


# Jobs over a folder of raw tables -------------------------------------------------------


def temperature_deviations_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flag every reading and count flagged readings per building country.

    With ``output_dir`` the job also writes the input schemas
    (``building_schema``, ``reading_schema``), every reading with its flag
    (``flagged_readings``) and the counts (``country_deviations``).
    """
    t = Tables(spark, tables_dir)
    buildings, hvac = t.buildings, t.hvac_readings
    if output_dir is not None:
        finish(schema_report(buildings), output_dir, "building_schema")
        finish(schema_report(hvac), output_dir, "reading_schema")
        finish(flag_readings(hvac), output_dir, "flagged_readings")
    return finish(deviations_by_country(buildings, hvac), output_dir, "country_deviations")


def sql_temperature_deviations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the raw tables as views and the rules as SQL functions, then count in SQL."""
    register_tables(spark, tables_dir)
    register_functions(spark)
    return deviations_by_country_sql(spark)


def flag_hvac_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with an int ``TempChange``: 1 when more than 5 degrees off target, else 0."""
    return flag_readings(Tables(spark, tables_dir).hvac_readings)


def located_hvac_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading joined to each buildings row of its building: country and manager."""
    t = Tables(spark, tables_dir)
    return located_readings(t.buildings, t.hvac_readings)


def temperature_change_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, the deviation test as a function: 1, 0, or null for a missing temperature."""
    return temperature_change_check(Tables(spark, tables_dir).hvac_readings)


def country_deviation_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, flagged readings and their share per building country."""
    t = Tables(spark, tables_dir)
    return country_deviation_rate(t.buildings, t.hvac_readings)


def building_deviation_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` buildings with most flagged readings in each country, ranked 1..k."""
    t = Tables(spark, tables_dir)
    return building_deviation_ranking(t.buildings, t.hvac_readings)


def hourly_deviation_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged readings per building country and hour of measurement (as stored)."""
    t = Tables(spark, tables_dir)
    return hourly_deviation_counts(t.buildings, t.hvac_readings)


def late_reading_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date of measurement: readings, readings more than an hour late, and the largest delay."""
    return late_reading_audit(Tables(spark, tables_dir).hvac_readings)


def orphan_hvac_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose building is not listed, per BuildingID, with first and last reading time."""
    t = Tables(spark, tables_dir)
    return orphan_readings(t.buildings, t.hvac_readings)
