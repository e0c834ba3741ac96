"""Reports straight from the raw feeds: load the lines, set bad ones aside, report.

These jobs run the whole way from raw feed lines to a report, as a team
would when the only input is the files as delivered: the headerless student
and travel feeds, the sports files with their own headers, and the building
and sensor CSV files.  Each uses the loaders of ``tabulon.sources`` and the
report functions of the other modules, so the rules are the same as when the
reports run on prepared tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.plans.feeds import LOAD_HOLIDAY_FEED_SQL, LOAD_STUDENT_FEED_SQL
from tabulon.plans.sensors import deviations_by_country
from tabulon.plans.sports import medal_reports
from tabulon.plans.students import STUDENT_GRADE_REPORTS_SQL, grade_reports
from tabulon.plans.travel import AIR_ROUTE_REVENUE_SQL, air_route_revenue
from tabulon.sources.csv_feed import BUILDING_COLUMNS, READING_COLUMNS, load_csv_with_header
from tabulon.sources.feeds import HEADERLESS_COLUMNS, load_feed, load_with_header
from tabulon.sources.tables import Tables

# Reference SQL (DuckDB): the five grade reports over the students feed.
STUDENT_FEED_GRADE_REPORTS_SQL = f"""
WITH student_marks AS (SELECT name, subject, grade, marks, age FROM ({LOAD_STUDENT_FEED_SQL}))
SELECT * FROM ({STUDENT_GRADE_REPORTS_SQL})
"""

# Reference SQL (DuckDB): airplane route revenue over the holidays and transport feeds.
HOLIDAY_FEED_AIR_ROUTE_REVENUE_SQL = f"""
WITH trips AS (SELECT id, source, destination, transport_mode, distance, year FROM ({LOAD_HOLIDAY_FEED_SQL})),
fares AS (
  SELECT f[1] AS transport_mode, f[2] AS cost_per_unit
  FROM (SELECT CASE WHEN l = '' THEN [''] WHEN rtrim(l, ',') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(l, ','), ',') END AS f
        FROM (SELECT regexp_replace(line, '\\r$', '') AS l FROM feed_lines WHERE feed = 'transport'))
  WHERE len(f) >= 2)
SELECT * FROM ({AIR_ROUTE_REVENUE_SQL})
"""


def feed_lines_of(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return Tables(spark, tables_dir).feed_lines.where(F.col("feed") == feed)


def student_feed_grade_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five grouped student reports over the records loaded from the raw students feed."""
    students = load_feed(feed_lines_of(spark, tables_dir, "students"), "students").accepted
    return grade_reports(students.select(*HEADERLESS_COLUMNS["students"]))


def holiday_feed_air_route_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airplane revenue per route and year over trips and fares loaded from the raw feeds."""
    lines = Tables(spark, tables_dir).feed_lines
    trips = load_feed(lines, "holidays").accepted.select(*HEADERLESS_COLUMNS["holidays"])
    fares = load_feed(lines, "transport").accepted.select(*HEADERLESS_COLUMNS["transport"])
    return air_route_revenue(trips, fares)


def sports_feed_medal_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold per year and USA silver per sport over the records loaded from the raw sports files."""
    return medal_reports(load_with_header(feed_lines_of(spark, tables_dir, "sports")).accepted)


def csv_feed_temperature_deviations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged readings per building country over the building and sensor CSV files."""
    buildings = load_csv_with_header(feed_lines_of(spark, tables_dir, "buildings_csv"), BUILDING_COLUMNS).accepted
    readings = load_csv_with_header(feed_lines_of(spark, tables_dir, "hvac_csv"), READING_COLUMNS).accepted
    return deviations_by_country(buildings, readings)

