"""Reports kept current as data streams in.

Each job takes a folder where new parquet files arrive, a working folder for
its checkpoint and output tables, and any static tables it joins.  It
processes what has arrived, then returns its current result read from its
output table.  Running it again later processes only the new files.

Aggregations keep their state per building (or per word, or per building
system) and join the static buildings table only to the per-building
results, so the state stays small and the join never sees raw readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulon.functions.text import split_tokens
from tabulon.operators.latest import merge_latest
from tabulon.plans.sensors import is_flagged
from tabulon.sources.feeds import HEADERLESS_COLUMNS, HEADERLESS_WIDTHS, parse_fixed_width
from tabulon.sources.sinks import VersionedTable
from tabulon.streaming.runner import arrivals, run_until_caught_up

# Lateness allowed for readings in the hourly stream, and the window length.
LATENESS = "2 hours"
WINDOW = "1 hour"


def _current(table: VersionedTable, spark: SparkSession, schema: str) -> DataFrame:
    """The newest version of ``table``, or an empty result before the first batch."""
    current = table.read()
    return current if current is not None else spark.createDataFrame([], schema)


def _as_instant(wall_clock: str) -> Column:
    """A stored wall-clock time (timestamp_ntz) as the instant with the same UTC reading.

    Watermarks need instants; taking the wall clock as UTC keeps hour
    windows on the stored hours whatever the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(wall_clock)))


def _as_wall_clock(instant: str) -> Column:
    """Inverse of ``_as_instant``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.col(instant)), epoch)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def country_deviations_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    buildings: DataFrame,
    work_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Running count of flagged readings per building country (``Country, OccurenceCount``).

    The stream keeps one count per building; after each batch the counts are
    joined with the buildings and the per-country totals replace the output.
    Late readings count like any other.
    """
    per_building = (
        arrivals(spark, source_dir, schema, files_per_batch)
        .where(is_flagged())
        .groupBy("BuildingID")
        .agg(F.count(F.lit(1)).alias("flagged"))
    )
    out = VersionedTable(spark, f"{work_dir}/country_deviations")
    located = buildings.select("BuildingID", "Country")

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = batch.join(located, "BuildingID").groupBy("Country").agg(
            F.sum("flagged").cast("bigint").alias("OccurenceCount")
        )
        out.commit(totals, batch_id)

    run_until_caught_up(per_building, f"{work_dir}/checkpoint", publish, "complete")
    return _current(out, spark, "Country string, OccurenceCount bigint")


def hourly_deviations_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    buildings: DataFrame,
    work_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Flagged readings per country and hour, emitted once each hour closes.

    Readings more than two hours later (in measurement time) than the latest
    reading seen are dropped.  Counts are kept per building and hour; when an
    hour closes, all its buildings are emitted together, joined with the
    buildings and appended to the output per country and hour.
    """
    per_building_hour = (
        arrivals(spark, source_dir, schema, files_per_batch)
        .where(is_flagged())
        .withColumn("event_time", _as_instant("ReadingTime"))
        .withWatermark("event_time", LATENESS)
        .groupBy("BuildingID", F.window("event_time", WINDOW).alias("hour"))
        .agg(F.count(F.lit(1)).alias("flagged"))
    )
    out = VersionedTable(spark, f"{work_dir}/hourly_deviations")
    located = buildings.select("BuildingID", "Country")

    def publish(batch: DataFrame, batch_id: int) -> None:
        closed = batch.join(located, "BuildingID").groupBy(
            "Country", _as_wall_clock("hour.start").alias("hour_start")
        ).agg(F.sum("flagged").cast("bigint").alias("flagged_count"))
        out.commit(closed, batch_id)

    run_until_caught_up(per_building_hour, f"{work_dir}/checkpoint", publish, "append")
    emitted = out.read_all()
    if emitted is None:
        return _empty(spark, "Country string, hour_start timestamp_ntz, flagged_count bigint")
    return emitted.select("Country", "hour_start", "flagged_count")


# Lateness allowed before a day of measurement is closed in the lateness stream.
DAY_LATENESS = "3 days"


def late_reading_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    work_dir: str,
    files_per_batch: int = 1,
    lateness: str = DAY_LATENESS,
) -> DataFrame:
    """Per day of measurement: readings, readings more than an hour late, and the largest delay.

    A day is emitted once, when the latest measurement time seen is more
    than ``lateness`` past its end; readings of a day already emitted are
    dropped.  State is one row per open day.
    """
    delay_us = F.timestamp_diff("MICROSECOND", F.col("ReadingTime"), F.col("ReceivedAt"))
    per_day = (
        arrivals(spark, source_dir, schema, files_per_batch)
        .withColumn("event_time", _as_instant("ReadingTime"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.count(F.when(delay_us > 3_600_000_000, 1)).alias("late_count"),
            F.max(F.floor(delay_us / 1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )
    out = VersionedTable(spark, f"{work_dir}/late_readings")

    def publish(batch: DataFrame, batch_id: int) -> None:
        out.commit(batch.select(
            F.to_date(_as_wall_clock("day.start")).alias("reading_date"),
            "reading_count", "late_count", "max_delay_seconds",
        ), batch_id)

    run_until_caught_up(per_day, f"{work_dir}/checkpoint", publish, "append")
    emitted = out.read_all()
    if emitted is None:
        return _empty(spark, "reading_date date, reading_count bigint, late_count bigint, max_delay_seconds bigint")
    return emitted


def word_frequencies_stream(
    spark: SparkSession, source_dir: str, schema: StructType, work_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Word frequencies of streamed text lines (``word, word_count``), split at single spaces."""
    counts = (
        arrivals(spark, source_dir, schema, files_per_batch)
        .select(F.explode(split_tokens("line", " ")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )
    out = VersionedTable(spark, f"{work_dir}/word_frequencies")

    def publish(batch: DataFrame, batch_id: int) -> None:
        out.commit(batch, batch_id)

    run_until_caught_up(counts, f"{work_dir}/checkpoint", publish, "complete")
    return _current(out, spark, "word string, word_count bigint")


# Reference SQL (DuckDB): the latest measured reading per building system.
LATEST_BUILDING_STATE_SQL = """
SELECT BuildingID, SystemID, reading_id, ReadingTime, ReceivedAt, TargetTemp, ActualTemp
FROM (SELECT *, row_number() OVER (PARTITION BY BuildingID, SystemID
        ORDER BY ReadingTime DESC, ReceivedAt DESC, reading_id DESC, ActualTemp DESC NULLS LAST,
                 TargetTemp DESC NULLS LAST) AS rn
      FROM hvac_readings)
WHERE rn = 1
"""

# Reference SQL (DuckDB): ok and short lines per headerless feed.
FEED_QUARANTINE_COUNTS_SQL = """
WITH w AS (SELECT * FROM (VALUES ('students', 5), ('users', 3), ('transport', 2), ('holidays', 6)) v(feed, width)),
s AS (SELECT f.feed, w.width, regexp_replace(f.line, '\r$', '') AS l FROM feed_lines f JOIN w ON f.feed = w.feed),
n AS (SELECT feed, width,
             len(CASE WHEN l = '' THEN [''] WHEN rtrim(l, ',') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(l, ','), ',') END) AS k FROM s)
SELECT feed, count(*) FILTER (WHERE k >= width) AS ok_lines, count(*) FILTER (WHERE k < width) AS short_lines
FROM n GROUP BY feed
"""

# Columns of the building state table, and the order that picks the latest reading.
STATE_KEYS = ("BuildingID", "SystemID")
STATE_ORDER = ("ReadingTime", "ReceivedAt", "reading_id", "ActualTemp")
STATE_COLUMNS = ("BuildingID", "SystemID", "reading_id", "ReadingTime", "ReceivedAt", "TargetTemp", "ActualTemp")


def latest_building_state_stream(
    spark: SparkSession, source_dir: str, schema: StructType, work_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Latest measured reading per building system, late readings included.

    The latest is the greatest ReadingTime, then ReceivedAt, reading_id and
    ActualTemp (null lowest).  The stream keeps that reading per system as
    state and upserts the systems it changed into the state table after
    each batch.
    """
    order = list(STATE_ORDER)
    rest = [c for c in STATE_COLUMNS if c not in STATE_KEYS and c not in order]
    latest = (
        arrivals(spark, source_dir, schema, files_per_batch)
        .groupBy(*STATE_KEYS)
        .agg(F.max(F.struct(*order, *rest)).alias("best"))
        .select(*STATE_KEYS, *[F.col(f"best.{c}").alias(c) for c in order + rest])
        .select(*STATE_COLUMNS)
    )
    out = VersionedTable(spark, f"{work_dir}/building_state")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merged = merge_latest(out.read_before(batch_id), batch, STATE_KEYS, STATE_ORDER)
        out.commit(merged.select(*STATE_COLUMNS), batch_id)

    run_until_caught_up(latest, f"{work_dir}/checkpoint", upsert, "update")
    return _current(
        out, spark, "BuildingID bigint, SystemID int, reading_id bigint, ReadingTime timestamp_ntz, "
               "ReceivedAt timestamp_ntz, TargetTemp int, ActualTemp int")


def feed_quarantine_stream(
    spark: SparkSession, source_dir: str, schema: StructType, work_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Validate streamed feed lines: ok lines go to their feed's table, short lines to quarantine.

    Each feed has a table of its own name, with its columns.  Returns the lines
    seen so far per headerless feed (``feed, ok_lines, short_lines``), counted
    from the output tables.
    """
    parsed = arrivals(spark, source_dir, schema, files_per_batch).where(
        F.col("feed").isin(list(HEADERLESS_WIDTHS))
    )
    records = {feed: VersionedTable(spark, f"{work_dir}/{feed}") for feed in HEADERLESS_COLUMNS}
    quarantine = VersionedTable(spark, f"{work_dir}/quarantine")

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = parse_fixed_width(batch)
        for feed, columns in HEADERLESS_COLUMNS.items():
            ok = checked.where((F.col("feed") == feed) & (F.col("status") == "ok"))
            named = [F.col("fields")[i].alias(name) for i, name in enumerate(columns)]
            records[feed].commit(ok.select("file_name", "line_no", *named), batch_id)
        quarantine.commit(
            checked.where(F.col("status") == "short").select("feed", "file_name", "line_no"), batch_id
        )

    run_until_caught_up(parsed, f"{work_dir}/checkpoint", route, "append")
    parts = []
    for feed, table in records.items():
        rows = table.read_all()
        if rows is not None:
            parts.append(rows.select(F.lit(feed).alias("feed"), F.lit("ok").alias("status")))
    short = quarantine.read_all()
    if short is not None:
        parts.append(short.select("feed", F.lit("short").alias("status")))
    if not parts:
        return _empty(spark, "feed string, ok_lines bigint, short_lines bigint")
    seen = parts[0]
    for part in parts[1:]:
        seen = seen.unionByName(part)
    return seen.groupBy("feed").agg(
        F.count(F.when(F.col("status") == "ok", 1)).alias("ok_lines"),
        F.count(F.when(F.col("status") == "short", 1)).alias("short_lines"),
    )
