"""Loading and auditing the raw feeds.

The feeds arrive as raw lines (``feed_lines``: feed, file name, line number,
line).  These jobs turn them into tables and set aside what cannot be
parsed, and they audit the lines and the measures stored as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.numbers import is_readable_number
from tabulon.functions.text import clean_line
from tabulon.plans.common import finish
from tabulon.sources.csv_feed import (
    BUILDING_COLUMNS,
    READING_COLUMNS,
    infer_column_types,
    load_csv_with_header,
)
from tabulon.sources.feeds import (
    HEADERLESS_WIDTHS,
    Loaded,
    attach_headers,
    load_feed,
    load_with_header,
    parse_fixed_width,
    split_fields,
)
from tabulon.sources.tables import Tables

# Feeds whose first line names the columns.
HEADER_FEEDS = ("sports", "buildings_csv", "hvac_csv")

# Text columns that the reports read as numbers, per table.
MEASURE_COLUMNS = (
    ("student_marks", "marks"),
    ("student_marks", "age"),
    ("travellers", "age"),
    ("trips", "distance"),
    ("trips", "year"),
    ("fares", "cost_per_unit"),
    ("medal_records", "age"),
)

_SPLIT_SQL = (
    "CASE WHEN {x} = '' THEN [''] WHEN rtrim({x}, ',') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({x}, ','), ',') END"
)

# Reference SQL (DuckDB): the headerless feeds split into fixed-width records.
PARSE_HEADERLESS_FEEDS_SQL = f"""
WITH w AS (SELECT * FROM (VALUES ('students', 5), ('users', 3), ('transport', 2), ('holidays', 6)) v(feed, width)),
s AS (SELECT f.feed, f.file_name, f.line_no, w.width,
             {_SPLIT_SQL.format(x="regexp_replace(f.line, '\\r$', '')")} AS fields
      FROM feed_lines f JOIN w ON f.feed = w.feed)
SELECT feed, file_name, line_no,
       CASE WHEN len(fields) >= width THEN 'ok' ELSE 'short' END AS status,
       CASE WHEN len(fields) >= width THEN fields[1:width] END AS fields
FROM s
"""

# Reference SQL (DuckDB): the students feed as named columns.
LOAD_STUDENT_FEED_SQL = f"""
WITH s AS (SELECT file_name, line_no, {_SPLIT_SQL.format(x="regexp_replace(line, '\\r$', '')")} AS f
           FROM feed_lines WHERE feed = 'students')
SELECT file_name, line_no, f[1] AS name, f[2] AS subject, f[3] AS grade, f[4] AS marks, f[5] AS age
FROM s WHERE len(f) >= 5
"""

# Reference SQL (DuckDB): the holidays feed as trip columns.
LOAD_HOLIDAY_FEED_SQL = f"""
WITH s AS (SELECT file_name, line_no, {_SPLIT_SQL.format(x="regexp_replace(line, '\\r$', '')")} AS f
           FROM feed_lines WHERE feed = 'holidays')
SELECT file_name, line_no, f[1] AS id, f[2] AS source, f[3] AS destination, f[4] AS transport_mode,
       f[5] AS distance, f[6] AS year
FROM s WHERE len(f) >= 6
"""

# Reference SQL (DuckDB): per-file line audit.
FEED_LINE_AUDIT_SQL = f"""
WITH c AS (SELECT feed, file_name, line_no,
                  regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '') AS t FROM feed_lines),
h AS (SELECT file_name, t AS header FROM c WHERE line_no = 1),
x AS (SELECT c.*, h.header,
             coalesce(CASE WHEN c.feed IN ('sports', 'buildings_csv', 'hvac_csv')
                  THEN len({_SPLIT_SQL.format(x='h.header')})
                  ELSE CASE c.feed WHEN 'students' THEN 5 WHEN 'users' THEN 3 WHEN 'transport' THEN 2
                                   WHEN 'holidays' THEN 6 END END, 0) AS width,
             len({_SPLIT_SQL.format(x='c.t')}) AS n,
             c.feed IN ('sports', 'buildings_csv', 'hvac_csv') AND c.t <> '' AND c.t = h.header AS is_header
      FROM c LEFT JOIN h ON c.file_name = h.file_name)
SELECT feed, file_name, count(*) AS total_lines,
       count(*) FILTER (WHERE t = '') AS blank_lines,
       count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE t <> '' AND NOT is_header AND n < width) AS short_lines,
       count(*) FILTER (WHERE t <> '' AND NOT is_header AND n > width) AS extra_field_lines,
       count(*) FILTER (WHERE t <> '' AND NOT is_header AND n = width) AS ok_lines
FROM x GROUP BY feed, file_name
"""

_NUM_SQL = "regexp_matches({c}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')"

# Reference SQL (DuckDB): null, readable and unreadable counts of the measure columns.
UNREADABLE_MEASURE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_values, "
    f"count(*) FILTER (WHERE {_NUM_SQL.format(c=c)}) AS readable_values, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_NUM_SQL.format(c=c)}) AS unreadable_values "
    f"FROM {t}"
    for t, c in MEASURE_COLUMNS
)


def feed_line_audit(lines: DataFrame) -> DataFrame:
    """Per feed and file: total, blank, header, short, over-long and usable lines.

    Lines lose one trailing carriage return and one leading byte-order mark
    first.  The width of a headerless feed is fixed; for a header feed it is
    the number of names in the file's line 1, and lines equal to line 1 are
    header lines.  The five counts add up to the total (a header feed file
    without a line 1, or an unknown feed, has width 0, so its non-blank lines
    are over-long).
    """
    df = attach_headers(lines, clean_line("line"))
    widths = F.create_map(*[x for feed, w in HEADERLESS_WIDTHS.items() for x in (F.lit(feed), F.lit(w))])
    header_feed = F.col("feed").isin(*HEADER_FEEDS)
    # A header feed file without a line 1 has no names, and an unknown feed no width: both count as
    # width 0, so their non-blank lines are over-long and the five counts still add up.
    width = F.coalesce(
        F.when(header_feed, F.size(split_fields(F.col("header")))).otherwise(F.element_at(widths, F.col("feed"))),
        F.lit(0),
    )
    n = F.size(split_fields(F.col("text")))
    blank = F.col("text") == ""
    is_header = header_feed & ~blank & F.coalesce(F.col("text") == F.col("header"), F.lit(False))
    body = ~blank & ~is_header
    return df.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.count(F.when(is_header, 1)).alias("header_lines"),
        F.count(F.when(body & (n < width), 1)).alias("short_lines"),
        F.count(F.when(body & (n > width), 1)).alias("extra_field_lines"),
        F.count(F.when(body & (n == width), 1)).alias("ok_lines"),
    )


def measure_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """For each text column read as a number: rows, nulls, readable and unreadable values.

    Each table is scanned once: one aggregate counts all of its audited
    columns, and its single result row is turned into one row per column.
    """
    parts = []
    for table in dict.fromkeys(t for t, _ in MEASURE_COLUMNS):
        columns = [c for t, c in MEASURE_COLUMNS if t == table]
        counts = []
        for column in columns:
            c = F.col(column)
            counts += [
                F.count(F.when(c.isNull(), 1)).alias(f"{column}__null"),
                F.count(F.when(is_readable_number(c), 1)).alias(f"{column}__readable"),
                F.count(F.when(~is_readable_number(c), 1)).alias(f"{column}__unreadable"),
            ]
        row = tables[table].agg(F.count(F.lit(1)).alias("total_rows"), *counts)
        per_column = F.explode(F.array(*[
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(f"{column}__null").alias("null_values"),
                F.col(f"{column}__readable").alias("readable_values"),
                F.col(f"{column}__unreadable").alias("unreadable_values"),
            )
            for column in columns
        ])).alias("m")
        parts.append(row.select("total_rows", per_column).select(
            F.lit(table).alias("table_name"), "m.column_name", "total_rows",
            "m.null_values", "m.readable_values", "m.unreadable_values",
        ))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _write_loaded(loaded: Loaded, output_dir: str | None, table: str) -> DataFrame:
    if output_dir is not None:
        finish(loaded.rejected, output_dir, f"{table}_quarantine")
    return finish(loaded.accepted, output_dir, table)


# Jobs over a folder of raw tables -------------------------------------------------------


def parse_headerless_feeds_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The four headerless feeds as field arrays with a status.

    With ``output_dir`` the ok records of each feed are written as a table
    named after the feed, and the short lines to ``quarantine``.
    """
    parsed = parse_fixed_width(Tables(spark, tables_dir).feed_lines)
    if output_dir is not None:
        for feed in HEADERLESS_WIDTHS:
            finish(parsed.where((F.col("feed") == feed) & (F.col("status") == "ok")), output_dir, feed)
        finish(parsed.where(F.col("status") == "short").select("feed", "file_name", "line_no"),
               output_dir, "quarantine")
    return parsed


def load_student_feed_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The students feed as named string columns; rejected lines go to ``student_quarantine``."""
    return _write_loaded(load_feed(Tables(spark, tables_dir).feed_lines, "students"), output_dir, "student")


def load_holiday_feed_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The holidays feed as trip columns; rejected lines go to ``trips_quarantine``."""
    return _write_loaded(load_feed(Tables(spark, tables_dir).feed_lines, "holidays"), output_dir, "trips")


def load_sports_feed_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The sports files mapped by their headers; rejected lines go to ``medals_quarantine``."""
    lines = Tables(spark, tables_dir).feed_lines.where(F.col("feed") == "sports")
    return _write_loaded(load_with_header(lines), output_dir, "medals")


def infer_csv_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and inferred types of the building and sensor CSV feeds."""
    lines = Tables(spark, tables_dir).feed_lines.where(F.col("feed").isin("buildings_csv", "hvac_csv"))
    return infer_column_types(lines)


def feed_line_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and file: total, blank, header, short, over-long and usable lines."""
    return feed_line_audit(Tables(spark, tables_dir).feed_lines)


def csv_building_load_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed building rows from the building CSV feed; rejected lines go to ``buildings_quarantine``."""
    lines = Tables(spark, tables_dir).feed_lines.where(F.col("feed") == "buildings_csv")
    return _write_loaded(load_csv_with_header(lines, BUILDING_COLUMNS), output_dir, "buildings")


def csv_reading_load_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed reading rows from the sensor CSV feed; rejected lines go to ``readings_quarantine``."""
    lines = Tables(spark, tables_dir).feed_lines.where(F.col("feed") == "hvac_csv")
    return _write_loaded(load_csv_with_header(lines, READING_COLUMNS), output_dir, "readings")


def unreadable_measure_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each text column read as a number: rows, nulls, readable and unreadable values."""
    t = Tables(spark, tables_dir)
    return measure_audit({name: getattr(t, name) for name in {tb for tb, _ in MEASURE_COLUMNS}})
