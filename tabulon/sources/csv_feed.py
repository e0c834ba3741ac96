"""Reading CSV files that arrive as raw lines with a header.

The building and sensor feeds are real CSV: double quotes enclose a field
that may hold a comma, and ``""`` inside quotes is one quote.  Each file's
first line is its header and names the columns, so the loaders map fields by
the position their name has in that file's header.  Fields are split inside
the JVM in one pass over the line (a comma counts when an even number of
quotes follows it), which keeps the field count (needed to reject short
lines) that ``from_csv`` would hide by padding with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN
from tabulon.sources.feeds import Loaded, _rejected, attach_headers
from tabulon.functions.text import clean_line

# Text layout of the timestamps in the sensor feed: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"

# Columns of the building CSV feed and their types.
BUILDING_COLUMNS = (
    ("BuildingID", "bigint"),
    ("BuildingMgr", "string"),
    ("BuildingAge", "int"),
    ("HVACproduct", "string"),
    ("Country", "string"),
)

# Columns of the sensor CSV feed and their types.
READING_COLUMNS = (
    ("reading_id", "bigint"),
    ("BuildingID", "bigint"),
    ("ReadingTime", "timestamp"),
    ("SystemID", "int"),
    ("SystemAge", "int"),
    ("TargetTemp", "int"),
    ("ActualTemp", "int"),
)


def csv_fields(line: Column | str) -> Column:
    """Fields of one CSV line, unquoted; an empty line gives one empty field.

    The line is split at commas outside quotes, keeping empty fields at both
    ends, and each quoted field loses its quotes and has ``""`` read as ``"``.
    Commas inside quotes are set aside as line breaks, which a line cannot
    hold, so the work grows with the length of the line.
    """
    pieces = F.split(line if isinstance(line, Column) else F.col(line), '"', -1)
    # Pieces lie inside and outside quotes in turn, and the last one lies outside.
    from_end = F.reverse(pieces)
    aside = F.transform(from_end, lambda x, i: F.when(i % 2 == 1, F.translate(x, ",", "\n")).otherwise(x))
    raw = F.split(F.array_join(F.reverse(aside), '"'), ",", -1)
    return F.transform(
        F.transform(raw, lambda x: F.translate(x, "\n", ",")),
        lambda x: F.when(
            x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
            F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )


def typed_value(text: Column, data_type: str) -> Column:
    """``text`` read as ``data_type``; surrounding spaces are ignored, bad text gives null."""
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        return F.when(text.rlike(INTEGER_PATTERN), F.regexp_extract(text, INTEGER_PATTERN, 1).try_cast(data_type))
    if data_type == "double":
        return F.when(text.rlike(NUMBER_PATTERN), F.regexp_extract(text, NUMBER_PATTERN, 1).try_cast("double"))
    if data_type == "timestamp":
        return F.when(F.trim(text).rlike(TIMESTAMP_PATTERN), F.trim(text).try_cast("timestamp_ntz"))
    raise ValueError(f"unsupported type {data_type}")


def load_csv_with_header(lines: DataFrame, columns: tuple[tuple[str, str], ...]) -> Loaded:
    """Load CSV lines into typed columns named by each file's header.

    One trailing carriage return and a leading byte-order mark are ignored
    and blank lines are skipped.  Line 1 of each file is its header; other
    lines equal to it are rejected, and so are those of a file without a line 1.  A missing or empty field is null.  A
    line with fewer fields than the header, or with a non-empty typed field
    that cannot be read as its type, is rejected.  Text fields stay untrimmed.
    """
    df = attach_headers(lines, clean_line("line")).where((F.col("text") != "") & (F.col("line_no") != 1))
    header_fields = csv_fields(F.col("header"))
    fields = csv_fields(F.col("text"))
    df = df.select("*", fields.alias("_fields"), F.size(header_fields).alias("_width"),
                   *[F.array_position(header_fields, name).cast("int").alias(f"_pos_{name}")
                     for name, _ in columns])
    values, problems = [], []
    for name, data_type in columns:
        pos = F.col(f"_pos_{name}")
        raw = F.when(pos > 0, F.try_element_at("_fields", pos))
        present = F.when(F.trim(raw) != "", raw) if data_type != "string" else F.when(raw != "", raw)
        value = typed_value(present, data_type)
        values.append(value.alias(name))
        if data_type != "string":
            problems.append(present.isNotNull() & value.isNull())
    headless = F.col("header").isNull()
    is_header = F.coalesce(F.col("text") == F.col("header"), F.lit(False))
    short = headless | (F.size("_fields") < F.col("_width"))
    bad_value = F.lit(False)
    for p in problems:
        bad_value = bad_value | p
    df = df.select("*", is_header.alias("_is_header"), short.alias("_short"),
                   F.coalesce(bad_value, F.lit(False)).alias("_bad"))
    ok = ~F.col("_is_header") & ~F.col("_short") & ~F.col("_bad")
    accepted = df.where(ok).select("file_name", "line_no", *values)
    reason = (
        F.when(F.col("_is_header"), F.lit("repeated header"))
        .when(headless, F.lit("file without a header"))
        .when(F.col("_short"), F.lit("short"))
        .otherwise(F.lit("unreadable value"))
    )
    return Loaded(accepted, _rejected(df.where(~ok), reason))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Column names and inferred types of CSV feeds, per feed and header column.

    Line 1 of each file is its header; every other non-blank line is data,
    repeated header lines included.  ``data_type`` is the narrowest of
    ``int``, ``bigint``, ``double``, ``timestamp`` and ``string`` that every
    non-empty value of the column fits, over all the feed's files; a column
    without any non-empty value is ``string``.  Names come from the header of
    the feed's first file in name order.
    """
    cleaned = lines.select("feed", "file_name", "line_no", clean_line("line").alias("text"))
    headers = (
        cleaned.where(F.col("line_no") == 1)
        .groupBy("feed")
        .agg(F.min_by("text", "file_name").alias("header"))
        .select("feed", F.posexplode(csv_fields(F.col("header"))).alias("pos0", "column_name"))
    )
    values = (
        cleaned.where((F.col("line_no") != 1) & (F.col("text") != ""))
        .select("feed", F.posexplode(csv_fields(F.col("text"))).alias("pos0", "value"))
        .where(F.col("value") != "")
    )

    def share_not(fits: Column) -> Column:
        return F.sum(F.when(fits, 0).otherwise(1))

    stats = values.groupBy("feed", "pos0").agg(
        F.count(F.lit(1)).alias("n"),
        share_not(typed_value(F.col("value"), "int").isNotNull()).alias("not_int"),
        share_not(typed_value(F.col("value"), "bigint").isNotNull()).alias("not_bigint"),
        share_not(typed_value(F.col("value"), "double").isNotNull()).alias("not_double"),
        share_not(typed_value(F.col("value"), "timestamp").isNotNull()).alias("not_ts"),
    )
    data_type = (
        F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit("string"))
        .when(F.col("not_int") == 0, F.lit("int"))
        .when(F.col("not_bigint") == 0, F.lit("bigint"))
        .when(F.col("not_double") == 0, F.lit("double"))
        .when(F.col("not_ts") == 0, F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )
    return headers.join(stats, ["feed", "pos0"], "left").select(
        "feed",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "column_name",
        data_type.alias("data_type"),
        F.lit(True).alias("nullable"),
    )
