"""Parsing raw lines of the comma-separated feeds.

The feeds arrive as raw lines ``(feed, file_name, line_no, line)``.  They are
not CSV: quotes mean nothing, an inner empty field stays ``''``, extra fields
are ignored, and empty fields at the end of a line are dropped before the
width is checked (the JVM ``String.split`` rules).  ``spark.read.csv`` would
honour quotes, turn empty fields into nulls and pad short lines, so the
feeds are split here with column expressions instead.

Every loader returns a ``Loaded`` pair: the accepted records, and the
rejected lines with a reason, for a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.text import clean_line, split_tokens

# Field counts of the headerless feeds.
HEADERLESS_WIDTHS = {"students": 5, "users": 3, "transport": 2, "holidays": 6}

# Column names of the headerless feeds, in file order.
HEADERLESS_COLUMNS = {
    "students": ("name", "subject", "grade", "marks", "age"),
    "users": ("id", "name", "age"),
    "transport": ("transport_mode", "cost_per_unit"),
    "holidays": ("id", "source", "destination", "transport_mode", "distance", "year"),
}

# Column names of a medal record; the sports files name them in their header.
SPORTS_COLUMNS = ("firstname", "lastname", "sports", "medal_type", "age", "year", "country")

@dataclass(frozen=True)
class Loaded:
    """Accepted records and rejected lines of one load."""

    accepted: DataFrame
    rejected: DataFrame


def split_fields(line: Column | str) -> Column:
    """Fields of a feed line: split at every comma with the JVM rules."""
    return split_tokens(line, ",")


def _rejected(df: DataFrame, reason: Column) -> DataFrame:
    return df.select(
        (F.col("feed") if "feed" in df.columns else F.lit(None).cast("string")).alias("feed"),
        "file_name",
        "line_no",
        F.col("line"),
        reason.alias("reason"),
    )


def parse_fixed_width(lines: DataFrame, widths: dict[str, int] | None = None) -> DataFrame:
    """Split lines of the headerless feeds into fixed-width field arrays.

    One row per input line of a feed named in ``widths``.  One trailing
    carriage return is removed first.  ``status`` is ``ok`` when the line has
    at least the feed's width in fields, else ``short`` (blank lines
    included); ``fields`` holds the first ``width`` fields of ok lines, uncut
    and untrimmed, and null for short ones.
    """
    widths = widths or HEADERLESS_WIDTHS
    width = F.element_at(
        F.create_map(*[x for feed, w in widths.items() for x in (F.lit(feed), F.lit(w))]),
        F.col("feed"),
    )
    fields = split_fields(clean_line("line", drop_bom=False))
    ok = F.size(fields) >= width
    return (
        lines.where(F.col("feed").isin(list(widths)))
        .select(
            "feed",
            "file_name",
            "line_no",
            F.when(ok, F.lit("ok")).otherwise(F.lit("short")).alias("status"),
            F.when(ok, F.slice(fields, 1, width)).alias("fields"),
        )
    )


def load_headerless(lines: DataFrame, columns: tuple[str, ...]) -> Loaded:
    """Load lines of one headerless feed into named string columns.

    A line with fewer fields than ``columns`` (blank lines included) is
    rejected; further fields are ignored.  Values are kept as text, untrimmed.
    """
    width = len(columns)
    parsed = lines.withColumn(
        "_fields", split_fields(clean_line("line", drop_bom=False))
    )
    ok = F.size("_fields") >= width
    accepted = parsed.where(ok).select(
        "file_name",
        "line_no",
        *[F.col("_fields")[i].alias(name) for i, name in enumerate(columns)],
    )
    rejected = _rejected(
        parsed.where(~ok),
        F.when(F.col("line") == "", F.lit("blank")).otherwise(F.lit("short")),
    )
    return Loaded(accepted, rejected)


def load_feed(lines: DataFrame, feed: str) -> Loaded:
    """Load one headerless feed (``students``, ``users``, ``transport`` or ``holidays``)."""
    return load_headerless(lines.where(F.col("feed") == feed), HEADERLESS_COLUMNS[feed])


def attach_headers(lines: DataFrame, text: Column) -> DataFrame:
    """Add each file's first line as ``header`` next to its cleaned ``text``.

    The headers are one short row per file.  The join lets adaptive execution
    broadcast them when they are small, and split a file that holds most of
    the lines when they are not.
    """
    cleaned = lines.withColumn("text", text)
    headers = cleaned.where(F.col("line_no") == 1).select("file_name", F.col("text").alias("header"))
    return cleaned.join(headers, "file_name", "left")


def load_with_header(lines: DataFrame, columns: tuple[str, ...] = SPORTS_COLUMNS) -> Loaded:
    """Load files whose first line names the columns, in any order.

    In each line one trailing carriage return and one leading byte-order
    mark are removed.  Every line equal to its file's header is dropped.
    Other lines are split at commas; a line with fewer fields than the
    header has names (a blank line included) is rejected, and so is every
    line of a file whose header lacks one of ``columns``.  Values are mapped
    by name and kept as untrimmed text.
    """
    df = attach_headers(lines, clean_line("line"))
    header_fields = split_fields(F.col("header"))
    positions = {name: F.array_position(header_fields, name) for name in columns}
    has_all = F.lit(True)
    for pos in positions.values():
        has_all = has_all & (pos > 0)
    df = df.where(F.col("header").isNull() | (F.col("text") != F.col("header"))).select(
        "*",
        split_fields(F.col("text")).alias("_fields"),
        F.size(header_fields).alias("_width"),
        F.coalesce(has_all, F.lit(False)).alias("_has_all"),
        *[pos.cast("int").alias(f"_pos_{name}") for name, pos in positions.items()],
    )
    ok = F.col("_has_all") & (F.size("_fields") >= F.col("_width")) & (F.col("text") != "")
    accepted = df.where(ok).select(
        "file_name",
        "line_no",
        *[F.try_element_at("_fields", F.col(f"_pos_{name}")).alias(name) for name in columns],
    )
    reason = (
        F.when(~F.col("_has_all"), F.lit("header lacks a column"))
        .when(F.col("text") == "", F.lit("blank"))
        .otherwise(F.lit("short"))
    )
    rejected = _rejected(df.where(~ok), reason)
    return Loaded(accepted, rejected)
