"""Reading plain text files as numbered lines.

``read_lines`` turns text files into the ``(file_name, line_no, line)`` shape
that the text reports and the feed loaders take.  Spark's text source splits
large files into blocks that are read in parallel, so the line number has to
be rebuilt: each row gets a position inside its block from
``monotonically_increasing_id`` (consecutive within one partition), and each
block gets the number of lines of the blocks before it in the same file from
a small per-block count table.  Only that small table is shuffled, so a
single huge file does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_unnumbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_name`` and ``line`` of the text files at ``paths``, in one scan without a shuffle."""
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def read_lines(spark: SparkSession, paths: str | list[str], line_end: str | None = None) -> DataFrame:
    """One row per line of the text files at ``paths``, blank lines included.

    Columns: ``file_name`` (the file's full path), ``line_no`` (1-based within
    the file) and ``line`` (without its line break).  By default a line feed,
    a carriage return or both end a line; ``line_end`` names another end.
    """
    reader = spark.read if line_end is None else spark.read.option("lineSep", line_end)
    raw = (
        reader.text(paths)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    blocks = raw.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("block_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn(
        "lines_before", F.coalesce(F.sum("block_lines").over(earlier), F.lit(0))
    )
    return raw.join(blocks, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("row_id") - F.col("first_row_id") + F.col("lines_before") + 1).alias("line_no"),
        "line",
    )


def read_feed_files(spark: SparkSession, paths: str | list[str], feed: str, line_end: str | None = None) -> DataFrame:
    """Raw lines of one feed's files, tagged with the feed name."""
    return read_lines(spark, paths, line_end).select(F.lit(feed).alias("feed"), "file_name", "line_no", "line")


def read_delimited(spark: SparkSession, paths: str | list[str], columns: tuple[str, ...]):
    """Headerless comma files as named string columns, with rejected lines set aside.

    Returns a ``Loaded`` pair; see ``tabulon.sources.feeds.load_headerless``.
    """
    from tabulon.sources.feeds import load_headerless

    return load_headerless(read_lines(spark, paths), columns)


def read_with_header(spark: SparkSession, paths: str | list[str], columns: tuple[str, ...]):
    """Comma files whose first line names the columns; every copy of the header is dropped.

    Returns a ``Loaded`` pair; see ``tabulon.sources.feeds.load_with_header``.
    """
    from tabulon.sources.feeds import load_with_header

    return load_with_header(read_lines(spark, paths), columns)


def read_csv_typed(spark: SparkSession, paths: str | list[str], columns: tuple[tuple[str, str], ...]):
    """CSV files with a header, loaded into typed columns; bad lines set aside.

    Returns a ``Loaded`` pair; see ``tabulon.sources.csv_feed.load_csv_with_header``.
    """
    from tabulon.sources.csv_feed import load_csv_with_header

    return load_csv_with_header(read_lines(spark, paths), columns)


def infer_csv_types(spark: SparkSession, paths: str | list[str], feed: str = "csv") -> DataFrame:
    """Column names and the narrowest types of CSV files with a header (one row per column)."""
    from tabulon.sources.csv_feed import infer_column_types

    return infer_column_types(read_feed_files(spark, paths, feed))
