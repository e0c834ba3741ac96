"""Rebuilding the source tables from the delivered text and CSV files in one run.

Every feed has its own folder of files and its own rules for a line that can be
loaded.  The loaded records of each feed become a table; the lines that were
turned away go to one quarantine table with their feed, file and reason.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.plans.common import finish
from tabulon.sources.csv_feed import BUILDING_COLUMNS, READING_COLUMNS, load_csv_with_header
from tabulon.sources.feeds import HEADERLESS_COLUMNS, Loaded, load_headerless, load_with_header
from tabulon.sources.lines import read_feed_files

# How the lines of each feed are loaded, and the table that its records become.
FEEDS: dict[str, tuple[str, Callable[[DataFrame], Loaded]]] = {
    "students": ("student_marks", partial(load_headerless, columns=HEADERLESS_COLUMNS["students"])),
    "users": ("travellers", partial(load_headerless, columns=HEADERLESS_COLUMNS["users"])),
    "transport": ("fares", partial(load_headerless, columns=HEADERLESS_COLUMNS["transport"])),
    "holidays": ("trips", partial(load_headerless, columns=HEADERLESS_COLUMNS["holidays"])),
    "sports": ("medal_records", load_with_header),
    "buildings_csv": ("buildings", partial(load_csv_with_header, columns=BUILDING_COLUMNS)),
    "hvac_csv": ("hvac_readings", partial(load_csv_with_header, columns=READING_COLUMNS)),
}


def refresh_tables(spark: SparkSession, paths: Mapping[str, str], output_dir: str) -> DataFrame:
    """Load the files of every feed into ``output_dir`` and report on each feed.

    ``paths`` gives the files of each feed in ``FEEDS``, as a folder or a
    pattern.  A line ends at a line feed; a carriage return before it belongs
    to the line, and the loaders remove it.  Returns ``feed, file_count,
    line_count, loaded_rows``: the files with a line, all their lines, and the
    records loaded from them, counted in the written table.
    """
    reports, rejected = [], []
    for feed, path in paths.items():
        table, load = FEEDS[feed]
        lines = read_feed_files(spark, path, feed, line_end="\n")
        loaded = load(lines)
        written = finish(loaded.accepted, output_dir, table)
        rejected.append(loaded.rejected)
        files = lines.groupBy("file_name").agg(F.count("*").alias("lines"))
        counts = files.agg(F.count("*").alias("file_count"), F.coalesce(F.sum("lines"), F.lit(0)).alias("line_count"))
        rows = written.agg(F.count("*").alias("loaded_rows"))
        reports.append(counts.join(rows).select(F.lit(feed).alias("feed"), "file_count", "line_count", "loaded_rows"))
    finish(reduce(DataFrame.unionByName, rejected), output_dir, "quarantine")
    return reduce(DataFrame.unionByName, reports)
