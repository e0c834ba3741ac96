"""Loading the raw input tables.

The reports read nine raw tables stored as parquet, one ``<name>.parquet``
per table in one folder.  Parquet keeps the scans columnar: the reports
select only the columns they use, and Catalyst pushes their filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables the reports read, one parquet file or folder each.
REPORT_TABLES = (
    "text_lines",
    "feed_lines",
    "student_marks",
    "travellers",
    "fares",
    "trips",
    "medal_records",
    "buildings",
    "hvac_readings",
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir`` (a local path or a URI)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, d).trips``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in REPORT_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
