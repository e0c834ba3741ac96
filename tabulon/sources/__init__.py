"""Sources and sinks: raw tables, text files, feed parsers and table writers."""

from tabulon.sources.catalog import register_functions, register_tables, register_view
from tabulon.sources.csv_feed import csv_fields, infer_column_types, load_csv_with_header
from tabulon.sources.feeds import (
    Loaded,
    load_feed,
    load_headerless,
    load_with_header,
    parse_fixed_width,
    split_fields,
)
from tabulon.sources.lines import (
    infer_csv_types,
    read_csv_typed,
    read_delimited,
    read_feed_files,
    read_lines,
    read_with_header,
)
from tabulon.sources.merge_table import MergeTable
from tabulon.sources.sinks import VersionedTable, schema_report, write_table
from tabulon.sources.tables import REPORT_TABLES, Tables, read_table, table_path

__all__ = [
    "REPORT_TABLES",
    "Loaded",
    "MergeTable",
    "Tables",
    "VersionedTable",
    "csv_fields",
    "infer_column_types",
    "infer_csv_types",
    "load_csv_with_header",
    "load_feed",
    "load_headerless",
    "load_with_header",
    "parse_fixed_width",
    "read_csv_typed",
    "read_delimited",
    "read_feed_files",
    "read_lines",
    "read_table",
    "read_with_header",
    "register_functions",
    "register_tables",
    "register_view",
    "schema_report",
    "split_fields",
    "table_path",
    "write_table",
]
