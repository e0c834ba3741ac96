"""Reading numbers that were stored as text.

The delimited feeds keep every measure as a string, and nothing is cleaned:
marks such as ``'55.0'``, ``' 72'``, ``'1e2'``, ``'n/a'`` or ``''`` occur side by
side.  The reports read a measure leniently: text that, with surrounding white
space removed, is a decimal or scientific number becomes a double, and all
other text becomes null, which aggregates skip.  The pattern is explicit so
that Spark-only spellings such as ``'NaN'``, ``'Infinity'`` or ``'1d'`` are not
taken for numbers, and so that the result does not depend on ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.columns import as_column

# A decimal or scientific number, with optional surrounding white space.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# A whole number, with optional surrounding white space.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def is_readable_number(text: Column | str) -> Column:
    """True when ``text`` reads as a number, false for other text, null for null."""
    return as_column(text).rlike(NUMBER_PATTERN)


def read_number(text: Column | str) -> Column:
    """The number held in ``text`` as a double, or null when it is not one."""
    text = as_column(text)
    return F.when(
        text.rlike(NUMBER_PATTERN), F.regexp_extract(text, NUMBER_PATTERN, 1).try_cast("double")
    )


def read_integer(text: Column | str, data_type: str = "int") -> Column:
    """The whole number held in ``text`` as ``data_type``, or null.

    Text with a fraction (``'32.0'``) or outside the type's range is not an
    integer and gives null.
    """
    text = as_column(text)
    return F.when(
        text.rlike(INTEGER_PATTERN), F.regexp_extract(text, INTEGER_PATTERN, 1).try_cast(data_type)
    )


def exact_difference(a: Column | str, b: Column | str) -> Column:
    """``a - b`` widened to bigint first, so that int inputs never overflow."""
    return as_column(a).cast("bigint") - as_column(b).cast("bigint")
