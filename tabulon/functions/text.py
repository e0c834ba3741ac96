"""Column expressions for splitting and cleaning raw text lines.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
expressions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.columns import as_column

# A byte-order mark as it appears at the start of a decoded text line.
BYTE_ORDER_MARK = "\ufeff"


def split_tokens(line: Column | str, sep: str) -> Column:
    """Split ``line`` at every ``sep`` with the JVM ``String.split`` rules.

    Consecutive separators give empty tokens and a leading separator gives an
    empty first token, but empty tokens at the end are dropped.  An empty line
    gives one empty token and a line made only of separators gives none.
    Spark's ``split`` keeps trailing empty tokens, so the trailing separators
    are trimmed first.  A null line gives a null array.
    """
    if len(sep) != 1:
        raise ValueError("split_tokens takes a one-character separator")
    line = as_column(line)
    trimmed = F.rtrim(line, F.lit(sep))
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, re.escape(sep), -1))
    )


def token_count(line: Column | str, sep: str) -> Column:
    """Number of tokens that ``split_tokens`` gives for ``line``, as a bigint."""
    return F.size(split_tokens(line, sep)).cast("bigint")


def strip_carriage_return(line: Column | str) -> Column:
    """Remove one trailing carriage return, as left by files with CRLF line ends."""
    return F.regexp_replace(as_column(line), "\r\\z", "")


def strip_byte_order_mark(line: Column | str) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(as_column(line), "\\A" + BYTE_ORDER_MARK, "")


def clean_line(line: Column | str, *, drop_bom: bool = True) -> Column:
    """Strip one trailing carriage return and, optionally, one leading byte-order mark."""
    cleaned = strip_carriage_return(line)
    return strip_byte_order_mark(cleaned) if drop_bom else cleaned


def strip(text: Column | str) -> Column:
    """``text`` without surrounding white space."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")
