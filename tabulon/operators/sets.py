"""Set operations on whole rows.

``common_rows`` is SQL ``INTERSECT``: distinct rows found in both inputs,
matched by position, with null equal to null; Spark plans it as a null-safe
semi-join after a distinct, so neither side is collected.  ``has_common_rows``
tests for an empty intersection lazily: it stops at the first common row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both ``a`` and ``b`` (columns matched by position)."""
    return a.intersect(b)


def has_common_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row with one boolean, ``has_common``: whether ``a`` and ``b`` share a row."""
    return common_rows(a, b).limit(1).agg((F.count(F.lit(1)) > 0).alias("has_common"))
