"""Ordering, top-k and top-k-per-group.

``top_rows`` is a global ``ORDER BY ... LIMIT k``, which Spark runs as a
``TakeOrderedAndProject``: every task keeps its own k best rows and only those
reach the final merge, so no full sort happens.  ``top_per_group`` numbers
rows with ``row_number`` and keeps the first k; Spark puts a per-group limit
before the shuffle, so a group holding a large share of the rows sends only
its k best rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, which must be a total order."""
    return df.orderBy(*order).limit(k)


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int = 1,
    rank_name: str | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``; ranks 1, 2, 3 without gaps.

    ``order`` must break all ties within a group so that the result is fixed.
    When ``rank_name`` is given the rank is kept as an int column.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") <= k)
    if rank_name:
        return ranked.withColumnRenamed("_rank", rank_name).withColumn(
            rank_name, F.col(rank_name).cast("int")
        )
    return ranked.drop("_rank")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``df`` in a total order over all its columns, nulls first.

    A quick look that is the same on every run, planned as a per-task top-n.
    """
    return top_rows(df, [F.asc_nulls_first(c) for c in df.columns], n)
