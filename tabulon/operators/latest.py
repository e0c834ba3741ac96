"""Keeping the latest version of each keyed record.

Readings are resent and corrected, so several rows can share one key.  The
latest version per key is taken with a ``max`` over a struct whose first
fields are the ordering columns: structs compare field by field with nulls
lowest, and ``max`` is a plain aggregate with a partial step on the map side.
A key with very many versions is therefore reduced inside each task before
the shuffle, and no key's rows ever have to meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is greatest in ``order``.

    ``order`` lists columns compared in turn, nulls lowest.  The remaining
    columns follow as tie-breakers, so the result does not depend on the
    input order or on how it was split into batches.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]
    ).select(*df.columns)


def merge_latest(
    target: DataFrame | None, updates: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge ``updates`` into ``target``, keeping the latest version of each key.

    The merge is idempotent and order-free: merging the same rows again, in
    any order or in any split into batches, gives the same table.
    """
    combined = updates if target is None else target.unionByName(updates)
    return latest_per_key(combined, keys, order)
