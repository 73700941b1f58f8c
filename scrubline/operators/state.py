"""Latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """For each ``key``, the row with the greatest ``order_cols`` tuple.

    ``max`` over a struct compares field by field and is combined map-side
    before the shuffle, so a key holding a third of all rows still costs one
    partial aggregate per task.  The result is the same for any order or
    repetition of the input, which makes merges idempotent.
    """
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in value_cols])
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in value_cols], *[F.col(f"_best.{c}").alias(c) for c in order_cols])


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str, order_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into a keyed ``current`` table, newest row winning."""
    cols = [key, *value_cols, *order_cols]
    rows = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    return latest_per_key(rows, key, order_cols, value_cols)
