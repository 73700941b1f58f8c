"""Dated versions of keyed records.

A key can hold a third of all rows, so no window spans a whole key.  Rows are
cut into short blocks of time; windows run inside a block, and what passes from
one block to the next is carried by a table with one row per key and block,
whose size follows the time span, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 60


def changed_rows(df: DataFrame, key: str, order_cols: Sequence[str], value_cols: Sequence[str], block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Rows whose values differ from those of the key's row before them.

    ``order_cols`` starts with a timestamp.  NULL equals NULL.  The result is
    input for :func:`number_versions`, which reads it twice: store it first.
    """
    block = F.floor(F.unix_micros(order_cols[0]) / F.lit(block_seconds * 1_000_000))
    rows = df.select(key, *order_cols, F.struct(*value_cols).alias("_values"), block.alias("_block"))
    last = rows.groupBy(key, "_block").agg(F.max(F.struct(*order_cols, "_values")).alias("_last"))
    carried = F.lag("_last._values").over(Window.partitionBy(key).orderBy("_block"))
    last = last.select(key, "_block", carried.alias("_carried"))
    earlier = F.lag("_values").over(Window.partitionBy(key, "_block").orderBy(*order_cols))
    rows = rows.withColumn("_earlier", earlier).join(last, [key, "_block"])
    changed = rows.where(~F.col("_values").eqNullSafe(F.coalesce("_earlier", "_carried")))
    return changed.select(key, *order_cols, "_values", "_block")


def number_versions(changed: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """``key``, its values, ``version`` from 1, ``valid_from`` and ``valid_to`` (NULL for the last)."""
    time = order_cols[0]
    blocks = changed.groupBy(key, "_block").agg(F.count(F.lit(1)).alias("_n"), F.min(time).alias("_first"))
    along = Window.partitionBy(key).orderBy("_block")
    before = F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(key, "_block", F.coalesce(before, F.lit(0)).alias("_before"), F.lead("_first").over(along).alias("_next"))
    inside = Window.partitionBy(key, "_block").orderBy(*order_cols)
    rows = changed.withColumn("_at", F.row_number().over(inside)).withColumn("_until", F.lead(time).over(inside))
    return rows.join(blocks, [key, "_block"]).select(
        key,
        "_values.*",
        (F.col("_before") + F.col("_at")).cast("int").alias("version"),
        F.col(time).alias("valid_from"),
        F.coalesce("_until", "_next").alias("valid_to"),
    )
