"""Quick looks at a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None, rank: str | None = None) -> DataFrame:
    """The first ``n`` rows.

    Without ``order_by`` the rows are any ``n`` rows of ``df`` (a plain limit,
    no sort).  With ``order_by`` the rows are the first ``n`` in ascending
    order, NULLs first; the optimizer turns sort-then-limit into a per-task
    top-n, so nothing is fully sorted.  ``rank`` adds a 1-based position.
    """
    if not order_by:
        return df.limit(n)
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*keys).limit(n)
    if rank is None:
        return top
    numbered = top.withColumn(rank, F.row_number().over(Window.orderBy(*keys)).cast("int"))
    return numbered.select(rank, *df.columns)
