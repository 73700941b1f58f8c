"""Repeatable pseudo-random draws.

A draw is a hash of (seed, purpose, row key), so the same inputs give the same
value on any number of partitions or executors, unlike ``rand(seed)`` whose
stream depends on how rows are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_index(seed: int, purpose: str, key: Column, k: Column | int) -> Column:
    """A uniform integer in ``[0, k)`` for each row, fixed by seed, purpose and key."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), key)
    return F.pmod(h, k if isinstance(k, Column) else F.lit(int(k)))


def draw_from(seed: int, purpose: str, key: Column, values: Sequence[str]) -> Column:
    """A uniform pick from a fixed list of values."""
    if not values:
        raise ValueError("cannot draw from an empty list")
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (draw_index(seed, purpose, key, len(values)) + 1).cast("int"))
