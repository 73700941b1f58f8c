"""Releases in which nobody stands out."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from random import SystemRandom

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_equal(left: Sequence[str], right: Sequence[str]) -> Column:
    """Join condition on pairs of columns, NULL equal to NULL."""
    return reduce(and_, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right, strict=True)])


def k_anonymous(df: DataFrame, place: Sequence[str], other: Sequence[str], id_col: str, k: int) -> DataFrame:
    """Rows of ``place`` and ``other`` columns, every combination shared by at least ``k`` ids.

    Rows of a rarer combination first lose their ``place``; those still in a
    combination of fewer than ``k`` ids are left out.  Repeated rows stay, ids
    do not.
    """
    cells = [*place, *other]
    at, to, held = ([f"{mark}{c}" for c in cells] for mark in ("_at_", "_to_", "_held_"))
    ids = df.select(*cells, id_col).distinct()
    counted = ids.groupBy(*[F.col(c).alias(a) for c, a in zip(cells, at)]).agg(F.count(F.lit(1)).alias("_ids"))
    common = F.col("_ids") >= k
    moves = counted.select(*at, *[(F.when(common, F.col(a)) if c in place else F.col(a)).alias(t) for c, a, t in zip(cells, at, to)])
    moved = ids.join(moves, all_equal(cells, at)).select(*[F.col(t).alias(h) for t, h in zip(to, held)], id_col).distinct()
    enough = moved.groupBy(*held).agg(F.count(F.lit(1)).alias("_ids")).where(common)
    allowed = moves.join(enough, all_equal(to, held), "left_semi")
    return df.select(*cells).join(allowed, all_equal(cells, at)).select(*[F.col(t).alias(c) for t, c in zip(to, cells)])


def coarsen_to_k(df: DataFrame, column: str, levels: Sequence[Column], id_col: str, k: int) -> DataFrame:
    """``df`` with each value of ``column`` only as coarse as ``k`` ids sharing it requires.

    ``levels`` are expressions of the column from fine to coarse, each a
    function of the one before or NULL.  A value takes the first level that at
    least ``k`` ids share among the values still open there; if none does, it
    becomes NULL.  Rows keep their number and all other columns.

    Each level counts the ids of what the finer ones left open, so only the
    first one meets all values.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    open_ids = df.where(F.col(column).isNotNull()).select(column, id_col).distinct().select(column, id_col, *[x.alias(n) for x, n in zip(levels, names)])
    moves = None
    for name in names:
        ids = open_ids.where(F.col(id_col).isNotNull() & F.col(name).isNotNull()).select(name, id_col).distinct()
        shared = ids.groupBy(name).agg(F.count(F.lit(1)).alias("_ids")).where(F.col("_ids") >= k).select(name)
        settled = open_ids.join(shared, name, "left_semi").select(F.col(column).alias("_value"), F.col(name).alias("_coarse")).distinct()
        moves = settled if moves is None else moves.union(settled)
        open_ids = open_ids.join(shared, name, "left_anti")
    moved = df.join(moves, F.col(column) == F.col("_value"), "left")
    return moved.select(*[F.col("_coarse").alias(c) if c == column else F.col(c) for c in df.columns])


def postcode_area(postcode: Column) -> Column:
    """The first unbroken run of letters, in upper case: ``B`` of ``b12 3AB``; NULL without one."""
    return F.upper(F.nullif(F.regexp_extract(postcode, "[A-Za-z]+", 0), F.lit("")))


def discrete_laplace(budget: float, random: SystemRandom | None = None) -> int:
    """A whole number ``z`` drawn with probability proportional to ``exp(-budget * |z|)``.

    The difference of two geometric draws, made from the system's entropy, which
    no data or seed predicts.
    """
    random = random or SystemRandom()
    stay = math.exp(-budget)
    draws = [0, 0]
    for i in range(2):
        while random.random() < stay:
            draws[i] += 1
    return draws[0] - draws[1]


def noisy_counts(df: DataFrame, keys: Sequence[str], cells: Sequence[tuple[str, ...]], budget: float, name: str) -> DataFrame:
    """Rows of ``df`` per combination of ``keys``, with noise that hides any single row.

    ``cells`` lists the combinations to publish, which must not come from the
    data: one that has no rows is published like the others, and rows of unlisted
    combinations are not counted.  Where each person has one row, the result is
    differentially private for ``budget``.  Store it: every evaluation of a new
    call draws anew, and several draws together reveal more.
    """
    noise = df.sparkSession.createDataFrame([(*cell, discrete_laplace(budget)) for cell in cells], ", ".join([*[f"`{k}` string" for k in keys], "_noise long"]))
    exact = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_exact"))
    return F.broadcast(noise).join(exact, list(keys), "left").select(*keys, (F.coalesce("_exact", F.lit(0)) + F.col("_noise")).alias(name))
