"""Text cuts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_section(col: Column, sep: str = " ") -> Column:
    """Text before the first ``sep``, when that separator is not the first character.

    ``'AB1 2CD'`` gives ``'AB1'``, ``'AB1 '`` gives ``'AB1'`` and ``'A B C'``
    gives ``'A'``.  A value without the separator, or starting with it, is
    returned whole; NULL stays NULL.  Only the exact separator counts, so tabs
    and no-break spaces do not cut.
    """
    return F.when(F.instr(col, sep) > 1, F.substring_index(col, sep, 1)).otherwise(col)


def is_cut_unchanged(col: Column, sep: str = " ") -> Column:
    """True for non-empty values that :func:`first_section` leaves whole."""
    pos = F.instr(col, sep)
    return col.isNotNull() & (F.length(col) > 0) & (pos <= 1)


def cut_outcome(col: Column, sep: str = " ") -> Column:
    """How :func:`first_section` treats a value: ``cut``, ``no_separator``,
    ``leading_separator``, ``empty`` or ``null``."""
    pos = F.instr(col, sep)
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(F.length(col) == 0, F.lit("empty"))
        .when(pos == 0, F.lit("no_separator"))
        .when(pos == 1, F.lit("leading_separator"))
        .otherwise(F.lit("cut"))
    )
