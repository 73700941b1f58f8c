"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline import paths

# Words separated by ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a higher-order function is otherwise evaluated
    again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def positions(first: Column | int, last: Column) -> Column:
    """Integers ``first..last``; empty when ``last`` lies before ``first``."""
    first = F.lit(first) if isinstance(first, int) else first
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def all_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(slow)


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage with files that outlive any executor, and gives later
    joins a measured size to plan with.
    """
    path = paths.new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int | Column, limit: int = 32 << 20) -> DataFrame:
    """A broadcast hint only when the rows, counted first, stay under ``limit`` bytes."""
    each = F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes
    return F.broadcast(df) if (df.agg(F.sum(each)).first()[0] or 0) <= limit else df


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
