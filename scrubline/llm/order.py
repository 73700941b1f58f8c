"""Numbering and digests of rows in an order, when one key may hold very many of them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.llm.columns import save, shift_right

# monotonically_increasing_id() counts rows of a partition in its lower bits.
PART_BITS = 33


def digest_pair(*values: Column) -> list[Column]:
    """Two independent 64-bit hashes, ``h1`` and ``h2``, which stand for the values together."""
    return [F.xxhash64(F.lit(i), *values).alias(f"h{i}") for i in (1, 2)]


def number_rows(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` sorted by ``keys`` (NULL first), with ``row`` from 0 and the sorted ``part`` that holds it.

    Rows are dealt over ranges of the keys and numbered inside each; only one
    count per part is added up in one place.
    """
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    placed = save(placed, "ordered").withColumn("part", shift_right(F.col("row"), F.lit(PART_BITS)))
    parts = placed.groupBy("part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each task that sorted.
    parts = F.broadcast(parts.select("part", F.coalesce(before, F.lit(0)).alias("before")))
    inside = F.col("row").bitwiseAND((1 << PART_BITS) - 1)
    return placed.join(parts, "part").withColumn("row", F.col("before") + inside).drop("before")


def sha256_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], text: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256``, the lower-case hex digest of each key's texts joined in order.

    A task reads the texts of a key one after the other and holds one batch of
    them.  The digest of one text is sequential by definition, so a key's texts
    do pass through one task.  ``keys`` are long columns.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def flush() -> pa.RecordBatch:
            columns = [pa.array([k[i] for k, _ in done], pa.int64()) for i in range(len(keys))]
            return pa.RecordBatch.from_arrays([*columns, pa.array([s for _, s in done], pa.string())], [*keys, "sha256"])

        for batch in batches:
            *ids, texts = (c.to_pylist() for c in batch.columns)
            for *key, body in zip(*ids, texts, strict=True):
                if key == current:
                    state.update(separator.encode())
                else:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                state.update(body.encode())
            yield flush()
            done.clear()
        if state is not None:
            done.append((current, state.hexdigest()))
            yield flush()

    rows = df.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, text)
    return rows.mapInArrow(digest, ", ".join(f"{k} long" for k in keys) + ", sha256 string")


def in_bins(df: DataFrame, keys: Sequence[str], work, schema: str, size: int = 10_000) -> DataFrame:
    """``work`` on pandas frames of about ``size`` rows that hold whole groups of ``keys``.

    For many groups, each of bounded size.
    """
    bins = df.count() // size + 1
    return df.withColumn("bin", F.pmod(F.xxhash64(*keys), F.lit(bins))).groupBy("bin").applyInPandas(work, schema)
