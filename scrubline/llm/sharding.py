"""Shuffles rows into shards of equal length by a keyed permutation.

Rows are numbered by their id.  A Feistel network permutes the numbers below the
next power of two; a result beyond the last row is permuted again until it lies
inside (cycle walking), so the numbers of the rows themselves are permuted.
Number ``p`` then goes to shard ``p mod shards``, slot ``p div shards``.  Anyone
who knows the seed and the number of rows can compute where a row lies, and
which row lies at a place, without a table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import table
from scrubline.llm.order import number_rows

SHARDS = 16
SEED = 2027
ROUNDS = 8


def _feistel(x: np.ndarray, bits: int, seed: int, back: bool) -> np.ndarray:
    """One pass over numbers of ``bits`` bits; ``back`` undoes it."""
    low = np.uint64(bits // 2)
    masks = [np.uint64((1 << (bits - bits // 2)) - 1), np.uint64((1 << (bits // 2)) - 1)]
    halves = [x >> low, x & masks[1]]
    keys = np.random.default_rng(seed).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)
    for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
        mixed = (halves[1 - i % 2] + keys[i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        halves[i % 2] = halves[i % 2] ^ ((mixed >> np.uint64(32)) & masks[i % 2])
    return (halves[0] << low) | halves[1]


def permute(numbers: np.ndarray, n: int, seed: int = SEED, back: bool = False) -> np.ndarray:
    """Permuted ``numbers``, all from 0 to ``n - 1``; ``back`` gives the inverse."""
    bits = max(2, (n - 1).bit_length())
    out = _feistel(np.asarray(numbers).astype(np.uint64), bits, seed, back)
    while (outside := out >= n).any():
        out[outside] = _feistel(out[outside], bits, seed, back)
    return out.astype(np.int64)


def row_at(shard: int, slot: int, n: int, shards: int = SHARDS, seed: int = SEED) -> int:
    """Number of the row that lies at a place."""
    return int(permute(np.array([slot * shards + shard]), n, seed, back=True)[0])


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, doc_id: str = "doc_id") -> DataFrame:
    """``row, number, shard, slot``: every row of ``docs`` as a struct, and its place.

    Shards differ by at most one row and their slots have no gaps.  Rows are
    numbered from 0 by id, NULL first; rows that share an id follow in an order
    that their content decides, so the same table always gives the same
    places, however its files are cut.
    """
    packed = docs.select(F.col(doc_id).alias("id"), F.xxhash64(*docs.columns).alias("content"), F.struct(*docs.columns).alias("value"))
    numbered = number_rows(packed, "id", "content")
    n = numbered.count()
    place = F.pandas_udf(lambda x: pd.Series(permute(x.to_numpy(), n, seed), dtype="int64"), "long")
    placed = numbered.select(F.col("value").alias("row"), F.col("row").alias("number"), place("row").alias("p"))
    return placed.select("row", "number", F.pmod("p", F.lit(shards)).cast("int").alias("shard"), F.floor(F.col("p") / shards).alias("slot"))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write each shard's ``row`` and ``slot`` in the order of the slots, under ``shard=<n>``."""
    ordered = placed.select("row", "slot", "shard").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("row.text", F.lit(""))
    return assign_shards(table(spark, data_dir, "documents")).select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
