"""Monitoring and disclosure-control reports over messages and output rows.

Every report is an aggregate that Spark combines map-side before its
shuffle, so a hot key (a shared placeholder id, one busy region) costs one
partial row per task rather than one oversized task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.functions.json import utf8_text
from scrubline.functions.text import is_cut_unchanged
from scrubline.operators.release import all_equal

# Offsets per block when scanning a topic partition for late messages.
LATE_BLOCK_OFFSETS = 1 << 20


def late_messages(messages: DataFrame, block_offsets: int = LATE_BLOCK_OFFSETS) -> DataFrame:
    """Messages whose producer time is earlier than that of a lower offset in their partition.

    Output: ``partition, offset, timestamp, lag_us`` where ``lag_us`` is the
    greatest earlier timestamp minus the message's own, in microseconds.
    Identical landing copies count once.

    A running maximum over a whole topic partition would put that partition
    in one task.  Instead offsets are cut into blocks: the maximum of each
    block is aggregated, a running maximum over the (few) block rows gives
    the maximum of all earlier blocks, and a window inside each block adds
    the earlier offsets of the same block.  The range frame ending one
    offset before the current row skips copies of the same message.
    """
    m = messages.select("partition", "offset", "timestamp").withColumn(
        "_block", F.expr(f"`offset` DIV {int(block_offsets)}")
    )
    blocks = m.groupBy("partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    prior = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("partition", "_block", F.max("_block_max").over(prior).alias("_before_block"))
    inside = Window.partitionBy("partition", "_block").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    m = m.withColumn("_before_in_block", F.max("timestamp").over(inside))
    joined = m.join(blocks, ["partition", "_block"])
    earlier = F.greatest(F.col("_before_block"), F.col("_before_in_block"))
    late = joined.withColumn("_earlier", earlier).where(F.col("timestamp") < F.col("_earlier"))
    lag = F.unix_micros(F.col("_earlier")) - F.unix_micros(F.col("timestamp"))
    return late.select("partition", "offset", "timestamp", lag.alias("lag_us")).dropDuplicates(["partition", "offset"])


def utc_day(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def count_by(df: DataFrame, keys: Sequence, name: str = "messages") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def counts_and_distinct(df: DataFrame, keys: Sequence[str], distinct_col: str, count_name: str = "records", distinct_name: str = "patients") -> DataFrame:
    """Rows and distinct ``distinct_col`` values per group, in two combining steps.

    The first aggregate collapses repeats of (group, value) map-side, the
    second counts them; both shuffle pre-aggregated rows only.
    """
    per_value = df.groupBy(*keys, distinct_col).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias(count_name),
        F.count(F.col(distinct_col)).cast("bigint").alias(distinct_name),
    )


# Sketch size (log2 of buckets) of mergeable distinct-count sketches: about
# 0.8% relative standard error.
SKETCH_LG_K = 14


def distinct_sketches(df: DataFrame, keys: Sequence, col: str, name: str = "sketch", lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable HyperLogLog sketch of distinct ``col`` per group.

    Sketches of disjoint slices (for example one per day) union into the
    sketch of the whole, so a recurring report can keep them and merge a few
    hundred small binaries instead of rescanning every row.
    """
    return df.groupBy(*keys).agg(F.hll_sketch_agg(col, lg_k).alias(name))


def estimate_from_sketches(sketches: DataFrame, keys: Sequence[str], name: str = "patients_estimate", sketch: str = "sketch") -> DataFrame:
    """Distinct-count estimate per group from the union of its sketches."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg(sketch, True)).cast("double").alias(name)
    )


def small_cells(df: DataFrame, keys: Sequence[str], id_col: str, k: int = 5) -> DataFrame:
    """Groups of ``keys`` shared by fewer than ``k`` distinct ids: ``*keys, patients, records``."""
    counted = counts_and_distinct(df, keys, id_col, "records", "patients")
    return counted.where(F.col("patients") < k).select(*keys, "patients", "records")


def repeated_records(df: DataFrame, fields: Sequence[str], name: str = "copies") -> DataFrame:
    """Groups of rows equal in every field (NULL equal to NULL) with more than one row."""
    return df.groupBy(*fields).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def count_differences(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Distinct rows that occur ``expected`` times in one table and ``found`` times in the other, where these differ.

    Both tables have the same columns; NULL equals NULL.
    """
    one, none = F.lit(1), F.lit(0)
    both = expected.select("*", one.alias("_e"), none.alias("_f")).union(found.select(*expected.columns, none, one))
    counted = both.groupBy(*expected.columns).agg(F.sum("_e").alias("expected"), F.sum("_f").alias("found"))
    return counted.where("expected != found")


def missing_records(records: DataFrame, delivered: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``records`` that no ``delivered`` row equals in all ``fields``, NULL equal to NULL.

    Records without any value are left out.
    """
    sent = [f"_sent_{f}" for f in fields]
    known = delivered.select(*[F.col(f).alias(s) for f, s in zip(fields, sent)]).distinct()
    filled = records.where(F.coalesce(*[F.col(f).cast("string") for f in fields]).isNotNull())
    return filled.join(known, all_equal(fields, sent), "left_anti")


def unmasked_postcodes(kept: DataFrame, column: str = "PostCode", keep: Sequence[str] = ("partition", "offset", "PatientId")) -> DataFrame:
    """Rows whose postcode a first-section cut would leave whole (non-empty)."""
    return kept.where(is_cut_unchanged(F.col(column))).select(*keep, column)


def undeclared_fields(messages: DataFrame, declared: Sequence[str], column: str = "value", name: str = "messages") -> DataFrame:
    """Top-level payload member names outside ``declared``, with the rows carrying each.

    Only payloads that parse as one JSON object count; a member repeated in
    one object counts once for that row.
    """
    members = F.from_json(utf8_text(F.col(column)), "map<string,string>")
    names = messages.select(F.explode(F.array_distinct(F.map_keys(members))).alias("field"))
    return names.where(~F.col("field").isin(*declared)).groupBy("field").agg(F.count(F.lit(1)).alias(name))
