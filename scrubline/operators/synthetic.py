"""Repeatable synthetic patient records.

Locations are numbered densely in a fixed order, and each patient id draws a
location number, a name and a disease by hashing (seed, purpose, id).  The
same n, seed and locations therefore give the same rows on any cluster.
Numbering hashes each location into one of ``buckets`` groups, counts the
groups and numbers rows inside each group, so no step gathers all
locations in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions.draws import draw_from, draw_index

# The five diagnoses a synthetic record can carry.
DISEASES = ("Depression", "Schizophrenia", "Cancer", "Diabetes", "Hypertension")

# Invented name parts; a full name is two given-name syllables and two
# family-name syllables.
GIVEN_HEADS = ("Al", "Bren", "Cor", "Dav", "El", "Fen", "Gar", "Hal", "Is", "Jor", "Ket", "Lin", "Mar", "Nor", "Os", "Per")
GIVEN_TAILS = ("a", "an", "ed", "en", "ia", "in", "is", "o", "on", "or", "ric", "wyn")
FAMILY_HEADS = ("Ash", "Brook", "Carr", "Dale", "Fair", "Green", "Hart", "Kings", "Lock", "Marsh", "North", "Oak", "Ridge", "Stow", "West", "Wood")
FAMILY_TAILS = ("by", "croft", "den", "field", "ford", "ham", "holt", "ley", "mere", "ton", "ward", "well")


# Numbering buckets: at least this many, and enough that none holds more
# than ROWS_PER_BUCKET locations on average.
MIN_BUCKETS = 1024
ROWS_PER_BUCKET = 100_000


class NoUsableLocation(ValueError):
    """Synthetic records need at least one location."""


def number_rows(df: DataFrame, order_col: str, index_col: str = "idx", buckets: int = 1024) -> DataFrame:
    """Add a dense 0-based number fixed by ``order_col`` (unique per row)."""
    bucket = F.pmod(F.xxhash64(F.col(order_col)), F.lit(int(buckets)))
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_bucket").orderBy(order_col)
    numbered = tagged.withColumn("_rn", F.row_number().over(inside)).join(starts, "_bucket")
    return numbered.withColumn(index_col, F.col("_start") + F.col("_rn") - 1).drop("_bucket", "_rn", "_start")


def synthetic_names(seed: int, key) -> F.Column:
    given = F.concat(draw_from(seed, "given-head", key, GIVEN_HEADS), draw_from(seed, "given-tail", key, GIVEN_TAILS))
    family = F.concat(draw_from(seed, "family-head", key, FAMILY_HEADS), draw_from(seed, "family-tail", key, FAMILY_TAILS))
    return F.concat_ws(" ", given, family)


def generate_records(spark: SparkSession, locations: DataFrame, n: int = 1000, seed: int = 42, key: str = "lookup_id") -> DataFrame:
    """``n`` records with ids 1..n drawn from ``locations`` (``key, City, PostCode``).

    City and PostCode come from one location, drawn with replacement and
    uniformly over locations; names and diseases are drawn the same way.
    Raises :class:`NoUsableLocation` when ``locations`` is empty.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    total = locations.count()
    if total == 0:
        raise NoUsableLocation("no usable location to draw from")
    buckets = max(MIN_BUCKETS, -(-total // ROWS_PER_BUCKET))
    numbered = number_rows(locations.select(key, "City", "PostCode"), key, buckets=buckets)
    ids = spark.range(1, n + 1).withColumnRenamed("id", "pid")
    people = ids.select(
        F.col("pid"),
        draw_index(seed, "location", F.col("pid"), total).alias("idx"),
        synthetic_names(seed, F.col("pid")).alias("PatientName"),
        draw_from(seed, "disease", F.col("pid"), DISEASES).alias("Disease"),
    )
    joined = people.join(numbered.select("idx", "City", "PostCode"), "idx")
    return joined.select(
        F.col("pid").cast("int").alias("PatientId"), "PatientName", "City", "PostCode", "Disease"
    )
