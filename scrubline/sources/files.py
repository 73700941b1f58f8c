"""Landed JSON record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scrubline.operators.records import decode_elements, parse_record_bodies
from scrubline.sources.topic import ANY_AGE


# Most tasks per core that look up the files of one batch.
LISTING_TASKS = 4


def read_json_records(spark: SparkSession, path: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """Typed records from JSON record files at ``path``.

    ``multiline=True``: each file is one JSON array of records (a leading
    byte-order mark and CRLF line ends allowed); a file that is not one
    array (JSON Lines, truncated, empty) holds no records.  Such files cannot
    be split, so parallelism comes from the number of files.
    ``multiline=False``: JSON Lines, one record per non-empty line, split
    freely; an unparsable line gives a row of NULLs.
    Records are typed exactly as message payloads are.  A missing path raises.
    """
    if multiline:
        return parse_record_bodies(read_landed_bodies(spark, path), schema, "body", "array")
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    lines = lines.where(F.length(F.trim(F.col("line"))) > 0)
    return decode_elements(lines, schema, "line")


def read_landed_bodies(spark: SparkSession, path: str, **options) -> DataFrame:
    """Each file under ``path`` as one row: ``path, body`` (whole text)."""
    reader = spark.read
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def stream_landed_bodies(spark: SparkSession, path: str, **options) -> DataFrame:
    """New files under ``path`` as a stream of ``path, body`` rows, oldest first.

    Spark looks up the files of every batch again, by default in one task for
    each, up to 10,000 tasks that take longer to start than to run.  Its file source
    reads their number from the session, so the session's limit is lowered here.
    """
    limit, few = "spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(limit)) > few:
        spark.conf.set(limit, few)
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
