"""The de-identified output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubline.sinks.snapshots import read_snapshot_table


def read_table(spark: SparkSession, path: str, format: str = "parquet", schema=None) -> DataFrame:
    """The latest committed snapshot of a table written by a stream.

    For Spark's Parquet file sink the folder's commit log lists the
    committed files, so files of a batch that never committed are ignored
    and a reader never sees half a batch.  For Delta the transaction log
    plays the same part, for ``snapshots`` tables the newest snapshot.  Pass
    ``schema`` to read a Parquet or Delta table that has no committed file yet.
    """
    if format == "snapshots":
        return read_snapshot_table(spark, path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    if format == "delta":
        return reader.format("delta").load(path)
    if format == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unknown table format {format!r}; use 'parquet', 'delta' or 'snapshots'")


def read_parquet_dir(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet data file directly in ``path``, committed or not.

    A glob bypasses the commit log; metadata and checkpoint entries (names
    starting with ``_`` or ``.``) are not data and are skipped.
    """
    return spark.read.parquet(path.rstrip("/") + "/*.parquet")
