"""Appending a stream to a table with a checkpoint.

A checkpoint and its table belong together: the checkpoint records which
input was committed, the table's log records which batches landed.  A new
checkpoint on a table that already holds batches would restart batch
numbering, and Spark's file sink silently skips batch ids it has seen, so
new rows would never appear.  :func:`append_stream` refuses that pairing,
and a checkpoint used with another table, before anything is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scrubline import paths
from scrubline.sinks.snapshots import append_batch_once

# File in the checkpoint folder naming the table the checkpoint feeds.
TARGET_MARKER = "_table_path"
# ``snapshots`` tables can be compacted and erased from while the stream runs.
TABLE_FORMATS = ("parquet", "delta", "snapshots")


class CheckpointMismatch(RuntimeError):
    """The checkpoint and the table do not belong together."""


@dataclass(frozen=True)
class TableTarget:
    """A table path, its checkpoint path and its format."""

    path: str
    checkpoint: str
    format: str = "parquet"

    @staticmethod
    def local(base_dir: str, table: str = "table", checkpoints: str = "checkpoints", format: str = "parquet") -> TableTarget:
        """Table and checkpoint side by side under one base folder."""
        base = base_dir.rstrip("/")
        return TableTarget(f"{base}/{table}", f"{base}/{checkpoints}", format)

    @staticmethod
    def remote(uri: str, format: str = "parquet") -> TableTarget:
        """A table at a storage URI, its checkpoint at ``<uri>_checkpoints``."""
        uri = uri.rstrip("/")
        return TableTarget(uri, uri + "_checkpoints", format)


def make_target(kind: str, location: str, format: str = "parquet") -> TableTarget:
    """Target of ``kind`` ``local`` (a base folder) or ``remote`` (a table URI)."""
    if kind == "local":
        return TableTarget.local(location, format=format)
    if kind == "remote":
        return TableTarget.remote(location, format=format)
    raise ValueError(f"Invalid target {kind!r}: use 'local' or 'remote'")


def _table_has_batches(spark: SparkSession, target: TableTarget) -> bool:
    log = "_delta_log" if target.format == "delta" else "_spark_metadata"
    return paths.has_entries(spark, f"{target.path}/{log}") or paths.has_entries(spark, target.path, ignore_hidden=True)


def _checkpoint_used(spark: SparkSession, checkpoint: str) -> bool:
    # Offsets are logged before a batch runs, so a crash inside the first
    # batch still leaves a used checkpoint.
    return paths.has_entries(spark, f"{checkpoint}/offsets") or paths.has_entries(spark, f"{checkpoint}/commits")


def check_pairing(spark: SparkSession, target: TableTarget) -> None:
    """Raise :class:`CheckpointMismatch` unless checkpoint and table belong together.

    Refused: a checkpoint recorded for another table, and a fresh checkpoint
    on a table that already holds data.  A used checkpoint whose table has
    no committed batch yet is a crash inside the first batch and may resume.
    """
    if target.format not in TABLE_FORMATS:
        raise ValueError(f"unknown table format {target.format!r}")
    if paths.overlaps(spark, target.path, target.checkpoint):
        raise CheckpointMismatch("the checkpoint must not lie inside the table or hold it")
    used = _checkpoint_used(spark, target.checkpoint)
    recorded = paths.read_marker(spark, f"{target.checkpoint}/{TARGET_MARKER}")
    if used and recorded is not None and recorded != paths.qualify(spark, target.path):
        raise CheckpointMismatch(f"checkpoint {target.checkpoint!r} belongs to table {recorded!r}")
    if _table_has_batches(spark, target) and not used:
        raise CheckpointMismatch(f"table {target.path!r} already holds data; resume it with its own checkpoint")


def append_stream(df: DataFrame, target: TableTarget, trigger: dict | None = None, query_name: str | None = None, **options) -> StreamingQuery:
    """Start appending streaming ``df`` to ``target``; returns the running query.

    Each input row lands once across stops, crashes and restarts on the same
    checkpoint.  ``trigger`` is passed to ``DataStreamWriter.trigger`` (for
    example ``{"availableNow": True}`` for a bounded run).
    """
    spark = df.sparkSession
    check_pairing(spark, target)
    if not _checkpoint_used(spark, target.checkpoint):
        paths.write_marker(spark, f"{target.checkpoint}/{TARGET_MARKER}", paths.qualify(spark, target.path))
    writer = df.writeStream.outputMode("append").option("checkpointLocation", target.checkpoint)
    if target.format == "snapshots":
        writer = writer.foreachBatch(lambda batch, batch_id: append_batch_once(batch, target.path, batch_id))
    else:
        writer = writer.format(target.format).option("path", target.path)
    for k, v in options.items():
        writer = writer.option(k, v)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait for a bounded query to finish, raising its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
