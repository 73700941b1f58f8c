"""A Parquet table that can be rewritten while a stream appends to it.

=============================  ================================================
``<table>/batches/<n>``        the rows of micro-batch ``n``
``<table>/additions/<name>``   rows that another job added once, under a name
``<table>/parts/<name>``       rows of many batches and additions, rewritten
``<table>/snapshots/<number>``  which folders make up the table, and the last batch and the additions they cover
=============================  ================================================

Readers take the newest snapshot and what was completed after it.  A rewrite
first writes its rows to a new part and then publishes a snapshot by renaming
one small file, so readers see the table before or after it and a rewrite that
fails changes nothing.  The stream only ever adds batches.

Run one rewrite (compaction, erasure or :func:`take_out`) at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline import paths


class ConcurrentRewrite(RuntimeError):
    """Another rewrite has published a snapshot meanwhile."""


class PendingRows(RuntimeError):
    """Rows between two tables cannot be erased."""


class Snapshot(NamedTuple):
    """``folders`` hold all rows of the batches up to ``until`` and of the additions ``added``.

    ``pending`` holds rows taken out that have not reached their new table.
    """

    number: int
    until: int
    folders: list[str]
    added: list[str]
    pending: list[str]


# Folders written by this process; no others are ever removed.
_written: set[str] = set()


def _write(df: DataFrame, path: str) -> None:
    _written.add(paths.qualify(df.sparkSession, path))
    df.write.mode("overwrite").parquet(path)


def _batch(n: int) -> str:
    return f"batches/{n:020d}"


def _published(spark: SparkSession, table: str) -> Snapshot:
    numbers = [int(n) for n in paths.list_names(spark, f"{table}/snapshots") if n.isdigit()]
    if not numbers:
        return Snapshot(-1, -1, [], [], [])
    return Snapshot(max(numbers), **json.loads(paths.read_marker(spark, f"{table}/snapshots/{max(numbers)}")))


def current_snapshot(spark: SparkSession, table: str) -> Snapshot:
    """What readers see now: the published snapshot, and the complete batches and additions after it."""
    last = _published(spark, table)
    complete = lambda folder: paths.exists(spark, f"{table}/{folder}/_SUCCESS")
    later = sorted(int(n) for n in paths.list_names(spark, f"{table}/batches") if int(n) > last.until)
    new = [n for n in later if complete(_batch(n))]
    names = [n for n in sorted(paths.list_names(spark, f"{table}/additions")) if n not in last.added and complete(f"additions/{n}")]
    folders = last.folders + [_batch(n) for n in new] + [f"additions/{n}" for n in names]
    return last._replace(until=max([last.until, *new]), folders=folders, added=last.added + names)


def _publish(spark: SparkSession, table: str, before: Snapshot, **changes: list[str]) -> None:
    if _published(spark, table).number != before.number:
        raise ConcurrentRewrite(f"{table!r} was rewritten meanwhile; nothing is changed, run this again")
    number, content = before.number + 1, before._replace(**changes)._asdict()
    del content["number"]
    paths.publish_marker(spark, f"{table}/snapshots/{number}", json.dumps(content))


def _rows(spark: SparkSession, table: str, folders: Sequence[str]) -> DataFrame:
    return spark.read.parquet(*[f"{table}/{f}" for f in folders])


def append_batch_once(batch: DataFrame, table: str, batch_id: int) -> None:
    """Add a micro-batch; one that the table has already is skipped."""
    spark, table = batch.sparkSession, table.rstrip("/")
    path = f"{table}/{_batch(batch_id)}"
    if batch_id > _published(spark, table).until and not paths.exists(spark, f"{path}/_SUCCESS"):
        _write(batch, path)


def add_once(df: DataFrame, table: str, name: str) -> None:
    """Add rows from outside the stream; an addition that the table has already is skipped."""
    spark, path = df.sparkSession, f"{table.rstrip('/')}/additions/{name}"
    if name not in _published(spark, table.rstrip("/")).added and not paths.exists(spark, f"{path}/_SUCCESS"):
        _write(df, path)


def read_snapshot_table(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows as of now."""
    table = table.rstrip("/")
    folders = current_snapshot(spark, table).folders
    if not folders:
        raise FileNotFoundError(f"no complete batch under {table!r}")
    return _rows(spark, table, folders)


def read_additions(spark: SparkSession, table: str) -> DataFrame:
    """The rows that were added from outside the stream, while their folders are kept."""
    table = table.rstrip("/")
    found = [f"additions/{n}" for n in paths.list_names(spark, f"{table}/additions") if paths.exists(spark, f"{table}/additions/{n}/_SUCCESS")]
    return _rows(spark, table, found) if found else read_snapshot_table(spark, table).limit(0)


def compact_table(spark: SparkSession, table: str) -> None:
    """Rewrite the small files of new batches into few large ones; the rows stay the same.

    An earlier part is merged along when it is no larger than what came after
    it, so a row is rewritten a number of times that grows with the logarithm
    of the table only.  Folders that no snapshot lists any more stay for
    readers that started earlier; :func:`unused_folders` names them.
    """
    table = table.rstrip("/")
    now = current_snapshot(spark, table)
    kept = [f for f in now.folders if f.startswith("parts/")]
    merged = [f for f in now.folders if f not in kept]
    if not merged:
        return
    size = sum(paths.folder_size(spark, f"{table}/{f}") for f in merged)
    while kept and (earlier := paths.folder_size(spark, f"{table}/{kept[-1]}")) <= size:
        merged.append(kept.pop())
        size += earlier
    part = f"parts/{uuid.uuid4().hex}"
    _write(_rows(spark, table, merged).hint("rebalance"), f"{table}/{part}")
    _publish(spark, table, now, folders=[*kept, part])


def unused_folders(spark: SparkSession, table: str) -> list[str]:
    """Data folders that the current snapshot does not need: merged, replaced or left by a failed write."""
    table = table.rstrip("/")
    now = current_snapshot(spark, table)
    found = [f"{kind}/{name}" for kind in ("batches", "additions", "parts") for name in paths.list_names(spark, f"{table}/{kind}")]
    # A later batch is one that the stream is writing.
    return [f"{table}/{f}" for f in found if f not in now.folders + now.pending and not (f.startswith("batches/") and f > _batch(now.until))]


def erase_rows(spark: SparkSession, table: str, listed: DataFrame, key: str) -> list[str]:
    """Remove every row whose ``key`` is among those of ``listed``; NULL matches nothing.

    Only folders that hold such rows are rewritten.  Copies in folders that the
    table no longer needs have to go as well: those written by this process are
    removed.  Others are returned, and the erasure is complete once their owner
    has deleted them.  Readers that started before the erasure may fail.
    """
    table = table.rstrip("/")
    now = current_snapshot(spark, table)
    if now.pending:
        raise PendingRows(f"rows taken out of {table!r} have not reached their new table; finish that first")
    ids = listed.select(key).dropna().distinct()
    if now.folders:
        folder = F.regexp_extract("_metadata.file_path", r"/((batches|additions|parts)/[^/]+)/[^/]+$", 1)
        held = _rows(spark, table, now.folders).select(key, folder.alias("folder")).join(ids, key, "left_semi")
        hit = {r["folder"] for r in held.select("folder").distinct().collect()}
        if hit:
            part = f"parts/{uuid.uuid4().hex}"
            left = _rows(spark, table, sorted(hit)).join(ids, key, "left_anti")
            _write(left.hint("rebalance"), f"{table}/{part}")
            _publish(spark, table, now, folders=[*[f for f in now.folders if f not in hit], part])
    remaining = []
    for path in unused_folders(spark, table):
        if paths.qualify(spark, path) in _written:
            paths.remove_own(spark, path)
        else:
            remaining.append(path)
    return remaining


def take_out(spark: SparkSession, table: str, chosen: Column, into: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Move the rows for which ``chosen`` is true to table ``into``, changed by ``change``.

    First one snapshot takes them out of ``table`` and notes them as pending;
    then they are added to ``into`` under a name of their own.  A run that fails
    in between leaves them pending, and the next run adds them once, so a row
    ends up in exactly one of the tables.
    """
    table = table.rstrip("/")
    now = current_snapshot(spark, table)
    if now.folders and not now.pending:
        rows = _rows(spark, table, now.folders)
        if not rows.where(chosen).isEmpty():
            left, taken = (f"parts/{uuid.uuid4().hex}" for _ in range(2))
            _write(rows.where(~F.coalesce(chosen, F.lit(False))).hint("rebalance"), f"{table}/{left}")
            _write(rows.where(chosen).hint("rebalance"), f"{table}/{taken}")
            _publish(spark, table, now, folders=[left], pending=[taken])
    now = current_snapshot(spark, table)
    for folder in now.pending:
        add_once(change(_rows(spark, table, [folder])), into, folder.rsplit("/", 1)[1])
    if now.pending:
        _publish(spark, table, now, pending=[])
