"""Streaming de-identification jobs.

* :func:`run_pipeline` - topic -> decode -> filter -> transforms -> table,
  one stateless query with a checkpoint.
* :func:`run_incremental` - the same as one bounded run that processes
  everything unread and stops; a failed run is retried once on the same
  checkpoint, so its rows land exactly once.
* :func:`run_landed_files` - the same over new JSON record files.
* :func:`run_live_counts` - running counts per group kept in the
  checkpoint's state store and published after every micro-batch.
* :func:`run_patient_state` - a table keyed by patient holding each
  patient's latest record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scrubline import paths
from scrubline.operators.messages import MISSING_ID, decode_messages, decode_payload, legible_id, quarantine_rejected, with_outcome
from scrubline.operators.records import parse_record_bodies
from scrubline.operators.state import merge_latest
from scrubline.plans.chain import deidentify_messages, deidentify_records
from scrubline.sinks.snapshots import take_out
from scrubline.sinks.topic import publish_topic
from scrubline.sources.files import stream_landed_bodies
from scrubline.sources.topic import ANY_AGE, TopicSpec, read_topic
from scrubline.streaming.append import CheckpointMismatch, TableTarget, append_stream, check_pairing, drain

BOUNDED = {"availableNow": True}
# Columns that name a message.
MESSAGE_ID = ("topic", "partition", "offset")


def run_pipeline(
    spark: SparkSession,
    source: TopicSpec,
    schema: StructType,
    steps: Sequence[dict],
    target: TableTarget,
    trigger: dict | None = None,
    quarantine: TableTarget | None = None,
    registry=None,
    once_each: bool = False,
) -> list[StreamingQuery]:
    """Start the de-identification stream (and, if asked, its quarantine stream).

    The quarantine stream keeps every dropped message with its reason in a
    side table, so nothing vanishes silently.  Both queries read the topic
    from the earliest offsets and keep their own checkpoints.

    With ``once_each`` a message that the source delivers repeatedly counts
    once, however far apart its copies arrive.  Copies share topic, partition
    and offset; the checkpoint's state store keeps these three for every kept
    message, and never drops one, as a late message must still count.  Keep
    that state in RocksDB (:data:`scrubline.session.RECOMMENDED_CONF`).
    """
    if quarantine is not None:
        check_pairing(spark, quarantine)
    check_pairing(spark, target)
    # Copies are dropped after decoding and filtering, so only narrow rows are shuffled.
    rows = deidentify_messages(read_topic(spark, source), schema, steps, keep=MESSAGE_ID if once_each else (), registry=registry)
    if once_each:
        rows = rows.dropDuplicates(list(MESSAGE_ID)).drop(*MESSAGE_ID)
    queries = [append_stream(rows, target, trigger)]
    if quarantine is not None:
        queries.append(append_stream(quarantine_rejected(read_topic(spark, source), schema), quarantine, trigger))
    return queries


def reprocess_quarantine(spark: SparkSession, quarantine: str, table: str, schema: StructType, steps: Sequence[dict], id_col: str = "PatientId", name_col: str = "PatientName") -> None:
    """Move quarantined messages whose id can be read after all to the output table.

    Both are ``snapshots`` tables.  The id is read by
    :func:`scrubline.operators.messages.legible_id`; a message without a name
    stays.  A second run adds nothing, and a failed one can be repeated: every
    message is then in exactly one of the tables.
    """

    def repaired(rows: DataFrame) -> DataFrame:
        decoded = decode_messages(rows.withColumn("_payload", F.col("value")), schema, "_payload", ["value"])
        return deidentify_records(decoded.withColumn(id_col, legible_id(F.col("value"), id_col)).drop("value"), steps)

    readable = (F.col("reason") == MISSING_ID) & legible_id(F.col("value"), id_col).isNotNull() & decode_payload(F.col("value"), schema)[name_col].isNotNull()
    take_out(spark, quarantine, readable, table, repaired)


def replay_topic(
    spark: SparkSession,
    source: TopicSpec,
    schema: StructType,
    steps: Sequence[dict],
    target: TableTarget,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Reprocess the whole topic from the earliest offsets into a new table.

    Used after a configuration change: the current table and its checkpoint
    are left alone, and ``target`` must be unused - a table path holding
    anything, or a checkpoint with progress, is refused.
    """
    if paths.has_entries(spark, target.path):
        raise CheckpointMismatch(f"replay target {target.path!r} is not empty")
    if paths.has_entries(spark, target.checkpoint):
        raise CheckpointMismatch(f"replay checkpoint {target.checkpoint!r} is not new")
    return run_pipeline(spark, source, schema, steps, target, trigger)


def run_to_end(queries: Sequence[StreamingQuery]) -> None:
    """Wait for bounded queries to finish; if one fails, stop the others and raise."""
    try:
        for q in queries:
            drain(q)
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def run_incremental(
    spark: SparkSession,
    source: TopicSpec,
    schema: StructType,
    steps: Sequence[dict],
    target: TableTarget,
    records: DataFrame | None = None,
    retries: int = 1,
    quarantine: TableTarget | None = None,
) -> None:
    """One bounded load: publish ``records`` (if any), process all unread messages, stop.

    A run with nothing unread adds nothing.  When the run fails it is
    started again on the same checkpoint up to ``retries`` times; the
    checkpoint makes the retry add each row once.  Errors found before the
    run starts (a checkpoint that does not belong to the table, an unknown
    transform) are raised at once.  If publishing succeeded and processing
    failed, call again with ``records=None``.  With ``quarantine`` the
    dropped messages of the run land in that side table, on its own
    checkpoint.
    """
    if records is not None:
        publish_topic(records, source)
    attempt = 0
    while True:
        queries = run_pipeline(spark, source, schema, steps, target, BOUNDED, quarantine)
        try:
            run_to_end(queries)
            return
        except Exception:
            if attempt >= retries:
                raise
            attempt += 1


def run_landed_files(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    steps: Sequence[dict],
    target: TableTarget,
    trigger: dict | None = None,
    **options,
) -> StreamingQuery:
    """De-identify each new record file under ``landing`` as it arrives.

    Files are taken oldest first; the checkpoint remembers which files were
    processed, so each landed file counts once across restarts.  Each file
    is one JSON array of records, and counts whatever its modification time.
    Spark's file source does not pick up a file rewritten under a path it has
    seen; :func:`scrubline.sinks.files.land_files` gives every landing a name
    of its own, so changed content counts again.  The stream remembers every path
    it has seen; move processed files away (``cleanSource``) where they are
    many.
    """
    check_pairing(spark, target)
    bodies = stream_landed_bodies(spark, landing, **options)
    records = parse_record_bodies(bodies, schema, "body", "array")
    return append_stream(deidentify_records(records, steps), target, trigger)


def _versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        (int(name[2:]) for name in paths.list_names(spark, folder) if name.startswith("v=") and name[2:].isdigit()),
        reverse=True,
    )


def _latest_version(spark: SparkSession, folder: str) -> int | None:
    """Number of the newest complete ``v=<n>`` snapshot under ``folder``.

    One listing of the folder, then completeness checks newest first; a
    snapshot is complete once its ``_SUCCESS`` marker exists.
    """
    for n in _versions(spark, folder):
        if paths.exists(spark, f"{folder}/v={n:020d}/_SUCCESS"):
            return n
    return None


def _snapshot_path(folder: str, n: int) -> str:
    return f"{folder}/v={n:020d}"


def _write_next_snapshot(df: DataFrame, folder: str, latest: int | None) -> str:
    """Write ``df`` as the snapshot after ``latest`` and return its path.

    Snapshots are numbered by the folder's own history, not by batch id, so
    a new checkpoint (whose batch ids start again at 0) still writes newer
    snapshots.  A snapshot left incomplete by a crash is overwritten.
    """
    path = _snapshot_path(folder, 0 if latest is None else latest + 1)
    df.write.mode("overwrite").parquet(path)
    return path


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete snapshot of running counts."""
    latest = _latest_version(spark, folder)
    if latest is None:
        raise FileNotFoundError(f"no complete snapshot under {folder!r}")
    return spark.read.parquet(_snapshot_path(folder, latest))


# Snapshots a counting stream leaves in place, so that a reader can finish.
KEPT_SNAPSHOTS = 3


def _publish_counts(counts: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Write the whole (small) result of a streaming count after every micro-batch.

    The counts live in the query's state store (in the checkpoint), so they
    survive restarts.  Each result is the next snapshot ``v=<n>``; readers take
    the newest complete one.  A run removes its own older snapshots.
    """
    folder = out_dir.rstrip("/")
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        written.append(_write_next_snapshot(batch, folder, _latest_version(session, folder)))
        if len(written) > KEPT_SNAPSHOTS:
            paths.remove_own(session, written.pop(0))

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def run_live_counts(
    spark: SparkSession,
    source: TopicSpec,
    schema: StructType,
    steps: Sequence[dict],
    out_dir: str,
    checkpoint: str,
    keys: Sequence[str] = ("Region", "Disease"),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running counts of de-identified records per ``keys``, published after every micro-batch."""
    rows = deidentify_messages(read_topic(spark, source), schema, steps)
    return _publish_counts(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("records")), out_dir, checkpoint, trigger)


def run_live_outcomes(spark: SparkSession, source: TopicSpec, schema: StructType, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running counts of messages per outcome (kept, or why dropped), published after every micro-batch."""
    outcomes = with_outcome(decode_messages(read_topic(spark, source), schema), schema)
    return _publish_counts(outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages")), out_dir, checkpoint, trigger)


# Columns that order messages of one patient: newest wins.
MESSAGE_ORDER = ("timestamp", "partition", "offset")


def run_patient_state(
    spark: SparkSession,
    source: TopicSpec,
    schema: StructType,
    steps: Sequence[dict],
    state_dir: str,
    checkpoint: str,
    key: str = "PatientId",
    trigger: dict | None = None,
    format: str = "parquet",
) -> StreamingQuery:
    """Keep a table with each patient's latest de-identified record.

    Each micro-batch is reduced to one row per key (newest by timestamp,
    partition, offset) and merged into the table; a late message never
    replaces a newer one and merging the same messages again changes
    nothing.  With Delta the merge is a ``MERGE INTO``; with Parquet a batch
    writes only the patients it touched, as ``v=<n>``, and
    :func:`read_patient_state` merges on read.  Run
    :func:`compact_patient_state` now and then to keep reads fast.
    Because the merge is idempotent, a batch re-run after a crash, or the
    whole topic merged again from a new checkpoint, leaves the same table.
    """
    rows = deidentify_messages(read_topic(spark, source), schema, steps, keep=MESSAGE_ORDER)
    value_cols = [c for c in rows.columns if c not in MESSAGE_ORDER and c != key]
    folder = state_dir.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = merge_latest(None, batch, key, MESSAGE_ORDER, value_cols)
        if format == "delta":
            if not paths.has_entries(batch.sparkSession, f"{folder}/_delta_log"):
                updates.write.format("delta").save(folder)
                return
            updates.createOrReplaceTempView("_patient_updates")
            newer = " OR ".join(
                "("
                + " AND ".join([f"u.`{c}` = t.`{c}`" for c in MESSAGE_ORDER[:i]] + [f"u.`{MESSAGE_ORDER[i]}` > t.`{MESSAGE_ORDER[i]}`"])
                + ")"
                for i in range(len(MESSAGE_ORDER))
            )
            batch.sparkSession.sql(
                f"MERGE INTO delta.`{folder}` t USING _patient_updates u ON t.`{key}` = u.`{key}` "
                f"WHEN MATCHED AND ({newer}) THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
            )
            return
        # Merged updates may have been taken away, so the merged tables count too.
        known = [_latest_version(batch.sparkSession, f) for f in (folder, f"{folder}/merged")]
        _write_next_snapshot(updates, folder, max((n for n in known if n is not None), default=None))

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _merged_until(spark: SparkSession, folder: str, key: str) -> tuple[DataFrame, int]:
    """The patient table of all complete updates, and the number of the last one."""
    base = _latest_version(spark, f"{folder}/merged")
    new = [n for n in _versions(spark, folder) if (base is None or n > base) and paths.exists(spark, f"{_snapshot_path(folder, n)}/_SUCCESS")]
    parts = [_snapshot_path(folder, n) for n in new] + ([] if base is None else [_snapshot_path(f"{folder}/merged", base)])
    if not parts:
        raise FileNotFoundError(f"no patient table under {folder!r}")
    rows = spark.read.parquet(*parts)
    values = [c for c in rows.columns if c not in MESSAGE_ORDER and c != key]
    return merge_latest(None, rows, key, MESSAGE_ORDER, values), new[0] if new else base


def read_patient_state(spark: SparkSession, folder: str, key: str = "PatientId", format: str = "parquet") -> DataFrame:
    """The table kept by :func:`run_patient_state`: each patient's latest record."""
    if format == "delta":
        return spark.read.format("delta").load(folder)
    return _merged_until(spark, folder.rstrip("/"), key)[0]


def compact_patient_state(spark: SparkSession, folder: str, key: str = "PatientId") -> None:
    """Merge all updates so far into one table, which later reads start from.

    The stream may go on meanwhile.  Readers see the new table once it is
    complete; a compaction that fails changes nothing and can be repeated.
    Updates up to the merged number are no longer read and can be archived.
    """
    folder = folder.rstrip("/")
    rows, last = _merged_until(spark, folder, key)
    if last != _latest_version(spark, f"{folder}/merged"):
        rows.write.mode("overwrite").parquet(_snapshot_path(f"{folder}/merged", last))


def stream_records(spark: SparkSession, path: str, schema: StructType | str, **options) -> DataFrame:
    """Typed record rows from Parquet files under ``path``, as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(path)


__all__ = [
    "BOUNDED",
    "compact_patient_state",
    "read_patient_state",
    "read_snapshot",
    "replay_topic",
    "reprocess_quarantine",
    "run_incremental",
    "run_landed_files",
    "run_live_counts",
    "run_live_outcomes",
    "run_patient_state",
    "run_pipeline",
    "run_to_end",
    "stream_records",
]
