"""Jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the inputs as
``<name>.parquet`` (``patient_messages`` in Kafka layout, ``patient_records``,
``record_files``, ``api_responses``, ``postcode_lookups``, and the
configuration tables ``schema_fields`` and ``transform_steps``).  Jobs that
write (tables, checkpoints, topics, files) do so in a fresh folder under
``spark.checkpoint.dir`` and return what they wrote, read back.  Every job
reads its whole input.
"""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline import paths
from scrubline.operators import envelopes, messages, reports, schema as schema_ops, transforms
from scrubline.operators.locations import filter_locations, usable_locations
from scrubline.operators.preview import preview
from scrubline.operators.records import bodies_to_lines, parse_record_bodies, array_elements
from scrubline.functions.text import cut_outcome
from scrubline.operators.state import latest_per_key
from scrubline.operators.synthetic import generate_records as generate
from scrubline.plans.chain import REQUIRED, deidentify_messages, deidentify_records
from scrubline.sinks.files import append_batch, export_table as export, write_json_records as write_json
from scrubline.sinks.topic import publish_raw, publish_topic as publish
from scrubline.sources.tables import read_parquet_dir as read_dir, read_table as read_committed
from scrubline.sources.topic import TopicSpec, read_topic as stream_topic, read_topic_batch
from scrubline.streaming.append import TableTarget, append_stream, drain, make_target
from scrubline.streaming.pipeline import (
    BOUNDED,
    read_patient_state,
    read_snapshot,
    run_live_counts,
    run_patient_state,
    replay_topic,
    run_pipeline,
    run_to_end,
    stream_records,
)

RECORD_COLUMNS = ["PatientId", "PatientName", "City", "PostCode", "Disease"]
OUTPUT_COLUMNS = RECORD_COLUMNS + ["Region"]
# Documents per upload are capped at this many records.
MAX_RECORDS_PER_DOCUMENT = 10_000
# Buckets of the envelope packing job: PatientId modulo this number.
ENVELOPE_BUCKETS = 256
# Fewest distinct patients a published quasi-identifier combination may have.
SMALL_CELL_K = 5
# Member path of the array in envelopes the store wrapped twice.
DOUBLE_WRAPPED_PATH = "record.record"
# A pattern, so that a stream reads the table whether it is one file or a folder of files.
TABLE_PATTERN = "{{{name}.parquet}}"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def topic(data_dir: str, min_partitions: int | None = None, **options) -> TopicSpec:
    """The landed topic: the messages table read as a file topic."""
    path = f"{data_dir.rstrip('/')}/{TABLE_PATTERN.format(name='patient_messages')}"
    return TopicSpec.files(path, min_partitions=min_partitions, **options)


def spread_topic(spark: SparkSession, data_dir: str) -> TopicSpec:
    """The landed topic; a Kafka topic would be read by as many tasks as there are cores."""
    return topic(data_dir, spark.sparkContext.defaultParallelism)


_CONFIG_CACHE: dict[tuple, tuple] = {}


def config(spark: SparkSession, data_dir: str):
    """Declared schema and transform steps (small configuration tables).

    Every job needs them, so they are read once per folder and kept, keyed
    by the files' size and modification time; a changed file is read again.
    """
    base = data_dir.rstrip("/")
    key = tuple(paths.fingerprint(spark, f"{base}/{name}.parquet") for name in ("schema_fields", "transform_steps"))
    if key not in _CONFIG_CACHE:
        schema = schema_ops.load_declared_schema(table(spark, data_dir, "schema_fields"))
        steps = transforms.steps_from_table(table(spark, data_dir, "transform_steps"))
        _CONFIG_CACHE[key] = (schema, steps)
    schema, steps = _CONFIG_CACHE[key]
    return schema, copy.deepcopy(steps)


def messages_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed topic message as a batch."""
    return read_topic_batch(spark, spread_topic(spark, data_dir))


# ---------------------------------------------------------------- configuration


def load_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared fields with their Spark type names; unknown types raise."""
    return schema_ops.declared_fields(table(spark, data_dir, "schema_fields"))


def rollup_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-to-label lookup of the configured Rollup step."""
    return transforms.rollup_lookup_table(table(spark, data_dir, "transform_steps"))


# ---------------------------------------------------------------- record operators


def _records(spark, data_dir):
    return table(spark, data_dir, "patient_records")


def _steps(spark, data_dir):
    return config(spark, data_dir)[1]


def _step(steps, kind):
    found = [s for s in steps if s.get("type") == kind]
    if not found:
        raise transforms.TransformConfigError(f"no {kind} step configured")
    return found[0]


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that have both a patient id and a patient name."""
    return transforms.require_fields(_records(spark, data_dir), REQUIRED)


def rollup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with Region appended by the configured Rollup step."""
    return transforms.apply_transforms(_records(spark, data_dir), [_step(_steps(spark, data_dir), "Rollup")])


def mask_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with the name replaced by the configured constant."""
    return transforms.apply_transforms(_records(spark, data_dir), [_step(_steps(spark, data_dir), "Replace")])


def keep_first_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with the postcode cut to its first section."""
    return transforms.apply_transforms(_records(spark, data_dir), [_step(_steps(spark, data_dir), "RemoveLastSection")])


def apply_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records through the whole configured chain, nothing dropped."""
    return transforms.apply_transforms(_records(spark, data_dir), _steps(spark, data_dir))


def batch_deidentify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """A typed record batch through the filter and the configured chain."""
    return deidentify_records(_records(spark, data_dir), _steps(spark, data_dir))


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty records with an id, in a repeatable order, ranked."""
    rows = _records(spark, data_dir).where(F.col("PatientId").isNotNull())
    return preview(rows, 20, RECORD_COLUMNS, rank="rank")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record as the UTF-8 JSON payload the topic carries."""
    return messages.encode_messages(_records(spark, data_dir), RECORD_COLUMNS)


def pack_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``{record: [...]}`` document per id bucket (id modulo 256)."""
    records = _records(spark, data_dir)
    bucket = F.pmod(F.col("PatientId"), F.lit(ENVELOPE_BUCKETS)).cast("int")
    return envelopes.pack_envelope(records, bucket, RECORD_COLUMNS)


def pack_envelope_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the id buckets in numbered parts of at most 10,000 records."""
    bucket = F.pmod(F.col("PatientId"), F.lit(ENVELOPE_BUCKETS)).cast("int")
    return envelopes.pack_envelope_parts(_records(spark, data_dir), bucket, MAX_RECORDS_PER_DOCUMENT, RECORD_COLUMNS)


def upload_record_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload documents of at most 10,000 records covering every record once."""
    return envelopes.pack_bounded_envelopes(_records(spark, data_dir), MAX_RECORDS_PER_DOCUMENT, RECORD_COLUMNS)


# ---------------------------------------------------------------- messages


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded to the five record columns, nothing dropped."""
    schema, _ = config(spark, data_dir)
    return messages.decode_messages(messages_batch(spark, data_dir), schema)


def _outcomes(spark, data_dir, keep=()):
    schema, _ = config(spark, data_dir)
    decoded = messages.decode_messages(messages_batch(spark, data_dir), schema, "value", keep)
    return messages.with_outcome(decoded, schema)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per outcome: kept, no_record, missing_id, missing_name."""
    return reports.count_by(_outcomes(spark, data_dir), ["outcome"])


def daily_intake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per producer day (UTC) and outcome."""
    rows = _outcomes(spark, data_dir, keep=("timestamp",))
    return reports.count_by(rows, [reports.utc_day(F.col("timestamp")).alias("day"), "outcome"])


def republished_payload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept records (before masking) that reached the topic more than once."""
    rows = _outcomes(spark, data_dir).where(F.col("outcome") == messages.KEPT)
    return reports.repeated_records(rows, RECORD_COLUMNS)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload member names outside the declared schema, with their message counts."""
    declared = config(spark, data_dir)[0].fieldNames()
    return reports.undeclared_fields(messages_batch(spark, data_dir), declared)


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages produced earlier than a message before them in their partition."""
    return reports.late_messages(messages_batch(spark, data_dir))


def _deidentified(spark, data_dir, keep=()):
    schema, steps = config(spark, data_dir)
    return deidentify_messages(messages_batch(spark, data_dir), schema, steps, keep=keep)


def dedupe_republished_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic de-identified with each distinct decoded record kept once."""
    schema, steps = config(spark, data_dir)
    decoded = messages.decode_messages(messages_batch(spark, data_dir), schema)
    kept = transforms.require_fields(decoded, REQUIRED).dropDuplicates(RECORD_COLUMNS)
    return transforms.apply_transforms(kept, steps)


def disease_counts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct patients per region and disease of the de-identified output."""
    return reports.counts_and_distinct(_deidentified(spark, data_dir), ["Region", "Disease"], "PatientId")


def approx_distinct_patients_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per region, from mergeable per-day sketches.

    One HyperLogLog sketch per (Region, producer day) is built in the same
    pass as the de-identification; the daily sketches union into the
    estimate for the whole output (about 0.8% standard error).
    """
    rows = _deidentified(spark, data_dir, keep=("timestamp",))
    daily = reports.distinct_sketches(rows, ["Region", reports.utc_day(F.col("timestamp")).alias("day")], "PatientId")
    return reports.estimate_from_sketches(daily, ["Region"])


def small_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(City, PostCode, Disease) combinations shared by fewer than 5 patients."""
    return reports.small_cells(_deidentified(spark, data_dir), ["City", "PostCode", "Disease"], "PatientId", SMALL_CELL_K)


def unmasked_postcode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept messages whose postcode the cut leaves whole."""
    schema, _ = config(spark, data_dir)
    decoded = messages.decode_messages(messages_batch(spark, data_dir), schema, "value", ("partition", "offset"))
    kept = transforms.require_fields(decoded, REQUIRED)
    return reports.unmasked_postcodes(kept)


# ---------------------------------------------------------------- files and store responses


def read_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every landed record file (array files)."""
    schema, _ = config(spark, data_dir)
    return parse_record_bodies(table(spark, data_dir, "record_files"), schema, "body", "array")


def convert_record_files_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Array files rewritten as line-delimited JSON, read back as ``file_id, position, line``.

    A line is ``{"file_id":..., "position":..., "record":...}``, so files need
    not match the inputs and every task writes one.
    """
    lines = bodies_to_lines(table(spark, data_dir, "record_files"))
    out = paths.new_workspace(spark, "lines")
    lines.select(F.format_string('{"file_id":%d,"position":%d,"record":%s}', "file_id", "position", "line").alias("value")).write.text(out)
    part = lambda n: F.regexp_extract("value", r'(?s)^\{"file_id":(-?[0-9]+),"position":([0-9]+),"record":(.*)\}$', n)
    return spark.read.text(out).select(part(1).cast("long").alias("file_id"), part(2).cast("int").alias("position"), part(3).alias("line"))


def ingest_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of successful store responses, by response and position."""
    schema, _ = config(spark, data_dir)
    return envelopes.unwrap_envelope(table(spark, data_dir, "api_responses"), "body", schema, "record", keep=("response_id",))


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of responses the store wrapped twice (path record.record)."""
    schema, _ = config(spark, data_dir)
    return envelopes.unwrap_envelope(
        table(spark, data_dir, "api_responses"), "body", schema, DOUBLE_WRAPPED_PATH, keep=("response_id",)
    )


def failed_api_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store responses that yield no records, with the reason."""
    return envelopes.failed_fetches(table(spark, data_dir, "api_responses"))


def _append_batch(spark, rows: DataFrame, label: str) -> DataFrame:
    out = paths.new_workspace(spark, label) + "/table"
    append_batch(rows, out)
    return spark.read.parquet(out)


def backfill_from_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed record files de-identified straight into an output table."""
    schema, steps = config(spark, data_dir)
    records = parse_record_bodies(table(spark, data_dir, "record_files"), schema, "body", "array")
    return _append_batch(spark, deidentify_records(records, steps), "backfill-files")


def backfill_from_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of successful store responses de-identified straight into an output table."""
    schema, steps = config(spark, data_dir)
    records = envelopes.unwrap_envelope(table(spark, data_dir, "api_responses"), "body", schema, "record")
    return _append_batch(spark, deidentify_records(records.drop("position"), steps), "backfill-api")


def filter_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode-service replies in England or Wales as (lookup_id, City, PostCode)."""
    return filter_locations(table(spark, data_dir, "postcode_lookups"))


def generate_records(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """``n`` repeatable synthetic records drawn from usable locations."""
    return generate(spark, usable_locations(table(spark, data_dir, "postcode_lookups")), n, seed)


def generate_synthetic_patients(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Synthetic records written as JSON (replacing earlier output) and read back."""
    schema, _ = config(spark, data_dir)
    out = paths.new_workspace(spark, "synthetic") + "/json"
    write_json(generate_records(spark, data_dir, n, seed), out)
    return spark.read.schema(schema).json(out)


def write_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record batch written as JSON files and read back under the declared schema."""
    schema, _ = config(spark, data_dir)
    out = paths.new_workspace(spark, "json") + "/records"
    write_json(_records(spark, data_dir), out)
    return spark.read.schema(schema).json(out)


# ---------------------------------------------------------------- publishing


def _fresh_topic(spark, label) -> TopicSpec:
    return TopicSpec.files(paths.new_workspace(spark, label) + "/topic", topic="intake.patients")


def _published(spark, sink: TopicSpec) -> DataFrame:
    return read_topic_batch(spark, sink).select("key", "value")


def publish_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record published as one keyless JSON message; the run's messages read back."""
    sink = _fresh_topic(spark, "publish")
    publish(_records(spark, data_dir), sink, RECORD_COLUMNS)
    return _published(spark, sink)


def produce_from_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every array record file published unchanged as a keyless message."""
    sink = _fresh_topic(spark, "produce-files")
    publish_raw(array_elements(table(spark, data_dir, "record_files")), sink)
    return _published(spark, sink)


def produce_from_api_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of successful store responses published unchanged as a keyless message."""
    sink = _fresh_topic(spark, "produce-api")
    publish_raw(envelopes.envelope_elements(table(spark, data_dir, "api_responses")), sink)
    return _published(spark, sink)


def publish_synthetic_records(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Synthetic records published to a topic, read back and decoded."""
    schema, _ = config(spark, data_dir)
    sink = _fresh_topic(spark, "publish-synthetic")
    publish(generate_records(spark, data_dir, n, seed), sink, RECORD_COLUMNS)
    return messages.decode_messages(read_topic_batch(spark, sink), schema)


# ---------------------------------------------------------------- streams and the output table


def deidentified_table(spark: SparkSession, data_dir: str, label: str = "deidentify") -> TableTarget:
    """Run the de-identification stream over the whole topic into a new table; return it."""
    schema, steps = config(spark, data_dir)
    target = TableTarget.local(paths.new_workspace(spark, label))
    run_to_end(run_pipeline(spark, spread_topic(spark, data_dir), schema, steps, target, BOUNDED))
    return target


def deidentify_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic streamed through the de-identification chain into a checkpointed table."""
    target = deidentified_table(spark, data_dir)
    return read_committed(spark, target.path)


def deidentify_to_remote_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-identification stream into a table at a storage URI, checkpoint beside it."""
    schema, steps = config(spark, data_dir)
    uri = paths.qualify(spark, paths.new_workspace(spark, "remote")) + "/patients"
    target = make_target("remote", uri)
    run_to_end(run_pipeline(spark, spread_topic(spark, data_dir), schema, steps, target, BOUNDED))
    return read_committed(spark, target.path)


def replay_topic_to_new_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole topic reprocessed into a new, empty table with a new checkpoint."""
    schema, steps = config(spark, data_dir)
    fresh = TableTarget.local(paths.new_workspace(spark, "replay"))
    run_to_end(replay_topic(spark, spread_topic(spark, data_dir), schema, steps, fresh, BOUNDED))
    return read_committed(spark, fresh.path)


def quarantine_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped messages with their reason, kept in a side table beside the output table."""
    schema, steps = config(spark, data_dir)
    base = paths.new_workspace(spark, "quarantine")
    target = TableTarget.local(base)
    side = TableTarget.local(base, table="quarantine", checkpoints="quarantine_checkpoints")
    run_to_end(run_pipeline(spark, spread_topic(spark, data_dir), schema, steps, target, BOUNDED, quarantine=side))
    return read_committed(spark, side.path)


def view_deidentified_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty rows of the committed de-identified table."""
    target = deidentified_table(spark, data_dir, "view")
    return preview(read_committed(spark, target.path), 20)


def preview_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty rows of the table's data files, read without the commit log."""
    target = deidentified_table(spark, data_dir, "files")
    return preview(read_dir(spark, target.path), 20)


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The committed table copied to another folder as plain Parquet, read back."""
    target = deidentified_table(spark, data_dir, "export")
    dst = target.path.rsplit("/", 1)[0] + "/export"
    return export(spark, target.path, dst)


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic streamed from its earliest offsets into a table, transport columns unchanged."""
    target = TableTarget.local(paths.new_workspace(spark, "topic-copy"))
    drain(append_stream(stream_topic(spark, topic(data_dir)), target, BOUNDED))
    return read_committed(spark, target.path)


def append_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record batch appended as a stream to a checkpointed table, read back."""
    target = TableTarget.local(paths.new_workspace(spark, "append"))
    path = f"{data_dir.rstrip('/')}/{TABLE_PATTERN.format(name='patient_records')}"
    records = stream_records(spark, path, _records(spark, data_dir).schema)
    drain(append_stream(records, target, BOUNDED))
    return read_committed(spark, target.path)


def live_disease_counts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running record counts per region and disease kept by a streaming aggregation."""
    schema, steps = config(spark, data_dir)
    base = paths.new_workspace(spark, "live-counts")
    drain(run_live_counts(spark, spread_topic(spark, data_dir), schema, steps, base + "/counts", base + "/checkpoints", trigger=BOUNDED))
    return read_snapshot(spark, base + "/counts")


def upsert_patient_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's latest de-identified record, merged from the topic."""
    schema, steps = config(spark, data_dir)
    base = paths.new_workspace(spark, "patient-state")
    drain(run_patient_state(spark, spread_topic(spark, data_dir), schema, steps, base + "/state", base + "/checkpoints", trigger=BOUNDED))
    state = read_patient_state(spark, base + "/state")
    return state.select(*OUTPUT_COLUMNS, F.col("timestamp").alias("last_seen"))


def latest_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's latest de-identified record computed as one batch."""
    rows = _deidentified(spark, data_dir, keep=("timestamp", "partition", "offset"))
    latest = latest_per_key(rows, "PatientId", ["timestamp", "partition", "offset"], OUTPUT_COLUMNS[1:])
    return latest.select(*OUTPUT_COLUMNS, F.col("timestamp").alias("last_seen"))




def batch_deidentify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole topic through decode, filter and the configured chain, as one batch."""
    return _deidentified(spark, data_dir)


def region_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept records per Region and producer day (UTC), to follow de-identified volume over time."""
    rows = _deidentified(spark, data_dir, keep=("timestamp",))
    return reports.count_by(rows, ["Region", reports.utc_day(F.col("timestamp")).alias("day")], "records")


def postcode_outward_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct patients per published (cut) postcode.

    After the cut a postcode is meant to be an outward code shared by many
    patients; cells with few patients, and values the cut left whole, are
    what disclosure review looks at.
    """
    rows = _deidentified(spark, data_dir)
    return reports.counts_and_distinct(rows, ["PostCode"], "PatientId")


def postcode_cut_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept messages by what the postcode cut did to them.

    ``cut`` values lost their inward part; ``no_separator`` and
    ``leading_separator`` values passed whole and may still be full
    postcodes; ``empty`` and ``null`` carried none.  The summary beside
    the row-level unmasked-postcode audit.
    """
    schema, _ = config(spark, data_dir)
    kept = transforms.require_fields(messages.decode_messages(messages_batch(spark, data_dir), schema), REQUIRED)
    return reports.count_by(kept, [cut_outcome(F.col("PostCode")).alias("outcome")])
