"""Analyses of the topic and of the de-identified output.

Like the jobs beside them, each takes ``(spark, data_dir)`` and reads its whole
input; those that keep a table write it under ``spark.checkpoint.dir`` and
return it read back.
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline import paths
from scrubline.functions.json import utf8_text
from scrubline.operators import messages, reports
from scrubline.operators.envelopes import any_envelope_elements
from scrubline.operators.history import changed_rows, number_versions
from scrubline.operators.records import array_elements, decode_elements, document_elements
from scrubline.operators.linkage import VALUES, comparable_values, link_accuracy, link_records
from scrubline.operators.pseudonyms import pseudonym
from scrubline.operators.release import coarsen_to_k, k_anonymous, noisy_counts, postcode_area
from scrubline.operators.synthetic import DISEASES
from scrubline.plans import jobs
from scrubline.plans.chain import deidentify_messages
from scrubline.sinks.snapshots import read_additions
from scrubline.sources.tables import read_table
from scrubline.streaming.append import TableTarget, drain
from scrubline.streaming.pipeline import BOUNDED, read_snapshot, reprocess_quarantine, run_live_outcomes, run_pipeline, run_to_end

log = logging.getLogger(__name__)

# Columns that name a message of the one topic.
MESSAGE = ["partition", "offset"]
# Patients who are not registered share this id.
SHARED_ID = 100000
# Transport columns that order all messages.
ORDER = ["timestamp", "partition", "offset", "topic"]
# What a release of noisy counts may reveal about any one patient.
PRIVACY_BUDGET = 1.0


def _stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = paths.new_workspace(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _deidentified(spark: SparkSession, data_dir: str, keep) -> DataFrame:
    schema, steps = jobs.config(spark, data_dir)
    return deidentify_messages(jobs.messages_batch(spark, data_dir), schema, steps, keep=keep)


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's de-identified record as dated versions, a new one at every change."""
    rows = _deidentified(spark, data_dir, ORDER)
    changed = _stored(spark, changed_rows(rows, "PatientId", ORDER, jobs.OUTPUT_COLUMNS[1:]), "history-changes")
    return _stored(spark, number_versions(changed, "PatientId", ORDER), "history")


def new_cases_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients first recorded with each disease, by month (UTC) and region of that record."""
    rows = _deidentified(spark, data_dir, ORDER).withColumn("Disease", F.lower(F.trim("Disease")))
    first = rows.where("Disease IS NOT NULL").groupBy("PatientId", "Disease").agg(F.min(F.struct(*ORDER, "Region")).alias("case"))
    month = F.trunc(reports.utc_day(F.col("case.timestamp")), "month").alias("month")
    return first.groupBy(month, F.col("case.Region").alias("Region"), "Disease").agg(F.count(F.lit(1)).alias("patients"))


def patient_sketches_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored distinct-patient sketch per region and day, with estimates made from the sketches alone."""
    rows = _deidentified(spark, data_dir, ["timestamp"])
    day = reports.utc_day(F.col("timestamp")).alias("day")
    stored = _stored(spark, reports.distinct_sketches(rows, ["Region", day], "PatientId"), "patient-sketches")
    to_date = F.hll_union_agg("sketch", True).over(Window.partitionBy("Region").orderBy("day"))
    return stored.select(
        "Region",
        "day",
        "sketch",
        F.hll_sketch_estimate("sketch").cast("double").alias("patients_estimate"),
        F.hll_sketch_estimate(to_date).cast("double").alias("patients_to_date"),
    )


def release_k_anonymous_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output table without ids and names, every combination shared by at least five patients."""
    table = read_table(spark, jobs.deidentified_table(spark, data_dir, "release").path)
    released = k_anonymous(table, ["City", "PostCode"], ["Disease", "Region"], "PatientId", jobs.SMALL_CELL_K)
    return _stored(spark, released, "released")


def generalise_postcodes_to_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output table with postcodes that fewer than five patients share cut to their area, or removed."""
    table = read_table(spark, jobs.deidentified_table(spark, data_dir, "coarse").path)
    levels = [F.col("PostCode"), postcode_area(F.col("PostCode"))]
    return _stored(spark, coarsen_to_k(table, "PostCode", levels, "PatientId", jobs.SMALL_CELL_K), "coarse-postcodes")


def noisy_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per region and disease by their latest record, with noise for a privacy budget of 1."""
    patients = jobs.upsert_patient_state(spark, data_dir)
    regions = [r.label for r in jobs.rollup_lookup_table(spark, data_dir).select("label").distinct().collect()]
    named = F.coalesce(*[F.when(F.lower(F.trim("Disease")) == d.lower(), d) for d in DISEASES])
    cells = [(r, d) for r in sorted(regions) for d in DISEASES]
    return _stored(spark, noisy_counts(patients.withColumn("Disease", named), ["Region", "Disease"], cells, PRIVACY_BUDGET, "patients"), "noisy-counts")


def pseudonymise_patient_ids(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """The output table with pseudonyms for patient ids; the mapping is stored apart.

    Pass the same secret ``key`` to get the same pseudonyms again; without one
    this release gets a key of its own, which is then forgotten.
    """
    key = key or secrets.token_bytes(32)
    table = read_table(spark, jobs.deidentified_table(spark, data_dir, "pseudonyms").path)
    _stored(spark, table.select("PatientId").distinct().withColumn("Pseudonym", pseudonym("PatientId", key)), "pseudonym-mapping")
    return _stored(spark, table.select(pseudonym("PatientId", key).alias("Pseudonym"), *jobs.OUTPUT_COLUMNS[2:]), "pseudonym-release")


def _identities(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Messages without an id, known patients' records, and the ids still legible in the former."""
    schema, _ = jobs.config(spark, data_dir)
    payloads = jobs.messages_batch(spark, data_dir).withColumn("_payload", F.col("value"))
    decoded = messages.decode_messages(payloads, schema, "_payload", ["value", *MESSAGE]).where("PatientName IS NOT NULL")
    legible = F.when(F.col("PatientId").isNull(), messages.legible_id(F.col("value"))).alias("legible")
    rows = _stored(spark, decoded.select(*MESSAGE, "PatientId", legible, *comparable_values()), "identities")
    # Copies of a message are dropped late, when rows are narrow; among known patients' records they are repeats like others.
    lost = _stored(spark, rows.where("PatientId IS NULL").drop("PatientId").dropDuplicates(MESSAGE), "lost-identities")
    known = _stored(spark, rows.where(f"PatientId IS NOT NULL AND PatientId != {SHARED_ID}").select("PatientId", *VALUES).distinct(), "known-identities")
    answers = lost.select(*MESSAGE, F.col("legible").alias("PatientId"))
    return lost.drop("legible"), known, answers.join(known.select("PatientId").distinct(), "PatientId", "left_semi")


def link_patient_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely patient of every message that lost its id, from name, place and disease.

    Ids that the payload still shows are not used.  They measure the links: the
    log and a table stored beside them tell precision and recall.
    """
    lost, known, legible = _identities(spark, data_dir)
    links = _stored(spark, link_records(lost, known, MESSAGE, "PatientId", lambda df: _stored(spark, df, "identity-pairs")), "identity-links")
    accuracy = _stored(spark, link_accuracy(links, legible, MESSAGE, "PatientId"), "identity-accuracy").first()
    log.info("linked identities: %s", accuracy.asDict())
    return links


def collect_patient_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record of the listed patients: on the topic, in landed files and in store responses.

    Answers requests for access or erasure, so records whose id is only written
    differently count too.  The list is the record batch without the shared id.
    """
    schema, _ = jobs.config(spark, data_dir)
    place = lambda item, position: [F.col(item).cast("long").alias("item"), F.col(position).cast("long").alias("position")]
    topic = jobs.messages_batch(spark, data_dir).dropDuplicates(["topic", *MESSAGE]).select(*place("partition", "offset"), utf8_text(F.col("value")).alias("element"))
    files = document_elements(jobs.table(spark, data_dir, "record_files"), "body", ("file_id",)).select(*place("file_id", "position"), "element")
    store = any_envelope_elements(jobs.table(spark, data_dir, "api_responses"), "body", ("response_id",)).select(*place("response_id", "position"), "element")
    raw = None
    for name, rows in (("topic", topic), ("files", files), ("store", store)):
        rows = rows.select(F.lit(name).alias("source"), "*")
        raw = rows if raw is None else raw.union(rows)
    keep = ["source", "item", "position"]
    records = messages.decode_column(raw.withColumn("_text", F.col("element")), "element", schema, [*keep, "_text"])
    stated = F.when(F.col("PatientId").isNull(), messages.legible_id(F.col("_text"))).otherwise(F.col("PatientId"))
    listed = jobs.table(spark, data_dir, "patient_records").select("PatientId").where(f"PatientId != {SHARED_ID}").distinct()
    return records.withColumn("PatientId", stated).join(listed, "PatientId", "left_semi").select(*keep, *jobs.RECORD_COLUMNS)


def reprocess_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages with a readable id, moved to the output table; returns the rows added."""
    schema, steps = jobs.config(spark, data_dir)
    base = paths.new_workspace(spark, "reprocess")
    target = TableTarget.local(base, format="snapshots")
    side = TableTarget.local(base, "quarantine", "quarantine_checkpoints", "snapshots")
    run_to_end(run_pipeline(spark, jobs.spread_topic(spark, data_dir), schema, steps, target, BOUNDED, quarantine=side))
    reprocess_quarantine(spark, side.path, target.path, schema, steps)
    return read_additions(spark, target.path)


def dedupe_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic streamed into the output table, each message once although the source repeats some."""
    schema, steps = jobs.config(spark, data_dir)
    target = TableTarget.local(paths.new_workspace(spark, "once-each"))
    run_to_end(run_pipeline(spark, jobs.spread_topic(spark, data_dir), schema, steps, target, BOUNDED, once_each=True))
    return read_table(spark, target.path)


def undelivered_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of landed files that no message on the topic equals."""
    schema, _ = jobs.config(spark, data_dir)
    elements = array_elements(jobs.table(spark, data_dir, "record_files"), "body", ("file_id",))
    records = decode_elements(elements, schema, "element", ("file_id", "position"))
    sent = messages.decode_messages(jobs.messages_batch(spark, data_dir), schema)
    return reports.missing_records(records, sent, jobs.RECORD_COLUMNS)


def live_reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running message counts per outcome kept by a streaming aggregation."""
    schema, _ = jobs.config(spark, data_dir)
    base = paths.new_workspace(spark, "live-outcomes")
    drain(run_live_outcomes(spark, jobs.topic(data_dir), schema, base + "/counts", base + "/checkpoints", trigger=BOUNDED))
    return read_snapshot(spark, base + "/counts")
