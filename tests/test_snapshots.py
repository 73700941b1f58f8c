"""Output tables that are compacted and erased from while a stream appends to them."""

import glob
from collections import Counter

import pytest

from scrubline.plans import jobs
from scrubline.plans.chain import deidentify_messages
from scrubline.sinks import snapshots
from scrubline.sinks.snapshots import ConcurrentRewrite, append_batch_once, compact_table, current_snapshot, erase_rows, unused_folders
from scrubline.sources.tables import read_table
from scrubline.sources.topic import TopicSpec
from scrubline.streaming.append import CheckpointMismatch, TableTarget
from scrubline.streaming.pipeline import BOUNDED, compact_patient_state, read_patient_state, run_patient_state, run_pipeline, run_to_end


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def rows(spark, table):
    return multiset(read_table(spark, table, "snapshots"))


def data_files(spark, table):
    return len(read_table(spark, table, "snapshots").inputFiles())


@pytest.fixture()
def filled(spark, sf01, tmp_path):
    """A table filled in five micro-batches, and a function that goes on with its stream."""
    messages = jobs.messages_batch(spark, sf01)
    topic = str(tmp_path / "topic")
    messages.repartition(5).write.parquet(topic)
    schema, steps = jobs.config(spark, sf01)
    target = TableTarget.local(str(tmp_path), format="snapshots")

    def resume():
        run_to_end(run_pipeline(spark, TopicSpec.files(topic, maxFilesPerTrigger=1), schema, steps, target, BOUNDED))

    resume()
    return target, resume, lambda: messages.limit(100).write.mode("append").parquet(topic), deidentify_messages(messages, schema, steps)


def test_compaction_keeps_rows_and_the_stream_goes_on(spark, filled):
    target, resume, add_messages, expected = filled
    before = rows(spark, target.path)
    assert before == multiset(expected)
    files = data_files(spark, target.path)
    compact_table(spark, target.path)
    assert rows(spark, target.path) == before
    assert data_files(spark, target.path) < files
    resume()
    assert rows(spark, target.path) == before
    add_messages()
    resume()
    grown = rows(spark, target.path)
    assert 0 < grown.total() - before.total() <= 100 and not before - grown
    compact_table(spark, target.path)
    compact_table(spark, target.path)
    assert rows(spark, target.path) == grown


def test_a_failed_compaction_changes_nothing(spark, filled, monkeypatch):
    target, *_ = filled
    before, snapshot = rows(spark, target.path), current_snapshot(spark, target.path)

    def fail(*args):
        raise OSError("storage is gone")

    with monkeypatch.context() as m:
        m.setattr(snapshots.paths, "publish_marker", fail)
        with pytest.raises(OSError):
            compact_table(spark, target.path)
    assert current_snapshot(spark, target.path) == snapshot
    assert rows(spark, target.path) == before
    compact_table(spark, target.path)
    assert rows(spark, target.path) == before


def test_a_second_rewrite_at_the_same_time_is_refused(spark, filled, monkeypatch):
    target, *_ = filled
    write = snapshots._write

    def overtaken(df, path):
        monkeypatch.setattr(snapshots, "_write", write)
        compact_table(spark, target.path)
        write(df, path)

    monkeypatch.setattr(snapshots, "_write", overtaken)
    with pytest.raises(ConcurrentRewrite):
        compact_table(spark, target.path)


def test_erased_patients_leave_no_copy(spark, filled, tmp_path):
    target, resume, _, expected = filled
    compact_table(spark, target.path)
    ids = expected.select("PatientId").distinct().limit(200).collect()
    listed = spark.createDataFrame([*ids, *ids, (None,), (-5,)], "PatientId int")
    assert erase_rows(spark, target.path, listed, "PatientId") == []
    gone = {r.PatientId for r in ids}
    left = Counter({r: n for r, n in multiset(expected).items() if r[0] not in gone})
    assert rows(spark, target.path) == left
    stored = glob.glob(f"{target.path}/**/*.parquet", recursive=True)
    assert not gone & {r.PatientId for r in spark.read.parquet(*stored).select("PatientId").collect()}
    snapshot = current_snapshot(spark, target.path)
    assert erase_rows(spark, target.path, listed, "PatientId") == []
    assert current_snapshot(spark, target.path) == snapshot
    resume()
    assert rows(spark, target.path) == left


def test_copies_written_by_others_are_reported_not_removed(spark, filled, monkeypatch):
    target, *_ = filled
    monkeypatch.setattr(snapshots, "_written", set())
    old = current_snapshot(spark, target.path).folders
    everyone = read_table(spark, target.path, "snapshots")
    remaining = erase_rows(spark, target.path, everyone, "PatientId")
    assert sorted(remaining) == [f"{target.path}/{f}" for f in old] == sorted(unused_folders(spark, target.path))
    assert not rows(spark, target.path)


def test_a_batch_that_runs_again_is_added_once(spark, tmp_path):
    table = str(tmp_path / "table")
    for batch_id in (0, 1, 1, 0):
        append_batch_once(spark.range(3), table, batch_id)
    assert read_table(spark, table, "snapshots").count() == 6
    compact_table(spark, table)
    append_batch_once(spark.range(3), table, 1)
    assert read_table(spark, table, "snapshots").count() == 6


def test_a_new_checkpoint_is_refused(spark, filled, sf01, tmp_path):
    target, *_ = filled
    schema, steps = jobs.config(spark, sf01)
    other = TableTarget(target.path, str(tmp_path / "other"), "snapshots")
    with pytest.raises(CheckpointMismatch):
        run_pipeline(spark, TopicSpec.files(str(tmp_path / "topic")), schema, steps, other, BOUNDED)


def test_copies_of_a_message_count_once_across_restarts(spark, sf01, tmp_path):
    schema, steps = jobs.config(spark, sf01)
    messages = jobs.messages_batch(spark, sf01)
    topic, target = str(tmp_path / "topic"), TableTarget.local(str(tmp_path))
    for part in (messages.where("offset % 3 != 0"), messages.where("offset % 3 != 1"), messages.where("offset % 2 = 0")):
        part.repartition(2).write.mode("append").parquet(topic)
        run_to_end(run_pipeline(spark, TopicSpec.files(topic, maxFilesPerTrigger=1), schema, steps, target, BOUNDED, once_each=True))
    once = messages.dropDuplicates(["topic", "partition", "offset"])
    assert multiset(read_table(spark, target.path)) == multiset(deidentify_messages(once, schema, steps))


def test_patients_new_after_a_compaction_are_kept(spark, sf01, tmp_path):
    schema, steps = jobs.config(spark, sf01)
    messages = jobs.messages_batch(spark, sf01)
    topic, state = str(tmp_path / "topic"), str(tmp_path / "state")

    def load(part):
        part.write.mode("append").parquet(topic)
        run_patient_state(spark, TopicSpec.files(topic), schema, steps, state, str(tmp_path / "checkpoints"), trigger=BOUNDED).awaitTermination()

    load(messages.where("offset % 2 = 0"))
    compact_patient_state(spark, state)
    for update in (tmp_path / "state").glob("v=*"):
        update.rename(tmp_path / f"archived-{update.name}")
    load(messages.where("offset % 2 = 1"))
    expected = multiset(jobs.latest_patient_records(spark, sf01))
    found = lambda: multiset(read_patient_state(spark, state).select(*jobs.OUTPUT_COLUMNS, "timestamp"))
    assert found() == expected
    compact_patient_state(spark, state)
    assert found() == expected
