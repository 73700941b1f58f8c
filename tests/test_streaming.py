"""Checkpointed streams: stream equals batch, restarts, replays and guards."""

import json
import os
from collections import Counter

import pytest

from scrubline.plans import jobs
from scrubline.plans.chain import deidentify_messages
from scrubline.sinks.topic import publish_topic
from scrubline.sources.tables import read_parquet_dir, read_table
from scrubline.sources.topic import TopicSpec, read_topic_batch
from scrubline.streaming.append import CheckpointMismatch, TableTarget, append_stream, drain, make_target
from scrubline.streaming.pipeline import BOUNDED, run_incremental, run_pipeline, run_to_end, stream_records


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def split_topic(spark, sf01, tmp_path):
    """The sf0.01 topic cut into five files, to stream in five micro-batches."""
    msgs = jobs.messages_batch(spark, sf01)
    folder = str(tmp_path / "topic")
    msgs.repartition(5).write.parquet(folder)
    return msgs, folder


def test_stream_equals_batch_in_any_number_of_batches(spark, sf01, split_topic, tmp_path):
    msgs, folder = split_topic
    schema, steps = jobs.config(spark, sf01)
    target = TableTarget.local(str(tmp_path / "out"))
    [q] = run_pipeline(spark, TopicSpec.files(folder, maxFilesPerTrigger=1), schema, steps, target, BOUNDED)
    drain(q)
    assert sum(p["numInputRows"] for p in q.recentProgress) == msgs.count()
    assert len([p for p in q.recentProgress if p["numInputRows"]]) == 5
    assert multiset(read_table(spark, target.path)) == multiset(deidentify_messages(msgs, schema, steps))


def test_restart_adds_nothing_and_republish_duplicates(spark, sf01, tmp_path):
    schema, steps = jobs.config(spark, sf01)
    # Made-up records for the test.
    records = spark.createDataFrame(
        [(i, f"n{i}", "York", f"Y{i} 1AB", "Cancer") for i in range(10)],
        "PatientId int, PatientName string, City string, PostCode string, Disease string",
    )
    source = TopicSpec.files(str(tmp_path / "topic"))
    target = TableTarget.local(str(tmp_path / "out"))
    side = TableTarget.local(str(tmp_path / "out"), table="quarantine", checkpoints="quarantine_checkpoints")
    run_incremental(spark, source, schema, steps, target, records, quarantine=side)
    assert read_table(spark, target.path).count() == 10
    run_incremental(spark, source, schema, steps, target, quarantine=side)
    assert read_table(spark, target.path).count() == 10
    assert read_table(spark, side.path).count() == 0
    run_incremental(spark, source, schema, steps, target, records)
    assert read_table(spark, target.path).count() == 20
    with pytest.raises(CheckpointMismatch):
        run_pipeline(spark, source, schema, steps, TableTarget(target.path, str(tmp_path / "new_ckpt")), BOUNDED)
    with pytest.raises(CheckpointMismatch):
        run_pipeline(spark, source, schema, steps, TableTarget(str(tmp_path / "other"), target.checkpoint), BOUNDED)
    assert read_table(spark, target.path).count() == 20


def test_failed_run_is_retried_once(spark, sf01, tmp_path):
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    schema, steps = jobs.config(spark, sf01)
    # A made-up record for the test.
    records = spark.createDataFrame([(1, "a", "York", "Y1 1AB", "Cancer")], "PatientId int, PatientName string, City string, PostCode string, Disease string")
    source = TopicSpec.files(str(tmp_path / "topic"))
    publish_topic(records, source)
    target = TableTarget.local(str(tmp_path / "out"))
    flag = tmp_path / "failed-once"

    def fail_first_time(s):
        import os

        if not os.path.exists(flag):
            open(flag, "w").close()
            raise RuntimeError("made-up failure for the test")
        return s

    fail = F.pandas_udf(lambda s: fail_first_time(s), StringType())
    flaky = {"Flaky": lambda df, step: df.withColumn(step["name"], fail(F.col(step["name"])))}
    from scrubline.operators import transforms

    transforms.DEFAULT_REGISTRY.update(flaky)
    try:
        run_incremental(spark, source, schema, steps + [{"name": "City", "type": "Flaky"}], target)
    finally:
        del transforms.DEFAULT_REGISTRY["Flaky"]
    assert flag.exists()
    assert read_table(spark, target.path).count() == 1


def test_configuration_errors_are_not_retried(spark, sf01, tmp_path):
    schema, steps = jobs.config(spark, sf01)
    source = TopicSpec.files(str(tmp_path / "topic"))
    publish_topic(spark.createDataFrame([(1, "a")], "PatientId int, PatientName string"), source)
    with pytest.raises(Exception, match="unknown transform"):
        run_incremental(spark, source, schema, [{"name": "City", "type": "Nope"}], TableTarget.local(str(tmp_path / "out")))


def test_uncommitted_files_are_not_part_of_the_table(spark, sf01, tmp_path):
    schema, steps = jobs.config(spark, sf01)
    target = jobs.deidentified_table(spark, sf01, "stray-test")
    committed = multiset(read_table(spark, target.path))
    extra = spark.createDataFrame([(7, "XXXXX", "C", "P", "D", "R")], read_table(spark, target.path).schema)
    stray = str(tmp_path / "stray")
    extra.coalesce(1).write.parquet(stray)
    import glob
    import shutil

    part = glob.glob(stray + "/*.parquet")[0]
    shutil.copy(part, target.path.removeprefix("file:") + "/part-99999-stray.snappy.parquet")
    assert multiset(read_table(spark, target.path)) == committed
    assert multiset(read_parquet_dir(spark, target.path)) == committed + Counter({(7, "XXXXX", "C", "P", "D", "R"): 1})


def test_remote_target_and_unknown_kind(spark, tmp_path):
    t = make_target("remote", "file://" + str(tmp_path / "tbl"))
    assert t.checkpoint == t.path + "_checkpoints"
    with pytest.raises(ValueError):
        make_target("databricks", str(tmp_path))


def test_append_stream_records_once(spark, sf01, tmp_path):
    records = spark.read.parquet(f"{sf01}/patient_records.parquet")
    records.repartition(4).write.parquet(str(tmp_path / "in"))
    target = TableTarget.local(str(tmp_path / "out"))
    for _ in range(2):
        stream = stream_records(spark, str(tmp_path / "in"), records.schema, maxFilesPerTrigger=1)
        drain(append_stream(stream, target, BOUNDED))
    assert multiset(read_table(spark, target.path)) == multiset(records)


def test_published_messages_decode_to_the_input(spark, odd, tmp_path):
    records = spark.read.parquet(f"{odd}/patient_records.parquet")
    sink = TopicSpec.files(str(tmp_path / "topic"))
    publish_topic(records, sink)
    schema, _ = jobs.config(spark, odd)
    from scrubline.operators.messages import decode_messages

    msgs = read_topic_batch(spark, sink)
    assert msgs.where("key IS NOT NULL").count() == 0
    assert multiset(decode_messages(msgs, schema)) == multiset(records)


def test_replay_refuses_used_targets(spark, sf01, tmp_path):
    from scrubline.streaming.pipeline import replay_topic

    schema, steps = jobs.config(spark, sf01)
    source = jobs.topic(sf01)
    old = jobs.deidentified_table(spark, sf01, "replay-old")
    before = multiset(read_table(spark, old.path))
    with pytest.raises(CheckpointMismatch):
        replay_topic(spark, source, schema, steps, old, BOUNDED)
    with pytest.raises(CheckpointMismatch):
        replay_topic(spark, source, schema, steps, TableTarget(str(tmp_path / "new"), old.checkpoint), BOUNDED)
    fresh = TableTarget.local(str(tmp_path / "fresh"))
    run_to_end(replay_topic(spark, source, schema, steps, fresh, BOUNDED))
    assert multiset(read_table(spark, fresh.path)) == before
    assert multiset(read_table(spark, old.path)) == before


def test_merging_latest_rows_is_idempotent_and_order_free(spark):
    from scrubline.operators.state import merge_latest

    cols = "PatientId int, v string, timestamp long, partition int, offset long"
    a = spark.createDataFrame([(1, "old", 1, 0, 5), (2, "x", 3, 1, 1)], cols)
    b = spark.createDataFrame([(1, "new", 2, 0, 9), (1, "late", 0, 3, 99), (2, "x", 3, 1, 1)], cols)
    order, values = ["timestamp", "partition", "offset"], ["v"]
    once = merge_latest(merge_latest(None, a, "PatientId", order, values), b, "PatientId", order, values)
    twice = merge_latest(once, b, "PatientId", order, values)
    reverse = merge_latest(merge_latest(None, b, "PatientId", order, values), a, "PatientId", order, values)
    assert multiset(once) == multiset(twice) == multiset(reverse)
    assert {r["PatientId"]: r["v"] for r in once.collect()} == {1: "new", 2: "x"}


def test_file_topic_offsets_are_unique_across_runs(spark, tmp_path):
    records = spark.range(0, 500).selectExpr("CAST(id AS INT) AS PatientId", "CAST(id AS STRING) AS PatientName").repartition(3)
    sink = TopicSpec.files(str(tmp_path / "topic"), topic="t")
    publish_topic(records, sink)
    publish_topic(records, sink)
    msgs = read_topic_batch(spark, sink).collect()
    assert len(msgs) == 1000
    assert len({(m["partition"], m["offset"]) for m in msgs}) == 1000
    by_partition = {}
    for m in msgs:
        by_partition.setdefault(m["partition"], []).append(m["offset"])
    assert all(sorted(v) == list(range(len(v))) for v in by_partition.values())


def test_offsets_stay_unique_when_tasks_write_nothing(spark, tmp_path):
    records = spark.range(0, 400, 1, 8).filter("id >= 100 AND id % 100 < 50").selectExpr("CAST(id AS INT) AS PatientId", "CAST(id AS STRING) AS PatientName")
    sink = TopicSpec.files(str(tmp_path / "topic"), topic="t")
    for _ in range(3):
        publish_topic(records, sink)
    msgs = read_topic_batch(spark, sink).collect()
    assert len({(m["partition"], m["offset"]) for m in msgs}) == len(msgs) == 450


def test_files_with_an_old_date_are_read_once(spark, tmp_path):
    import os
    import time

    from scrubline.sources.topic import read_topic

    records = spark.range(0, 50).selectExpr("CAST(id AS INT) AS PatientId", "CAST(id AS STRING) AS PatientName").coalesce(1)
    sink = TopicSpec.files(str(tmp_path / "topic"), topic="t")
    target = TableTarget.local(str(tmp_path / "out"))
    for days in (0, 40):
        before = set(os.listdir(tmp_path / "topic")) if days else set()
        publish_topic(records, sink)
        old = time.time() - days * 86400
        for name in set(os.listdir(tmp_path / "topic")) - before:
            os.utime(tmp_path / "topic" / name, (old, old))
        run_to_end([append_stream(read_topic(spark, sink), target, BOUNDED)])
    assert read_table(spark, target.path).count() == 100


def test_kafka_topic_is_wired_to_the_kafka_source(spark):
    spec = TopicSpec.kafka("localhost:1", "t", min_partitions=4)
    with pytest.raises(Exception, match="(?i)kafka"):
        from scrubline.sources.topic import read_topic

        read_topic(spark, spec)
    with pytest.raises(ValueError):
        TopicSpec("kafka", servers="localhost:1").validate()


def test_live_counts_survive_a_restart(spark, sf01, split_topic, tmp_path):
    import time

    from scrubline.operators.reports import count_by
    from scrubline.streaming.pipeline import read_snapshot, run_live_counts

    msgs, folder = split_topic
    schema, steps = jobs.config(spark, sf01)
    source = TopicSpec.files(folder, maxFilesPerTrigger=1)
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    q = run_live_counts(spark, source, schema, steps, out, ckpt, trigger={"processingTime": "0 seconds"})
    start = time.time()
    while not [p for p in q.recentProgress if p["numInputRows"]] and time.time() - start < 120:
        time.sleep(0.2)
    q.stop()
    first = sum(r["records"] for r in read_snapshot(spark, out).collect())
    drain(run_live_counts(spark, source, schema, steps, out, ckpt, trigger=BOUNDED))
    want = multiset(count_by(deidentify_messages(msgs, schema, steps), ["Region", "Disease"], "records"))
    assert 0 < first <= sum(c[2] for c in want)
    assert multiset(read_snapshot(spark, out)) == want


def test_patient_state_survives_a_restart_and_replay(spark, sf01, split_topic, tmp_path):
    import time

    from scrubline.streaming.pipeline import compact_patient_state, read_patient_state, run_patient_state

    msgs, folder = split_topic
    schema, steps = jobs.config(spark, sf01)
    source = TopicSpec.files(folder, maxFilesPerTrigger=2)
    out, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    q = run_patient_state(spark, source, schema, steps, out, ckpt, trigger={"processingTime": "0 seconds"})
    start = time.time()
    while not [p for p in q.recentProgress if p["numInputRows"]] and time.time() - start < 120:
        time.sleep(0.2)
    q.stop()
    drain(run_patient_state(spark, source, schema, steps, out, ckpt, trigger=BOUNDED))
    want = multiset(jobs.latest_patient_records(spark, sf01))
    cols = ["PatientId", "PatientName", "City", "PostCode", "Disease", "Region", "timestamp"]
    assert multiset(read_patient_state(spark, out).select(*cols)) == want
    compact_patient_state(spark, out)
    compact_patient_state(spark, out)
    assert multiset(read_patient_state(spark, out).select(*cols)) == want
    # Merging the whole topic again, from a new checkpoint, writes newer
    # updates that leave the same table.
    from scrubline import paths

    before = len(paths.list_names(spark, out))
    drain(run_patient_state(spark, source, schema, steps, out, str(tmp_path / "ckpt2"), trigger=BOUNDED))
    assert len(paths.list_names(spark, out)) > before
    assert multiset(read_patient_state(spark, out).select(*cols)) == want


def test_a_file_landed_again_is_read_once_more(spark, sf001, tmp_path):
    from scrubline.sinks.files import land_files
    from scrubline.streaming.pipeline import run_landed_files

    schema, steps = jobs.config(spark, sf001)
    landing, target = str(tmp_path / "landing"), TableTarget.local(str(tmp_path / "out"))
    names = []
    for name in ("Made Up", "Made Up Again"):
        names.append(name)
        land_files(spark.createDataFrame([(json.dumps([{"PatientId": len(names), "PatientName": name}]),)], "body string"), landing)
        for _ in range(2):  # the second run finds nothing new
            drain(run_landed_files(spark, landing, schema, steps, target, BOUNDED))
            assert sorted(r["PatientId"] for r in read_table(spark, target.path).collect()) == list(range(1, len(names) + 1))


def test_many_landed_files_take_few_tasks_to_look_up(spark, sf001, tmp_path):
    from scrubline.sinks.files import land_files
    from scrubline.sources.files import LISTING_TASKS
    from scrubline.streaming.pipeline import run_landed_files

    schema, steps = jobs.config(spark, sf001)
    landing, target = str(tmp_path / "landing"), TableTarget.local(str(tmp_path / "out"))
    most = max(32, LISTING_TASKS * spark.sparkContext.defaultParallelism)
    # Made-up patients, one in each file.
    bodies = spark.range(2 * most).selectExpr("""concat('[{"PatientId": ', id, ', "PatientName": "Made Up"}]') AS body""")
    land_files(bodies, landing)
    assert not [name for name in os.listdir(landing) if name.endswith(".crc")]
    query = run_landed_files(spark, landing, schema, steps, target, BOUNDED)
    drain(query)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= most
    assert sorted(r["PatientId"] for r in read_table(spark, target.path).collect()) == list(range(2 * most))


def test_a_failed_first_start_does_not_pin_the_checkpoint(spark, sf01, tmp_path):
    from scrubline import paths
    from scrubline.streaming.append import TARGET_MARKER

    schema, steps = jobs.config(spark, sf01)
    ckpt = str(tmp_path / "ckpt")
    paths.write_marker(spark, f"{ckpt}/{TARGET_MARKER}", "file:/somewhere/else")
    target = TableTarget(str(tmp_path / "table"), ckpt)
    run_to_end(run_pipeline(spark, jobs.topic(sf01), schema, steps, target, BOUNDED))
    assert read_table(spark, target.path).count() > 0
    with pytest.raises(CheckpointMismatch):
        run_pipeline(spark, jobs.topic(sf01), schema, steps, TableTarget(str(tmp_path / "other"), ckpt), BOUNDED)


def test_topic_from_transport_settings():
    kafka = TopicSpec.from_config({"broker": "localhost:9092", "topic": "patients", "data_file": "x.json"})
    assert (kafka.kind, kafka.servers, kafka.topic) == ("kafka", "localhost:9092", "patients")
    files = TopicSpec.from_config({"path": "/data/topic"})
    assert (files.kind, files.path) == ("files", "/data/topic")
    with pytest.raises(ValueError):
        TopicSpec.from_config({})


def test_stop_in_the_middle_of_a_batch_then_resume(spark, sf01, split_topic, tmp_path):
    import time

    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    from scrubline.operators import transforms

    msgs, folder = split_topic
    schema, steps = jobs.config(spark, sf01)
    source = TopicSpec.files(folder, maxFilesPerTrigger=1)
    target = TableTarget.local(str(tmp_path / "out"))
    slow_flag = tmp_path / "slow"

    def maybe_slow(s):
        import os
        import time as t

        if os.path.exists(slow_flag):
            t.sleep(5)
        return s

    slow = F.pandas_udf(lambda s: maybe_slow(s), StringType())
    transforms.DEFAULT_REGISTRY["Slow"] = lambda df, step: df.withColumn(step["name"], slow(F.col(step["name"])))
    try:
        chain = steps + [{"name": "City", "type": "Slow"}]
        [q] = run_pipeline(spark, source, schema, chain, target, {"processingTime": "0 seconds"})
        start = time.time()
        while not [p for p in q.recentProgress if p["numInputRows"]] and time.time() - start < 120:
            time.sleep(0.1)
        slow_flag.touch()
        time.sleep(2)
        q.stop()
        committed = read_table(spark, target.path).count()
        slow_flag.unlink()
        run_to_end(run_pipeline(spark, source, schema, chain, target, BOUNDED))
    finally:
        del transforms.DEFAULT_REGISTRY["Slow"]
    assert committed < msgs.count()
    assert multiset(read_table(spark, target.path)) == multiset(deidentify_messages(msgs, schema, steps))


def test_an_empty_topic_gives_an_empty_table(spark, sf001, tmp_path):
    schema, steps = jobs.config(spark, sf001)
    folder = str(tmp_path / "topic")
    jobs.messages_batch(spark, sf001).limit(0).write.parquet(folder)
    target = TableTarget.local(str(tmp_path / "out"))
    run_to_end(run_pipeline(spark, TopicSpec.files(folder), schema, steps, target, BOUNDED))
    out = read_table(spark, target.path)
    assert out.count() == 0
    assert out.columns == ["PatientId", "PatientName", "City", "PostCode", "Disease", "Region"]


def test_failed_run_with_quarantine_is_retried(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    from scrubline.operators import transforms

    schema, steps = jobs.config(spark, sf001)
    source = TopicSpec.files(str(tmp_path / "topic"))
    jobs.messages_batch(spark, sf001).write.parquet(source.path)
    target = TableTarget.local(str(tmp_path / "out"))
    side = TableTarget.local(str(tmp_path / "out"), table="quarantine", checkpoints="quarantine_checkpoints")
    flag = tmp_path / "failed-once"

    def fail_first_time(s):
        import os

        if not os.path.exists(flag):
            open(flag, "w").close()
            raise RuntimeError("made-up failure for the test")
        return s

    fail = F.pandas_udf(lambda s: fail_first_time(s), StringType())
    transforms.DEFAULT_REGISTRY["Flaky"] = lambda df, step: df.withColumn(step["name"], fail(F.col(step["name"])))
    try:
        run_incremental(spark, source, schema, steps + [{"name": "City", "type": "Flaky"}], target, quarantine=side)
    finally:
        del transforms.DEFAULT_REGISTRY["Flaky"]
    total = spark.read.parquet(source.path).count()
    assert read_table(spark, target.path).count() + read_table(spark, side.path).count() == total
    assert multiset(read_table(spark, target.path)) == multiset(jobs.batch_deidentify_messages(spark, sf001))


def test_input_tables_may_be_folders(spark, sf001, tmp_path):
    for name in ("patient_messages", "patient_records", "schema_fields", "transform_steps"):
        jobs.table(spark, sf001, name).repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    assert multiset(jobs.deidentify_topic_stream(spark, str(tmp_path))) == multiset(jobs.batch_deidentify_messages(spark, sf001))
    assert multiset(jobs.append_stream_records(spark, str(tmp_path))) == multiset(jobs.table(spark, sf001, "patient_records"))
