"""Reports compared with plain-Python computations over the same rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scrubline.operators import reports
from scrubline.plans import jobs

FIELDS = ["PatientId", "PatientName", "City", "PostCode", "Disease"]


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def decoded_rows(spark, folder):
    """Decoded messages with transport columns (the decoder is checked elsewhere)."""
    schema, _ = jobs.config(spark, folder)
    from scrubline.operators.messages import decode_messages

    return decode_messages(jobs.messages_batch(spark, folder), schema, "value", ("partition", "offset", "timestamp", "value")).collect()


def outcome(r):
    if all(r[f] is None for f in FIELDS):
        return "no_record"
    if r["PatientId"] is None:
        return "missing_id"
    if r["PatientName"] is None:
        return "missing_name"
    return "kept"


def region(city):
    if city in ("Liverpool", "Manchester", "Birmingham"):
        return "North England"
    if city in ("Oxford", "Cambridge", "York"):
        return "Mid-West England"
    return "South England & Wales"


def cut(pc):
    if pc is None:
        return None
    i = pc.find(" ")
    return pc[:i] if i > 0 else pc


def deidentified(rows):
    return [
        (r["PatientId"], "XXXXX", r["City"], cut(r["PostCode"]), r["Disease"], region(r["City"]))
        for r in rows
        if outcome(r) == "kept"
    ]


def test_reject_reason_and_daily_counts(spark, folder):
    rows = decoded_rows(spark, folder)
    want = Counter(outcome(r) for r in rows)
    got = dict(jobs.reject_reason_counts(spark, folder).collect())
    assert got == dict(want)
    assert sum(got.values()) == len(rows)
    daily = Counter((r["timestamp"].replace(tzinfo=None).date() if r["timestamp"].tzinfo else r["timestamp"].date(), outcome(r)) for r in rows)
    got_daily = {(r["day"], r["outcome"]): r["messages"] for r in jobs.daily_intake_counts(spark, folder).collect()}
    assert got_daily == dict(daily)


def test_quarantine_and_kept_cover_every_message(spark, folder):
    rows = decoded_rows(spark, folder)
    side = jobs.quarantine_rejected_messages(spark, folder).collect()
    want = Counter((r["partition"], r["offset"], bytes(r["value"]) if r["value"] is not None else None, outcome(r)) for r in rows if outcome(r) != "kept")
    got = Counter((r["partition"], r["offset"], bytes(r["value"]) if r["value"] is not None else None, r["reason"]) for r in side)
    assert got == want
    kept = jobs.deidentify_topic_stream(spark, folder).count()
    assert kept + len(side) == len(rows)


def test_republished_and_dedupe(spark, folder):
    rows = decoded_rows(spark, folder)
    kept = [tuple(r[f] for f in FIELDS) for r in rows if outcome(r) == "kept"]
    counts = Counter(kept)
    got = Counter({tuple(r[:5]): r["copies"] for r in jobs.republished_payload_report(spark, folder).collect()})
    assert got == Counter({k: v for k, v in counts.items() if v > 1})
    deduped = Counter(tuple(r) for r in jobs.dedupe_republished_messages(spark, folder).collect())
    want = Counter((k[0], "XXXXX", k[2], cut(k[3]), k[4], region(k[2])) for k in counts)
    assert deduped == want


def test_region_disease_counts(spark, folder):
    out = deidentified(decoded_rows(spark, folder))
    records, patients = Counter(), defaultdict(set)
    for r in out:
        records[(r[5], r[4])] += 1
        patients[(r[5], r[4])].add(r[0])
    got = {(r["Region"], r["Disease"]): (r["records"], r["patients"]) for r in jobs.disease_counts_by_region(spark, folder).collect()}
    assert got == {k: (records[k], len(patients[k])) for k in records}
    live = {(r["Region"], r["Disease"]): r["records"] for r in jobs.live_disease_counts_by_region(spark, folder).collect()}
    assert live == dict(records)
    by_region = defaultdict(set)
    for r in out:
        by_region[r[5]].add(r[0])
    approx = dict(jobs.approx_distinct_patients_by_region(spark, folder).collect())
    assert set(approx) == set(by_region)
    for k, ids in by_region.items():
        assert abs(approx[k] - len(ids)) <= 0.05 * len(ids)


def test_small_cells(spark, folder):
    out = deidentified(decoded_rows(spark, folder))
    records, patients = Counter(), defaultdict(set)
    for r in out:
        key = (r[2], r[3], r[4])
        records[key] += 1
        patients[key].add(r[0])
    want = {k: (len(patients[k]), records[k]) for k in records if len(patients[k]) < 5}
    got = {(r["City"], r["PostCode"], r["Disease"]): (r["patients"], r["records"]) for r in jobs.small_cell_report(spark, folder).collect()}
    assert got == want


def test_unmasked_postcodes(spark, folder):
    rows = decoded_rows(spark, folder)
    want = Counter(
        (r["partition"], r["offset"], r["PatientId"], r["PostCode"])
        for r in rows
        if outcome(r) == "kept" and r["PostCode"] and cut(r["PostCode"]) == r["PostCode"]
    )
    assert Counter(tuple(r) for r in jobs.unmasked_postcode_audit(spark, folder).collect()) == want


def test_patient_state_is_latest_per_patient(spark, folder):
    rows = decoded_rows(spark, folder)
    best = {}
    for r in rows:
        if outcome(r) != "kept":
            continue
        key = (r["timestamp"], r["partition"], r["offset"])
        if r["PatientId"] not in best or key > best[r["PatientId"]][0]:
            best[r["PatientId"]] = (key, r)
    want = {
        pid: (pid, "XXXXX", r["City"], cut(r["PostCode"]), r["Disease"], region(r["City"]), k[0])
        for pid, (k, r) in best.items()
    }
    streamed = {r["PatientId"]: tuple(r) for r in jobs.upsert_patient_state(spark, folder).collect()}
    batch = {r["PatientId"]: tuple(r) for r in jobs.latest_patient_records(spark, folder).collect()}
    assert streamed == want
    assert batch == want


def test_late_messages_split_into_blocks_match_one_block(spark, folder):
    msgs = jobs.messages_batch(spark, folder)
    whole = set(map(tuple, reports.late_messages(msgs).collect()))
    blocks = set(map(tuple, reports.late_messages(msgs, block_offsets=7).collect()))
    assert whole == blocks and whole


def test_schema_drift_on_built_payloads(spark):
    # Made-up payloads for the test.
    payloads = [
        b'{"PatientId":1,"Source":"a","Source":"b"}',
        b'{"patientId":1,"Notes":"x"}',
        b"{'Region':'North'}",
        b'[{"Source":1}]',
        b'{"Source":1',
        b'{"PatientId":1}',
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    got = dict(reports.undeclared_fields(df, FIELDS).collect())
    assert got == {"Source": 1, "patientId": 1, "Notes": 1, "Region": 1}


def test_region_daily_and_postcode_cells(spark, folder):
    rows = decoded_rows(spark, folder)
    kept = [r for r in rows if outcome(r) == "kept"]
    daily = Counter((region(r["City"]), r["timestamp"].date()) for r in kept)
    got = {(r["Region"], r["day"]): r["records"] for r in jobs.region_daily_counts(spark, folder).collect()}
    assert got == dict(daily)
    records, patients = Counter(), defaultdict(set)
    for r in kept:
        records[cut(r["PostCode"])] += 1
        patients[cut(r["PostCode"])].add(r["PatientId"])
    cells = {r["PostCode"]: (r["records"], r["patients"]) for r in jobs.postcode_outward_cells(spark, folder).collect()}
    assert cells == {k: (records[k], len(patients[k])) for k in records}


def test_sketches_of_slices_merge_into_the_whole(spark):
    ids = spark.range(0, 50_000).selectExpr("CAST(id % 20000 AS INT) AS pid", "id % 3 AS g", "id % 2 AS half")
    whole = dict(reports.estimate_from_sketches(reports.distinct_sketches(ids, ["g"], "pid"), ["g"]).collect())
    halves = reports.distinct_sketches(ids, ["g", "half"], "pid")
    merged = dict(reports.estimate_from_sketches(halves, ["g"]).collect())
    assert whole == merged
    exact = {r["g"]: r["n"] for r in ids.groupBy("g").agg(F.countDistinct("pid").alias("n")).collect()}
    assert all(abs(merged[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


def test_postcode_cut_outcomes(spark, folder):
    def kind(pc):
        if pc is None:
            return "null"
        if pc == "":
            return "empty"
        i = pc.find(" ")
        return "no_separator" if i < 0 else "leading_separator" if i == 0 else "cut"

    rows = decoded_rows(spark, folder)
    want = Counter(kind(r["PostCode"]) for r in rows if outcome(r) == "kept")
    assert dict(jobs.postcode_cut_outcomes(spark, folder).collect()) == dict(want)


def test_days_do_not_depend_on_the_session_time_zone(spark, sf001):
    before = sorted(map(tuple, jobs.daily_intake_counts(spark, sf001).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        after = sorted(map(tuple, jobs.daily_intake_counts(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
