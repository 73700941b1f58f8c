"""Record files, store responses and envelope documents."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scrubline.operators import envelopes as E
from scrubline.operators.records import bodies_to_lines, parse_record_bodies
from scrubline.plans import jobs

FIELDS = ["PatientId", "PatientName", "City", "PostCode", "Disease"]


def test_failed_fetch_reasons(spark):
    # Made-up store responses for the test.
    rows = [
        (1, 200, '{"record": [{"PatientId": 1}]}'),
        (2, 200, '{"record": {"record": [{"PatientId": 1}]}}'),
        (3, 200, '{"record": {"PatientId": 1}}'),
        (4, 200, '{"record": [], "metadata": {}}'),
        (5, 200, '{"record": [{"PatientId": 1}'),
        (6, 200, None),
        (7, 404, '{"message": "not found"}'),
        (8, 500, None),
        (9, 503, "<html></html>"),
    ]
    df = spark.createDataFrame(rows, "response_id long, status_code int, body string")
    got = {r["response_id"]: r["reason"] for r in E.failed_fetches(df).collect()}
    assert got == {2: "no_record_array", 3: "no_record_array", 4: "empty", 5: "no_record_array", 6: "no_record_array", 7: "http_error", 8: "http_error", 9: "http_error"}
    schema = "PatientId int, PatientName string, City string, PostCode string, Disease string"
    assert [tuple(r)[:3] for r in E.unwrap_envelope(df, "body", schema, "record", keep=("response_id",)).collect()] == [(1, 0, 1)]
    assert [tuple(r)[:3] for r in E.unwrap_envelope(df, "body", schema, "record.record", keep=("response_id",)).collect()] == [(2, 0, 1)]


def as_int32(v):
    ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
    return v if ok else None


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_api_ingest_matches_python(spark, request, which):
    sf01 = request.getfixturevalue(which)
    responses = spark.read.parquet(f"{sf01}/api_responses.parquet").collect()
    want = Counter()
    produced = Counter()
    for r in responses:
        if r["status_code"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("record"), list):
            for i, rec in enumerate(doc["record"]):
                want[(r["response_id"], i, as_int32(rec.get("PatientId") if isinstance(rec, dict) else None))] += 1
                produced[json.dumps(rec, sort_keys=True)] += 1
    got = Counter((r["response_id"], r["position"], r["PatientId"]) for r in jobs.ingest_api_records(spark, sf01).collect())
    assert got == want
    failed = {r["response_id"] for r in jobs.failed_api_fetches(spark, sf01).collect()}
    ingested = {k[0] for k in want}
    assert failed | ingested == {r["response_id"] for r in responses} and not failed & ingested
    published = Counter(json.dumps(json.loads(bytes(r["value"])), sort_keys=True) for r in jobs.produce_from_api_store(spark, sf01).collect())
    assert published == produced


def python_array_elements(body):
    if body is None:
        return None
    text = body[1:] if body.startswith("﻿") else body
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    return doc if isinstance(doc, list) else None


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_record_files_match_python(spark, request, which):
    sf01 = request.getfixturevalue(which)
    files = spark.read.parquet(f"{sf01}/record_files.parquet").collect()
    want_lines = Counter()
    for f in files:
        for i, rec in enumerate(python_array_elements(f["body"]) or []):
            want_lines[(f["file_id"], i, json.dumps(rec, sort_keys=True))] += 1
    lines = jobs.convert_record_files_to_lines(spark, sf01).collect()
    got_lines = Counter((r["file_id"], r["position"], json.dumps(json.loads(r["line"]), sort_keys=True)) for r in lines)
    assert got_lines == want_lines
    assert all("\n" not in r["line"] for r in lines)
    produced = Counter(json.dumps(json.loads(bytes(r["value"])), sort_keys=True) for r in jobs.produce_from_record_files(spark, sf01).collect())
    assert produced == Counter(k[2] for k in want_lines.elements())
    assert jobs.read_json_records(spark, sf01).count() == sum(want_lines.values())


def test_lines_mode(spark):
    # Made-up file bodies for the test.
    df = spark.createDataFrame([('{"PatientId": 1}\r\n\n{"PatientId": 2}\nnot json\n',)], "body string")
    rows = parse_record_bodies(df, "PatientId int", "body", "lines").collect()
    assert [r["PatientId"] for r in rows] == [1, 2, None]
    arr = spark.createDataFrame([('﻿[\r\n {"a": 1},\r\n {"b": [1, 2]}\r\n]',), ("[]",), ("",), ('{"a": 1}',)], "body string").withColumn("file_id", F.monotonically_increasing_id())
    assert [json.loads(r["line"]) for r in bodies_to_lines(arr).orderBy("file_id", "position").collect()] == [{"a": 1}, {"b": [1, 2]}]


def test_pack_envelope_documents(spark, odd):
    records = spark.read.parquet(f"{odd}/patient_records.parquet")
    docs = jobs.pack_envelope(spark, odd).collect()
    rows = records.collect()
    total = Counter()
    for d in docs:
        body = json.loads(d["body"])
        assert list(body) == ["record"]
        recs = body["record"]
        assert len(recs) == d["n_records"]
        keys = [tuple((v is not None, v) for v in (r[f] for f in FIELDS)) for r in recs]
        assert keys == sorted(keys)
        for r in recs:
            pid = r["PatientId"]
            assert d["bucket"] == (None if pid is None else pid % 256)
            total[tuple(r[f] for f in FIELDS)] += 1
    assert total == Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("size", [1, 7, 10_000])
def test_parts_joined_equal_the_document(spark, odd, size):
    records = spark.read.parquet(f"{odd}/patient_records.parquet")
    # One record, made up for the test, makes up a large share of all rows and spans several parts.
    hot = spark.range(100).select(F.lit(100000).alias("PatientId"), *[F.lit("same").alias(f) for f in FIELDS[1:]])
    records = records.unionByName(hot)
    bucket = F.pmod(F.col("PatientId"), F.lit(4)).cast("int")
    want = {d.bucket: json.loads(d.body)["record"] for d in E.pack_envelope(records, bucket, FIELDS).collect()}
    got = {}
    for d in sorted(E.pack_envelope_parts(records, bucket, size, FIELDS).collect(), key=lambda d: d.part):
        part = json.loads(d.body)["record"]
        assert 1 <= len(part) == d.n_records <= size
        found = got.setdefault(d.bucket, [])
        assert len(found) == d.part * size
        found += part
    assert got == want and None in got


def test_parts_of_no_records(spark):
    none = spark.createDataFrame([], "PatientId int, City string")
    assert E.pack_envelope_parts(none, F.col("PatientId")).count() == 0
    with pytest.raises(ValueError, match="positive"):
        E.pack_envelope_parts(none, F.col("PatientId"), 0)


def test_bounded_envelopes_cover_input(spark, sf01):
    records = spark.read.parquet(f"{sf01}/patient_records.parquet")
    docs = E.pack_bounded_envelopes(records.repartition(3), 97).collect()
    total = Counter()
    for d in docs:
        recs = json.loads(d["body"])["record"]
        assert 1 <= len(recs) == d["n_records"] <= 97
        total.update(tuple(r[f] for f in FIELDS) for r in recs)
    assert total == Counter(tuple(r) for r in records.collect())


def test_pack_then_unwrap_round_trips(spark, odd):
    records = spark.read.parquet(f"{odd}/patient_records.parquet")
    schema = "PatientId int, PatientName string, City string, PostCode string, Disease string"
    docs = E.pack_envelope(records, F.pmod(F.col("PatientId"), F.lit(256)), FIELDS)
    back = E.unwrap_envelope(docs, "body", schema, "$.record", keep=("bucket",), status=None)
    assert Counter(tuple(r)[2:] for r in back.collect()) == Counter(tuple(r) for r in records.collect())
    bounded = E.pack_bounded_envelopes(records, 500, FIELDS)
    back = E.unwrap_envelope(bounded, "body", schema, "record", status=None)
    assert Counter(tuple(r)[1:] for r in back.collect()) == Counter(tuple(r) for r in records.collect())


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_double_wrapped_records_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    for r in spark.read.parquet(f"{folder}/api_responses.parquet").collect():
        if r["status_code"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        inner = doc.get("record") if isinstance(doc, dict) else None
        arr = inner.get("record") if isinstance(inner, dict) else None
        if not isinstance(arr, list):
            continue
        for i, rec in enumerate(arr):
            rec = rec if isinstance(rec, dict) else {}
            name = rec.get("PatientName")
            name = name if name is None or isinstance(name, str) else json.dumps(name, separators=(",", ":"), ensure_ascii=False)
            want[(r["response_id"], i, as_int32(rec.get("PatientId")), name)] += 1
    got = Counter((r["response_id"], r["position"], r["PatientId"], r["PatientName"]) for r in jobs.unwrap_envelope(spark, folder).collect())
    assert got == want and want


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_record_file_fields_match_python(spark, request, which):
    from tests.test_messages import python_decode

    folder = request.getfixturevalue(which)
    fields = [("PatientId", "int")] + [(f, "string") for f in FIELDS[1:]]
    want = Counter()
    for f in spark.read.parquet(f"{folder}/record_files.parquet").collect():
        for rec in python_array_elements(f["body"]) or []:
            want[python_decode(json.dumps(rec).encode(), fields)] += 1
    got = Counter(tuple(r) for r in jobs.read_json_records(spark, folder).collect())
    assert got == want and want
