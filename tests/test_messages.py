"""Message decoding and encoding."""

import json

import pytest

from scrubline.operators import messages as M
from scrubline.operators.schema import SchemaConfigError, declared_fields, load_declared_schema, schema_from_config

SHORT = "id int, n string"


# Made-up payloads for the test: (payload, decoded id, decoded n) under a
# shortened schema with two fields.
DECODE_CASES = [
    (b'{"id":1,"n":"a"}', 1, "a"),
    (b'{"id":1,"n":""}', 1, ""),
    (b'{"id":1,"n":42}', 1, "42"),
    (b'{"id":1,"n":{"x": 1}}', 1, '{"x":1}'),
    (b'{"id":1,"n":true}', 1, "true"),
    (b'{"id":1,"n":"a","z":9}', 1, "a"),
    (b"{'id':1,'n':'a'}", 1, "a"),
    (b'{"id":1,"id":2,"n":"a"}', 2, "a"),
    (b'{"id":1,"id":"2","n":"a"}', None, "a"),
    (b'{"id":1,"n":"a","n":7}', 1, "7"),
    (b'{"id":-2147483648,"n":"a"}', -2147483648, "a"),
    (b'{"id":1e3,"n":"a"}', None, "a"),
    (b'{"id":true,"n":"a"}', None, "a"),
    (b'{"id":1,"n":"a"} junk', 1, "a"),
    (b'{"n":"a","id":-7}', -7, "a"),
    (b'{"id":"1","n":"a"}', None, "a"),
    (b'{"id":1.0,"n":"a"}', None, "a"),
    (b'{"id":2147483648,"n":"a"}', None, "a"),
    (b'{"ID":1,"n":"a"}', None, "a"),
    (b'{"id":1}', 1, None),
    (b'{"id":1,"n":null}', 1, None),
    (b'{"id":1,"n":"a"', None, None),
    (b'[{"id":1,"n":"a"}]', None, None),
    (b'"record"', None, None),
    (b"null", None, None),
    (b"", None, None),
    (None, None, None),
    (b'{"id":1,"n":"\xff\xfe"}', None, None),
    ('{"id":1,"n":" Ünïcode  "}'.encode(), 1, " Ünïcode  "),
]


def test_decode_edge_cases(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in DECODE_CASES], "value binary")
    out = M.decode_messages(df, SHORT).collect()
    assert len(out) == len(DECODE_CASES)
    assert [(r["id"], r["n"]) for r in out] == [(i, n) for _, i, n in DECODE_CASES]


def test_decode_keeps_transport_columns_and_drops_the_rest(spark):
    df = spark.createDataFrame([(b'{"id":1,"n":"a"}', 3, 9)], "value binary, partition int, offset long")
    out = M.decode_messages(df, SHORT, keep=("partition",))
    assert out.columns == ["partition", "id", "n"]


def test_decode_parses_each_payload_once(spark):
    df = spark.createDataFrame([(b'{"id":1,"n":"a"}',)], "value binary")
    plan = M.decode_messages(df, SHORT).where("id IS NOT NULL AND n IS NOT NULL")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_outcomes(spark):
    payloads = [b'{"id":1,"n":"a"}', b'{"n":"a"}', b'{"id":1}', b"[1]", b'{"other":1}']
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    decoded = M.decode_messages(df, SHORT)
    got = [r["o"] for r in decoded.select(M.message_outcome(["id", "n"], "id", "n").alias("o")).collect()]
    assert got == ["kept", "missing_id", "missing_name", "no_record", "no_record"]


def test_encode_writes_nulls_and_unicode(spark):
    # A made-up record for the test.
    df = spark.createDataFrame([(1, None, "Aberdŵr", "A1 2BC", None)], "PatientId int, PatientName string, City string, PostCode string, Disease string")
    value = M.encode_messages(df).first()["value"]
    assert json.loads(bytes(value).decode("utf-8")) == {"PatientId": 1, "PatientName": None, "City": "Aberdŵr", "PostCode": "A1 2BC", "Disease": None}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_encode_then_decode_round_trips(spark, request, which):
    folder = request.getfixturevalue(which)
    records = spark.read.parquet(f"{folder}/patient_records.parquet")
    schema = load_declared_schema(spark.read.parquet(f"{folder}/schema_fields.parquet"))
    back = M.decode_messages(M.encode_messages(records), schema)
    assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0


def test_declared_schema(spark, sf001):
    fields = spark.read.parquet(f"{sf001}/schema_fields.parquet")
    schema = load_declared_schema(fields)
    assert schema.simpleString() == "struct<PatientId:int,PatientName:string,City:string,PostCode:string,Disease:string>"
    assert [tuple(r) for r in declared_fields(fields).collect()] == [
        (1, "PatientId", "int", True),
        (2, "PatientName", "string", True),
        (3, "City", "string", True),
        (4, "PostCode", "string", True),
        (5, "Disease", "string", True),
    ]


def test_unknown_declared_type_is_rejected(spark):
    bad = spark.createDataFrame([(1, "PatientId", "LongType", True)], "field_no int, name string, type string, nullable boolean")
    with pytest.raises(SchemaConfigError):
        declared_fields(bad)
    with pytest.raises(SchemaConfigError):
        load_declared_schema(bad)
    with pytest.raises(SchemaConfigError):
        schema_from_config({"fields": [{"name": "a", "type": "StringType"}]})


def test_chain_plan_is_one_parse_no_shuffle_no_python(spark, sf001):
    from scrubline.plans import jobs
    from scrubline.plans.chain import deidentify_messages
    from scrubline.sources.topic import read_topic_batch

    schema, steps = jobs.config(spark, sf001)
    df = deidentify_messages(read_topic_batch(spark, jobs.topic(sf001)), schema, steps)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("ReadSchema: struct<value:binary>" in line for line in scan)


def test_encode_decode_round_trip_on_generated_text(spark):
    from hypothesis import given, settings, strategies as st

    # Made-up records for the test: arbitrary Unicode (quotes, backslashes,
    # control characters, astral symbols, padding) and NULLs.
    text = st.one_of(st.none(), st.text(st.characters(blacklist_categories=("Cs",)), max_size=12))
    ident = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))
    record = st.tuples(ident, text, text, text, text)
    schema = "PatientId int, PatientName string, City string, PostCode string, Disease string"

    @settings(max_examples=3, deadline=None)
    @given(st.lists(record, min_size=1, max_size=300))
    def check(rows):
        df = spark.createDataFrame(rows, schema)
        back = M.decode_messages(M.encode_messages(df), schema)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)

    check()


def python_decode(value, fields):
    """The decoding rules read plainly, for payloads Python's JSON reader accepts.

    Returns None when Python cannot read the payload (single quotes or
    truncation), so the caller skips it.
    """
    if value is None:
        return (None,) * len(fields)
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return (None,) * len(fields)
    try:
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return (None,) * len(fields)
    out = []
    for name, kind in fields:
        v = obj.get(name)
        if kind == "int":
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
            out.append(v if ok else None)
        else:
            out.append(None if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False))
    return tuple(out)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_decode_matches_plain_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    schema = load_declared_schema(spark.read.parquet(f"{folder}/schema_fields.parquet"))
    fields = [(f.name, "int" if f.dataType.simpleString() == "int" else "string") for f in schema]
    msgs = spark.read.parquet(f"{folder}/patient_messages.parquet")
    rows = M.decode_messages(msgs, schema, keep=("value",)).collect()
    checked = 0
    for r in rows:
        want = python_decode(r["value"], fields)
        if want is None:
            continue
        checked += 1
        assert tuple(r[name] for name, _ in fields) == want, bytes(r["value"] or b"")[:200]
    assert checked > 0.9 * len(rows)


def test_schema_drift_matches_plain_reading(spark, sf01):
    from collections import Counter

    from scrubline.functions.json import utf8_text
    from scrubline.operators.reports import undeclared_fields
    from pyspark.sql import functions as F

    msgs = spark.read.parquet(f"{sf01}/patient_messages.parquet")
    declared = load_declared_schema(spark.read.parquet(f"{sf01}/schema_fields.parquet")).fieldNames()
    keys = F.array_distinct(F.map_keys(F.from_json(utf8_text(F.col("value")), "map<string,string>")))
    per_row = msgs.select("value", keys.alias("keys")).collect()
    for r in per_row:
        if r["value"] is None:
            continue
        try:
            obj, _ = json.JSONDecoder().raw_decode(bytes(r["value"]).decode("utf-8").lstrip())
        except (UnicodeDecodeError, ValueError):
            continue
        want = sorted(obj) if isinstance(obj, dict) else None
        got = sorted(r["keys"]) if r["keys"] is not None else None
        assert got == want
    total = Counter(k for r in per_row if r["keys"] for k in r["keys"] if k not in declared)
    assert dict(undeclared_fields(msgs, declared).collect()) == dict(total)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_decode_keeps_one_row_per_message(spark, request, which):
    from scrubline.plans import jobs

    folder = request.getfixturevalue(which)
    assert jobs.decode_messages(spark, folder).count() == spark.read.parquet(f"{folder}/patient_messages.parquet").count()
