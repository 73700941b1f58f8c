from scrubline.llm import tool_calls

# Conversations, tools and results below are made up for the test.
SCHEMA = '{"type":"object","required":["q"],"properties":{"q":{"type":"string"},"n":{"type":"integer"}},"additionalProperties":false}'


def test_links_orders_and_checks(spark):
    calls = [
        (1, 1, "a", "find", '{"q": "x", "n": 2.0}'),
        (1, 1, "a", "find", '{"q": "x", "n": 2.0}'),
        (1, 2, "b", "find", '{"n": "two", "q": {"$ref": "a"}}'),
        (1, 0, "c", "find", '{"q": {"$ref": "b"}, "z": {"$ref": "a"}}'),
        (1, 5, "d", "find", '{"q": {"$ref": "e"}}'),
        (1, 6, "e", "find", '{"q": {"$ref": "d"}}'),
        (2, 1, "a", "other", "[1, {\"b\": 1e2, \"a\": \"é\"}]"),
        (2, 2, "b", "find", "{broken"),
        (None, 1, "a", "find", "{}"),
        (2, 3, None, "find", "{}"),
        (2, 4, "f", None, None),
    ]
    results = [(1, 3, "a", "late"), (1, 2, "a", "early"), (2, 9, "a", None), (3, 1, "a", "orphan")]
    got = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("find", SCHEMA)], "name string, schema string"),
    )
    rows = {(r.conv_id, r.call_id): r for r in got.collect()}
    assert {k: r.level for k, r in rows.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): None, (1, "e"): None, (2, "a"): 0, (2, "b"): 0, (2, "f"): 0}
    assert rows[1, "a"].message == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"early"}'
    assert rows[1, "b"].problems == ["$.n: not of type integer"] and rows[1, "c"].problems == ["$.z: unknown"]
    assert rows[2, "a"].arguments == '[1,{"a":"é","b":100}]' and rows[2, "a"].problems == ["$: unknown tool"]
    assert rows[2, "b"].problems == ["$: not JSON"] and rows[2, "b"].arguments is None


def test_no_calls(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, call_id string, name string, arguments string, content string")
    assert tool_calls.link_tool_calls(none, none, spark.createDataFrame([], "name string, schema string")).count() == 0


def test_schemas_of_every_kind(spark):
    schemas = {
        "either": '{"type": ["string", "null"]}',
        "any": "true",
        "never": "false",
        "others": '{"additionalProperties": {"type": "number"}}',
        "broken": "{",
        "odd type": '{"type": "text"}',
        "odd member": '{"properties": {"a": 1}}',
        "odd list": '{"required": "a"}',
        "list": "[]",
    }
    calls = [(1, i, f"{name} {value}", name, value) for name in schemas for i, value in enumerate(("null", '{"a": true}'))]
    none = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    got = tool_calls.link_tool_calls(spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"), none, spark.createDataFrame(list(schemas.items()), "name string, schema string"))
    found = {r.call_id: r.problems for r in got.collect()}
    assert found.pop("either null") == found.pop("any null") == found.pop('any {"a": true}') == found.pop("others null") == []
    assert found.pop('either {"a": true}') == ["$: not of type string or null"]
    assert found.pop("never null") == found.pop('never {"a": true}') == ["$: not allowed"]
    assert found.pop('others {"a": true}') == ["$.a: not of type number"]
    assert len(found) == 10 and all(p == ["$: unreadable schema"] for p in found.values())
