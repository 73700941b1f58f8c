"""Links tool calls of conversations with their results.

Calls and results are joined by conversation and call id, so no conversation is
gathered in one task.  A call may use an earlier call's result through
``{"$ref": "<call id>"}`` in its arguments; ``level`` orders calls so that each
comes after all calls it uses.  Arguments are checked against the tool's JSON
schema and written as canonical JSON: sorted keys, no spaces, plain integers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.llm.columns import broadcast_if_small, save

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}
CHECKED = T.StructType([T.StructField("arguments", T.StringType()), T.StructField("problems", T.ArrayType(T.StringType())), T.StructField("uses", T.ArrayType(T.StringType()))])


def canonical(value: Any) -> str:
    """JSON with sorted keys, no spaces and whole numbers without a fraction."""

    def plain(x: Any) -> Any:
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() and abs(x) < 2**53 else x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def types_of(schema: dict) -> list:
    """The types that a schema allows; none listed means all."""
    kinds = schema.get("type", [])
    return kinds if isinstance(kinds, list) else [kinds]


def readable(schema: Any) -> bool:
    """Whether :func:`problems` understands every part of the schema that it uses."""
    if isinstance(schema, bool):
        return True
    if not isinstance(schema, dict) or not all(isinstance(k, str) and k in TYPES for k in types_of(schema)):
        return False
    members = schema.get("properties", {})
    lists = all(isinstance(schema.get(k, []), list) for k in ("required", "enum"))
    return lists and isinstance(members, dict) and all(map(readable, [*members.values(), schema.get("items", True), schema.get("additionalProperties", True)]))


@lru_cache(4096)
def read_schema(text: str) -> dict | bool | None:
    """The schema written in ``text``, or None if it cannot be read."""
    try:
        schema = json.loads(text)
        return schema if readable(schema) else None
    except (ValueError, RecursionError):
        return None


def has_type(value: Any, kind: str) -> bool:
    return isinstance(value, TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def problems(value: Any, schema: dict | bool, at: str = "$") -> Iterator[str]:
    """What breaks the schema: types, enum, required and unknown members, items."""
    if isinstance(value, dict) and set(value) == {"$ref"}:
        return  # another call's result, unknown until that call has run
    if isinstance(schema, bool):
        if not schema:
            yield f"{at}: not allowed"
        return
    kinds = types_of(schema)
    if kinds and not any(has_type(value, k) for k in kinds):
        yield f"{at}: not of type {' or '.join(kinds)}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{at}: not an allowed value"
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        yield from (f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value)
        for k, v in sorted(value.items()):
            if k in known:
                yield from problems(v, known[k], f"{at}.{k}")
            elif others is False:
                yield f"{at}.{k}: unknown"
            else:
                yield from problems(v, others, f"{at}.{k}")
    elif isinstance(value, list) and "items" in schema:
        for i, v in enumerate(value):
            yield from problems(v, schema["items"], f"{at}[{i}]")


def references(value: Any) -> Iterator[str]:
    if isinstance(value, dict):
        if set(value) == {"$ref"}:
            yield str(value["$ref"])
        else:
            for v in value.values():
                yield from references(v)
    elif isinstance(value, list):
        for v in value:
            yield from references(v)


@F.pandas_udf(CHECKED)
def checked(arguments: pd.Series, schema: pd.Series) -> pd.DataFrame:
    rows = []
    for text, rule in zip(arguments, schema, strict=True):
        try:
            value = json.loads(text or "")
            written = canonical(value)
        except (ValueError, RecursionError):
            rows.append((None, ["$: not JSON"], []))
            continue
        if rule is None:
            found = ["$: unknown tool"]
        elif (schema := read_schema(rule)) is None:
            found = ["$: unreadable schema"]
        else:
            found = list(problems(json.loads(written), schema))
        rows.append((written, found, sorted(set(references(value)))))
    return pd.DataFrame(rows, columns=CHECKED.names)


@F.pandas_udf(T.StringType())
def message(call_id: pd.Series, name: pd.Series, arguments: pd.Series, result: pd.Series) -> pd.Series:
    rows = zip(call_id, name, arguments, result, strict=True)
    return pd.Series([canonical({"id": i, "name": n, "arguments": None if a is None else json.loads(a), "result": r}) for i, n, a, r in rows], dtype="object")


def levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: 0 for calls that use none, else one above all they use.

    Calls in or behind a circle of references are left out.  Takes one pass
    per level.
    """
    known = calls.select("conv_id", F.col("call_id").alias("used"))
    edges = calls.select("conv_id", "call_id", F.explode("uses").alias("used")).join(known, ["conv_id", "used"])
    edges = save(edges, "call-edges")
    open_calls, level, done = save(calls.select("conv_id", "call_id"), "call-open"), 0, None
    while True:
        blocked = edges.select("conv_id", "call_id").distinct()
        ready = save(open_calls.join(blocked, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(level)), "call-level")
        if ready.isEmpty():
            return ready if done is None else done
        done = ready if done is None else done.union(ready)
        gone = ready.select("conv_id", "call_id")
        open_calls = save(open_calls.join(gone, ["conv_id", "call_id"], "left_anti"), "call-open")
        edges = save(edges.join(gone.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left_anti"), "call-edges")
        level += 1


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: ``conv_id, call_id, turn, level, name, arguments, problems, result, message``.

    ``calls`` has ``conv_id, turn, call_id, name, arguments``, ``results``
    ``conv_id, turn, call_id, content`` and ``tools`` ``name, schema``.  Of
    calls or results that share an id the earliest counts.  Rows with a NULL
    conversation or id are left out, as are results without a call.  A call
    without a result has NULL there; one in a circle of references has a NULL
    level.  A schema that is not JSON, or uses a keyword in a way that JSON
    Schema does not know, is reported as a problem of every call of its tool.
    """
    key = ["conv_id", "call_id"]
    first = lambda df, *c: df.dropna(subset=key).groupBy(*key).agg(F.min(F.struct("turn", *c)).alias("x")).select(*key, "x.*")
    side = broadcast_if_small(tools.groupBy("name").agg(F.min("schema").alias("schema")), F.length("schema") + 64)
    asked = first(calls, "name", "arguments").join(side, "name", "left")
    asked = save(asked.select(*key, "turn", "name", checked("arguments", "schema").alias("c")).select(*key, "turn", "name", "c.*"), "calls-checked")
    answers = first(results, "content").select(*key, F.col("content").alias("result"))
    linked = asked.join(levels(asked), key, "left").join(answers, key, "left")
    return linked.select(*key, "turn", "level", "name", "arguments", "problems", "result", message("call_id", "name", "arguments", "result").alias("message"))
