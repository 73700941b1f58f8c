"""JSON helpers.

Parsing follows Spark's permissive ``from_json``: field names match
case-sensitively, unknown members are ignored, a member of the wrong type
becomes NULL while the other fields survive, a number or object in a string
field is kept as its compact JSON text, single quotes are accepted, a repeated
key keeps its last value and text after the closing brace is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# The UTF-8 byte-order mark some producers put in front of a file.
BYTE_ORDER_MARK = "﻿"


def utf8_text(col: Column) -> Column:
    """Bytes (or text) to a string, NULL when the bytes are not valid UTF-8.

    A plain cast would silently turn bad bytes into replacement characters;
    a payload that is not UTF-8 is not a record at all.
    """
    return F.try_validate_utf8(col.cast("string"))


def strip_bom(col: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(col, "^" + BYTE_ORDER_MARK, "")


def json_array_elements(text: Column) -> Column:
    """The elements of a JSON array as their raw JSON text.

    NULL when ``text`` is not one JSON array (an object, JSON Lines,
    truncated text).  Object elements come back as compact one-line JSON.
    """
    return F.from_json(text, "array<string>")


def record_json(columns: list[str]) -> Column:
    """One JSON object per row with every listed column, NULLs written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def nested_schema(path: str, leaf: DataType | str) -> str:
    """DDL of a struct that holds ``leaf`` at the dotted member ``path``.

    ``nested_schema("record.record", "array<string>")`` gives
    ``struct<record: struct<record: array<string>>>``.
    """
    parts = [p for p in path.removeprefix("$.").split(".") if p]
    if not parts:
        raise ValueError("an envelope path needs at least one member name")
    ddl = leaf if isinstance(leaf, str) else leaf.simpleString()
    for name in reversed(parts):
        ddl = f"struct<`{name}`: {ddl}>"
    return ddl


def member_at(parsed: Column, path: str) -> Column:
    """The value at the dotted ``path`` of a struct built by :func:`nested_schema`."""
    parts = [p for p in path.removeprefix("$.").split(".") if p]
    out = parsed
    for name in parts:
        out = out.getField(name)
    return out
