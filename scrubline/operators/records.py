"""Landed JSON record documents held as text.

A record file is one JSON array of record objects.  Bodies may start with a
byte-order mark and use CRLF line ends; bodies that are not one JSON array
(JSON Lines, truncated text, empty) hold no records in array mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scrubline.functions.json import json_array_elements, strip_bom
from scrubline.operators.messages import decode_column


def array_elements(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per array element: ``*keep, position, element`` (raw JSON text).

    Non-array bodies and ``[]`` give no rows.
    """
    elements = json_array_elements(strip_bom(F.col(body)))
    return df.select(*[F.col(c) for c in keep], F.posexplode(elements).alias("position", "element"))


def document_elements(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Like :func:`array_elements`, but a body that is not one JSON array gives its non-empty lines."""
    text = strip_bom(F.col(body))
    lines = F.filter(F.split(text, "\r?\n"), lambda line: F.length(F.trim(line)) > 0)
    elements = F.coalesce(json_array_elements(text), lines)
    return df.select(*[F.col(c) for c in keep], F.posexplode(elements).alias("position", "element"))


def decode_elements(elements: DataFrame, schema: StructType, element: str = "element", keep: tuple[str, ...] = ()) -> DataFrame:
    """Type each element as a message payload is typed."""
    return decode_column(elements, element, schema, keep)


def parse_record_bodies(df: DataFrame, schema: StructType, body: str = "body", mode: str = "array", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed record rows from document bodies.

    ``mode="array"``: one row per element of a body that is one JSON array.
    ``mode="lines"``: one row per non-empty line; an unparsable line gives a
    row of NULLs.
    """
    if mode == "array":
        elements = array_elements(df, body, keep)
        return decode_elements(elements, schema, "element", keep)
    if mode == "lines":
        lines = df.select(*[F.col(c) for c in keep], F.explode(F.split(strip_bom(F.col(body)), "\r?\n")).alias("line"))
        lines = lines.where(F.length(F.trim(F.col("line"))) > 0)
        return decode_elements(lines, schema, "line", keep)
    raise ValueError(f"unknown mode {mode!r}; use 'array' or 'lines'")


def bodies_to_lines(df: DataFrame, body: str = "body", key: str = "file_id") -> DataFrame:
    """Array documents rewritten as line-delimited JSON: ``key, position, line``.

    ``line`` is the element as compact one-line JSON with its members and
    values untouched (nothing is typed).
    """
    return array_elements(df, body, (key,)).select(
        key, F.col("position").cast("int").alias("position"), F.col("element").alias("line")
    )
