"""Message payloads: records to JSON bytes and back.

A message is one UTF-8 JSON object in a binary ``value`` column, with no key.
Decoding parses each payload exactly once: ``inline(array(from_json(...)))``
keeps later filters above the generator, where a ``select("s.*")`` would let
the optimizer copy the parse into every filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
    VariantType,
)

from scrubline.functions.json import record_json, utf8_text

INTEGRAL_TYPES = (ByteType, ShortType, IntegerType, LongType)
# Kinds a JSON integer number has when read as a variant.
INTEGRAL_VARIANT_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Outcome labels of a decoded message.
KEPT = "kept"
NO_RECORD = "no_record"
MISSING_ID = "missing_id"
MISSING_NAME = "missing_name"


def encode_messages(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``value: binary`` per row: the UTF-8 JSON object of the record.

    Every column is written, NULLs as ``null``; nothing is escaped beyond
    what JSON requires, so non-ASCII text stays as is.
    """
    cols = list(columns or df.columns)
    return df.select(record_json(cols).cast("binary").alias("value"))


def keyless_messages(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``key, value`` rows ready to publish: NULL key, JSON payload."""
    cols = list(columns or df.columns)
    return df.select(F.lit(None).cast("binary").alias("key"), record_json(cols).cast("binary").alias("value"))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def as_struct(schema: StructType | str) -> StructType:
    """A schema given as a StructType or as DDL text (``"id int, n string"``)."""
    return schema if isinstance(schema, StructType) else DataType.fromDDL(schema)


def _parse_schema(schema: StructType) -> StructType:
    """The schema used to parse: integer fields are read as variants.

    A permissive integer parse that fails on a repeated key keeps the
    earlier value; reading the raw value lets the last occurrence decide.
    """
    return StructType(
        [StructField(f.name, VariantType(), True) if isinstance(f.dataType, INTEGRAL_TYPES) else f for f in schema]
    )


def exact_integer(col: Column, dtype: DataType) -> Column:
    """A JSON integer number as ``dtype``; NULL for strings, fractions, booleans
    and numbers outside the type's range."""
    kind = F.schema_of_variant(col)
    return F.when(kind.isin(*INTEGRAL_VARIANT_KINDS), F.try_variant_get(col, "$", dtype.simpleString()))


def decode_payload(col: Column, schema: StructType | str) -> Column:
    """Parse one payload column (binary or string) once, integer fields as variants.

    Payloads that are NULL, empty, not UTF-8, truncated, arrays or scalars
    give NULL.  :func:`typed_fields` turns the parsed fields into the
    declared types.
    """
    return F.from_json(utf8_text(col), _parse_schema(as_struct(schema)))


def typed_fields(schema: StructType | str) -> list[Column]:
    """Columns of a parsed payload in the declared types."""
    out = []
    for f in as_struct(schema):
        c = F.col(_quoted(f.name))
        out.append((exact_integer(c, f.dataType) if isinstance(f.dataType, INTEGRAL_TYPES) else c).alias(f.name))
    return out


def decode_column(df: DataFrame, column: str, schema: StructType | str, keep: Sequence[str] = ()) -> DataFrame:
    """Replace a payload column by the schema's columns, one output row per input row.

    The parse sits in a generator, and the typing in a projection above it,
    so each payload is parsed exactly once even when later filters read
    several fields.
    """
    raw = df.select(*[F.col(_quoted(c)) for c in keep], F.inline(F.array(decode_payload(F.col(_quoted(column)), schema))))
    return raw.select(*[F.col(_quoted(c)) for c in keep], *typed_fields(schema))


def decode_messages(df: DataFrame, schema: StructType | str, column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Replace the payload column by the schema's top-level columns.

    One output row per input row: an undecodable payload gives a row of
    NULLs.  ``keep`` names transport columns to carry along (before the
    record columns); all others are dropped.  Field names match
    case-sensitively, unknown members are ignored, a repeated member keeps
    its last value, an integer field holds only JSON integers in range, and
    a number or object in a string field is kept as its compact JSON text.
    """
    return decode_column(df, column, schema, keep)


def legible_id(payload: Column, field: str = "PatientId") -> Column:
    """The id that a payload states although decoding does not accept it; NULL if there is none.

    All top-level members named like ``field``, in any case, count; of members
    repeated in one spelling, the last.  A value counts if it is a whole number
    within 32 bits, quoted or not, also with a fraction of zeros.  Members that
    state different numbers leave the id unknown.
    """
    members = F.map_entries(F.from_json(utf8_text(payload), "map<string,string>"))
    named = F.filter(members, lambda m: F.lower(m["key"]) == field.lower())
    last = F.filter(named, lambda m, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda later: later["key"] == m["key"]))
    numbers = F.transform(last, lambda m: F.regexp_extract(m["value"], r"^(-?[0-9]+)(\.0+)?$", 1).try_cast("int"))
    numbers = F.array_distinct(F.array_compact(numbers))
    return F.when(F.size(numbers) == 1, F.get(numbers, F.lit(0)))


def message_outcome(fields: Sequence[str], id_col: str = "PatientId", name_col: str = "PatientName") -> Column:
    """``kept``, or why a decoded row is dropped.

    ``no_record`` when every decoded field is NULL (the payload did not
    decode, or held none of the fields), else ``missing_id`` or
    ``missing_name``.
    """
    all_null = None
    for f in fields:
        test = F.col(f).isNull()
        all_null = test if all_null is None else all_null & test
    return (
        F.when(all_null, F.lit(NO_RECORD))
        .when(F.col(id_col).isNull(), F.lit(MISSING_ID))
        .when(F.col(name_col).isNull(), F.lit(MISSING_NAME))
        .otherwise(F.lit(KEPT))
    )


def with_outcome(decoded: DataFrame, schema: StructType, id_col: str = "PatientId", name_col: str = "PatientName") -> DataFrame:
    return decoded.withColumn("outcome", message_outcome(schema.fieldNames(), id_col, name_col))


def quarantine_rejected(messages: DataFrame, schema: StructType, id_col: str = "PatientId", name_col: str = "PatientName") -> DataFrame:
    """Messages the pipeline drops, with the reason, payload unchanged.

    Output: ``partition, offset, timestamp, value, reason``.  Together with
    the kept rows they account for every input row exactly once.
    """
    keep = ["partition", "offset", "timestamp", "value"]
    decoded = decode_messages(messages.withColumn("_payload", F.col("value")), schema, "_payload", keep)
    outcome = message_outcome(schema.fieldNames(), id_col, name_col)
    return (
        decoded.withColumn("reason", outcome)
        .where(F.col("reason") != KEPT)
        .select("partition", "offset", "timestamp", "value", "reason")
    )
