"""The declared record schema.

The schema comes from a small configuration table of fields
(``field_no``, ``name``, ``type``, ``nullable``).  Only ``IntegerType`` and
``StringType`` can be declared; anything else is rejected before any data is
read.  Nullability is recorded but, as with any permissive JSON decode, not
enforced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Declarable type names and the Spark type each one maps to.
TYPE_NAMES = {"IntegerType": IntegerType(), "StringType": StringType()}


class SchemaConfigError(ValueError):
    """The declared field list cannot be turned into a schema."""


def spark_type(type_name: str):
    try:
        return TYPE_NAMES[type_name]
    except KeyError:
        raise SchemaConfigError(f"Unsupported type: {type_name!r}") from None


def schema_from_fields(fields) -> StructType:
    """Schema from ``[{"name", "type", "nullable"}]`` entries, in list order."""
    out = []
    for i, field in enumerate(fields):
        get = field.get if isinstance(field, dict) else field.__getitem__
        try:
            name, type_name, nullable = get("name"), get("type"), get("nullable")
        except (KeyError, ValueError):
            raise SchemaConfigError(f"field {i} lacks name, type or nullable") from None
        if name is None or type_name is None or nullable is None:
            raise SchemaConfigError(f"field {i} lacks name, type or nullable")
        out.append(StructField(name, spark_type(type_name), bool(nullable)))
    if len({f.name for f in out}) != len(out):
        raise SchemaConfigError("a field name is declared twice")
    return StructType(out)


def schema_from_config(config: dict) -> StructType:
    """Schema from a ``{"fields": [...]}`` configuration document."""
    return schema_from_fields(config["fields"])


def declared_fields(fields_df: DataFrame) -> DataFrame:
    """The field table in order with its Spark type name, validated.

    Output columns: ``field_no int, name string, spark_type string,
    nullable boolean``.  Raises :class:`SchemaConfigError` when a name, type
    or nullable is missing or a type is not declarable.  The table is
    configuration and never grows, so validating it is one tiny action.
    """
    known = list(TYPE_NAMES)
    bad = fields_df.where(
        F.col("name").isNull()
        | F.col("type").isNull()
        | F.col("nullable").isNull()
        | ~F.col("type").isin(*known)
    ).limit(1).collect()
    if bad:
        row = bad[0]
        if row["type"] is not None and row["type"] not in TYPE_NAMES:
            raise SchemaConfigError(f"Unsupported type: {row['type']!r}")
        raise SchemaConfigError(f"field {row['field_no']} lacks name, type or nullable")
    spark_name = F.when(F.col("type") == "IntegerType", F.lit("int")).otherwise(F.lit("string"))
    return fields_df.select(
        F.col("field_no").cast("int").alias("field_no"),
        F.col("name"),
        spark_name.alias("spark_type"),
        F.col("nullable").cast("boolean").alias("nullable"),
    ).orderBy("field_no")


def load_declared_schema(fields_df: DataFrame) -> StructType:
    """The record schema declared by a field table, fields in ``field_no`` order."""
    # A handful of configuration rows: sort them here rather than plan a
    # distributed sort.
    rows = sorted(fields_df.collect(), key=lambda r: r["field_no"])
    return schema_from_fields([r.asDict() for r in rows])
