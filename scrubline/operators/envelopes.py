"""Envelope documents of the hosted JSON store: ``{"record": [records...]}``.

Unwrapping reads the array at a member path of each landed response;
packing builds such documents from record rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scrubline import paths
from scrubline.functions.json import member_at, nested_schema, strip_bom
from scrubline.operators.records import decode_elements

# Reasons a landed response yields no records.
HTTP_ERROR = "http_error"
NO_RECORD_ARRAY = "no_record_array"
EMPTY = "empty"


def envelope_array(body: Column, path: str = "record") -> Column:
    """Elements (raw JSON text) of the array at ``path``; NULL when absent or not an array."""
    parsed = F.from_json(strip_bom(body), nested_schema(path, "array<string>"))
    return member_at(parsed, path)


def unwrap_envelope(
    df: DataFrame,
    column: str,
    schema: StructType,
    path: str = "record",
    keep: Sequence[str] = (),
    status: str | None = "status_code",
) -> DataFrame:
    """Typed records held in the envelope documents of ``column``.

    One row per element of the array at ``path``: ``*keep, position`` then
    the schema's columns.  Responses whose status is not 200 (when a
    ``status`` column is named), unparsable bodies and bodies without an
    array at ``path`` give no rows.  ``path="record.record"`` reads
    documents the store wrapped a second time.
    """
    src = df if status is None else df.where(F.col(status) == 200)
    elements = src.select(*[F.col(c) for c in keep], F.posexplode(envelope_array(F.col(column), path)).alias("position", "element"))
    elements = elements.withColumn("position", F.col("position").cast("int"))
    return decode_elements(elements, schema, "element", tuple(keep) + ("position",))


def envelope_elements(df: DataFrame, column: str = "body", path: str = "record", keep: Sequence[str] = (), status: str | None = "status_code") -> DataFrame:
    """Raw JSON text of each enveloped record: ``*keep, position, element``."""
    src = df if status is None else df.where(F.col(status) == 200)
    return src.select(*[F.col(c) for c in keep], F.posexplode(envelope_array(F.col(column), path)).alias("position", "element"))


def any_envelope_elements(df: DataFrame, column: str = "body", keep: Sequence[str] = (), status: str = "status_code") -> DataFrame:
    """Like :func:`envelope_elements`, however the store wrapped the records: once, twice or a single one bare."""
    single = F.from_json(strip_bom(F.col(column)), "record string")["record"]
    elements = F.coalesce(envelope_array(F.col(column)), envelope_array(F.col(column), "record.record"), F.when(single.startswith("{"), F.array(single)))
    return df.where(F.col(status) == 200).select(*[F.col(c) for c in keep], F.posexplode(elements).alias("position", "element"))


def failed_fetches(responses: DataFrame, column: str = "body", path: str = "record", status: str = "status_code", key: str = "response_id") -> DataFrame:
    """Responses that yield no records, with the reason.

    ``http_error`` for a status other than 200; else ``no_record_array``
    when the body is NULL, unparsable, or has no array at ``path``; else
    ``empty`` when that array has no elements.
    """
    arr = envelope_array(F.col(column), path)
    reason = (
        F.when(F.col(status) != 200, F.lit(HTTP_ERROR))
        .when(arr.isNull(), F.lit(NO_RECORD_ARRAY))
        .when(F.size(arr) == 0, F.lit(EMPTY))
    )
    return responses.select(key, status, reason.alias("reason")).where(F.col("reason").isNotNull())


def _record_struct(columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def pack_envelope(df: DataFrame, bucket: Column, columns: Sequence[str] | None = None, key: str = "record") -> DataFrame:
    """One ``{key: [records...]}`` document per bucket value.

    Output: ``bucket, n_records, body``.  Records in a document are sorted
    ascending by their fields in column order, NULLs first.  A document holds
    its whole bucket, so choose a bucket expression whose groups stay
    bounded; :func:`pack_envelope_parts` cuts large buckets into parts, and
    :func:`pack_bounded_envelopes` needs no buckets.
    """
    cols = list(columns or df.columns)
    grouped = df.select(bucket.alias("bucket"), _record_struct(cols).alias("rec")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_records"), F.sort_array(F.collect_list("rec")).alias("records")
    )
    body = F.to_json(F.struct(F.col("records").alias(key)), {"ignoreNullFields": "false"})
    return grouped.select("bucket", "n_records", body.alias("body"))


def pack_envelope_parts(df: DataFrame, bucket: Column, max_records: int = 10_000, columns: Sequence[str] | None = None, key: str = "record") -> DataFrame:
    """The documents of :func:`pack_envelope`, cut into parts of at most ``max_records`` records.

    Output: ``bucket, part, n_records, body``, with parts numbered from 0.  The
    records of a bucket's parts, read in order, are those of its one document.

    Equal records are counted first, and the distinct ones are sorted over all
    partitions.  Running sums of the counts give every record its place, so a
    bucket or a record that makes up most of the input still spreads over many
    tasks.
    """
    if max_records < 1:
        raise ValueError("max_records must be positive")
    counted = df.select(bucket.alias("bucket"), _record_struct(list(columns or df.columns)).alias("rec")).groupBy("bucket", "rec").agg(F.count(F.lit(1)).alias("n"))
    ranged = counted.repartitionByRange("bucket", "rec").withColumn("run", F.spark_partition_id())
    # Stored, as both uses below must see the same runs.
    path = paths.new_workspace(df.sparkSession, "envelope-runs")
    ranged.write.parquet(path)
    runs = df.sparkSession.read.schema(ranged.schema).parquet(path)

    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda column, w: F.coalesce(F.sum(column).over(earlier(w)), F.lit(0))
    totals = runs.groupBy("bucket", "run").agg(F.sum("n").alias("total"))
    starts = totals.select(F.col("bucket").alias("b"), F.col("run").alias("r"), so_far("total", Window.partitionBy("bucket").orderBy("run")).alias("start"))
    placed = runs.withColumn("inside", so_far("n", Window.partitionBy("bucket", "run").orderBy("rec")))
    placed = placed.join(starts, F.col("bucket").eqNullSafe(F.col("b")) & (F.col("run") == F.col("r")))
    placed = placed.select("bucket", "rec", (F.col("start") + F.col("inside")).alias("first"), (F.col("start") + F.col("inside") + F.col("n") - 1).alias("last"))

    size = int(max_records)
    parts = placed.select("*", F.explode(F.expr(f"sequence(first DIV {size}, last DIV {size})")).alias("part"))
    copies = F.least("last", (F.col("part") + 1) * size - 1) - F.greatest("first", F.col("part") * size) + 1
    grouped = parts.withColumn("copies", copies).groupBy("bucket", "part").agg(F.sum("copies").alias("n_records"), F.sort_array(F.collect_list(F.struct("rec", "copies"))).alias("found"))
    records = F.flatten(F.transform("found", lambda x: F.array_repeat(x["rec"], x["copies"].cast("int"))))
    body = F.to_json(F.struct(records.alias(key)), {"ignoreNullFields": "false"})
    return grouped.select("bucket", "part", "n_records", body.alias("body"))


def pack_bounded_envelopes(df: DataFrame, max_records: int = 10_000, columns: Sequence[str] | None = None, key: str = "record") -> DataFrame:
    """Documents of at most ``max_records`` records each, covering every row once.

    Rows are cut into runs of consecutive rows inside each input partition,
    so no document gathers more than ``max_records`` rows, however the keys
    are skewed.  Output: ``n_records, body``.
    """
    if max_records < 1:
        raise ValueError("max_records must be positive")
    cols = list(columns or df.columns)
    # Integer division: the generated ids exceed the exact range of doubles.
    chunk = F.expr(f"monotonically_increasing_id() DIV {int(max_records)}")
    grouped = df.select(chunk.alias("chunk"), _record_struct(cols).alias("rec")).groupBy("chunk").agg(
        F.count(F.lit(1)).alias("n_records"), F.collect_list("rec").alias("records")
    )
    body = F.to_json(F.struct(F.col("records").alias(key)), {"ignoreNullFields": "false"})
    return grouped.select("n_records", body.alias("body"))
