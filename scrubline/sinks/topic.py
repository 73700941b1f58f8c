"""Publishing messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline import paths
from scrubline.operators.messages import keyless_messages
from scrubline.sources.topic import TOPIC_SCHEMA, TopicSpec


def publish_messages(messages: DataFrame, sink: TopicSpec) -> None:
    """Append ``key, value`` rows to the topic and return once all are delivered.

    Kafka assigns partitions and offsets itself.  A file topic stands in for
    a broker: each writing task appends one file that acts as a new
    partition, numbered after the highest one there, with offsets from 0
    in write order, so (partition, offset) never repeats across runs (file
    topics take one publisher at a time; Kafka takes any number).  The
    write returns only after the files are committed.  Nothing removes
    duplicates: a second run publishes everything again.
    """
    sink.validate()
    if sink.kind == "kafka":
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", sink.servers)
            .option("topic", sink.topic)
            .save()
        )
        return
    spark = messages.sparkSession
    first = 0
    if paths.has_entries(spark, sink.path, ignore_hidden=True):
        last = spark.read.schema(TOPIC_SCHEMA).parquet(sink.path).agg(F.max("partition")).first()[0]
        first = 0 if last is None else last + 1
    task = F.spark_partition_id()
    rows = messages.select(
        "key",
        "value",
        F.lit(sink.topic or "records").alias("topic"),
        (F.lit(first) + task).alias("partition"),
        # The generated id is the task number in its upper bits and the row's
        # position within the task in its lower 33 bits.
        (F.monotonically_increasing_id() - F.shiftleft(task.cast("long"), 33)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    rows.write.mode("append").parquet(sink.path)


def publish_topic(df: DataFrame, sink: TopicSpec, columns=None) -> None:
    """Publish each record row as one keyless JSON message, NULL fields as null."""
    publish_messages(keyless_messages(df, columns), sink)


def publish_raw(elements: DataFrame, sink: TopicSpec, element: str = "element") -> None:
    """Publish raw JSON texts unchanged, one keyless message each."""
    publish_messages(
        elements.select(F.lit(None).cast("binary").alias("key"), F.col(element).cast("binary").alias("value")),
        sink,
    )
