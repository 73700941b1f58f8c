"""The message topic.

A topic is either a Kafka topic or, where no broker is at hand, a folder of
Parquet files with Kafka's column layout (``key, value, topic, partition,
offset, timestamp, timestampType``).  Both read as a stream from the
earliest offsets; only the format and options differ.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# File streams skip files much older than the newest one seen, by default after a week.
# A landed file counts whatever its date, so every file stream sets this age instead.
ANY_AGE = "36500d"

# Column layout of a Kafka source.
TOPIC_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


@dataclass(frozen=True)
class TopicSpec:
    """Where messages live.

    ``kind="kafka"``: ``servers`` and ``topic`` name a Kafka topic.
    ``kind="files"``: ``path`` is a folder of Parquet files in Kafka layout;
    ``glob`` narrows it to matching file names.
    ``options`` are passed to the reader (for example
    ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``); there is no rate
    limit unless one is set.
    ``min_partitions`` asks Kafka for at least that many read tasks; it splits
    its offset ranges (option ``minPartitions``, no shuffle).  A file topic is
    read by as many tasks as its files and row groups allow.
    """

    kind: str
    path: str | None = None
    glob: str | None = None
    servers: str | None = None
    topic: str | None = None
    options: dict = field(default_factory=dict)
    min_partitions: int | None = None

    @staticmethod
    def kafka(servers: str, topic: str, min_partitions: int | None = None, **options) -> TopicSpec:
        return TopicSpec("kafka", servers=servers, topic=topic, options=options, min_partitions=min_partitions)

    @staticmethod
    def files(path: str, glob: str | None = None, topic: str | None = None, min_partitions: int | None = None, **options) -> TopicSpec:
        return TopicSpec("files", path=path, glob=glob, topic=topic, options=options, min_partitions=min_partitions)

    @staticmethod
    def from_config(config: dict) -> TopicSpec:
        """A topic from transport settings: ``{"broker", "topic"}`` for Kafka,
        or ``{"path"}`` (and optionally ``"topic"``) for a file topic."""
        if config.get("broker"):
            return TopicSpec.kafka(config["broker"], config.get("topic"))
        if config.get("path"):
            return TopicSpec.files(config["path"], topic=config.get("topic"))
        raise ValueError("transport settings need a broker or a path")

    def validate(self) -> None:
        if self.kind == "kafka":
            if not self.servers or not self.topic:
                raise ValueError("a Kafka topic needs servers and topic")
        elif self.kind == "files":
            if not self.path:
                raise ValueError("a file topic needs a path")
        else:
            raise ValueError(f"unknown topic kind {self.kind!r}; use 'kafka' or 'files'")


def read_topic(spark: SparkSession, source: TopicSpec) -> DataFrame:
    """Stream every message of ``source`` from the earliest offsets, transport columns included."""
    source.validate()
    if source.kind == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
        )
        if source.min_partitions:
            reader = reader.option("minPartitions", int(source.min_partitions))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return reader.load()
    # Oldest files first: the file-topic counterpart of the earliest offsets.
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("latestFirst", False).option("maxFileAge", ANY_AGE)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    for k, v in source.options.items():
        reader = reader.option(k, v)
    return reader.parquet(source.path)


def read_topic_batch(spark: SparkSession, source: TopicSpec) -> DataFrame:
    """Every message of ``source`` as a batch DataFrame."""
    source.validate()
    if source.kind == "kafka":
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
        )
        if source.min_partitions:
            reader = reader.option("minPartitions", int(source.min_partitions))
        return reader.load()
    reader = spark.read.schema(TOPIC_SCHEMA)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return reader.parquet(source.path)
