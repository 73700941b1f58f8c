"""Session settings the jobs are designed for.

None of the jobs require these, but they are what a cluster running them at
scale should use: adaptive execution sizes shuffles from measured data,
splits skewed partitions and broadcasts only sides measured to be small;
streaming state (live counts) lives in RocksDB rather than on the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for jobs over large inputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


# Extra settings for inputs of tens of terabytes: enough initial shuffle
# partitions that each holds well under an executor's memory before adaptive
# execution merges the small ones, and fewer, larger shuffle blocks.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(app_name: str = "scrubline", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, overridden by ``conf``
    (pass :data:`LARGE_INPUT_CONF` on clusters reading tens of terabytes).

    ``spark.checkpoint.dir`` should name a shared folder (HDFS, object
    store); jobs that write keep their tables and checkpoints there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
