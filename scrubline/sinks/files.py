"""JSON record files and table copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubline import paths
from scrubline.paths import overlaps
from scrubline.sources.tables import read_table


# On local disks, write no checksum file beside each file: it would double the cost of a small one.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_json_records(df: DataFrame, path: str) -> None:
    """Store records as JSON Lines, replacing whatever was at ``path``.

    Every field is written, NULLs as ``null``, strings unchanged.  JSON
    Lines split on read, unlike one big array per file.
    """
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def land_files(files: DataFrame, landing: str, body: str = "body") -> None:
    """Add each row's ``body`` to the landing folder as one file.

    Every file gets a new name, also when its content replaces an earlier
    landing, so a stream that watches the folder reads it as a new file.
    """
    files.select(body).write.mode("append").options(maxRecordsPerFile=1, **PLAIN_LOCAL_FILES).text(landing)


def export_table(spark: SparkSession, src: str, dst: str, format: str = "parquet") -> DataFrame:
    """Copy the committed snapshot of table ``src`` to ``dst`` as plain Parquet.

    ``dst`` is replaced as a whole.  Files outside the source's commit log
    are not copied.  Overlapping source and destination are refused, since
    replacing one would destroy the other.  Returns the copy, read back.
    """
    if overlaps(spark, src, dst):
        raise ValueError(f"export destination {dst!r} overlaps source {src!r}")
    read_table(spark, src, format).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def append_batch(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Append a batch of rows to a table.

    Delta tables take batch and stream appends alike.  A Parquet folder that
    a stream maintains through Spark's file sink is read through the sink's
    commit log, so files appended beside it would never be seen; such a
    folder is refused, and backfills go to their own table instead.
    """
    spark = df.sparkSession
    if format == "delta":
        df.write.format("delta").mode("append").save(path)
        return
    if format != "parquet":
        raise ValueError(f"unknown table format {format!r}; use 'parquet' or 'delta'")
    if paths.exists(spark, f"{path.rstrip('/')}/_spark_metadata"):
        raise ValueError(f"{path!r} is maintained by a stream; a batch append would not be visible to its readers")
    df.write.mode("append").parquet(path)
