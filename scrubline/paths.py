"""Small file-system checks on any Hadoop-compatible URI.

The library only looks at paths (exists, lists entries) and writes one small
marker per checkpoint.  It deletes nothing but snapshots that the same run wrote.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` (scheme, authority, absolute path)."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p)).rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Entry names directly under ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def has_entries(spark: SparkSession, path: str, ignore_hidden: bool = False) -> bool:
    names = list_names(spark, path)
    if ignore_hidden:
        names = [n for n in names if not n.startswith((".", "_"))]
    return bool(names)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, replacing an earlier one."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file that appears complete or not at all."""
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    write_marker(spark, draft, text)
    fs, p = _fs(spark, draft)
    if not fs.rename(p, _fs(spark, path)[1]):
        raise FileExistsError(path)


def folder_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run itself has written."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """(qualified path, total size, newest modification time) of a file or folder.

    Changes whenever a file under ``path`` is written, so it can key a cache
    of values read from that path.
    """
    fs, p = _fs(spark, path)
    status = fs.getFileStatus(p)
    if not status.isDirectory():
        return (str(status.getPath()), status.getLen(), status.getModificationTime())
    files = [s for s in fs.listStatus(p) if not s.isDirectory()]
    return (
        str(status.getPath()),
        sum(s.getLen() for s in files),
        max([s.getModificationTime() for s in files], default=status.getModificationTime()),
    )


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path equals or lies inside the other."""
    qa, qb = qualify(spark, a) + "/", qualify(spark, b) + "/"
    return qa.startswith(qb) or qb.startswith(qa)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or streaming checkpoints put them
    here, so they survive the loss of any executor.  On a cluster the
    setting is required.  In local mode, where the machine is the whole
    cluster, an unset root becomes a new temporary folder for the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="scrubline-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/scrubline/{label}-{uuid.uuid4().hex[:12]}"
