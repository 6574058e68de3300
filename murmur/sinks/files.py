"""File-system helpers through the cluster's Hadoop file system: existence checks,
small text files, and write-once folders for replay-safe batch outputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

STAGING = "_staging"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` completed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it already exists."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))


def write_once(spark: SparkSession, target: str, write: Callable[[str], None]) -> bool:
    """Write a folder exactly once: ``write(path)`` goes to a hidden staging folder
    that is then renamed to ``target``.

    Raises ``OSError`` when the file system refuses the rename, so that a caller never
    takes a lost write for a replay. Returns ``False`` without writing when ``target`` already exists (a replay).
    Readers never see a partial folder: names starting with ``_`` are hidden from
    Spark's file sources, and the rename publishes the folder whole on file
    systems with atomic directory rename. A staging folder left by a crashed
    attempt stays hidden and is not reused.
    """
    if exists(spark, target):
        return False
    root, name = target.rstrip("/").rsplit("/", 1)
    staging = f"{root}/{STAGING}/{name}-{uuid.uuid4().hex[:12]}"
    write(staging)
    if not exists(spark, target) and rename(spark, staging, target):
        return True
    if exists(spark, target):  # another attempt published it meanwhile
        return False
    raise OSError(f"could not publish {staging} as {target}")


def drain(df) -> None:
    """Run a micro-batch to completion without writing anything.

    A replayed micro-batch whose output is already committed is skipped, but a
    stateful query still has to execute it on every partition so that its state
    store commits the batch.
    """
    df.write.format("noop").mode("overwrite").save()
