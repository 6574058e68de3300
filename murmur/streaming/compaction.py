"""Compaction of the post archive: many small files into few, without changing a record.

Micro-batches leave one small file for each day they touch. A compaction rewrites a day's
small files as files of about ``target_bytes`` and then publishes a new *version*: the list
of all files it knows, each marked as current or replaced. Readers take the newest version's
current files and whatever the archive has gained since, so they switch in one step. A run
that stops half-way publishes nothing, and every record stays readable once.

Only new and small files are read; the sizes of the others stand in the last version. Files
that were replaced are left in place, for readers that began before and for whoever cleans
up (:func:`replaced_files`).
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.messages import POST_SCHEMA, PUBLISH_TIMESTAMP_FORMAT
from murmur.sinks import files

# JSON archive files keep timestamps to the microsecond, in UTC.
ARCHIVE_OPTIONS = {"timestampFormat": PUBLISH_TIMESTAMP_FORMAT, "timeZone": "UTC"}
VERSIONS, COMPACTED = "_versions", "_compacted"
VERSION_SCHEMA = "file string, day date, records long, bytes long, current boolean"
DEFAULT_TARGET = 128 << 20


def _url(path: str) -> Column:
    """A file's path as the URL that lists of files hold."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def _written_files(spark: SparkSession, path: str) -> set[str]:
    """The files that the archive's stream has committed, as URLs."""
    return {re.sub("^file:/+", "file:/", name) for name in spark.read.schema(POST_SCHEMA).json(path).inputFiles()}


def _read_files(spark: SparkSession, names: list[str]) -> DataFrame:
    if not names:
        return spark.createDataFrame([], POST_SCHEMA)
    # Without partition discovery the folders' names add no columns.
    return spark.read.schema(POST_SCHEMA).options(**ARCHIVE_OPTIONS, recursiveFileLookup="true").json([unquote(n) for n in names])


def _lines(spark: SparkSession, names: list[str]) -> DataFrame:
    """The records of some files as they are written, one JSON object a line."""
    # Every file is looked up, by default in a task of its own.
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        lines = spark.read.option("recursiveFileLookup", "true").text([unquote(n) for n in names])
    finally:
        spark.conf.set(setting, before)
    return lines.where("value <> ''")


def _described(spark: SparkSession, names: list[str]) -> DataFrame:
    """Day, records and bytes of each file that holds records. The day is that of its folder."""
    if not names:
        return spark.createDataFrame([], VERSION_SCHEMA)
    found = _lines(spark, names).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
    sizes = found.groupBy("path", "bytes").agg(F.count(F.lit(1)).alias("records"))
    day = F.regexp_extract("path", "^.*/day=([^/]+)/", 1).try_cast("date")
    return sizes.select(_url("path").alias("file"), day.alias("day"), "records", "bytes", F.lit(True).alias("current"))


def latest_version(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """Number and file list of the newest version; 0 and an empty list before the first."""
    root = f"{path.rstrip('/')}/{VERSIONS}"
    numbers = [int(n.split("=")[1]) for n in files.child_names(spark, root) if n.startswith("number=")]
    if not numbers:
        return 0, spark.createDataFrame([], VERSION_SCHEMA)
    return max(numbers), spark.read.schema(VERSION_SCHEMA).parquet(f"{root}/number={max(numbers)}")


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """The archive's posts: the current files of the newest version and all files written since."""
    known = latest_version(spark, path)[1].select("file", "current").collect()
    current = {r.file for r in known if r.current}
    return _read_files(spark, sorted(current | (_written_files(spark, path) - {r.file for r in known})))


def replaced_files(spark: SparkSession, path: str) -> DataFrame:
    """Files that no reader starting now needs."""
    return latest_version(spark, path)[1].where("not current").select("file", "day", "bytes")


def compact_archive(spark: SparkSession, path: str, target_bytes: int = DEFAULT_TARGET) -> DataFrame:
    """Rewrite the small files of every day of the archive at ``path`` (partitioned by day).

    Files under half of ``target_bytes`` are small; a day with one of them is left alone, so
    a second run changes nothing. Returns one row per day: ``records``, ``files_before`` and
    ``files_after``. Raises ``RuntimeError`` when another compaction published first.
    """
    number, known = latest_version(spark, path)
    new = _written_files(spark, path) - {r.file for r in known.select("file").collect()}
    folder = f"{path.rstrip('/')}/{COMPACTED}/{uuid.uuid4().hex}"
    # Several steps read the list, and reading new files is the costly part of it.
    known.unionByName(_described(spark, sorted(new))).write.parquet(f"{folder}/_before")
    before = spark.read.parquet(f"{folder}/_before")

    day = Window.partitionBy("day")
    small = before.where(F.col("current") & (F.col("bytes") * 2 < target_bytes))
    small = small.withColumns({"total": F.sum("bytes").over(day), "n": F.count(F.lit(1)).over(day)}).where("n > 1")
    # Whole files are put together, in parts of at least the target where there is enough.
    earlier = F.sum("bytes").over(day.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    parts = F.greatest(F.lit(1), F.floor(F.col("total") / target_bytes))
    part = F.floor(F.coalesce(earlier, F.lit(0)) * parts / F.col("total"))
    plan = small.select("file", "day", part.alias("part"))

    names = [r.file for r in plan.select("file").collect()]
    after = before
    if names:
        # Lines are copied as they are, so no record changes.
        whole = _lines(spark, names).select("value", _url("_metadata.file_path").alias("file")).join(plan, "file").drop("file")
        whole.repartition("day", "part").write.partitionBy("day", "part").text(f"{folder}/files")
        made = _described(spark, sorted(_written_files(spark, f"{folder}/files")))
        gone = plan.select("file", F.lit(True).alias("gone"))
        kept = before.join(gone, "file", "left").withColumn("current", F.col("current") & F.col("gone").isNull()).drop("gone")
        after = kept.unionByName(made)
    if names or new:
        target = f"{path.rstrip('/')}/{VERSIONS}/number={number + 1}"
        if not files.write_once(spark, target, lambda staging: after.write.parquet(staging)):
            raise RuntimeError(f"another compaction of {path} published version {number + 1}")
        after = latest_version(spark, path)[1]

    def per_day(listed: DataFrame, count: str) -> DataFrame:
        return listed.where("current").groupBy("day").agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias(count))

    sizes = per_day(after, "files_after").alias("a")
    return sizes.join(per_day(before, "files_before").alias("b"), F.col("a.day").eqNullSafe(F.col("b.day"))).select(
        "a.day", "a.records", "files_before", "files_after"
    )
