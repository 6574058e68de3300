"""Session helpers: UTC time handling and the shared work folder.

All times in this library are UTC. Jobs that write files (stream checkpoints,
archives, topic folders, model weights) place them under the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, so day and hour truncation are UTC.

    Also lets JSON objects repeat a member name, the last value counting, as JSON
    parsers commonly do.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode without the setting a temporary folder is created and
    registered as the checkpoint directory; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a shared folder is required on a cluster"
        )
    # spark.checkpoint.dir itself cannot be changed once the session runs.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="murmur-"))
    return _context_checkpoint_dir(spark).rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder given to ``setCheckpointDir``, if any."""
    found = spark.sparkContext._jsc.sc().getCheckpointDir()
    return found.get() if found.isDefined() else None


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Functions run by ``mapInPandas``, pandas UDFs and stateful operators refer to
    this package; when it is not installed on the executors, a zip of it is
    distributed with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="murmur-pkg-")
    archive = os.path.join(out_dir, "murmur.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
