"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.session import stored
from murmur.sources.tables import read_table

__all__ = ["BYTE_SYMBOLS", "HOT_KEYS", "SPACES", "attach_groups", "documents", "free_name", "let", "row_folds", "send_small_batches", "stored"]

#: Words are runs of characters other than these ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"

#: A key counts as hot when it holds more than one in this many rows, so there are
#: never more hot keys than this number.
HOT_KEYS = 1000

#: Byte-level vocabularies write bytes that are no visible Latin-1 character as characters
#: from 256 on, in order, and all others as the Latin-1 character.
BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173)}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a higher-order function is computed again for every
    element; a lambda variable is not.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def send_small_batches(spark: SparkSession, size: str = "8m") -> None:
    """Limit what Spark hands to Python at a time in this session.

    Texts vary in length; batches are counted in rows by default and may be large.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_folds(key: str, folds: int) -> Column:
    """A stable fold number of each row: CRC-32 of the key written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: str) -> DataFrame:
    """Left-join ``groups`` (one row per ``key``, ``size`` rows each) to ``rows``.

    A key with a large share of all rows would land in one task. Such keys, at
    most ``HOT_KEYS`` by definition, are broadcast instead, and their rows are dealt
    out by the column ``spread``.
    """
    values = [c for c in groups.columns if c != key]
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = groups.where(F.col(size) * HOT_KEYS > total).select(
        F.col(key).alias("_hot_key"), F.struct(*values).alias("_hot")
    )
    marked = rows.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("_hot_key")), "left").drop("_hot_key")
    part = F.when(F.col("_hot").isNull(), F.lit(0)).otherwise(1 + F.pmod(F.xxhash64(spread), F.lit(1 << 20)))
    cold = groups.select(key, F.lit(0).cast("long").alias("_part"), F.struct(*values).alias("_cold"))
    joined = marked.withColumn("_part", part.cast("long")).join(cold, [key, "_part"], "left")
    found = F.coalesce("_hot", "_cold")
    return joined.select(*rows.columns, *[found[c].alias(c) for c in values])
