"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest. A load hashes
its texts, reduces them to one row per digest, finds the digests that the index
lacks by a sort-merge anti-join (the index side is read in place, without a
shuffle) and appends them. The first load that brought a text owns it; within a
load the smallest ``doc_id`` does.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space. A null text equals an empty one. Rows without a ``doc_id``
stay only where no row of the same text has one, and only in the first load that brings the
text. Rows repeated with the same
``doc_id`` and text count as copies, and one of them stays.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import SPACES, attach_groups, documents, free_name, stored
from murmur.session import fresh_dir
from murmur.sinks import files

#: Texts of the first load to a bucket of a new index, and its fewest buckets.
ROWS_PER_BUCKET, LEAST_BUCKETS = 1_000_000, 64
#: The file in an index that holds its number of buckets.
_BUCKETS = "_buckets"

#: States what ``deduplicated_documents`` returns over a ``documents`` view (DuckDB).
EXACT_GROUPS_SQL = r"""
WITH hashed AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: str) -> Column:
    """SHA-256 of the text with each run of white space as one space, as bytes."""
    plain = F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), SPACES, " ")
    return F.unhex(F.sha2(plain, 256))


class DigestIndex:
    """A digest table at ``path`` with columns ``digest`` and ``keep_id``.

    The number of buckets is fixed by the first load: ``buckets``, or one for each
    ``ROWS_PER_BUCKET`` texts of that load. Name it for an index that will grow far beyond
    its first load, so that a bucket still fits a task. The catalog entry, named by the whole
    path, is made anew from the files when a later session opens the index.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets
        self.table = f"digest_index_{hashlib.sha256(self.path.encode()).hexdigest()[:32]}"
        if files.exists(spark, f"{self.path}/{_BUCKETS}"):
            self.buckets = int(files.read_text(spark, f"{self.path}/{_BUCKETS}"))
            self._enter()

    def _enter(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> DataFrame:
        """Append the (digest, keep_id) rows whose digest the index lacks, and return them.

        Adding the same rows again changes nothing.
        """
        if not files.exists(self.spark, f"{self.path}/{_BUCKETS}"):
            self.buckets = self.buckets or max(LEAST_BUCKETS, -(-groups.count() // ROWS_PER_BUCKET))
            files.write_text(self.spark, f"{self.path}/{_BUCKETS}", str(self.buckets))
            self._enter()
        new = groups.select("digest", "keep_id").join(self.read().hint("merge"), "digest", "left_anti")
        new = stored(new, "new-digests")
        # One file per bucket: rows are dealt by the function that buckets them.
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        return new


def exact_groups(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the documents' texts to the index and tell for each row which row stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (null when the row that
    stays has none), ``group_size`` (equal texts in this load), ``kept`` and ``digest``.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), text_digest("text").alias("digest")), "digests")
    groups = stored(
        rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "digest-groups",
    )
    unnamed = index.add(groups).where("keep_id is null").select("digest", F.lit(True).alias("stays"))
    owners = groups.drop("keep_id").join(index.read().hint("merge"), "digest")
    # A text that no row names by an id stays in the load that brought it, and only there.
    stays = F.col("keep_id").isNotNull()
    if not unnamed.isEmpty():
        owners, stays = owners.join(unnamed, "digest", "left"), stays | F.coalesce("stays", F.lit(False))
    owners = stored(owners.select("digest", "keep_id", "group_size", stays.alias("stays")), "digest-owners")
    found = attach_groups(rows, owners, "digest", "group_size", "doc_id")
    kept = F.col("stays") & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that stay, one row for each distinct text, with all their columns."""
    key = free_name(docs, "_text_of_id")

    def text_of_id(digest: Column) -> Column:
        """One value for text and id, so that the join and the reduction share a shuffle."""
        return F.concat_ws(":", F.hex(digest), F.col("doc_id").cast("long")).alias(key)

    keep = exact_groups(docs, index).where("kept").select(text_of_id(F.col("digest")))
    marked = docs.select("*", text_of_id(text_digest("text")))
    return marked.join(keep, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the equal text that stays, from a fresh index of all of them."""
    index = DigestIndex(spark, fresh_dir(spark, "digest-index"))
    found = exact_groups(documents(spark, tables_dir), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
