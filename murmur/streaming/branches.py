"""The three branches of the main streaming job, each its own checkpointed query.

- **archive**: every decoded, unlabelled record appended as JSON files
  (optionally partitioned by UTC post date so readers can prune by day);
- **results**: every decoded and labelled record published to the results topic
  as one JSON message, duplicates included;
- **warehouse**: labelled posts deduplicated on ``(id, timestamp)`` across the
  whole stream (Spark's state store keeps the keys) and appended to the results
  table, one committed partition per micro-batch so that a replayed batch adds
  nothing twice.

Each branch reads the source on its own and recovers on its own from its own
checkpoint. In strict mode the branches take only well-formed posts, and a fourth
branch sends every other record to the dead-letter topic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from murmur.functions.messages import POST_FIELDS, POST_SCHEMA, decode_posts, encode_json
from murmur.functions.sentiment import label_posts
from murmur.operators.feed import strict_post_decode
from murmur.sinks import files
from murmur.sinks.tables import RESULT_COLUMNS, append_results, create_results_table, has_load, unseen_results
from murmur.sinks.topics import Topics, TopicConnector, dead_letter_message
from murmur.streaming.compaction import ARCHIVE_OPTIONS, VERSIONS, read_compacted


def decoded(records: DataFrame, strict: bool = False) -> DataFrame:
    """Records decoded as posts: five columns, junk as all-null rows or, if ``strict``, left out."""
    if strict:
        return strict_post_decode(records).where(F.col("reason").isNull()).select(*POST_FIELDS)
    return decode_posts(records, "value")


def labelled(records: DataFrame, strict: bool = False) -> DataFrame:
    """Decoded posts with ``sentiment`` appended."""
    return label_posts(decoded(records, strict))


def rejected(records: DataFrame) -> DataFrame:
    """Dead-letter messages of the records that strict decoding refuses."""
    refused = strict_post_decode(records).where(F.col("reason").isNotNull())
    return refused.withColumn("error", F.lit(None).cast("string")).select(dead_letter_message().alias("value"))


def _writer(df: DataFrame, name: str, checkpoint: str, trigger: dict | None):
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode("append")
    return w.trigger(**trigger) if trigger else w


def start_archive(
    records: DataFrame,
    path: str,
    checkpoint: str,
    *,
    partition_by_day: bool = False,
    strict: bool = False,
    trigger: dict | None = None,
    name: str = "archive",
) -> StreamingQuery:
    """Append decoded posts to a JSON folder; with ``partition_by_day`` under ``day=YYYY-MM-DD``."""
    posts = decoded(records, strict)
    w = _writer(posts.withColumn("day", F.to_date("timestamp")) if partition_by_day else posts, name, checkpoint, trigger)
    if partition_by_day:
        w = w.partitionBy("day")
    return w.format("json").options(**ARCHIVE_OPTIONS).option("path", path).start()


def read_archive(spark: SparkSession, path: str, *, partitioned: bool = False) -> DataFrame:
    """Read an archive back, compacted or not; a partitioned archive also yields its ``day`` column."""
    if files.exists(spark, f"{path.rstrip('/')}/{VERSIONS}"):
        posts = read_compacted(spark, path)
        return posts.withColumn("day", F.to_date("timestamp")) if partitioned else posts
    schema = StructType([*POST_SCHEMA.fields, StructField("day", DateType())]) if partitioned else POST_SCHEMA
    return spark.read.schema(schema).options(**ARCHIVE_OPTIONS).json(path)


def results_messages(records: DataFrame, strict: bool = False) -> DataFrame:
    """Labelled posts as results-topic messages: null fields left out, millisecond UTC time."""
    return labelled(records, strict).select(encode_json(*POST_FIELDS, "sentiment").alias("value"))


def start_results(
    records: DataFrame,
    connector: TopicConnector,
    checkpoint: str,
    *,
    topics: Topics | None = None,
    strict: bool = False,
    trigger: dict | None = None,
    name: str = "results",
) -> StreamingQuery:
    """Publish every labelled record to the topic of logical key ``results``."""
    topic = (topics or Topics()).resolve("results")
    return connector.write_stream(results_messages(records, strict), topic, checkpoint, trigger=trigger, name=name)


def start_dead_letters(
    records: DataFrame,
    connector: TopicConnector,
    checkpoint: str,
    *,
    topics: Topics | None = None,
    trigger: dict | None = None,
    name: str = "dead_letters",
) -> StreamingQuery:
    """Send what strict decoding refuses to the dead-letter topic, with its bytes and reason."""
    topic = (topics or Topics()).resolve("dlq")
    return connector.write_stream(rejected(records), topic, checkpoint, trigger=trigger, name=name)


def default_run_name(checkpoint: str) -> str:
    """A load-id prefix tied to a checkpoint location (batch ids restart with a new checkpoint)."""
    return "run" + hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def warehouse_rows(records: DataFrame, watermark: str | None = None, strict: bool = False) -> DataFrame:
    """Labelled posts deduplicated on ``(id, timestamp)`` across the stream.

    Without ``watermark`` the dedup is exact and its state keeps every key; with a
    watermark delay (such as ``"2 days"``) state is bounded and posts whose
    timestamp is older than the watermark are dropped.
    """
    rows = labelled(records, strict)
    if watermark:
        return rows.withWatermark("timestamp", watermark).dropDuplicates(["id", "timestamp"])
    return rows.dropDuplicates(["id", "timestamp"])


def start_warehouse(
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    table: str | None = None,
    run_name: str | None = None,
    watermark: str | None = None,
    keys_in_table: bool = False,
    strict: bool = False,
    trigger: dict | None = None,
    name: str = "warehouse",
) -> StreamingQuery:
    """Append deduplicated labelled posts to the results table, replay-safe per batch.

    ``table`` is the table's name in the catalog, if it has one. With ``keys_in_table`` each
    micro-batch looks its keys up in the table instead of keeping them in the stream's
    state: the state then holds nothing, and a key of any age is still refused.
    """
    spark = records.sparkSession
    create_results_table(spark, table_path, table)
    prefix = run_name or default_run_name(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{prefix}-{batch_id:012d}"
        if keys_in_table and not has_load(spark, table_path, load_id):
            batch = unseen_results(batch, table_path)
        if not append_results(batch, table_path, load_id, table) and not keys_in_table:
            files.drain(batch)

    rows = labelled(records, strict) if keys_in_table else warehouse_rows(records, watermark, strict)
    return _writer(rows, name, checkpoint, trigger).foreachBatch(write_batch).start()


def start_connector_warehouse(
    records: DataFrame,
    target: str,
    checkpoint: str,
    *,
    format: str,
    options: Mapping[str, str],
    watermark: str | None = None,
    trigger: dict | None = None,
    name: str = "connector_warehouse",
) -> StreamingQuery:
    """Append deduplicated labelled posts to ``target`` through any Spark connector.

    ``format`` and ``options`` go to the connector unchanged. A refused write fails the
    query, and the batch is written after a restart. Connectors cannot tell a replayed
    batch from a new one, so rows arrive at least once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(*RESULT_COLUMNS).write.format(format).options(**options).mode("append").save(target)

    return _writer(warehouse_rows(records, watermark), name, checkpoint, trigger).foreachBatch(write_batch).start()
