"""Jobs over the landed main-topic records (``feed_messages``).

Every job takes the session and the folder holding the landed tables and returns
a DataFrame; jobs that deliver somewhere (a topic, a table) write under the
shared work folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.messages import POST_FIELDS
from murmur.functions.sentiment import label_posts
from murmur.operators import feed
from murmur.operators.handlers import apply_handler, dead_letters, require_post_id
from murmur.operators.wide_table import describe_wide_table, land_wide_table
from murmur.session import fresh_dir, use_utc
from murmur.sinks.topics import TopicConnector, Topics, dead_letter_message
from murmur.sources.tables import FEED_MESSAGES, read_table
from murmur.streaming.budget import DEFAULT_WRITE_LIMIT, budget_admissions


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, FEED_MESSAGES)


def partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offsets seen, gaps and time range (checks a resumed reader)."""
    return feed.partition_offsets(_feed(spark, tables_dir))


def resent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the producer sent more than once (same bytes, several record ids)."""
    return feed.resent_messages(_feed(spark, tables_dir))


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of junk, price updates, id-less posts, bad timestamps, late posts and repeats."""
    return feed.feed_quality_report(_feed(spark, tables_dir))


def post_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts edited or reposted: ids with several distinct (timestamp, body) versions."""
    return feed.post_versions(_feed(spark, tables_dir))


def late_post_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community and day of arrival: posts arriving over an hour late and the worst delay."""
    return feed.late_post_report(_feed(spark, tables_dir))


def community_activity_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty communities of each day with the most distinct posts."""
    return feed.community_activity_top(_feed(spark, tables_dir))


def distinct_posts_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and an approximate distinct post count per day of posting."""
    return feed.distinct_posts_daily(_feed(spark, tables_dir))


def top_communities_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities carrying at least one percent of post records."""
    return feed.top_communities(_feed(spark, tables_dir))


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per landing micro-batch and the running total."""
    return feed.batch_counts(_feed(spark, tables_dir))


def message_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind and top-level field names of every record's strict-JSON value."""
    return feed.message_kinds(_feed(spark, tables_dir))


def feed_price_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price updates mixed into the post topic, with their price as a number."""
    return feed.feed_price_updates(_feed(spark, tables_dir))


def topic_snapshot(spark: SparkSession, tables_dir: str, start: int = 0, n: int = 100) -> DataFrame:
    """The next ``n`` records after position ``start``, one row per top-level field."""
    return feed.topic_snapshot(_feed(spark, tables_dir), start, n)


def topic_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic landed as a wide table with a column per field; returns a row for each column."""
    return describe_wide_table(land_wide_table(_feed(spark, tables_dir), f"{fresh_dir(spark, 'wide-table')}/table"))


def strict_post_decode(spark: SparkSession, tables_dir: str, *, publish: bool = True) -> DataFrame:
    """Strict decoding with a rejection reason.

    Rejected records go to the dead-letter topic with their original bytes and
    reason; accepted posts continue to labelling and are written as a table of
    labelled posts. The decoded table is written once under the work folder and
    every consumer reads that copy, so decoding runs once.
    """
    out = fresh_dir(spark, "strict_decode")
    feed.strict_post_decode(_feed(spark, tables_dir)).write.parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    accepted = decoded.where(F.col("reason").isNull()).select("record_id", *POST_FIELDS)
    label_posts(accepted).write.parquet(f"{out}/accepted_labelled")
    if publish:
        rejected = decoded.where(F.col("reason").isNotNull()).select(
            F.to_json(
                F.struct("record_id", "reason", F.base64("value").alias("value_base64"))
            ).alias("value")
        )
        connector = TopicConnector(format="text", root=f"{out}/topics")
        connector.write(rejected, Topics().resolve("dlq"))
    return decoded.drop("value")


def consumer_dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call the handler on every record; deliver failures to the dead-letter topic.

    Outcomes are written once before being split into accepted rows and dead
    letters, so the handler runs once per record even if both are consumed.
    """
    out = fresh_dir(spark, "consumer")
    outcomes = apply_handler(_feed(spark, tables_dir).select("record_id", "value"), require_post_id)
    outcomes.write.parquet(f"{out}/outcomes")
    stored = spark.read.parquet(f"{out}/outcomes")
    letters = dead_letters(stored).select(dead_letter_message().alias("value"))
    TopicConnector(format="text", root=f"{out}/topics").write(letters, Topics().resolve("dlq"))
    return stored.select("record_id", "outcome", "reason", "value")


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-lettered records per reason and day."""
    return feed.dead_letter_summary(_feed(spark, tables_dir))


def trend_refresh(spark: SparkSession, tables_dir: str, round_size: int = 500) -> DataFrame:
    """Dashboard rounds of ``round_size`` records with their sentiment points in time order."""
    return feed.refresh_rounds(_feed(spark, tables_dir), round_size)


def write_budget(spark: SparkSession, tables_dir: str, limit: int = DEFAULT_WRITE_LIMIT) -> DataFrame:
    """Landing batches the archive's write budget admits, with rows and running total."""
    return budget_admissions(_feed(spark, tables_dir), limit)
