"""Topics: logical keys, connectors and publishing.

A topic is addressed by a logical key (``main``, ``results``, ``dlq``) that
resolves to a configured name; an unknown key is an error raised before anything
is written. A connector says where topics live: a Kafka cluster (``format
"kafka"`` plus ``kafka.*`` options), or a folder with one sub-folder per topic
holding text files of one message per line, for stacks without a broker.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.messages import PUBLISH_TIMESTAMP_FORMAT, encode_json, epoch_to_timestamp

# Default topic names of the three logical keys.
DEFAULT_TOPICS = {
    "main": "cryptocurrency_events",
    "results": "sentiment_analysis_results",
    "dlq": "dead_letter_queue",
}


@dataclass(frozen=True)
class Topics:
    """Mapping of logical topic keys to topic names."""

    names: Mapping[str, str] = field(default_factory=lambda: dict(DEFAULT_TOPICS))

    def resolve(self, key: str) -> str:
        if key not in self.names:
            known = ", ".join(sorted(self.names))
            raise ValueError(f"unknown topic key {key!r}; configured keys: {known}")
        return self.names[key]


@dataclass(frozen=True)
class TopicConnector:
    """Where topics are stored: Kafka, or a folder of per-topic text files."""

    format: str = "kafka"
    options: Mapping[str, str] = field(default_factory=dict)
    root: str | None = None

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"

    def topic_path(self, topic: str) -> str:
        if self.root is None:
            raise ValueError("a file-based topic connector needs a root folder")
        return f"{self.root.rstrip('/')}/{topic}"

    def write(self, messages: DataFrame, topic: str) -> None:
        """Append ``messages`` (a ``value`` column) to ``topic`` as a batch."""
        if self.is_kafka:
            (
                messages.select(F.lit(topic).alias("topic"), F.col("value").cast("string").alias("value"))
                .write.format("kafka")
                .options(**self.options)
                .save()
            )
        else:
            messages.select(F.col("value").cast("string").alias("value")).write.mode("append").options(
                **self.options
            ).text(self.topic_path(topic))

    def write_stream(self, messages: DataFrame, topic: str, checkpoint: str, *, trigger: dict | None = None, name: str | None = None):
        """Start a streaming append of ``messages`` (a ``value`` column) to ``topic``."""
        w = messages.select(F.col("value").cast("string").alias("value")).writeStream.outputMode("append")
        w = w.option("checkpointLocation", checkpoint).options(**self.options)
        if name:
            w = w.queryName(name)
        if trigger:
            w = w.trigger(**trigger)
        if self.is_kafka:
            return w.format("kafka").option("topic", topic).start()
        return w.format("text").option("path", self.topic_path(topic)).start()

    def read_stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read a topic from its start as a stream of ``value`` texts."""
        if self.is_kafka:
            r = spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**self.options)
            return r.option("subscribe", topic).load().select(F.col("value").cast("string").alias("value"))
        return spark.readStream.text(self.topic_path(topic))

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read a topic back as a batch of ``(topic, value)`` rows."""
        if self.is_kafka:
            df = spark.read.format("kafka").options(**self.options).option("subscribe", topic).load()
            return df.select("topic", F.col("value").cast("string").alias("value"))
        df = spark.read.text(self.topic_path(topic))
        return df.select(F.lit(topic).alias("topic"), "value")


def publish_by_key(messages: DataFrame, key: str, connector: TopicConnector, topics: Topics | None = None) -> str:
    """Resolve ``key`` to its topic, then append the ``value`` column to it.

    The key is resolved before any work starts, so an unknown key writes nothing.
    Returns the topic name. Write errors reach the caller.
    """
    topic = (topics or Topics()).resolve(key)
    connector.write(messages, topic)
    return topic


def post_message() -> Column:
    """A fetched post as a post message: nulls kept, time as microsecond ISO-8601 UTC text."""
    return encode_json(
        F.col("post_id").alias("id"),
        "subreddit",
        "title",
        "body",
        epoch_to_timestamp("created_utc").alias("timestamp"),
        keep_nulls=True,
        timestamp_format=PUBLISH_TIMESTAMP_FORMAT,
    )


def price_update_message() -> Column:
    """A price tick as a price-update message with its stored text unchanged (nulls kept)."""
    return encode_json("event", "coin", "price", keep_nulls=True)


def dead_letter_message() -> Column:
    """A dead letter as JSON: its record, reason and error, and its original bytes in base64."""
    return F.to_json(F.struct("record_id", "reason", "error", F.base64("value").alias("value_base64")))


def read_dead_letters(spark: SparkSession, connector: TopicConnector, topics: Topics | None = None) -> DataFrame:
    """The dead-letter topic as rows (``record_id``, ``reason``, ``value``, ``error``)."""
    return parse_dead_letters(connector.read(spark, (topics or Topics()).resolve("dlq")))


def parse_dead_letters(letters: DataFrame) -> DataFrame:
    """What :func:`dead_letter_message` wrote, as rows again."""
    fields = F.from_json("value", "record_id BIGINT, reason STRING, error STRING, value_base64 STRING")
    return letters.select(fields.alias("m")).select("m.record_id", "m.reason", F.unbase64("m.value_base64").alias("value"), "m.error")
