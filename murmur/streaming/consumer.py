"""The continuous consumer: a handler sees every record, failures become dead letters.

Failures go to the dead-letter topic as they occur, with their original bytes. A restart
on the same checkpoint goes on where the consumer stopped; topics kept as files hold each
dead letter once, Kafka topics at least once.

A replay goes through the dead letters again and returns those that a more tolerant
reading accepts to the main topic: single-quoted JSON, and price updates, which have no id.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.functions.messages import is_price_update, value_text, with_envelope
from murmur.operators.handlers import apply_handler, dead_letters, require_post_id
from murmur.sinks.topics import TopicConnector, Topics, dead_letter_message, parse_dead_letters, read_dead_letters


def start_consumer(
    records: DataFrame,
    connector: TopicConnector,
    checkpoint: str,
    handler: Callable[[Any], Any] = require_post_id,
    *,
    topics: Topics | None = None,
    trigger: dict | None = None,
    name: str = "consumer",
) -> StreamingQuery:
    """Call ``handler`` on every record of a stream; see the module docstring."""
    topic = (topics or Topics()).resolve("dlq")
    letters = dead_letters(apply_handler(records, handler)).select(dead_letter_message().alias("value"))
    return connector.write_stream(letters, topic, checkpoint, trigger=trigger, name=name)


def replay_outcomes(letters: DataFrame) -> DataFrame:
    """Each dead letter once, with its ``outcome``: ``recovered`` or ``kept``."""
    read = with_envelope(letters.dropDuplicates(["record_id"]))
    wanted = F.col("id").isNotNull() | is_price_update("event_raw")
    readable = F.coalesce(F.is_valid_utf8(value_text()), F.lit(False)) & F.col("is_object")
    return read.select("record_id", "reason", F.when(readable & wanted, "recovered").otherwise("kept").alias("outcome"), "value")


def start_replay(
    spark: SparkSession,
    connector: TopicConnector,
    checkpoint: str,
    *,
    topics: Topics | None = None,
    trigger: dict | None = None,
    name: str = "replay",
) -> StreamingQuery:
    """Publish recovered dead letters to the main topic as standard JSON.

    The dead-letter topic stays as it is. The checkpoint remembers which letters were
    replayed, so replaying again publishes only what is new.
    """
    names = topics or Topics()
    letters = parse_dead_letters(connector.read_stream(spark, names.resolve("dlq")))
    recovered = replay_outcomes(letters).where("outcome = 'recovered'")
    standard = F.to_json(F.from_json(value_text(), "variant"))
    return connector.write_stream(recovered.select(standard.alias("value")), names.resolve("main"), checkpoint, trigger=trigger, name=name)


def replay_report(spark: SparkSession, connector: TopicConnector, topics: Topics | None = None) -> DataFrame:
    """What a replay makes of each letter in the dead-letter topic."""
    return replay_outcomes(read_dead_letters(spark, connector, topics)).drop("value")
