"""Publishing to every topic, then checking what the topics hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.messages import POST_SCHEMA, decode_posts, epoch_to_timestamp, has_json_id, strict_json
from murmur.functions.sentiment import label_posts
from murmur.operators.delivery_audit import compare_deliveries
from murmur.operators.handlers import apply_handler, dead_letters
from murmur.session import fresh_dir, use_utc
from murmur.sinks.topics import (
    TopicConnector, Topics, dead_letter_message, post_message, price_update_message, publish_by_key, read_dead_letters,
)
from murmur.sources.tables import FEED_MESSAGES, FETCHED_POSTS, PRICE_TICKS, read_table
from murmur.streaming.branches import results_messages

POST = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POST_SCHEMA)
PRICE = "event STRING, coin STRING, price STRING"


def publish_roundtrip_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish posts, prices, labelled records and dead letters; compare the topics with them."""
    use_utc(spark)
    feed, fetched, ticks = (read_table(spark, tables_dir, t) for t in (FEED_MESSAGES, FETCHED_POSTS, PRICE_TICKS))
    topics = TopicConnector(format="text", root=fresh_dir(spark, "topics"))
    publish_by_key(fetched.select(post_message().alias("value")), "main", topics)
    publish_by_key(ticks.select(price_update_message().alias("value")), "main", topics)
    publish_by_key(results_messages(feed), "results", topics)
    publish_by_key(dead_letters(apply_handler(feed)).select(dead_letter_message().alias("value")), "dlq", topics)

    def read(key: str, schema: str) -> DataFrame:
        messages = topics.read(spark, Topics().resolve(key))
        return messages.select(F.inline(F.array(F.from_json("value", schema, {"timeZone": "UTC"}))))

    main = read("main", f"{POST}, {PRICE}")
    created = epoch_to_timestamp("created_utc").alias("timestamp")
    refused = ~F.coalesce(has_json_id(strict_json()), F.lit(False))
    checks = [
        ("main", FETCHED_POSTS, fetched.select(F.col("post_id").alias("id"), "subreddit", "title", "body", created), main.where("event IS NULL")),
        ("main", PRICE_TICKS, ticks.select("event", "coin", F.col("price").cast("string")), main.where("event IS NOT NULL")),
        ("results", FEED_MESSAGES, label_posts(decode_posts(feed)), read("results", f"{POST}, sentiment STRING")),
        ("dlq", FEED_MESSAGES, feed.where(refused).select("record_id", "value"), read_dead_letters(spark, topics)),
    ]
    reports = [
        compare_deliveries(source, found).select(F.lit(key).alias("topic_key"), F.lit(table).alias("source"), "*")
        for key, table, source, found in checks
    ]
    return reduce(DataFrame.unionByName, reports)
