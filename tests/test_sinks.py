"""Topic publishing by logical key and the results table."""

import datetime as dt
import json

import pytest

from murmur.sinks import files
from murmur.sinks.topics import TopicConnector, Topics, post_message, price_update_message, publish_by_key

T0 = dt.datetime(2026, 2, 3, 4, 5, 6, 123456)


def test_posts_reach_only_configured_topics(spark, scratch, sf001):
    conn = TopicConnector(format="text", root=f"{scratch}/topics")
    posts = spark.read.parquet(f"{sf001}/fetched_posts.parquet").limit(50).select(post_message().alias("value"))
    with pytest.raises(ValueError, match="archive"):
        publish_by_key(posts, "archive", conn)
    assert not files.exists(spark, f"{scratch}/topics")
    topic = publish_by_key(posts, "main", conn)
    assert topic == Topics().resolve("main")
    assert conn.read(spark, topic).count() == 50


def test_post_message_keeps_nulls_and_microseconds(spark):
    rows = [("p1", "s", "t", None, 1770091506.123456)]
    df = spark.createDataFrame(rows, "post_id STRING, subreddit STRING, title STRING, body STRING, created_utc DOUBLE")
    msg = json.loads(df.select(post_message().alias("v")).first().v)
    assert msg == {"id": "p1", "subreddit": "s", "title": "t", "body": None, "timestamp": "2026-02-03T04:05:06.123456Z"}


def test_price_update_message_is_text_unchanged(spark):
    df = spark.createDataFrame([("price_update", "BTC ", " 30,000.50"), ("trade", None, None)], "event STRING, coin STRING, price STRING")
    msgs = [json.loads(r.v) for r in df.select(price_update_message().alias("v")).collect()]
    assert msgs == [{"event": "price_update", "coin": "BTC ", "price": " 30,000.50"}, {"event": "trade", "coin": None, "price": None}]


def test_kafka_paths_need_the_connector(spark):
    from murmur.streaming.source import TopicSource

    # The Kafka connector is not on this classpath: both paths stop at the data source lookup.
    source = TopicSource(options={"kafka.bootstrap.servers": "localhost:9092", "subscribe": "t"})
    with pytest.raises(Exception, match="(?i)kafka"):
        source.read_stream(spark)
    df = spark.createDataFrame([("{}",)], "value STRING")
    with pytest.raises(Exception, match="(?i)kafka"):
        TopicConnector(options={"kafka.bootstrap.servers": "localhost:9092"}).write(df, "t")


def _daily_feed(spark, days):
    """Made-up topic records: (day of arrival, post id, post time) each."""
    rows = []
    for n, (day, ident, at) in enumerate(days):
        value = json.dumps({"id": ident, "subreddit": "s", "title": "t", "body": "good", "timestamp": at}).encode()
        rows.append((n, dt.datetime(2026, 2, day, 12), value))
    return spark.createDataFrame(rows, "record_id BIGINT, kafka_ts TIMESTAMP, value BINARY")
