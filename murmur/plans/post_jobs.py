"""Jobs over posts fetched from community listings (``fetched_posts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.messages import epoch_to_timestamp
from murmur.functions.sentiment import custom_classifier, sentiment_label
from murmur.operators import posts
from murmur.session import fresh_dir, use_utc
from murmur.sinks.tables import append_results, create_results_table, merge_latest_fetches, read_results
from murmur.sinks.topics import TopicConnector, Topics, post_message, publish_by_key
from murmur.sources.tables import FETCHED_POSTS, read_table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, FETCHED_POSTS)


def distinct_authors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community: distinct posts and an approximate count of distinct authors."""
    return posts.distinct_authors(_posts(spark, tables_dir))


def newest_posts(spark: SparkSession, tables_dir: str, community: str = "coinharbor_talk", limit: int = 100) -> DataFrame:
    """The newest ``limit`` posts of one community."""
    return posts.newest_posts(_posts(spark, tables_dir), community, limit)


def newest_posts_per_community(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Every community's ``limit`` newest distinct posts with their rank."""
    return posts.newest_posts_per_community(_posts(spark, tables_dir), limit)


def post_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's epoch-second creation time as a timestamp."""
    return posts.post_created_at(_posts(spark, tables_dir))


def label_fetched_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword sentiment of each distinct post's body."""
    return posts.label_posts_by_id(_posts(spark, tables_dir))


def title_mood(title: str | None) -> str:
    """The classifier that this job supplies: hopes to the moon, fear of a dump."""
    words = (title or "").lower()
    if "moon" in words:
        return "positive"
    return "negative" if "dump" in words else "neutral"


def keyword_sentiment_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller-supplied Python classifier applied to titles, in Arrow batches."""
    classify = custom_classifier(title_mood)
    p = _posts(spark, tables_dir)
    return p.select("post_id", "fetched_at", classify("title").alias("label"))


def sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment points of distinct posts numbered in ascending time."""
    return posts.sentiment_trend(posts.trend_points(_posts(spark, tables_dir)))


def sentiment_by_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community: positive, negative and neutral distinct posts."""
    return posts.sentiment_by_community(_posts(spark, tables_dir))


def fetched_posts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge fetched posts into a new posts table keyed by ``post_id`` (newest fetch wins)."""
    table = fresh_dir(spark, "posts_table")
    return merge_latest_fetches(spark, table, _posts(spark, tables_dir))


def fetched_posts_publish(spark: SparkSession, tables_dir: str, key: str = "main") -> DataFrame:
    """Publish every fetched post as a post message to the topic of ``key``; read it back."""
    topic = Topics().resolve(key)
    connector = TopicConnector(format="text", root=fresh_dir(spark, "topics"))
    msgs = _posts(spark, tables_dir).select(post_message().alias("value"))
    publish_by_key(msgs, key, connector)
    return connector.read(spark, topic)


def results_rows(fetched: DataFrame) -> DataFrame:
    """Labelled result rows built from fetched posts, with the other columns as extra fields."""
    return fetched.select(
        F.col("post_id").alias("id"),
        "subreddit",
        "title",
        "body",
        sentiment_label("body").alias("sentiment"),
        epoch_to_timestamp("created_utc").alias("timestamp"),
        "author",
        "score",
        "num_comments",
        "url",
        "fetched_at",
        "created_utc",
    )


def results_batch_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert labelled rows into a new results table by field name; read the table back."""
    table = fresh_dir(spark, "results_table")
    create_results_table(spark, table)
    append_results(results_rows(_posts(spark, tables_dir)), table, "batch-insert-1")
    return read_results(spark, table)
