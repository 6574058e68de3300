"""Fetched posts: newest-post rankings, sentiment, counts and the latest fetch.

A post may be fetched many times; its community, title, body and creation time
should be the same in every fetch, while score and comment counts change.
Queries about posts therefore keep one row per ``post_id`` first, taking each
attribute from the most recent fetch where it is not null, so a fetch that lost
a value does not hide it and the choice never depends on row order.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.messages import epoch_to_timestamp
from murmur.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, sentiment_label
from murmur.operators.ordering import global_positions


def distinct_posts(posts: DataFrame, *cols: str) -> DataFrame:
    """One row per ``post_id``; each column from the latest fetch where it is not null."""
    wanted = [c for c in cols if c != "post_id"]
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("fetched_at"))).alias(c) for c in wanted]
    return posts.groupBy("post_id").agg(*latest) if latest else posts.select("post_id").distinct()


def _newest_order():
    return [F.col("created_utc").desc_nulls_last(), F.col("post_id").asc()]


def newest_posts(posts: DataFrame, community: str | None, limit: int = 100) -> DataFrame:
    """The ``limit`` newest posts of one community (exact, case-sensitive match).

    The community filter reaches the Parquet scan; the top ``limit`` rows are
    taken with a bounded top-k rather than a full sort.
    """
    if community is None or not str(community).strip():
        raise ValueError("community name must be a non-empty string")
    if limit < 1:
        raise ValueError("limit must be at least 1")
    c = distinct_posts(posts.where(F.col("subreddit") == F.lit(community)), "title", "created_utc")
    top = c.orderBy(*_newest_order()).limit(limit)
    w = Window.orderBy(*_newest_order())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "post_id", "title", "created_utc"
    )


def newest_posts_per_community(posts: DataFrame, limit: int = 100) -> DataFrame:
    """Each community's ``limit`` newest distinct posts with their rank.

    The rank filter lets Spark keep each task's top ``limit`` per community
    before the shuffle, so a hot community sends at most ``limit`` rows per task.
    """
    c = distinct_posts(posts, "subreddit", "title", "created_utc")
    w = Window.partitionBy("subreddit").orderBy(*_newest_order())
    ranked = c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("subreddit", F.col("rank").cast("int"), "post_id", "title", "created_utc")


def post_created_at(posts: DataFrame) -> DataFrame:
    """Creation time of each post as a timestamp, fractions kept to the microsecond."""
    c = distinct_posts(posts, "created_utc")
    return c.select("post_id", "created_utc", epoch_to_timestamp("created_utc").alias("created_at"))


def _labelled(posts: DataFrame) -> DataFrame:
    """Add each body's label, null without a body: labels are cheaper to shuffle than bodies."""
    return posts.withColumn("label", F.when(F.col("body").isNotNull(), sentiment_label("body")))


def label_posts_by_id(posts: DataFrame) -> DataFrame:
    """Sentiment of each distinct post from its body; the title is ignored."""
    c = distinct_posts(_labelled(posts), "label")
    return c.select("post_id", F.coalesce("label", F.lit(NEUTRAL)).alias("sentiment"))


def sentiment_by_community(posts: DataFrame) -> DataFrame:
    """Per community: distinct posts by sentiment and the positive share."""
    c = distinct_posts(_labelled(posts), "subreddit", "label")
    c = c.select("subreddit", F.coalesce("label", F.lit(NEUTRAL)).alias("s"))
    g = c.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("s") == POSITIVE).alias("positive"),
        F.count_if(F.col("s") == NEGATIVE).alias("negative"),
        F.count_if(F.col("s") == NEUTRAL).alias("neutral"),
    )
    return g.withColumn("positive_share", (F.col("positive") / F.col("posts")).cast("double"))


def distinct_authors(posts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per community: exact distinct posts and an HyperLogLog++ estimate of distinct authors.

    The two are aggregated apart: together, Spark would shuffle one sketch per post.
    """
    exact = posts.groupBy("subreddit").agg(F.count_distinct("post_id").alias("posts"))
    authors = posts.groupBy(F.col("subreddit").alias("_community")).agg(
        F.approx_count_distinct("author", rsd).alias("authors_est")
    )
    joined = exact.join(authors, F.col("subreddit").eqNullSafe(F.col("_community")))
    return joined.select("subreddit", "posts", F.col("authors_est").cast("long"))


def latest_fetches(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: all columns of its most recent fetch."""
    cols = posts.columns
    g = posts.groupBy("post_id").agg(
        F.max_by(F.struct(*cols), F.col("fetched_at")).alias("_r")
    )
    return g.select([F.col(f"_r.{c}").alias(c) for c in cols])


def trend_points(posts: DataFrame) -> DataFrame:
    """Labelled points of distinct posts: ``created_utc`` and ``sentiment`` of the body."""
    c = distinct_posts(_labelled(posts), "created_utc", "label")
    return c.select("created_utc", F.coalesce("label", F.lit(NEUTRAL)).alias("sentiment"))


def sentiment_trend(points: DataFrame) -> DataFrame:
    """Sentiment points numbered 1, 2, ... in ascending time, null times last.

    The time column is ``created_utc`` (epoch seconds) when present, else
    ``timestamp``. Input without a time or a ``sentiment`` column gives no rows
    and a warning, as a chart with nothing to draw.
    """
    spark = points.sparkSession
    empty = spark.createDataFrame([], "point BIGINT, time TIMESTAMP, sentiment STRING")
    if "sentiment" not in points.columns:
        warnings.warn("sentiment trend: input has no 'sentiment' column", stacklevel=2)
        return empty
    if "created_utc" in points.columns:
        time = epoch_to_timestamp("created_utc")
    elif "timestamp" in points.columns:
        time = F.col("timestamp").cast("timestamp")
    else:
        warnings.warn("sentiment trend: input has no 'created_utc' or 'timestamp' column", stacklevel=2)
        return empty
    p = points.select(time.alias("time"), "sentiment")
    numbered = global_positions(p, [F.col("time").asc_nulls_last()], out="point")
    return numbered.select("point", "time", "sentiment")


# Reference SQL (DuckDB) for the per-post queries.

_LABEL_SQL = """CASE WHEN contains(lower(body), 'good') THEN 'positive'
            WHEN contains(lower(body), 'bad') THEN 'negative' ELSE 'neutral' END"""

# One row per post, each attribute from the latest fetch where it is not null.
_POSTS_CTE = """
WITH p AS (
  SELECT post_id,
         arg_max(subreddit, fetched_at) FILTER (WHERE subreddit IS NOT NULL) AS subreddit,
         arg_max(title, fetched_at) FILTER (WHERE title IS NOT NULL) AS title,
         arg_max(body, fetched_at) FILTER (WHERE body IS NOT NULL) AS body,
         arg_max(created_utc, fetched_at) FILTER (WHERE created_utc IS NOT NULL) AS created_utc
  FROM fetched_posts GROUP BY post_id)
"""

LABEL_FETCHED_POSTS_SQL = _POSTS_CTE + f"SELECT post_id, {_LABEL_SQL} AS sentiment FROM p"

POST_CREATED_AT_SQL = _POSTS_CTE + """
SELECT post_id, created_utc, make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS created_at FROM p
"""

SENTIMENT_BY_COMMUNITY_SQL = _POSTS_CTE + f"""
, q AS (SELECT subreddit, {_LABEL_SQL} AS s FROM p)
SELECT subreddit, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE s = 'positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE s = 'negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE s = 'neutral') AS BIGINT) AS neutral,
       count(*) FILTER (WHERE s = 'positive') / count(*) AS positive_share
FROM q GROUP BY subreddit
"""

NEWEST_POSTS_PER_COMMUNITY_SQL = _POSTS_CTE + """
, r AS (SELECT *, row_number() OVER (PARTITION BY subreddit
                                   ORDER BY created_utc DESC NULLS LAST, post_id ASC) AS rank FROM p)
SELECT subreddit, CAST(rank AS INTEGER) AS rank, post_id, title, created_utc FROM r WHERE rank <= 100
"""

NEWEST_POSTS_SQL = """
WITH f AS (SELECT * FROM fetched_posts WHERE subreddit = 'coinharbor_talk'),
p AS (SELECT post_id,
             arg_max(title, fetched_at) FILTER (WHERE title IS NOT NULL) AS title,
             arg_max(created_utc, fetched_at) FILTER (WHERE created_utc IS NOT NULL) AS created_utc
      FROM f GROUP BY post_id),
r AS (SELECT *, row_number() OVER (ORDER BY created_utc DESC NULLS LAST, post_id ASC) AS rank FROM p)
SELECT CAST(rank AS INTEGER) AS rank, post_id, title, created_utc FROM r WHERE rank <= 100
"""

FETCHED_POSTS_UPSERT_SQL = """
SELECT post_id, subreddit, title, body, author, created_utc, score, num_comments, url,
       fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM fetched_posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
"""

RESULTS_BATCH_INSERT_SQL = f"""
SELECT post_id AS id, subreddit, title, body, {_LABEL_SQL} AS sentiment,
       make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS timestamp
FROM fetched_posts
"""

KEYWORD_SENTIMENT_CUSTOM_SQL = """
SELECT post_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CASE WHEN contains(lower(title), 'moon') THEN 'positive'
            WHEN contains(lower(title), 'dump') THEN 'negative' ELSE 'neutral' END AS label
FROM fetched_posts
"""
