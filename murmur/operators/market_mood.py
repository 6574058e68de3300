"""Posts beside the market: hourly prices and sentiment, and how prices moved after each word."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.operators.feed import TIMED_POSTS_CTE, community_sentiment_hourly, latest_posts
from murmur.operators.prices import CLEAN_TICKS_CTE, clean_ticks, valid_ticks


def hourly_prices_and_mood(ticks: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per coin and UTC hour with a clean tick.

    Both sides are aggregated to hours before they meet. Posts count by their latest
    version, over all communities; an hour without posts has zeros.
    """
    at = F.struct("ts", "tick_id")
    candles = clean_ticks(ticks).groupBy("coin", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.min_by("price", at).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", at).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )
    mood = community_sentiment_hourly(feed).groupBy("hour_start").agg(
        F.sum("posts").alias("posts"),
        *[F.sum(F.when(F.col("sentiment") == label, F.col("posts"))).alias(label) for label in ("positive", "negative")],
    )
    return candles.join(mood, "hour_start", "left").select(
        "coin", "hour_start", "open", "high", "low", "close", "ticks",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("posts", "positive", "negative")],
    )


#: A word is a longest run of letters and digits of any script.
WORD = r"[\p{L}\p{Nd}]+"


def market_moves(ticks: DataFrame) -> DataFrame:
    """How the market moved in the hour after each hour: the mean log return in percent of the coins priced in both."""
    hour = F.date_trunc("hour", "ts").alias("hour_start")
    closes = valid_ticks(ticks).groupBy("coin", hour).agg(F.max_by("price", F.struct("ts", "tick_id")).alias("close"))
    by_hour = Window.partitionBy("coin").orderBy("hour_start")
    following = F.lead(F.struct("hour_start", "close")).over(by_hour)
    pairs = closes.withColumn("_next", following).where(
        F.col("_next.hour_start") == F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    )
    return pairs.groupBy("hour_start").agg(F.avg(100 * F.log(F.col("_next.close") / F.col("close"))).alias("move"))


def word_reactions(ticks: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per word of posts: how many had it, in how many hours, and the mean move after them.

    Posts count by their latest version, and only when the move after their hour is known.
    Words are counted by hour before they meet the moves, so a word that most posts have
    sends one row per hour and task.
    """
    found = F.transform(F.regexp_extract_all("body", F.lit(WORD), F.lit(0)), F.lower)
    words = latest_posts(feed, F.col("body")).select(
        F.date_trunc("hour", "timestamp").alias("hour_start"), F.explode(F.array_distinct(found)).alias("word")
    )
    hourly = words.groupBy("word", "hour_start").agg(F.count(F.lit(1)).alias("n"))
    return hourly.join(market_moves(ticks), "hour_start").groupBy("word").agg(
        F.sum("n").alias("posts"),
        F.count(F.lit(1)).alias("hours"),
        (F.sum(F.col("n") * F.col("move")) / F.sum("n")).alias("mean_move"),
    )


#: Reference SQL (DuckDB) for ``hourly_prices_and_mood``.
PRICE_SENTIMENT_HOURLY_SQL = f"""
WITH candles AS ({CLEAN_TICKS_CTE}
  SELECT coin, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, tick_id) AS close, count(*) AS ticks
  FROM clean GROUP BY 1, 2),
latest AS ({TIMED_POSTS_CTE}
  SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, lower(coalesce(body, '')) AS body
  FROM posts WHERE id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1),
mood AS (SELECT hour_start, count(*) AS posts, count(*) FILTER (WHERE contains(body, 'good')) AS positive,
                count(*) FILTER (WHERE contains(body, 'bad') AND NOT contains(body, 'good')) AS negative
         FROM latest GROUP BY 1)
SELECT coin, hour_start, open, high, low, close, ticks, coalesce(posts, 0) AS posts,
       coalesce(positive, 0) AS positive, coalesce(negative, 0) AS negative
FROM candles LEFT JOIN mood USING (hour_start)
"""

#: Reference SQL (DuckDB) for ``word_reactions``. DuckDB lower-cases a dotted capital I to a plain
#: i, Unicode's full rules to an i with a combining dot.
WORD_REACTIONS_SQL = rf"""
WITH closes AS ({CLEAN_TICKS_CTE}
  SELECT coin, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, last(price ORDER BY ts, tick_id) AS close
  FROM clean GROUP BY 1, 2),
moves AS (SELECT a.hour_start, avg(100 * ln(b.close / a.close)) AS move
          FROM closes a JOIN closes b ON b.coin = a.coin AND b.hour_start = a.hour_start + INTERVAL 1 HOUR GROUP BY 1),
latest AS ({TIMED_POSTS_CTE}
  SELECT id, ts, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, body
  FROM posts WHERE id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1),
words AS (SELECT DISTINCT id, ts, hour_start, lower(replace(unnest(regexp_extract_all(body, '{WORD}')), 'İ', 'i' || chr(775))) AS word
          FROM latest)
SELECT word, count(*) AS posts, count(DISTINCT hour_start) AS hours, avg(move) AS mean_move
FROM words JOIN moves USING (hour_start) GROUP BY word
"""
