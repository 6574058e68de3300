"""Batch operators over records landed from the main message topic.

Each record carries its topic position (``kafka_partition``, ``kafka_offset``),
broker time ``kafka_ts``, landing ``record_id`` and the message bytes ``value``.
A record landed twice appears as identical rows with one ``record_id``, so a
distinct over decoded fields keeps each record once.

Decoding runs map-side first and keeps only the small fields a report needs, so
deduplication and grouping shuffle those fields, never the message bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.messages import (
    decode_posts,
    has_json_id,
    is_price_update,
    json_kind,
    object_fields,
    object_keys,
    strict_json,
    with_envelope,
    with_parsed,
)
from murmur.functions.prices import price_number
from murmur.functions.sentiment import label_posts, sentiment_label
from murmur.operators.ordering import global_positions, running_total, stretch
from murmur.session import checkpoint_root

TOPIC_ORDER = ("kafka_ts", "kafka_partition", "kafka_offset")


def community(subreddit: str = "subreddit") -> Column:
    """Community name with case and outer white space ignored (null stays null)."""
    return F.lower(F.trim(F.col(subreddit)))


def partition_offsets(feed: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, missing offsets and time range."""
    g = feed.groupBy("kafka_partition").agg(
        F.count_distinct("kafka_offset").alias("records"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"),
    )
    return g.select(
        "kafka_partition",
        "records",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        "first_ts",
        "last_ts",
    )


def resent_messages(feed: DataFrame) -> DataFrame:
    """Messages sent more than once: equal non-empty bytes under several record ids.

    Records are grouped by the SHA-256 digest of their bytes, so the shuffle
    carries 32 bytes per record instead of the message itself.
    """
    f = feed.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        F.sha2("value", 256).alias("_digest"), "record_id", "kafka_ts"
    )
    g = f.groupBy("_digest").agg(
        F.count_distinct("record_id").alias("copies"),
        F.min("record_id").alias("first_record_id"),
        F.min("kafka_ts").alias("_first"),
        F.max("kafka_ts").alias("_last"),
    )
    span = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1_000_000.0)
    return g.where(F.col("copies") >= 2).select(
        "first_record_id", "copies", span.cast("double").alias("span_seconds")
    )


def decoded_feed(feed: DataFrame, *keep: str) -> DataFrame:
    """Decode every record as a post (the main job's decoding), keeping ``keep`` columns."""
    return decode_posts(feed, "value", keep=tuple(keep))


def strict_post_decode(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded posts with a rejection reason: malformed, bad_field, no_id or null (accepted).

    The ``keep`` columns of ``feed`` come first.
    """
    e = with_envelope(feed.select(*keep, "record_id", "value"))
    reason = (
        F.when(~F.col("is_object"), "malformed")
        .when(F.col("bad_timestamp"), "bad_field")
        .when(F.col("id").isNull(), "no_id")
    )
    return e.select(*keep, "record_id", "id", "subreddit", "title", "body", "timestamp", reason.alias("reason"), "value")


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Counts of junk, price updates, id-less posts, bad timestamps, late posts and repeats.

    Per-record checks are counted over all rows (repeats included). One pass over
    the decoded records yields every per-record count and the distinct post keys
    (a single distinct aggregate, so no row expansion); distinct record ids read
    one column; resent messages group SHA-256 digests of the bytes.
    """
    e = with_envelope(feed.select("record_id", "kafka_ts", "value"))
    price = F.col("is_object") & is_price_update("event_raw")
    post = F.col("is_object") & ~price
    late = post & (F.unix_micros("kafka_ts") - F.unix_micros("timestamp") > F.lit(3600 * 1_000_000))
    key = F.when(post & F.col("id").isNotNull(), F.struct("id", "timestamp"))
    metrics = {
        "records": F.count(F.lit(1)),
        "not_object": F.count_if(~F.col("is_object")),
        "price_updates": F.count_if(price),
        "posts": F.count_if(post),
        "posts_without_id": F.count_if(post & F.col("id").isNull()),
        "posts_bad_timestamp": F.count_if(post & F.col("bad_timestamp")),
        "posts_late": F.count_if(late),
        "distinct_post_keys": F.count_distinct(key),
    }
    counts = e.agg(*[agg.alias(name) for name, agg in metrics.items()])
    rows = counts.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("n")) for m in metrics])).alias("r")
    ).select("r.metric", "r.n")
    distinct_records = feed.select("record_id").agg(F.count_distinct("record_id").alias("n")).select(
        F.lit("distinct_records").alias("metric"), "n"
    )
    copies = (
        feed.where(F.col("value").isNotNull())
        .select(F.sha2("value", 256).alias("_digest"), "record_id")
        .groupBy("_digest")
        .agg(F.count_distinct("record_id").alias("_ids"))
    )
    resent = copies.agg(
        F.coalesce(F.sum(F.when(F.col("_ids") >= 2, F.col("_ids") - 1)), F.lit(0)).cast("long").alias("n")
    ).select(F.lit("resent").alias("metric"), "n")
    return rows.unionByName(distinct_records).unionByName(resent).select("metric", F.col("n").cast("long"))


def post_versions(feed: DataFrame) -> DataFrame:
    """Ids seen with more than one distinct (timestamp, body) pair.

    Bodies are compared by SHA-256 digest so the distinct aggregate shuffles 32
    bytes per body.
    """
    d = decoded_feed(feed, "kafka_ts").where(F.col("id").isNotNull())
    version = F.struct("timestamp", F.sha2(F.encode("body", "UTF-8"), 256).alias("b"))
    g = d.groupBy("id").agg(
        F.count_distinct(version).alias("versions"),
        F.count(F.lit(1)).alias("records"),
        F.min("kafka_ts").alias("first_seen"),
        F.max("kafka_ts").alias("last_seen"),
    )
    return g.where(F.col("versions") >= 2)


def late_post_report(feed: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per community and UTC day of arrival: posts, posts later than ``late_seconds``, worst delay."""
    d = (
        decoded_feed(feed, "record_id", "kafka_ts")
        .select("record_id", "kafka_ts", "subreddit", "timestamp")
        .distinct()
        .where(F.col("timestamp").isNotNull())
    )
    delay = (F.unix_micros("kafka_ts") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    d = d.select(community().alias("community"), F.to_date("kafka_ts").alias("day"), delay.alias("delay"))
    return d.groupBy("community", "day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("delay") > late_seconds).alias("late"),
        F.max("delay").cast("double").alias("max_delay_seconds"),
    )


def _posts_by_day(feed: DataFrame) -> DataFrame:
    d = decoded_feed(feed).where(
        F.col("id").isNotNull() & F.col("timestamp").isNotNull() & F.col("subreddit").isNotNull()
    )
    return d.select(community().alias("community"), F.to_date("timestamp").alias("day"), "id")


def community_activity_top(feed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` communities of each UTC post day with the most distinct posts."""
    g = _posts_by_day(feed).groupBy("day", "community").agg(F.count_distinct("id").alias("posts"))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("community").asc())
    r = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select("day", F.col("rank").cast("int"), "community", "posts")


def distinct_posts_daily(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC post day: records (exact) and an HyperLogLog++ estimate of distinct ids."""
    d = decoded_feed(feed).where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    return d.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("id", rsd).cast("long").alias("posts_est"),
    )


def top_communities(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Communities carrying at least ``share`` of post records, with their counts.

    Counting by community aggregates partially in every task, so the shuffle holds
    one row per community and task; the counts are therefore exact, which meets
    any approximation bound. The total is a scalar subquery, not a global window.
    """
    d = decoded_feed(feed).where(F.col("subreddit").isNotNull()).select(community().alias("community"))
    counts = d.groupBy("community").agg(F.count(F.lit(1)).alias("records_est"))
    total = d.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("records_est") >= F.lit(share) * total)


def batch_counts(feed: DataFrame) -> DataFrame:
    """Rows per landing micro-batch (``batch_id``) and the running total in batch order."""
    per = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    return running_total(per, "batch_id", "rows").select("batch_id", "rows", "running_total")


def message_kinds(feed: DataFrame) -> DataFrame:
    """Kind of each record's strict-JSON value and an object's sorted top-level keys."""
    v = feed.select("record_id", strict_json("value").alias("_v"))
    return v.select("record_id", json_kind("_v").alias("kind"), object_keys("_v").alias("keys"))


def feed_price_updates(feed: DataFrame) -> DataFrame:
    """Price-update objects in the post topic with their price read as a number."""
    v = with_parsed(feed.select("record_id", "kafka_ts", "value"), "_v", strict_json("value")).drop("value")
    obj = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    event = F.try_variant_get("_v", "$.event", "string")
    is_text = F.coalesce(F.schema_of_variant(F.try_variant_get("_v", "$.event", "variant")) == "STRING", F.lit(False))
    u = v.where(obj & is_text & is_price_update(event))
    price_text = F.try_variant_get("_v", "$.price", "string")
    return u.select(
        "record_id",
        "kafka_ts",
        F.try_variant_get("_v", "$.coin", "string").alias("coin"),
        price_text.alias("price_text"),
        price_number(price_text).alias("price"),
    )


def consumer_outcome(feed: DataFrame) -> DataFrame:
    """Consumer outcome of each record with the default handler, as column expressions.

    ``decode`` when the value is not valid UTF-8 holding one standard JSON
    document; ``handler`` when it is not an object with a non-null ``id``.
    """
    v = with_parsed(feed, "_v", strict_json("value"))
    reason = F.when(F.col("_v").isNull(), "decode").when(~has_json_id("_v"), "handler")
    return v.withColumn("reason", reason).drop("_v")


def dead_letter_summary(feed: DataFrame) -> DataFrame:
    """Dead-lettered records per reason and UTC day of arrival (each record once)."""
    o = consumer_outcome(feed.select("record_id", "kafka_ts", "value")).where(F.col("reason").isNotNull())
    d = o.select("record_id", "reason", F.to_date("kafka_ts").alias("day")).distinct()
    return d.groupBy("reason", "day").agg(F.count(F.lit(1)).alias("dead_letters"))


def numbered_records(feed: DataFrame, *cols: str) -> DataFrame:
    """Records numbered 1, 2, ... in topic order (broker time, partition, offset)."""
    return global_positions(feed.select(*TOPIC_ORDER, *cols), [F.col(c).asc() for c in TOPIC_ORDER])


def topic_snapshot(feed: DataFrame, start: int = 0, n: int = 100) -> DataFrame:
    """Records ``start + 1`` to ``start + n`` in topic order, one row per top-level field.

    An object gives one row per field with its value as JSON text; any other
    record (or an empty object) gives one row with null field and value. Only the
    records' places in the topic are sorted, not their values.
    """
    if start < 0 or n < 1:
        raise ValueError("start must be >= 0 and n >= 1")
    numbered = stretch(feed.select(*TOPIC_ORDER, "value"), list(TOPIC_ORDER), start + 1, start + n)
    v = numbered.select("position", object_fields(strict_json("value")).alias("_m"))
    x = v.select("position", F.explode_outer("_m").alias("field", "_val"))
    return x.select("position", "field", F.to_json("_val").alias("value_json"))


def refresh_rounds(feed: DataFrame, round_size: int = 500) -> DataFrame:
    """Dashboard rounds: consecutive ``round_size`` records in topic order, labelled.

    Each round's points are numbered by post time (nulls last); a final partial
    round is not shown. Rounds are independent, so each is ordered by its own
    window task of ``round_size`` rows. Records are decoded and labelled once, before
    anything is sorted, and only times, labels and positions move.
    """
    checkpoint_root(feed.sparkSession)
    labels = label_posts(decode_posts(feed, "value", keep=TOPIC_ORDER))
    labels = labels.select(*TOPIC_ORDER, "timestamp", "sentiment").checkpoint()
    full = labels.count() // round_size * round_size
    d = numbered_records(labels, "timestamp", "sentiment").where(F.col("position") <= full)
    d = d.withColumn("round", F.floor((F.col("position") - 1) / round_size).cast("long"))
    w = Window.partitionBy("round").orderBy(F.col("timestamp").asc_nulls_last(), F.col("position"))
    return d.select(
        "round",
        F.row_number().over(w).cast("int").alias("point"),
        F.col("timestamp").alias("time"),
        "sentiment",
    )


# Reference SQL (DuckDB) for the record-level reports that need no JSON decoding.

PARTITION_OFFSETS_SQL = """
SELECT kafka_partition, CAST(count(DISTINCT kafka_offset) AS BIGINT) AS records,
       min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       CAST(max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS BIGINT) AS missing,
       min(kafka_ts) AT TIME ZONE 'UTC' AS first_ts, max(kafka_ts) AT TIME ZONE 'UTC' AS last_ts
FROM feed_messages GROUP BY kafka_partition
"""

RESENT_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT record_id, value, kafka_ts FROM feed_messages
           WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT min(record_id) AS first_record_id, CAST(count(DISTINCT record_id) AS BIGINT) AS copies,
       (epoch_us(max(kafka_ts)) - epoch_us(min(kafka_ts))) / 1000000.0 AS span_seconds
FROM r GROUP BY value HAVING count(DISTINCT record_id) >= 2
"""

BATCH_COUNTS_SQL = """
WITH b AS (SELECT batch_id, count(*) AS rows FROM feed_messages GROUP BY batch_id)
SELECT batch_id, CAST(rows AS BIGINT) AS rows,
       CAST(sum(rows) OVER (ORDER BY batch_id) AS BIGINT) AS running_total
FROM b
"""

WRITE_BUDGET_SQL = """
WITH b AS (SELECT batch_id, count(*) AS rows FROM feed_messages GROUP BY batch_id),
t AS (SELECT batch_id, rows, sum(rows) OVER (ORDER BY batch_id) AS total_after FROM b)
SELECT batch_id, CAST(rows AS BIGINT) AS rows, CAST(total_after AS BIGINT) AS total_after
FROM t WHERE total_after < 100
"""

_STRICT_JSON_CTE = """
WITH t AS (SELECT record_id, kafka_ts, value, TRY(decode(value)) AS txt FROM feed_messages),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND txt <> '' AND json_valid(txt) THEN txt END AS js FROM t),
o AS (SELECT *, CASE WHEN js IS NULL THEN 'decode'
                     WHEN json_type(js) = 'OBJECT' AND coalesce(json_type(js, '$.id'), 'NULL') <> 'NULL' THEN NULL
                     ELSE 'handler' END AS reason
      FROM j)
"""

MESSAGE_KINDS_SQL = _STRICT_JSON_CTE + """
SELECT record_id,
       CASE WHEN js IS NULL THEN 'invalid'
            WHEN json_type(js) = 'OBJECT' THEN 'object' WHEN json_type(js) = 'ARRAY' THEN 'array'
            WHEN json_type(js) = 'VARCHAR' THEN 'string' WHEN json_type(js) = 'BOOLEAN' THEN 'boolean'
            WHEN json_type(js) = 'NULL' THEN 'null' ELSE 'number' END AS kind,
       CASE WHEN json_type(js) = 'OBJECT' THEN list_sort(json_keys(js)) ELSE [] END AS keys
FROM j
"""

FEED_PRICE_UPDATES_SQL = _STRICT_JSON_CTE + r"""
, u AS (SELECT record_id, kafka_ts, json_extract_string(js, '$.coin') AS coin,
               json_extract_string(js, '$.price') AS price_text
        FROM j
        WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.event') = 'VARCHAR'
          AND lower(trim(json_extract_string(js, '$.event'))) = 'price_update'),
p AS (SELECT *, replace(trim(price_text), ',', '') AS cleaned FROM u),
v AS (SELECT *, CASE WHEN regexp_full_match(cleaned, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(cleaned AS DOUBLE) END AS num FROM p)
SELECT record_id, kafka_ts AT TIME ZONE 'UTC' AS kafka_ts, coin, price_text,
       CASE WHEN isfinite(num) AND num > 0 THEN num END AS price
FROM v
"""

DEAD_LETTER_SUMMARY_SQL = _STRICT_JSON_CTE + """
SELECT reason, CAST(kafka_ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(DISTINCT record_id) AS BIGINT) AS dead_letters
FROM o WHERE reason IS NOT NULL GROUP BY 1, 2
"""

CONSUMER_DEAD_LETTER_SQL = _STRICT_JSON_CTE + """
SELECT record_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'dead_letter' END AS outcome, reason, value
FROM o
"""

# Posts decoded from double-quoted JSON objects; single-quoted objects carry no
# timestamp in the landed data, so reports on posts with a timestamp can use it.
TIMED_POSTS_CTE = """
WITH t AS (SELECT record_id, kafka_ts, kafka_partition, kafka_offset, TRY(decode(value)) AS txt FROM feed_messages),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND txt <> '' AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                     THEN txt END AS js FROM t),
posts AS (
  SELECT record_id, kafka_ts, kafka_partition, kafka_offset,
         json_extract_string(js, '$.id') AS id,
         json_extract_string(js, '$.body') AS body,
         json_extract_string(js, '$.subreddit') AS subreddit,
         CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR'
                   AND regexp_matches(json_extract_string(js, '$.timestamp'), '^[0-9]')
              THEN TRY_CAST(json_extract_string(js, '$.timestamp') AS TIMESTAMPTZ)
              WHEN json_type(js, '$.timestamp') IN ('UBIGINT', 'BIGINT')
              THEN to_timestamp(CAST(json_extract(js, '$.timestamp') AS BIGINT))
         END AS ts
  FROM j)
"""

LATE_POST_REPORT_SQL = TIMED_POSTS_CTE + """
, d AS (SELECT DISTINCT record_id, kafka_ts, subreddit, ts FROM posts WHERE ts IS NOT NULL)
SELECT lower(trim(subreddit)) AS community, CAST(kafka_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE epoch_us(kafka_ts) - epoch_us(ts) > 3600000000) AS BIGINT) AS late,
       max((epoch_us(kafka_ts) - epoch_us(ts)) / 1000000.0) AS max_delay_seconds
FROM d GROUP BY 1, 2
"""

COMMUNITY_ACTIVITY_TOP_SQL = TIMED_POSTS_CTE + """
, p AS (SELECT lower(trim(subreddit)) AS community, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, id FROM posts
        WHERE id IS NOT NULL AND ts IS NOT NULL AND subreddit IS NOT NULL),
g AS (SELECT day, community, count(DISTINCT id) AS posts FROM p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, community ASC) AS rank FROM g)
SELECT day, CAST(rank AS INTEGER) AS rank, community, CAST(posts AS BIGINT) AS posts FROM r WHERE rank <= 20
"""


def latest_posts(feed: DataFrame, *fields: Column) -> DataFrame:
    """Distinct posts by ``id`` and ``timestamp``, each with ``fields`` of its latest version
    (greatest broker time, then partition, then offset)."""
    posts = decoded_feed(feed, "kafka_ts", "kafka_partition", "kafka_offset").where(
        F.col("id").isNotNull() & F.col("timestamp").isNotNull()
    )
    version = F.max_by(F.struct(*fields), F.struct("kafka_ts", "kafka_partition", "kafka_offset"))
    return posts.groupBy("id", "timestamp").agg(version.alias("_v")).select("id", "timestamp", "_v.*")


def community_sentiment_hourly(feed: DataFrame) -> DataFrame:
    """Batch form of the streaming count: distinct posts per community, post hour and
    sentiment, each post counted by its latest version. Useful for backfills and to check the stream."""
    latest = latest_posts(feed, community().alias("community"), sentiment_label("body").alias("sentiment"))
    return latest.groupBy("community", F.date_trunc("hour", "timestamp").alias("hour_start"), "sentiment").agg(
        F.count(F.lit(1)).alias("posts")
    )


RAW_ARCHIVE_PARTITIONED_SQL = TIMED_POSTS_CTE + """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS records FROM posts GROUP BY 1
"""
