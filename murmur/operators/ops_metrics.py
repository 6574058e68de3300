"""Service metrics computed from the operations log.

The log has one row per operation (``op_id``) with its stage, resource, outcome,
duration and open-connection change; rows sharing an ``op_id`` are identical
repeats, so every metric first keeps one row per ``op_id``. The deduplication
shuffles only the columns a metric needs, and every
grouped metric then aggregates partially before its shuffle, so a hot stage or
resource does not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Default cumulative bucket upper bounds of a latency histogram, in seconds.
DEFAULT_LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf"))


def distinct_ops(ops: DataFrame, *cols: str) -> DataFrame:
    """One row per ``op_id`` with the requested columns.

    Rows sharing an ``op_id`` are identical copies, so a distinct over the
    projected columns keeps exactly one per ``op_id``; it runs as a hash
    aggregate with map-side combining, and only the projected columns shuffle.
    """
    keep = ["op_id", *[c for c in cols if c != "op_id"]]
    return ops.select(*keep).distinct()


def ops_counters(ops: DataFrame) -> DataFrame:
    """Messages processed, API calls and API errors (one row)."""
    d = distinct_ops(ops, "stage", "ok")
    return d.agg(
        F.count_if((F.col("stage") == "message") & (F.col("ok") == F.lit(True))).alias("messages_processed"),
        F.count_if(F.col("stage") == "api").alias("api_calls"),
        F.count_if((F.col("stage") == "api") & (F.col("ok") == F.lit(False))).alias("api_errors"),
    )


def latency_histogram(
    ops: DataFrame,
    stages: tuple[str, ...] = ("message", "write"),
    bounds: tuple[float, ...] = DEFAULT_LATENCY_BOUNDS,
) -> DataFrame:
    """Cumulative histogram per stage: one row per bound ``le``, with sum and count.

    A value equal to a bound falls in that bucket. Stages without observations
    give rows of zeros.
    """
    spark = ops.sparkSession
    obs = distinct_ops(ops, "stage", "seconds").where(
        F.col("stage").isin(list(stages)) & F.col("seconds").isNotNull()
    )
    per_stage = obs.groupBy("stage").agg(
        F.array(*[F.count_if(F.col("seconds") <= F.lit(b)) for b in bounds]).alias("cumulative"),
        F.sum("seconds").alias("sum_seconds"),
        F.count(F.lit(1)).alias("observations"),
    )
    wanted = spark.createDataFrame([(s,) for s in stages], "stage string")
    full = wanted.join(F.broadcast(per_stage), "stage", "left")
    les = F.array(*[F.lit(float(b)) for b in bounds])
    zeros = F.array(*[F.lit(0).cast("long") for _ in bounds])
    exploded = full.select(
        "stage",
        F.posexplode(F.arrays_zip(les.alias("le"), F.coalesce("cumulative", zeros).alias("cumulative"))).alias("i", "z"),
        F.coalesce("sum_seconds", F.lit(0.0)).alias("sum_seconds"),
        F.coalesce("observations", F.lit(0).cast("long")).alias("observations"),
    )
    return exploded.select(
        "stage",
        F.col("z.le").cast("double").alias("le"),
        F.col("z.cumulative").cast("long").alias("cumulative"),
        F.col("sum_seconds").cast("double").alias("sum_seconds"),
        F.col("observations").cast("long").alias("observations"),
    )


def active_connections(ops: DataFrame) -> DataFrame:
    """Open-connection gauge per resource that has any ``connect`` row."""
    d = distinct_ops(ops, "stage", "resource", "delta")
    return (
        d.groupBy("resource")
        .agg(
            F.sum("delta").cast("long").alias("open_connections"),
            F.count_if(F.col("stage") == "connect").alias("_connects"),
        )
        .where(F.col("_connects") > 0)
        .select("resource", "open_connections")
    )


def active_connections_hourly(ops: DataFrame) -> DataFrame:
    """Per resource and UTC hour: opened, closed and the gauge at the end of the hour."""
    d = distinct_ops(ops, "stage", "resource", "delta", "ts").where(F.col("stage") == "connect")
    hourly = d.groupBy("resource", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count_if(F.col("delta") == 1).alias("opened"),
        F.count_if(F.col("delta") == -1).alias("closed"),
        F.sum("delta").alias("_net"),
    )
    # One row per resource and hour: the window sorts hours, not operations.
    w = Window.partitionBy("resource").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.select(
        "resource",
        "hour_start",
        "opened",
        "closed",
        F.sum("_net").over(w).cast("long").alias("gauge_after"),
    )


def ops_error_rate_hourly(ops: DataFrame) -> DataFrame:
    """Per stage and UTC hour: operations, failures, unknown outcomes and failure rate."""
    d = distinct_ops(ops, "stage", "ok", "ts")
    g = d.groupBy("stage", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("ops"),
        F.count_if(F.col("ok") == F.lit(False)).alias("failures"),
        F.count_if(F.col("ok").isNull()).alias("unknown"),
    )
    known = F.col("ops") - F.col("unknown")
    return g.withColumn(
        "failure_rate", F.when(known > 0, F.col("failures") / known).cast("double")
    )


def latency_quantiles(ops: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of duration per stage and UTC day.

    ``percentile_approx`` keeps a mergeable summary per group, so no group is
    sorted in one task; the rank error is at most ``1 / accuracy`` of the group.
    """
    d = distinct_ops(ops, "stage", "seconds", "ts").where(F.col("seconds").isNotNull())
    g = d.groupBy("stage", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile_approx("seconds", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "stage",
        "day",
        "observations",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def slowest_operations(ops: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest operations of each stage, ties by ``op_id``.

    The rank filter lets Spark keep only the top ``k`` per stage in every task
    before the shuffle, so a large stage sends ``k`` rows per task.
    """
    d = distinct_ops(ops, "stage", "resource", "ts", "ok", "seconds").where(F.col("seconds").isNotNull())
    w = Window.partitionBy("stage").orderBy(F.col("seconds").desc(), F.col("op_id").asc())
    ranked = d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("stage", F.col("rank").cast("int"), "op_id", "resource", "ts", "ok", "seconds")


def resource_health_daily(ops: DataFrame) -> DataFrame:
    """Per resource and UTC day: operations, failures, mean and longest duration."""
    d = distinct_ops(ops, "resource", "ok", "seconds", "ts")
    return d.groupBy("resource", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("ops"),
        F.count_if(F.col("ok") == F.lit(False)).alias("failures"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def processed_per_minute(ops: DataFrame) -> DataFrame:
    """Successful message operations per UTC minute (batch form of the stream)."""
    d = distinct_ops(ops, "stage", "ok", "ts").where(
        (F.col("stage") == "message") & (F.col("ok") == F.lit(True))
    )
    return d.groupBy(F.date_trunc("minute", "ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("processed")
    )


# Reference SQL (DuckDB, tables as views under their names) for the metrics above.

OPS_COUNTERS_SQL = """
WITH ops AS (SELECT DISTINCT op_id, stage, ok FROM service_ops)
SELECT CAST(count(*) FILTER (WHERE stage = 'message' AND ok) AS BIGINT) AS messages_processed,
       CAST(count(*) FILTER (WHERE stage = 'api') AS BIGINT) AS api_calls,
       CAST(count(*) FILTER (WHERE stage = 'api' AND NOT ok) AS BIGINT) AS api_errors
FROM ops
"""

LATENCY_HISTOGRAM_SQL = """
WITH obs AS (SELECT DISTINCT op_id, stage, seconds FROM service_ops
             WHERE stage IN ('message', 'write') AND seconds IS NOT NULL),
stages AS (SELECT * FROM (VALUES ('message'), ('write')) s(stage)),
bounds AS (SELECT * FROM (VALUES (0.005), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5),
                                 (0.75), (1.0), (2.5), (5.0), (7.5), (10.0), ('Infinity'::DOUBLE)) b(le)),
totals AS (SELECT stage, sum(seconds) AS s, count(*) AS n FROM obs GROUP BY stage)
SELECT st.stage, CAST(b.le AS DOUBLE) AS le,
       CAST((SELECT count(*) FROM obs o WHERE o.stage = st.stage AND o.seconds <= b.le) AS BIGINT) AS cumulative,
       CAST(coalesce(t.s, 0) AS DOUBLE) AS sum_seconds, CAST(coalesce(t.n, 0) AS BIGINT) AS observations
FROM stages st CROSS JOIN bounds b LEFT JOIN totals t ON t.stage = st.stage
"""

ACTIVE_CONNECTIONS_SQL = """
WITH ops AS (SELECT DISTINCT op_id, stage, resource, delta FROM service_ops)
SELECT resource, CAST(sum(delta) AS BIGINT) AS open_connections
FROM ops GROUP BY resource HAVING count(*) FILTER (WHERE stage = 'connect') > 0
"""

ACTIVE_CONNECTIONS_HOURLY_SQL = """
WITH ops AS (SELECT DISTINCT op_id, resource, delta, ts FROM service_ops WHERE stage = 'connect'),
hourly AS (SELECT resource, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start,
                  count(*) FILTER (WHERE delta = 1) AS opened, count(*) FILTER (WHERE delta = -1) AS closed,
                  sum(delta) AS net
           FROM ops GROUP BY 1, 2)
SELECT resource, hour_start, CAST(opened AS BIGINT) AS opened, CAST(closed AS BIGINT) AS closed,
       CAST(sum(net) OVER (PARTITION BY resource ORDER BY hour_start) AS BIGINT) AS gauge_after
FROM hourly
"""

OPS_ERROR_RATE_HOURLY_SQL = """
WITH ops AS (SELECT DISTINCT op_id, stage, ok, ts FROM service_ops),
g AS (SELECT stage, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, count(*) AS ops,
             count(*) FILTER (WHERE ok = false) AS failures, count(*) FILTER (WHERE ok IS NULL) AS unknown
      FROM ops GROUP BY 1, 2)
SELECT stage, hour_start, CAST(ops AS BIGINT) AS ops, CAST(failures AS BIGINT) AS failures,
       CAST(unknown AS BIGINT) AS unknown,
       CASE WHEN ops - unknown > 0 THEN failures / (ops - unknown) END AS failure_rate
FROM g
"""

SLOW_OPERATIONS_TOP_SQL = """
WITH ops AS (SELECT DISTINCT op_id, stage, resource, ts, ok, seconds FROM service_ops WHERE seconds IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY stage ORDER BY seconds DESC, op_id ASC) AS rank FROM ops)
SELECT stage, CAST(rank AS INTEGER) AS rank, op_id, resource, ts AT TIME ZONE 'UTC' AS ts, ok, seconds
FROM r WHERE rank <= 10
"""

RESOURCE_HEALTH_DAILY_SQL = """
WITH ops AS (SELECT DISTINCT op_id, resource, ok, seconds, ts FROM service_ops)
SELECT resource, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS ops,
       CAST(count(*) FILTER (WHERE ok = false) AS BIGINT) AS failures,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM ops GROUP BY 1, 2
"""

THROUGHPUT_PER_MINUTE_SQL = """
WITH ops AS (SELECT DISTINCT op_id, stage, ok, ts FROM service_ops)
SELECT date_trunc('minute', ts AT TIME ZONE 'UTC') AS minute_start, CAST(count(*) AS BIGINT) AS processed
FROM ops WHERE stage = 'message' AND ok GROUP BY 1
"""
