"""Jobs that load the warehouse's results table from landed topic records."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.session import fresh_dir, use_utc
from murmur.sinks.tables import append_results, create_results_table, has_load, unseen_results
from murmur.sources.tables import FEED_MESSAGES, read_table
from murmur.streaming.branches import labelled

LOADS_SCHEMA = "day DATE, records BIGINT, appended BIGINT, table_rows BIGINT"


def load_days(feed: DataFrame, path: str, name: str) -> DataFrame:
    """Load each day of ``feed`` (by broker time) into the results table ``name`` at ``path``.

    A load appends the labelled posts whose ``(id, timestamp)`` the table lacks and is
    visible under the table's name when it ends. Days that the table already holds are not
    loaded again, so a run that stopped can be repeated. Returns one row per day.
    """
    spark = feed.sparkSession
    create_results_table(spark, path, name)
    day = F.to_date("kafka_ts").alias("day")
    rows, before = [], spark.table(name).count()
    # A row per day reaches the driver.
    for date, records in feed.groupBy(day).agg(F.count(F.lit(1))).orderBy("day").collect():
        load_id = f"day-{date}"
        posts = labelled(feed.where(day == F.lit(date)))
        if not has_load(spark, path, load_id):
            posts = unseen_results(posts, path)
        append_results(posts, path, load_id, name)
        after = spark.table(name).count()
        rows.append((date, records, after - before, after))
        before = after
    return spark.createDataFrame(rows, LOADS_SCHEMA)


def results_table_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new results table filled day by day: what each load read, added and left in the table."""
    use_utc(spark)
    path = f"{fresh_dir(spark, 'results')}/table"
    name = f"results_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    return load_days(read_table(spark, tables_dir, FEED_MESSAGES), path, name)
