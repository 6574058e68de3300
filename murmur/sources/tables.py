"""Landed tables: one Parquet dataset per table name inside a folder.

Reads are lazy and column-pruned by Catalyst: callers select only what they
need, so the Parquet scan reads only those columns and receives their filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_MESSAGES = "feed_messages"
FETCHED_POSTS = "fetched_posts"
PRICE_TICKS = "price_ticks"
EXCHANGE_PAYLOADS = "exchange_payloads"
SERVICE_OPS = "service_ops"
TRAINING_HISTORY = "training_history"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table by name from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
