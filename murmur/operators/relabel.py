"""Replacing the sentiment classifier: new labels for archived posts, and what they change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.sentiment import NEGATIVE, NEGATIVE_KEYWORD, NEUTRAL, POSITIVE, POSITIVE_KEYWORD, label_posts
from murmur.sinks.tables import append_results, create_results_table


def whole_word_label(text: Column) -> Column:
    """The keyword rule on whole words, runs of letters and digits: ``goodbye`` is neutral."""

    def says(word: str) -> Column:
        return text.rlike(rf"(?i)(?<![\p{{L}}\p{{Nd}}]){word}(?![\p{{L}}\p{{Nd}}])")

    return F.when(says(POSITIVE_KEYWORD), POSITIVE).when(says(NEGATIVE_KEYWORD), NEGATIVE).otherwise(NEUTRAL)


def relabel(posts: DataFrame, classify: Callable[[Column], Column]) -> DataFrame:
    """Add ``old_sentiment`` (the default rule's) and ``new_sentiment`` (from ``classify``)."""
    return label_posts(posts, out="old_sentiment").withColumn("new_sentiment", classify(F.col("body")))


def label_changes(relabelled: DataFrame) -> DataFrame:
    """Records per pair of old and new label."""
    return relabelled.groupBy("old_sentiment", "new_sentiment").agg(F.count(F.lit(1)).alias("records"))


def rebuild_results(relabelled: DataFrame, table_path: str) -> None:
    """Write a new results table with the new labels, one row per ``(id, timestamp)``."""
    create_results_table(relabelled.sparkSession, table_path)
    posts = relabelled.withColumnRenamed("new_sentiment", "sentiment").dropDuplicates(["id", "timestamp"])
    append_results(posts, table_path, "relabelled")
