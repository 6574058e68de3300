"""Keyword sentiment and caller-supplied classifiers.

The keyword rule lower-cases the text and matches substrings, testing the
positive keyword first: ``goodbye`` and ``bad start, good end`` are positive,
``badge`` is negative, null and empty text are neutral, and the label is never
null. It is a native expression, so labelling adds no Python to the plan.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keywords of the default rule and its three labels.
POSITIVE_KEYWORD = "good"
NEGATIVE_KEYWORD = "bad"
POSITIVE, NEGATIVE, NEUTRAL = "positive", "negative", "neutral"


def sentiment_label(
    text: str | Column,
    positive: str = POSITIVE_KEYWORD,
    negative: str = NEGATIVE_KEYWORD,
) -> Column:
    """Label text ``positive``/``negative``/``neutral`` by keyword substrings."""
    c = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(c)
    return (
        F.when(lowered.contains(positive), F.lit(POSITIVE))
        .when(lowered.contains(negative), F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def label_posts(df: DataFrame, text: str = "body", out: str = "sentiment") -> DataFrame:
    """Append the sentiment of ``text`` (the body; the title is ignored) as the last column."""
    return df.withColumn(out, sentiment_label(text))


def custom_classifier(fn: Callable[[str | None], str | None]) -> Callable[[Column], Column]:
    """Wrap a caller's ``str -> str`` function as an Arrow-batched column function.

    The function sees nulls as ``None`` and text unchanged. Use it only for
    caller-supplied logic; the built-in rule is :func:`sentiment_label`.
    """

    @F.pandas_udf("string")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([fn(None if t is None or t is pd.NA else t) for t in texts], dtype=object)

    def column(c: Column | str) -> Column:
        from murmur.session import ship_package
        from pyspark.sql import SparkSession

        active = SparkSession.getActiveSession()
        if active is not None:
            ship_package(active)
        return apply(F.col(c) if isinstance(c, str) else c)

    return column
