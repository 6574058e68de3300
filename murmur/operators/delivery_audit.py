"""Does a topic hold exactly what was published to it?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_deliveries(source: DataFrame, messages: DataFrame) -> DataFrame:
    """Match rows of ``source`` with parsed ``messages`` of the same columns, one to one.

    Returns one row: ``source_rows``, ``messages``, ``missing`` (source rows without an
    equal message) and ``unexpected`` (messages without an equal source row). Only digests
    of rows are shuffled. Timestamps agree to the millisecond.
    """
    columns = [
        F.date_trunc("millisecond", name).alias(name) if kind == "timestamp" else F.col(name) for name, kind in source.dtypes
    ]

    def digests(rows: DataFrame, sent: int) -> DataFrame:
        whole = F.to_json(F.struct(*columns), {"timeZone": "UTC"})
        return rows.select(F.unhex(F.sha2(whole, 256)).alias("row"), F.lit(sent).alias("sent"), F.lit(1 - sent).alias("read"))

    per_row = digests(source, 1).unionByName(digests(messages, 0)).groupBy("row").agg(F.sum("sent").alias("sent"), F.sum("read").alias("read"))
    totals = {
        "source_rows": F.col("sent"),
        "messages": F.col("read"),
        "missing": F.greatest(F.col("sent") - F.col("read"), F.lit(0)),
        "unexpected": F.greatest(F.col("read") - F.col("sent"), F.lit(0)),
    }
    return per_row.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(name) for name, n in totals.items()])
