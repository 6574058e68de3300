"""Latest price of every coin that an exchange catalogue lists, as of the catalogue's fetch.

Ticks are reduced before they meet the catalogues. Each tick belongs to the first moment at
which a reader needs it: the next fetch of a catalogue in the tick's minute, or else the end
of that minute. Only the latest tick of a coin and moment is kept, which every task does for
its own ticks first, so a coin with most of the ticks costs no more than the others. What is
left per coin is at most a row a minute and a row a fetch, and the latest of them up to a
fetch is the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.operators.prices import CLEAN_TICKS_CTE, valid_ticks
from murmur.operators.symbols import CATALOG_CTE, listed_coins


def _latest_ticks(ticks: DataFrame, fetches: DataFrame) -> DataFrame:
    """The latest tick of each coin before each fetch or end of a minute, since the one before."""
    minute = F.date_trunc("minute", "fetched_at").alias("_minute")
    per_minute = fetches.groupBy(minute).agg(F.collect_set("fetched_at").alias("_fetches"))
    timed = valid_ticks(ticks).withColumn("_minute", F.date_trunc("minute", "ts")).join(per_minute, "_minute", "left")
    next_fetch = F.array_min(F.filter("_fetches", lambda at: at >= F.col("ts")))
    moment = F.coalesce(next_fetch, F.col("_minute") + F.expr("INTERVAL 1 MINUTE"))
    return timed.groupBy("coin", moment.alias("at")).agg(
        F.max_by(F.struct("tick_id", "price", "ts"), F.struct("ts", "tick_id")).alias("tick")
    )


def listed_coin_prices(payloads: DataFrame, ticks: DataFrame) -> DataFrame:
    """One row per catalogue and listed coin with its latest price at that moment and the price's age.

    A coin without an earlier tick has nulls. ``pairs`` counts the symbols that trade the coin.
    """
    listed = listed_coins(payloads)
    latest = _latest_ticks(ticks, payloads.select("fetched_at"))
    events = listed.withColumnRenamed("fetched_at", "at").unionByName(latest, allowMissingColumns=True)
    # Rows of the same moment see each other, so a tick at the very time of the fetch counts.
    up_to_now = Window.partitionBy("coin").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    priced = events.withColumn("tick", F.last("tick", ignorenulls=True).over(up_to_now)).where(F.col("payload_id").isNotNull())
    age = (F.unix_micros("at") - F.unix_micros("tick.ts")) / 1_000_000
    return priced.select(
        "payload_id", "coin", "pairs", "tick.tick_id", "tick.price", F.col("tick.ts").alias("priced_at"), age.alias("age_seconds")
    )


#: Reference SQL (DuckDB) for ``listed_coin_prices``.
LISTED_COIN_PRICES_SQL = f"""
WITH listed AS ({CATALOG_CTE}
  SELECT payload_id, fetched_at, upper(trim(base)) AS coin, count(DISTINCT symbol) AS pairs
  FROM catalog WHERE length(trim(base)) > 0 GROUP BY ALL),
ticks AS ({CLEAN_TICKS_CTE} SELECT * FROM clean)
SELECT payload_id, coin, any_value(pairs) AS pairs,
       arg_max(tick_id, (ts, tick_id)) AS tick_id, arg_max(price, (ts, tick_id)) AS price,
       max(ts) AT TIME ZONE 'UTC' AS priced_at,
       (epoch_us(any_value(fetched_at)) - epoch_us(max(ts))) / 1000000.0 AS age_seconds
FROM listed LEFT JOIN ticks USING (coin)
WHERE ts IS NULL OR ts <= fetched_at GROUP BY payload_id, coin
UNION ALL
SELECT payload_id, coin, pairs, NULL, NULL, NULL, NULL FROM listed l
WHERE EXISTS (SELECT 1 FROM ticks t WHERE t.coin = l.coin)
  AND NOT EXISTS (SELECT 1 FROM ticks t WHERE t.coin = l.coin AND t.ts <= l.fetched_at)
"""
