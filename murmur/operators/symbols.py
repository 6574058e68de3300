"""Exchange symbol catalogues from landed symbol-endpoint payloads.

A payload counts when its status is 200 and its body parses as a JSON object.
Its ``symbols`` array is read in served order; a missing, null, empty or
non-array value gives no symbols, and one entry that is not an object or lacks
the ``symbol`` key voids the whole payload. An entry whose symbol is JSON null
yields a null symbol. Payloads are independent, so all of this is per-row work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.messages import strict_json, with_parsed
from murmur.functions.prices import normal_coin
from murmur.operators.ordering import global_positions


def _entries(payloads: DataFrame) -> DataFrame:
    parsed = with_parsed(payloads, "_body", strict_json("body"))
    v = F.col("_body")
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    arr = F.try_variant_get(v, "$.symbols", "array<variant>")
    good = F.forall(
        arr,
        lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))
        & F.map_contains_key(e.cast("map<string,variant>"), "symbol"),
    )
    valid = (F.col("http_status") == 200) & is_obj & F.coalesce(good, F.lit(False))
    none = F.array().cast("array<string>")
    symbols = F.transform(arr, lambda e: F.try_variant_get(e, "$.symbol", "string"))
    coins = F.transform(arr, _base_coin)
    return parsed.withColumns(
        {"symbols": F.coalesce(F.when(valid, symbols), none), "coins": F.coalesce(F.when(valid, coins), none)}
    ).drop("_body")


def _base_coin(entry: Column) -> Column:
    """The coin that an entry trades; null unless ``baseAsset`` is text that names one."""
    base = F.try_variant_get(entry, "$.baseAsset", "variant")
    return F.when(F.schema_of_variant(base) == "STRING", normal_coin(base.cast("string")))


def payload_symbols(payloads: DataFrame) -> DataFrame:
    """Per payload: ``payload_id``, ``fetched_at`` and the ordered ``symbols`` array."""
    return _entries(payloads).select("payload_id", "fetched_at", "symbols")


def symbol_catalog(payloads: DataFrame) -> DataFrame:
    """One row per symbol entry: ``payload_id``, 1-based ``pos`` and ``symbol``; repeats kept."""
    s = payload_symbols(payloads)
    return s.select("payload_id", F.posexplode("symbols").alias("pos", "symbol")).select(
        "payload_id", (F.col("pos") + 1).cast("int").alias("pos"), "symbol"
    )


def listed_coins(payloads: DataFrame) -> DataFrame:
    """Coins that each catalogue lists: ``payload_id``, ``fetched_at``, ``coin`` and ``pairs``, its distinct symbols."""
    pairs = F.array_distinct(F.arrays_zip("coins", "symbols"))
    listed = _entries(payloads).select("payload_id", "fetched_at", F.inline(pairs).alias("coin", "symbol"))
    return listed.where(F.col("coin").isNotNull()).groupBy("payload_id", "fetched_at", "coin").agg(F.count("symbol").alias("pairs"))


def symbol_preview(payloads: DataFrame, first: int = 10) -> DataFrame:
    """Per payload (failures included): the number of symbols and the first ``first``."""
    s = payload_symbols(payloads)
    return s.select(
        "payload_id",
        F.size("symbols").cast("int").alias("n_symbols"),
        F.slice("symbols", 1, first).alias("first_ten"),
    )


def _successful(payloads: DataFrame) -> DataFrame:
    """Payloads yielding at least one non-null symbol, with their distinct symbol set."""
    s = payload_symbols(payloads).withColumn(
        "symbol_set", F.array_distinct(F.filter("symbols", lambda x: x.isNotNull()))
    )
    return s.where(F.size("symbol_set") > 0)


def latest_catalog(payloads: DataFrame) -> DataFrame:
    """Distinct symbols of the newest successful payload, with first position."""
    s = _successful(payloads)
    chosen = s.agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
    picked = s.join(F.broadcast(chosen), "payload_id")
    exploded = picked.select("payload_id", F.posexplode("symbols").alias("pos", "symbol")).where(
        F.col("symbol").isNotNull()
    )
    return exploded.groupBy("symbol", "payload_id").agg(
        (F.min("pos") + 1).cast("int").alias("pos")
    ).select("symbol", "pos", "payload_id")


def catalog_changes(payloads: DataFrame) -> DataFrame:
    """Symbols added and removed between consecutive successful payloads.

    Successful payloads are numbered in ``(fetched_at, payload_id)`` order, which also stores
    their parsed symbol sets once. Each one meets the payload before it by an equi-join on
    that number, and both kinds of change come out of one comparison.
    """
    sets = _successful(payloads).select("payload_id", "fetched_at", "symbol_set")
    numbered = global_positions(sets, [F.col("fetched_at").asc(), F.col("payload_id").asc()])
    before = numbered.select(
        (F.col("position") + 1).alias("position"), F.col("payload_id").alias("previous_payload_id"), F.col("symbol_set").alias("old")
    )
    both = numbered.join(before, "position", "left")
    old = F.coalesce("old", F.array().cast("array<string>"))

    def changes(symbols: Column, change: str) -> Column:
        return F.transform(symbols, lambda s: F.struct(s.alias("symbol"), F.lit(change).alias("change")))

    found = F.concat(changes(F.array_except("symbol_set", old), "added"), changes(F.array_except(old, "symbol_set"), "removed"))
    return both.select("payload_id", "previous_payload_id", F.inline(found))


# Reference SQL (DuckDB) for the catalogue queries.

CATALOG_CTE = """
WITH ok AS (
  SELECT payload_id, fetched_at, body FROM exchange_payloads
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.symbols') = 'ARRAY'),
e AS (
  SELECT payload_id, fetched_at,
         CAST(generate_subscripts(json_extract(body, '$.symbols[*]'), 1) AS INTEGER) AS pos,
         unnest(json_extract(body, '$.symbols[*]')) AS entry
  FROM ok),
bad AS (SELECT DISTINCT payload_id FROM e
        WHERE json_type(entry) <> 'OBJECT' OR NOT list_contains(json_keys(entry), 'symbol')),
catalog AS (SELECT payload_id, fetched_at, pos, json_extract_string(entry, '$.symbol') AS symbol,
                   CASE WHEN json_type(entry, '$.baseAsset') = 'VARCHAR' THEN json_extract_string(entry, '$.baseAsset') END AS base
            FROM e WHERE payload_id NOT IN (SELECT payload_id FROM bad)),
sets AS (SELECT payload_id, any_value(fetched_at) AS fetched_at,
                list_distinct(list(symbol) FILTER (WHERE symbol IS NOT NULL)) AS s
         FROM catalog GROUP BY payload_id HAVING count(symbol) > 0)
"""

SYMBOL_CATALOG_LOAD_SQL = CATALOG_CTE + "SELECT payload_id, pos, symbol FROM catalog"

SYMBOL_PREVIEW_SQL = CATALOG_CTE + """
SELECT p.payload_id, CAST(count(c.pos) AS INTEGER) AS n_symbols,
       coalesce(list(c.symbol ORDER BY c.pos) FILTER (WHERE c.pos <= 10), []) AS first_ten
FROM exchange_payloads p LEFT JOIN catalog c ON c.payload_id = p.payload_id
GROUP BY p.payload_id
"""

SYMBOL_CATALOG_LATEST_SQL = CATALOG_CTE + """
, chosen AS (SELECT payload_id FROM sets ORDER BY fetched_at DESC, payload_id DESC LIMIT 1)
SELECT symbol, CAST(min(pos) AS INTEGER) AS pos, payload_id FROM catalog
WHERE payload_id = (SELECT payload_id FROM chosen) AND symbol IS NOT NULL
GROUP BY symbol, payload_id
"""

SYMBOL_CATALOG_CHANGES_SQL = CATALOG_CTE + """
, o AS (SELECT payload_id, s, lag(payload_id) OVER (ORDER BY fetched_at, payload_id) AS prev FROM sets),
pairs AS (SELECT o.payload_id, o.prev AS previous_payload_id, o.s, coalesce(q.s, []) AS ps
          FROM o LEFT JOIN sets q ON q.payload_id = o.prev)
SELECT payload_id, previous_payload_id, unnest(list_filter(s, lambda x: NOT list_contains(ps, x))) AS symbol,
       'added' AS change FROM pairs
UNION ALL
SELECT payload_id, previous_payload_id, unnest(list_filter(ps, lambda x: NOT list_contains(s, x))) AS symbol,
       'removed' AS change FROM pairs
"""
