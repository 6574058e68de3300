"""Queries without reference SQL, checked against brute-force Python over the same tables."""

import collections
import datetime as dt
import json
import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from murmur.operators.listed_prices import listed_coin_prices
from murmur.operators.market_mood import word_reactions
from murmur.plans import feed_jobs, market_jobs, ops_jobs, post_jobs

UTC = dt.timezone.utc


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def label(text, pos="good", neg="bad"):
    t = (text or "").lower()
    return "positive" if pos in t else "negative" if neg in t else "neutral"


def test_early_stopping_epochs(spark, tables):
    h = table(tables, "training_history").sort_values("logged_at").groupby(["run_id", "epoch"]).tail(1)
    want = {}
    for run, g in h.groupby("run_id"):
        best, last_improve, stop, best_epoch = None, -1, None, None
        for e, v in zip(g.sort_values("epoch").epoch, g.sort_values("epoch").val_loss):
            if v is not None and not math.isnan(v) and (best is None or v < best):
                best, last_improve, best_epoch = v, e, e
            if e - last_improve >= 5:
                stop = e
                break
        want[run] = (g.epoch.nunique(), best_epoch, best, stop)
    got = {r.run_id: (r.epochs_logged, r.best_epoch, r.best_val_loss, r.stop_epoch) for r in ops_jobs.early_stopping_epochs(spark, tables).collect()}
    assert got == want


def test_latency_quantiles_rank_bounds(spark, tables):
    ops = table(tables, "service_ops").drop_duplicates("op_id")
    ops = ops[ops.seconds.notna()]
    ops["day"] = ops.ts.dt.tz_convert("UTC").dt.date
    got = {(r.stage, r.day): r for r in ops_jobs.latency_quantiles_approx(spark, tables).collect()}
    assert len(got) == ops.groupby(["stage", "day"]).ngroups
    for (stage, day), g in ops.groupby(["stage", "day"]):
        v = np.sort(g.seconds.values)
        n = len(v)
        r = got[(stage, day)]
        assert r.observations == n
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = v[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = v[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= est <= hi


def test_distinct_authors_bounds(spark, tables):
    p = table(tables, "fetched_posts")
    got = {r.subreddit: (r.posts, r.authors_est) for r in post_jobs.distinct_authors_approx(spark, tables).collect()}
    for sub, g in p.groupby("subreddit"):
        exact = g.author.dropna().nunique()
        assert got[sub][0] == g.post_id.nunique()
        assert abs(got[sub][1] - exact) <= max(2, 0.1 * exact)


def test_keyword_sentiment_custom(spark, tables):
    p = table(tables, "fetched_posts")
    want = collections.Counter((i, label(t, "moon", "dump")) for i, t in zip(p.post_id, p.title))
    got = collections.Counter((r.post_id, r.label) for r in post_jobs.keyword_sentiment_custom(spark, tables).collect())
    assert got == want


def test_publish_round_trips(spark, tables):
    p = table(tables, "fetched_posts")
    msgs = [json.loads(r.value) for r in post_jobs.fetched_posts_publish(spark, tables).collect()]
    assert len(msgs) == len(p)
    want = collections.Counter((i, s, t, b) for i, s, t, b in zip(p.post_id, p.subreddit, p.title, p.body.where(p.body.notna(), None)))
    assert collections.Counter((m["id"], m["subreddit"], m["title"], m["body"]) for m in msgs) == want
    for m in msgs[:200]:
        assert set(m) == {"id", "subreddit", "title", "body", "timestamp"}
    ticks = table(tables, "price_ticks")
    got = collections.Counter(tuple(json.loads(r.value).get(k) for k in ("event", "coin", "price")) for r in market_jobs.price_updates_publish(spark, tables).collect())
    ticks = ticks.astype(object).where(ticks.notna(), None)
    assert got == collections.Counter(zip(ticks.event, ticks.coin, ticks.price))


def test_results_batch_insert_keeps_every_row(spark, tables):
    p = table(tables, "fetched_posts")
    rows = post_jobs.results_batch_insert(spark, tables).collect()
    assert len(rows) == len(p)
    want = collections.Counter((i, label(b if isinstance(b, str) else None)) for i, b in zip(p.post_id, p.body))
    assert collections.Counter((r.id, r.sentiment) for r in rows) == want


def test_sentiment_trend_points(spark, tables):
    p = table(tables, "fetched_posts").sort_values("fetched_at").groupby("post_id").last()
    rows = sorted(post_jobs.sentiment_trend(spark, tables).collect(), key=lambda r: r.point)
    assert [r.point for r in rows] == list(range(1, len(p) + 1))
    times = [r.time for r in rows]
    known = [t for t in times if t is not None]
    assert known == sorted(known) and times[: len(known)] == known
    assert collections.Counter(r.sentiment for r in rows) == collections.Counter(label(b if isinstance(b, str) else None) for b in p.body)


def test_price_sequences_against_a_loop(spark, tables):
    t = table(tables, "price_ticks").drop_duplicates("tick_id")
    t = t[t.event.str.strip().str.lower() == "price_update"].copy()
    t["coin"] = t.coin.str.strip().str.upper()
    cleaned = t.price.str.strip().str.replace(",", "", regex=False)
    ok = cleaned.str.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?").astype("boolean").fillna(False)
    t["p"] = pd.to_numeric(cleaned.where(ok), errors="coerce")
    t = t[(t.coin.str.len() > 0) & np.isfinite(t.p) & (t.p > 0)].sort_values(["coin", "ts", "tick_id"])
    cut = pd.Timestamp("2026-02-15", tz="UTC")
    want = {}
    for coin, g in t.groupby("coin"):
        p, ts, ids = g.p.values, list(g.ts), g.tick_id.values
        r = 100 * np.log(p[1:] / p[:-1])
        for k in range(9, len(p)):
            split = "train" if ts[k] < cut else "validation" if ts[k - 9] >= cut else None
            if split:
                want[(coin, int(ids[k]))] = (split, r[k - 9 : k - 1], r[k - 8 : k])
    got = {(r.coin, r.end_tick_id): r for r in market_jobs.price_sequences_build(spark, tables).collect()}
    assert set(got) == set(want)
    for key, (split, x, y) in want.items():
        assert got[key].split == split
        assert np.allclose([v[0] for v in got[key].x], x, rtol=1e-12) and np.allclose(got[key].y, y, rtol=1e-12)


def test_topic_snapshot_first_hundred(spark, tables):
    f = table(tables, "feed_messages").sort_values(["kafka_ts", "kafka_partition", "kafka_offset"], kind="stable").head(100)
    want = collections.Counter()
    for pos, v in enumerate(f.value, start=1):
        try:
            d = json.loads(bytes(v).decode("utf-8")) if v is not None and len(v) else None
        except (UnicodeDecodeError, ValueError):
            d = None
        if isinstance(d, dict) and d:
            for k, val in d.items():
                want[(pos, k, json.dumps(val, sort_keys=True))] += 1
        else:
            want[(pos, None, None)] += 1
    rows = feed_jobs.topic_snapshot(spark, tables).collect()
    got = collections.Counter((r.position, r.field, None if r.value_json is None else json.dumps(json.loads(r.value_json), sort_keys=True)) for r in rows)
    assert got == want


def test_listed_coin_prices_take_the_latest_tick_up_to_the_fetch(spark):
    """A tick at the very time of the fetch counts, a later one never; copies and unlisted coins change nothing."""
    def at(*clock):
        return dt.datetime(2026, 2, 1, *clock, tzinfo=UTC)

    def catalogue(*entries):
        return json.dumps({"symbols": [{"symbol": s, "baseAsset": b} for s, b in entries]})

    payloads = [
        (1, at(10, 0, 30), 200, catalogue(("AX", " a "), ("AY", "A"), ("AY", "A"), ("BX", "B"), ("N", None), ("M", 5), (None, "C"))),
        (2, at(10, 0, 40), 200, catalogue(("AX", "A"))),
        (3, at(11), 200, catalogue(("AX", "A"))),
        (4, at(11), 503, catalogue(("AX", "A"))),
        (5, at(11), 200, '{"symbols": [{"baseAsset": "A"}]}'),
    ]
    ticks = [
        (1, at(9, 59, 59), "1"), (2, at(10, 0, 30), "2"), (3, at(10, 0, 30), "3"), (3, at(10, 0, 30), "3"),
        (4, at(10, 0, 30, 1), "4"), (5, at(10, 0, 50), "5"), (6, at(11, 0, 0, 1), "6"), (7, at(10, 59), "none"),
    ]
    ticks = [(i, "price_update", "a", price, ts) for i, ts, price in ticks] + [(8, "price_update", "D", "8", at(1))]
    got = listed_coin_prices(
        spark.createDataFrame(payloads, "payload_id long, fetched_at timestamp, http_status int, body string"),
        spark.createDataFrame(ticks, "tick_id long, event string, coin string, price string, ts timestamp"),
    )
    assert {tuple(r)[:5] + (r.age_seconds,) for r in got.collect()} == {
        (1, "A", 2, 3, 3.0, 0.0),
        (1, "B", 1, None, None, None),
        (1, "C", 0, None, None, None),
        (2, "A", 1, 4, 4.0, 9.999999),
        (3, "A", 1, 5, 5.0, 3550.0),
    }


def test_word_reactions_count_each_post_once(spark):
    """Made-up posts: words in any case and repeated, an edited post, and hours without a later price."""
    def post(ident, clock, body):
        return json.dumps({"id": ident, "timestamp": f"2026-02-01 {clock}", "body": body}).encode()

    values = [
        post("1", "10:05:00", "Moon moon, MOON!"), post("2", "11:59:59", "moon x2"), post("3", "13:00:00", "moon late"),
        post("4", "10:10:00", "gone"), post("4", "10:10:00", "edited Moon"), post("5", "10:10:00", None), b"junk",
    ]
    start = dt.datetime(2026, 2, 1, 12, tzinfo=UTC)
    feed = [(v, start + dt.timedelta(seconds=i), 0, i) for i, v in enumerate(values)]
    hours = {"A": {10: 1.0, 11: 2.0, 12: 2.0}, "B": {10: 1.0, 11: 1.0, 13: 9.0}}
    ticks = [(c, h, p) for c, prices in hours.items() for h, p in prices.items()]
    ticks = [(i, "price_update", c, str(p), dt.datetime(2026, 2, 1, h, 30, tzinfo=UTC)) for i, (c, h, p) in enumerate(ticks)]
    got = word_reactions(
        spark.createDataFrame(ticks, "tick_id long, event string, coin string, price string, ts timestamp"),
        spark.createDataFrame(feed, "value binary, kafka_ts timestamp, kafka_partition int, kafka_offset long"),
    )
    up = 50 * math.log(2)
    want = {"moon": (3, 2, up * 2 / 3), "edited": (1, 1, up), "x2": (1, 1, 0.0)}
    rows = {r.word: (r.posts, r.hours, r.mean_move) for r in got.collect()}
    assert rows.keys() == want.keys()
    for word, (posts, in_hours, move) in want.items():
        assert rows[word][:2] == (posts, in_hours) and math.isclose(rows[word][2], move, abs_tol=1e-12)
