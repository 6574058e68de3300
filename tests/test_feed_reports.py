"""Decode-based feed reports against a brute-force Python reading of the same records."""

import ast
import collections
import datetime as dt
import hashlib
import json
import os

import pyarrow.parquet as pq
import pytest

from murmur.plans import feed_jobs

UTC = dt.timezone.utc


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _timestamp(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return dt.datetime.fromtimestamp(v, UTC)
    if isinstance(v, str) and v[:1].isdigit():
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)
    return None


def decode(value):
    """A post as the main job reads it: dict of the five fields, all None for non-objects."""
    empty = dict.fromkeys(("id", "subreddit", "title", "body", "timestamp"))
    if value is None:
        return empty, None
    try:
        s = value.decode("utf-8")
        try:
            d = json.loads(s)
        except ValueError:
            d = ast.literal_eval(s)
    except (UnicodeDecodeError, ValueError, SyntaxError):
        return empty, None
    if not isinstance(d, dict):
        return empty, None
    out = {k: _text(d.get(k)) for k in ("id", "subreddit", "title", "body")}
    out["timestamp"] = _timestamp(d.get("timestamp"))
    return out, d


@pytest.fixture(scope="module")
def records(tables):
    t = pq.read_table(os.path.join(tables, "feed_messages.parquet")).to_pydict()
    rows = []
    for rid, ts, value in zip(t["record_id"], t["kafka_ts"], t["value"]):
        post, raw = decode(value)
        rows.append({"record_id": rid, "kafka_ts": ts.astimezone(UTC), "value": value, "post": post, "raw": raw})
    return rows


def _utc(x):
    return x.replace(tzinfo=UTC) if x.tzinfo is None else x.astimezone(UTC)


def test_post_versions(spark, tables, records):
    by_id = collections.defaultdict(list)
    for r in records:
        if r["post"]["id"] is not None:
            by_id[r["post"]["id"]].append(r)
    want = {}
    for i, rs in by_id.items():
        versions = {(r["post"]["timestamp"], r["post"]["body"]) for r in rs}
        if len(versions) >= 2:
            want[i] = (len(versions), len(rs), min(r["kafka_ts"] for r in rs), max(r["kafka_ts"] for r in rs))
    got = {r.id: (r.versions, r.records, _utc(r.first_seen), _utc(r.last_seen)) for r in feed_jobs.post_versions(spark, tables).collect()}
    assert got == want


def test_top_communities_bounds(spark, tables, records):
    counts = collections.Counter(r["post"]["subreddit"].strip(" ").lower() for r in records if r["post"]["subreddit"] is not None)
    n = sum(counts.values())
    got = {r.community: r.records_est for r in feed_jobs.top_communities_approx(spark, tables).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.009 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_distinct_posts_daily(spark, tables, records):
    days = collections.defaultdict(list)
    for r in records:
        p = r["post"]
        if p["id"] is not None and p["timestamp"] is not None:
            days[p["timestamp"].date()].append(p["id"])
    got = {r.day: (r.records, r.posts_est) for r in feed_jobs.distinct_posts_daily_approx(spark, tables).collect()}
    assert set(got) == set(days)
    for day, ids in days.items():
        exact = len(set(ids))
        assert got[day][0] == len(ids)
        assert abs(got[day][1] - exact) <= max(2, 0.05 * exact)


def test_feed_quality_report(spark, tables, records):
    def is_price(raw):
        return raw is not None and isinstance(raw.get("event"), str) and raw["event"].strip(" ").lower() == "price_update"

    posts = [r for r in records if r["raw"] is not None and not is_price(r["raw"])]
    copies = collections.defaultdict(set)
    for r in records:
        if r["value"] is not None:
            copies[hashlib.sha256(r["value"]).hexdigest()].add(r["record_id"])

    def bad_ts(r):
        v = r["raw"].get("timestamp")
        return v is not None and r["post"]["timestamp"] is None

    def late(r):
        t = r["post"]["timestamp"]
        return t is not None and (r["kafka_ts"] - t).total_seconds() > 3600

    want = {
        "records": len(records),
        "distinct_records": len({r["record_id"] for r in records}),
        "not_object": sum(r["raw"] is None for r in records),
        "price_updates": sum(is_price(r["raw"]) for r in records),
        "posts": len(posts),
        "posts_without_id": sum(r["post"]["id"] is None for r in posts),
        "posts_bad_timestamp": sum(bad_ts(r) for r in posts),
        "posts_late": sum(late(r) for r in posts),
        "resent": sum(len(s) - 1 for s in copies.values() if len(s) >= 2),
        "distinct_post_keys": len({(r["post"]["id"], r["post"]["timestamp"]) for r in posts if r["post"]["id"] is not None}),
    }
    got = {r.metric: r.n for r in feed_jobs.feed_quality_report(spark, tables).collect()}
    assert got == want


def test_strict_post_decode_reasons(spark, tables, records):
    def reason(r):
        if r["raw"] is None:
            return "malformed"
        v = r["raw"].get("timestamp")
        if v is not None and r["post"]["timestamp"] is None:
            return "bad_field"
        if r["post"]["id"] is None:
            return "no_id"
        return None

    want = collections.Counter(reason(r) for r in records)
    got = collections.Counter(r.reason for r in feed_jobs.strict_post_decode(spark, tables, publish=False).collect())
    assert got == want


def test_trend_refresh_rounds(spark, tables, records, data_root):
    import pyarrow.parquet as pq

    t = pq.read_table(os.path.join(tables, "feed_messages.parquet")).to_pydict()
    order = sorted(range(len(records)), key=lambda i: (t["kafka_ts"][i], t["kafka_partition"][i], t["kafka_offset"][i]))
    full = len(order) // 500 * 500

    def label(body):
        b = (body or "").lower()
        return "positive" if "good" in b else "negative" if "bad" in b else "neutral"

    want = collections.Counter()
    for pos, i in enumerate(order[:full]):
        p = records[i]["post"]
        want[(pos // 500, p["timestamp"], label(p["body"]))] += 1
    rows = feed_jobs.trend_refresh(spark, tables).collect()
    got = collections.Counter((r.round, None if r.time is None else _utc(r.time), r.sentiment) for r in rows)
    assert got == want
    by_round = collections.defaultdict(list)
    for r in rows:
        by_round[r.round].append(r)
    for rs in by_round.values():
        rs.sort(key=lambda r: r.point)
        assert [r.point for r in rs] == list(range(1, 501))
        times = [r.time for r in rs]
        known = [x for x in times if x is not None]
        assert known == sorted(known) and times[: len(known)] == known
