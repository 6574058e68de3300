"""The wide table of all fields and the running service metrics, against plain Python readings."""

import collections
import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from murmur.operators.ops_metrics import DEFAULT_LATENCY_BOUNDS
from murmur.operators.running_metrics import RunningMetrics
from murmur.operators.wide_table import describe_wide_table, land_wide_table
from murmur.session import use_utc
from murmur.sources.tables import read_table


def _object(value):
    """A strict JSON object, or no fields."""
    try:
        text = bytes(value or b"").decode()
        found = json.loads(text, parse_constant=lambda _: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return {}
    return found if isinstance(found, dict) else {}


KINDS = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object"}


def test_wide_table_describes_every_field(spark, tables, scratch):
    feed = read_table(spark, tables, "feed_messages")
    rows = [_object(r.value) for r in feed.select("value").collect()]
    kinds, filled = collections.defaultdict(set), collections.Counter()
    for row in rows:
        for field, value in row.items():
            kinds[field] |= {KINDS[type(value)]} if value is not None else set()
            filled[field] += value is not None
    want = {f: (next(iter(k)) if len(k) == 1 else "mixed" if k else "null", filled[f], len(rows) - filled[f]) for f, k in kinds.items()}
    table = land_wide_table(feed, f"{scratch}/wide")
    assert table.count() == len(rows)
    assert {r[0]: tuple(r)[1:] for r in describe_wide_table(table).collect()} == want


def test_wide_table_keeps_all_values(spark, scratch):
    use_utc(spark)
    # Made-up messages; field names differ in case only, hold odd characters, or repeat.
    texts = ['{"a": 1, "A": "x", "a b": null}', '{"a": 12345678901234567890, "a.b": [1]}', '{"A": true, "A": "y"}', "[1]", "{'a': 1}", None]
    messages = spark.createDataFrame([(None if t is None else t.encode(),) for t in texts], "value BINARY")
    table = land_wide_table(messages, f"{scratch}/wide")
    names = {f.metadata["field"]: f.name for f in table.schema.fields}
    assert set(names) == {"a", "A", "a b", "a.b"} and len({n.lower() for n in names.values()}) == 4
    values = table.select(*[F.col(n).cast("string").alias(f"c{i}") for i, n in enumerate(names[k] for k in ("a", "A"))]).collect()
    assert sorted(map(tuple, values), key=str) == sorted([("1", "x"), ("12345678901234567890", None), (None, "y")] + [(None, None)] * 3, key=str)
    assert describe_wide_table(land_wide_table(messages.where("value is null"), f"{scratch}/none")).count() == 0


def _metrics_by_hand(ops):
    days = sorted({o.ts.date() for o in ops})
    for day in days:
        seen = [o for o in ops if o.ts.date() <= day]
        took = {s: [o.seconds for o in seen if o.stage == s and o.seconds is not None and not math.isnan(o.seconds)] for s in ("message", "write")}
        yield (
            day,
            sum(o.stage == "message" and o.ok is True for o in seen),
            sum(o.stage == "api" for o in seen),
            sum(o.stage == "api" and o.ok is False for o in seen),
            sum(o.delta for o in seen if o.stage == "connect"),
            [sum(s <= b for s in took["message"]) for b in DEFAULT_LATENCY_BOUNDS],
            pytest.approx(sum(took["message"])),
            [sum(s <= b for s in took["write"]) for b in DEFAULT_LATENCY_BOUNDS],
            pytest.approx(sum(took["write"])),
        )


def test_metrics_do_not_depend_on_the_slices(spark, tables, scratch):
    log = read_table(spark, tables, "service_ops")
    want = list(_metrics_by_hand({o.op_id: o for o in log.collect()}.values()))
    metrics = RunningMetrics(spark, f"{scratch}/metrics")
    assert metrics.by_day().count() == 0
    middle = log.approxQuantile("op_id", [0.5], 0.0)[0]
    # The second slice repeats operations of the first and brings others of the same days.
    assert metrics.add(log.where(F.col("op_id") % 3 == 0), "first")
    assert metrics.add(log.where(F.col("op_id") <= middle), "second")
    assert not metrics.add(log, "second")
    assert metrics.add(log, "rest") and metrics.add(log.where("op_id % 2 = 0"), "again")
    assert [tuple(r) for r in metrics.by_day().orderBy("day").collect()] == want


def test_metrics_skip_missing_durations(spark, scratch):
    at = dt.datetime(2026, 2, 1)
    rows = [(1, at, "message", True, None, 0), (2, at, "message", None, float("nan"), 0), (3, at, "message", False, 0.005, 0), (4, at, "connect", True, 1.0, -1)]
    metrics = RunningMetrics(spark, f"{scratch}/metrics")
    metrics.add(spark.createDataFrame(rows, "op_id long, ts timestamp, stage string, ok boolean, seconds double, delta int"), "one")
    (day,) = metrics.by_day().collect()
    assert tuple(day)[1:5] == (1, 0, 0, -1) and day.message_buckets == [1] * 15 and day.message_seconds == 0.005
    assert day.write_buckets == [0] * 15 and day.write_seconds == 0
