"""Column functions: decoding, sentiment, prices and strict JSON."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from murmur.functions.messages import decode_posts, json_kind, object_keys, strict_json, with_envelope
from murmur.functions.prices import price_number
from murmur.functions.sentiment import custom_classifier, sentiment_label
from murmur.operators.feed import strict_post_decode

NOON = dt.datetime(2025, 1, 10, 12, 0, 0)


def _values(spark, texts):
    rows = [(i, None if t is None else t.encode("utf-8") if isinstance(t, str) else t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "record_id BIGINT, value BINARY")


def test_post_decoding_follows_permissive_rules(spark):
    # Made-up messages for the test, including deliberately broken JSON and bytes.
    texts = [
        '{"id":"1","timestamp":"2025-01-10 12:00:00"}',
        '{"id":"1","timestamp":"2025-01-10T14:00:00+02:00"}',
        '{"id":7,"timestamp":1736510400}',
        '{"id":"1","timestamp":1736510400.0}',
        '{"id":"1","timestamp":"nope"}',
        '{"id":{"a":1}}',
        "{'id':'1'}",
        '{"ID":"1","Body":"good"}',
        "{oops",
        '[{"id":"1"}]',
        "42",
        "null",
        "",
        None,
        b"\xff\xfe{\x00}\x00",
    ]
    rows = decode_posts(_values(spark, texts), keep=("record_id",)).orderBy("record_id").collect()
    got = [(r.id, r.timestamp) for r in rows]
    assert got[0] == ("1", NOON)
    assert got[1] == ("1", NOON)
    assert got[2] == ("7", NOON)
    assert got[3] == ("1", None)
    assert got[4] == ("1", None)
    assert got[5] == ('{"a":1}', None)
    assert got[6] == ("1", None)
    assert all(g == (None, None) for g in got[7:])
    assert rows[7].body is None


def test_envelope_reasons(spark):
    # Made-up messages for the test; some are deliberately malformed.
    texts = ['{"id":"1","timestamp":""}', '{"timestamp":"2025-01-10 12:00:00"}', "[1]", '{"id":"x"}', "", '{"event":" PRICE_UPDATE "}']
    e = with_envelope(_values(spark, texts)).orderBy("record_id").collect()
    assert [r.is_object for r in e] == [True, True, False, True, False, True]
    assert [r.bad_timestamp for r in e] == [True, False, False, False, False, False]
    assert e[5].event_raw == " PRICE_UPDATE "


@pytest.mark.parametrize(
    "text,label",
    [
        ("a GOOD day", "positive"),
        ("a bad day", "negative"),
        ("bad start, good end", "positive"),
        ("Goodbye", "positive"),
        ("new badge", "negative"),
        ("not good", "positive"),
        ("flat market", "neutral"),
        ("", "neutral"),
        (None, "neutral"),
        ("ｇｏｏｄ", "neutral"),
    ],
)
def test_sentiment_rule(spark, text, label):
    df = spark.createDataFrame([(text,)], "body STRING")
    assert df.select(sentiment_label("body")).first()[0] == label


def test_custom_classifier_sees_nulls_and_unicode(spark):
    classify = custom_classifier(lambda t: "none" if t is None else t.upper())
    df = spark.createDataFrame([("moon",), (None,), ("café",)], "title STRING")
    assert [r[0] for r in df.select(classify("title")).collect()] == ["MOON", "none", "CAFÉ"]


@pytest.mark.parametrize(
    "text,value",
    [("30,000.50", 30000.5), (" 2.5 ", 2.5), ("1e3", 1000.0), ("", None), ("NaN", None), ("-1", None),
     ("n/a", None), ("0", None), (None, None), ("1.5d", None), ("Infinity", None), ("1e999", None)],
)
def test_price_number(spark, text, value):
    df = spark.createDataFrame([(text,)], "price STRING")
    assert df.select(price_number("price")).first()[0] == value


def test_strict_json_kinds_and_keys(spark):
    # Made-up values for the test; the last ones are deliberately malformed.
    texts = ['{"b":1,"a":2,"B":3}', "[1,2]", '"s"', "1.5", "true", "null", "{'a':1}", '{"a":', "", None, b"\xff\xfe"]
    df = _values(spark, texts).select("record_id", strict_json("value").alias("v"))
    rows = df.select("record_id", json_kind("v").alias("k"), object_keys("v").alias("keys")).orderBy("record_id").collect()
    assert [r.k for r in rows] == ["object", "array", "string", "number", "boolean", "null"] + ["invalid"] * 5
    assert rows[0]["keys"] == ["B", "a", "b"]
    assert all(r["keys"] == [] for r in rows[1:])


@pytest.mark.parametrize(
    "text,kind",
    [
        ('{"x": 1} trailing', "invalid"),
        ('{"x": 1} {"y": 2}', "invalid"),
        ("[1] 2", "invalid"),
        ("1 2", "invalid"),
        ("1, 2", "invalid"),
        ('{"x": 1}] [', "invalid"),
        ('1, "b": 1', "invalid"),
        ('  {"x": [1, {"y": "]}"}]}  ', "object"),
        ('"a ] } b"', "string"),
        ("[]", "array"),
        ("{}", "object"),
        (" ", "invalid"),
    ],
)
def test_strict_json_is_one_document(spark, text, kind):
    # The texts above are made up for the test; several are deliberately malformed.
    df = _values(spark, [text]).select(strict_json("value").alias("v"))
    assert df.select(json_kind("v")).first()[0] == kind


@pytest.mark.parametrize(
    "value,accepted,timed",
    [
        ('{"id": "1", "timestamp": "12:30"}', True, False),  # a time without a date
        ('{"id": "1", "timestamp": "2026-02-03 12:30:00"}', True, True),
        ('{"id": "1"} junk', False, False),
        ("{'id': '1'}", True, False),
        ('{"id": "1", "id": "2"}', True, False),
        # What a body quotes, or a nested field holds, says nothing about the post's own time.
        ("""{"id": "1", "body": "'timestamp': '12:30'", "timestamp": "2026-02-03 12:30:00"}""", True, True),
        ('{"id": "1", "old": {"timestamp": "12:30"}, "timestamp": 1770121800}', True, True),
        ('{"id": "1", "timestamp": null}', True, False),
        ('{"id": "1"} {"id": "2"}', False, False),
        ('{"id": "1"}, {"id": "2"}', False, False),
        ('{"id": "1"}] junk', False, False),
        ('{"id": "1"}]} junk', False, False),
        (b'{"id": "1", "body": "\xff"}', False, False),
        ('[{"id": "1"}]', False, False),
        ('"{}"', False, False),
        (" ", False, False),
        (' {"id": "1"}\n', True, False),
        ("{}", True, False),
    ],
)
def test_a_post_is_one_document_with_its_own_time(spark, value, accepted, timed):
    # The messages above are made up for the test; several are deliberately malformed.
    table = spark.createDataFrame([(value if isinstance(value, bytes) else value.encode(),)], "value BINARY")
    row, post = with_envelope(table).first(), decode_posts(table).first()
    assert (row.is_object, row.timestamp is not None) == (accepted, timed)
    assert tuple(post) == (row.id, row.subreddit, row.title, row.body, row.timestamp)
    assert accepted or tuple(post) == (None,) * 5
    strict = strict_post_decode(table.withColumn("record_id", F.lit(1))).first()
    bad = accepted and not timed and '"12:30"' in str(value)
    assert strict.reason == ("malformed" if not accepted else "bad_field" if bad else "no_id" if value == "{}" else None)
