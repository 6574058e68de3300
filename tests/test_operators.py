"""Batch operators on small built tables, checked against brute force."""

import datetime as dt
import random

import pytest

from murmur.operators.handlers import apply_handler, require_post_id
from murmur.operators.posts import newest_posts, sentiment_trend
from murmur.operators.symbols import symbol_catalog, symbol_preview
from murmur.operators.training_logs import best_checkpoint, early_stopping, read_training_logs, write_training_logs
from murmur.streaming.budget import budget_admissions

NOON = dt.datetime(2026, 2, 1, 12)
TICKS = "tick_id BIGINT, event STRING, coin STRING, price STRING, ts TIMESTAMP"


@pytest.mark.parametrize("sizes,admitted", [([40, 40, 19, 1], 99), ([100], 0), ([99], 99), ([50, 60, 1], 50)])
def test_budget_admissions(spark, sizes, admitted):
    rows = [(b,) for b, n in enumerate(sizes) for _ in range(n)]
    got = budget_admissions(spark.createDataFrame(rows, "batch_id BIGINT"), 100).collect()
    assert sum(r.rows for r in got) == admitted


def test_handler_dead_letters_keep_bytes(spark):
    # Made-up messages for the test; the second one fails the handler.
    msgs = [(1, b'{"id": "a"}'), (2, b'{"other": 1}'), (3, b'{"id": "c"}'), (4, b"{'id': 'd'}"), (5, None), (6, b'{"id": 1, "id": 2}')]
    out = apply_handler(spark.createDataFrame(msgs, "record_id BIGINT, value BINARY"), require_post_id)
    rows = {r.record_id: r for r in out.collect()}
    assert [rows[i].outcome for i in range(1, 7)] == ["accepted", "dead_letter", "accepted", "dead_letter", "dead_letter", "accepted"]
    assert [rows[i].reason for i in range(1, 7)] == [None, "handler", None, "decode", "decode", None]
    assert bytes(rows[2].value) == b'{"other": 1}'


def test_early_stopping_and_best_checkpoint(spark):
    t0 = dt.datetime(2026, 2, 1)
    losses = [5.0, 4.0, 4.0, 6.0, 1.0]
    rows = [(1, e, 1.0, 1.0, v, 1.0, t0 + dt.timedelta(minutes=e)) for e, v in enumerate(losses)]
    # A restart re-logged epoch 0 later with another value, which wins.
    rows.append((1, 0, 1.0, 1.0, 7.0, 1.0, t0 + dt.timedelta(hours=1)))
    rows.append((2, 0, 1.0, 1.0, float("nan"), 1.0, t0))
    schema = "run_id BIGINT, epoch INT, loss DOUBLE, mae DOUBLE, val_loss DOUBLE, val_mae DOUBLE, logged_at TIMESTAMP"
    h = spark.createDataFrame(rows, schema)
    es = {r.run_id: r for r in early_stopping(h, patience=2).collect()}
    assert (es[1].stop_epoch, es[1].best_epoch, es[1].best_val_loss, es[1].epochs_logged) == (3, 1, 4.0, 5)
    assert (es[2].stop_epoch, es[2].best_epoch) == (None, None)
    best = {r.run_id: r for r in best_checkpoint(h).collect()}
    assert (best[1].epoch, best[1].val_loss) == (4, 1.0)
    assert 2 not in best


def test_symbol_catalog_cases(spark):
    bodies = [
        (1, 200, '{"symbols":[{"symbol":"BTCUSDT"},{"symbol":"ETHUSDT"},{"symbol":"BNBUSDT"}]}'),
        (2, 200, '{"symbols":[]}'),
        (3, 200, "{}"),
        (4, 200, '{"symbols":[{"symbol":"A"},{"x":1}]}'),
        (5, 200, '{"symbols":[{"symbol":null},{"symbol":"A"},{"symbol":"A"}]}'),
        (6, 429, '{"symbols":[{"symbol":"A"}]}'),
        (7, 200, '{"symbols":[{"symbol":"A"}'),
        (8, 200, None),
    ]
    df = spark.createDataFrame(
        [(i, dt.datetime(2026, 2, 1, i), s, b) for i, s, b in bodies],
        "payload_id BIGINT, fetched_at TIMESTAMP, http_status INT, body STRING",
    )
    cat = sorted((r.payload_id, r.pos, r.symbol) for r in symbol_catalog(df).collect())
    assert cat == [(1, 1, "BTCUSDT"), (1, 2, "ETHUSDT"), (1, 3, "BNBUSDT"), (5, 1, None), (5, 2, "A"), (5, 3, "A")]
    prev = {r.payload_id: (r.n_symbols, r.first_ten) for r in symbol_preview(df).collect()}
    assert prev[5] == (3, [None, "A", "A"]) and prev[4] == (0, []) and len(prev) == 8


def test_newest_posts_rejects_blank_names(spark):
    df = spark.createDataFrame([("p1", "c", "t", 1.0)], "post_id STRING, subreddit STRING, title STRING, created_utc DOUBLE")
    for bad in (None, "", "   "):
        with pytest.raises(ValueError):
            newest_posts(df, bad)


def test_sentiment_trend_without_columns_warns(spark):
    df = spark.createDataFrame([(1.0,)], "created_utc DOUBLE")
    with pytest.warns(UserWarning):
        assert sentiment_trend(df).count() == 0


def test_delivery_audit_shows_lost_doubled_and_altered_messages(spark):
    from murmur.operators.delivery_audit import compare_deliveries

    def rows(*values):
        return spark.createDataFrame([(v, None) for v in values], "a STRING, b STRING")

    def audit(source, messages):
        return tuple(compare_deliveries(rows(*source), rows(*messages)).first())

    assert audit(["x", "x", None], [None, "x", "x"]) == (3, 3, 0, 0)
    assert audit(["x", "x", "y"], ["x", "y", "y"]) == (3, 3, 1, 1)
    assert audit(["x", ""], ["X", None]) == (2, 2, 2, 2)
    assert audit([], []) == (0, 0, 0, 0)


def test_many_short_training_logs_are_written_by_several_tasks(spark, scratch):
    history = spark.range(200).selectExpr(
        "id DIV 2 AS run_id", "CAST(id % 2 AS INT) AS epoch", "0.5D AS loss", "0.5D AS mae", "1D AS val_loss", "1D AS val_mae",
        "timestamp_seconds(id) AS logged_at",
    )
    write_training_logs(history, scratch)
    logs = read_training_logs(spark, scratch)
    assert logs.count() == 200
    files = [f.rsplit("/", 1)[1] for f in logs.inputFiles()]
    assert len(files) == 100 and len({f[:10] for f in files}) > 1
