"""Streaming branches over a landing folder: resume, replay safety and the write budget."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from pyspark.sql import functions as F

from murmur.plans.fanout import run_post_stream
from murmur.streaming import branches
from murmur.streaming.budget import read_ledger, refused, start_budgeted_archive
from murmur.sinks.topics import TopicConnector, Topics, read_dead_letters
from murmur.streaming.consumer import replay_report, start_consumer, start_replay
from murmur.streaming.source import LANDED_RECORD_SCHEMA, TopicSource

T0 = dt.datetime(2026, 2, 1)


def _records(spark, start, bodies, batch_id=0):
    rows = []
    for i, body in enumerate(bodies):
        n = start + i
        value = None if body is None else body.encode("utf-8")
        rows.append((n, "t", 0, n, T0 + dt.timedelta(seconds=n), None, value, batch_id))
    return spark.createDataFrame(rows, LANDED_RECORD_SCHEMA)


def _post(i, body="ok", ts="2026-02-01 00:00:00"):
    return f'{{"id":"p{i}","subreddit":"s","title":"t","body":"{body}","timestamp":"{ts}"}}'


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_archive_resumes_without_loss_or_doubles(spark, scratch):
    landing = f"{scratch}/landing"
    src = TopicSource(format="parquet", path=landing, max_files_per_trigger=1)
    # Made-up posts for the test, with a deliberately broken message.
    first = [_post(i) for i in range(5)] + ["{oops"]
    second = [_post(1)] + [_post(i) for i in range(5, 8)] + [None]
    _records(spark, 0, first).coalesce(2).write.mode("append").parquet(landing)
    _run(branches.start_archive(src.read_stream(spark), f"{scratch}/a", f"{scratch}/c", trigger={"availableNow": True}))
    _records(spark, 100, second).coalesce(1).write.mode("append").parquet(landing)
    _run(branches.start_archive(src.read_stream(spark), f"{scratch}/a", f"{scratch}/c", trigger={"availableNow": True}))
    back = branches.read_archive(spark, f"{scratch}/a")
    assert back.count() == len(first) + len(second)
    assert back.where(F.col("id") == "p1").count() == 2
    assert back.where(F.col("id").isNull()).count() == 2


def test_budget_admits_whole_batches_below_limit(spark, scratch):
    landing = f"{scratch}/landing"
    for i, n in enumerate([40, 40, 19, 1]):
        _records(spark, i * 1000, [_post(j) for j in range(n)], batch_id=i).coalesce(1).write.mode("append").parquet(landing)
    src = TopicSource(format="parquet", path=landing, max_files_per_trigger=1)
    q = start_budgeted_archive(src.read_stream(spark), f"{scratch}/a", f"{scratch}/ledger", f"{scratch}/c", limit=100)
    with pytest.raises(StreamingQueryException, match="write budget"):
        q.awaitTermination(120)
    ledger = read_ledger(spark, f"{scratch}/ledger").collect()
    assert sum(r.rows for r in ledger) == 99
    assert refused(spark, f"{scratch}/ledger")
    assert branches.read_archive(spark, f"{scratch}/a").count() == 99


def _archive(spark, scratch, batches):
    """An archive by day of made-up posts, one micro-batch for each list of days."""
    landing, start = f"{scratch}/landing", 1000 * len(list(spark.sparkContext._jvm.java.io.File(f"{scratch}/landing").list() or []))
    src = TopicSource(format="parquet", path=landing, max_files_per_trigger=1)
    for days in batches:
        posts = [_post(start + i, f"b{i}", f"2026-02-0{d} 00:00:00") if d else "{oops" for i, d in enumerate(days)]
        _records(spark, start, posts).coalesce(1).write.mode("append").parquet(landing)
        start += 1000
    _run(branches.start_archive(src.read_stream(spark), f"{scratch}/a", f"{scratch}/c", partition_by_day=True, trigger={"availableNow": True}))
    return f"{scratch}/a"


def test_compaction_keeps_every_record_once(spark, scratch, monkeypatch):
    from murmur.sinks import files
    from murmur.streaming import compaction

    path = _archive(spark, scratch, [[1, 1, 2, 0], [1, 2, 2], [1, 0, 0], [3]])

    def posts():
        return sorted(map(str, branches.read_archive(spark, path, partitioned=True).collect()))

    before = posts()
    with monkeypatch.context() as m:
        m.setattr(files, "write_once", lambda *_: (_ for _ in ()).throw(OSError("stopped half-way")))
        with pytest.raises(OSError):
            compaction.compact_archive(spark, path)
    assert posts() == before
    report = {str(r.day): tuple(r)[1:] for r in compaction.compact_archive(spark, path).collect()}
    assert report == {"2026-02-01": (4, 3, 1), "2026-02-02": (3, 2, 1), "2026-02-03": (1, 1, 1), "None": (3, 2, 1)}
    assert posts() == before and compaction.replaced_files(spark, path).count() == 7
    again = {str(r.day): tuple(r)[1:] for r in compaction.compact_archive(spark, path).collect()}
    assert again == {day: (n, after, after) for day, (n, _, after) in report.items()}
    assert compaction.latest_version(spark, path)[0] == 1
    _archive(spark, scratch, [[1, 3]])
    assert len(posts()) == len(before) + 2
    later = {str(r.day): tuple(r)[1:] for r in compaction.compact_archive(spark, path).collect()}
    assert later["2026-02-01"] == (5, 2, 1) and later["2026-02-03"] == (2, 2, 1) and len(posts()) == len(before) + 2


def test_compaction_copies_lines_without_parsing_them(spark, scratch, monkeypatch):
    from murmur.streaming import compaction

    path = _archive(spark, scratch, [[1, 2, 0], [1, 2, 2], [0]])

    def lines(names):
        return sorted(r.value for r in spark.read.option("recursiveFileLookup", "true").text(names).collect())

    before = lines(sorted(compaction._written_files(spark, path)))
    with monkeypatch.context() as m:
        m.setattr(compaction, "_read_files", lambda *_: pytest.fail("parsed the archive"))
        compaction.compact_archive(spark, path)
    assert lines([r.file for r in compaction.latest_version(spark, path)[1].where("current").collect()]) == before


def test_compaction_fills_files_to_the_target(spark, scratch):
    from murmur.streaming import compaction

    path = _archive(spark, scratch, [[1] * 5] * 9)
    report = compaction.compact_archive(spark, path, target_bytes=1000).first()
    sizes = [r.bytes for r in compaction.latest_version(spark, path)[1].where("current").collect()]
    assert (report.records, report.files_before, report.files_after) == (45, 9, len(sizes))
    assert 2 <= len(sizes) < 9 and sum(2 * s < 1000 for s in sizes) <= 1
    assert branches.read_archive(spark, path).distinct().count() == 45


def test_budget_total_survives_restart_and_refused_batch_is_retried(spark, scratch):
    landing = f"{scratch}/landing"
    for i, n in enumerate([30, 30, 50, 10]):
        _records(spark, i * 1000, [_post(i * 100 + j) for j in range(n)], batch_id=i).coalesce(1).write.mode("append").parquet(landing)
    src = TopicSource(format="parquet", path=landing, max_files_per_trigger=1)
    paths = (f"{scratch}/a", f"{scratch}/ledger", f"{scratch}/c")
    with pytest.raises(StreamingQueryException):
        start_budgeted_archive(src.read_stream(spark), *paths, limit=100).awaitTermination(120)
    assert sum(r.rows for r in read_ledger(spark, paths[1]).collect()) == 60
    q = start_budgeted_archive(src.read_stream(spark), *paths, limit=1000, trigger={"availableNow": True})
    _run(q)
    ledger = read_ledger(spark, paths[1]).collect()
    assert sum(r.rows for r in ledger) == 120 and max(r.total_after for r in ledger) == 120
    assert branches.read_archive(spark, paths[0]).count() == 120


def test_failing_branch_stops_the_others(spark, scratch):
    from murmur.streaming.supervisor import supervise

    landing = f"{scratch}/landing"
    _records(spark, 0, [_post(1)]).write.mode("append").parquet(landing)
    src = TopicSource(format="parquet", path=landing)

    def fail(batch, batch_id):
        raise RuntimeError("sink unavailable")

    bad = src.read_stream(spark).writeStream.option("checkpointLocation", f"{scratch}/c1").foreachBatch(fail).start()
    steady = branches.start_archive(src.read_stream(spark), f"{scratch}/a", f"{scratch}/c2", trigger={"processingTime": "1 second"})
    report = supervise({"bad": bad, "archive": steady}, timeout=120)
    assert report["bad"]["status"] == "failed"
    assert report["archive"]["status"] == "stopped" and not steady.isActive


def test_branch_that_cannot_start_stops_the_others(spark, scratch):
    landing = f"{scratch}/landing"
    _records(spark, 0, [_post(1)]).write.mode("append").parquet(landing)
    no_results_topic = Topics({"main": "posts", "dlq": "dead"})
    with pytest.raises(ValueError, match="results"):
        run_post_stream(spark, TopicSource(format="parquet", path=landing), f"{scratch}/out", topics=no_results_topic,
                        trigger={"processingTime": "1 second"}, timeout=60)
    assert not [q for q in spark.streams.active if q.name in ("archive", "results", "warehouse")]


def test_consumer_sets_failures_aside_across_a_restart(spark, scratch):
    from murmur.sinks.topics import TopicConnector, read_dead_letters
    from murmur.streaming.consumer import start_consumer

    landing, conn = f"{scratch}/landing", TopicConnector(format="text", root=f"{scratch}/topics")
    src = TopicSource(format="parquet", path=landing)
    # Made-up messages: deliberately broken, nested too deeply, without an id, null and empty.
    parts = [[_post(1), "{oops", "[" * 200_000], [_post(2), '{"id":null}', None, ""]]
    for i, bodies in enumerate(parts):
        _records(spark, i * 10, bodies).coalesce(1).write.mode("append").parquet(landing)
        _run(start_consumer(src.read_stream(spark), conn, f"{scratch}/c", trigger={"availableNow": True}))
    got = {r.record_id: (r.reason, r.value) for r in read_dead_letters(spark, conn).collect()}
    assert got == {1: ("decode", b"{oops"), 2: ("decode", b"[" * 200_000), 11: ("handler", b'{"id":null}'), 12: ("decode", None), 13: ("decode", b"")}


def test_connector_refusing_a_write_gets_the_rows_after_a_restart(spark, scratch):
    landing, args = f"{scratch}/landing", (f"{scratch}/table", f"{scratch}/ckpt")
    stream = lambda: TopicSource(format="parquet", path=landing).read_stream(spark)
    # Made-up posts for the test.
    _records(spark, 0, [_post(1), _post(1), _post(2, "two\\nlines")]).write.parquet(landing)
    refused = branches.start_connector_warehouse(stream(), *args, format="orc", options={"compression": "no such codec"}, trigger={"availableNow": True})
    with pytest.raises(StreamingQueryException):
        refused.awaitTermination()
    _run(branches.start_connector_warehouse(stream(), *args, format="orc", options={}, trigger={"availableNow": True}))
    rows = spark.read.orc(args[0]).collect()
    assert sorted((r.id, r.body) for r in rows) == [("p1", "ok"), ("p2", "two\nlines")]


def test_replay_publishes_recovered_letters_once(spark, scratch):
    topics = TopicConnector(format="text", root=f"{scratch}/topics")
    # Made-up messages for the test: single quotes, a price without an id, and deliberate junk.
    messages = ["{'id':'a','n':1}", '{"event":" PRICE_UPDATE","coin":"x"}', "{oops", '{"title":"t"}', '{"id":"b"}', None]
    _records(spark, 0, messages).write.parquet(f"{scratch}/landing")
    stream = TopicSource(format="parquet", path=f"{scratch}/landing").read_stream(spark)
    _run(start_consumer(stream, topics, f"{scratch}/c1", trigger={"availableNow": True}))
    for _ in range(2):
        _run(start_replay(spark, topics, f"{scratch}/c2", trigger={"availableNow": True}))
    assert sorted(r.value for r in topics.read(spark, Topics().resolve("main")).collect()) == [
        '{"coin":"x","event":" PRICE_UPDATE"}', '{"id":"a","n":1}',
    ]
    outcomes = {r.record_id: r.outcome for r in replay_report(spark, topics).collect()}
    assert outcomes == {0: "recovered", 1: "recovered", 2: "kept", 3: "kept", 5: "kept"}
