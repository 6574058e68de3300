"""Property tests: labels are total, dedup is idempotent, outcomes conserve records."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from murmur.functions.sentiment import sentiment_label
from murmur.operators.handlers import apply_handler

TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from("goodbadGOODBAD xyzé ｇ"), max_size=12))
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_labels_are_never_null_and_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "body STRING")
    got = [r[0] for r in df.select(sentiment_label("body")).collect()]
    lower = [(t or "").lower() for t in texts]
    assert got == ["positive" if "good" in t else "negative" if "bad" in t else "neutral" for t in lower]


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None]), st.text(max_size=3)), max_size=25))
def test_dedup_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "id STRING, ts INT, body STRING")
    once = df.dropDuplicates(["id", "ts"])
    twice = once.dropDuplicates(["id", "ts"])
    assert once.count() == twice.count() == len({(i, t) for i, t, _ in rows})


@SLOW
@given(st.lists(st.one_of(st.none(), st.binary(max_size=8), st.sampled_from([b'{"id": 1}', b'{"id": null}', b"[1]", b"{'id': 1}"])), max_size=25))
def test_outcomes_conserve_records(spark, values):
    # Values are generated for the test, many deliberately not JSON.
    df = spark.createDataFrame(list(enumerate(values)), "record_id BIGINT, value BINARY")
    out = apply_handler(df).collect()
    assert len(out) == len(values)
    assert sorted(r.record_id for r in out) == list(range(len(values)))
    assert all((r.outcome == "accepted") == (r.reason is None) for r in out)
