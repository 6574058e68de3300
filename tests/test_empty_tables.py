"""Every job runs on empty tables (same schemas, no rows)."""

import os

import pytest

from murmur.__main__ import jobs
from murmur.plans import market_jobs

TABLES = ("feed_messages", "fetched_posts", "price_ticks", "exchange_payloads", "service_ops", "training_history")
# Jobs that must refuse empty input instead of returning rows.
REFUSE = {"training_data_validate", "lstm_forecast_train", "forecast_next_return", "forecast_with_sentiment"}


@pytest.fixture(scope="module")
def empty_dir(spark, data_root):
    from murmur.session import fresh_dir

    out = fresh_dir(spark, "empty_tables")
    for t in TABLES:
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{t}.parquet")).limit(0).write.parquet(f"{out}/{t}.parquet")
    return out


@pytest.mark.parametrize("name", sorted(set(jobs()) - REFUSE))
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = jobs()[name](spark, empty_dir).collect()
    if name == "ops_counters":
        assert [tuple(r) for r in rows] == [(0, 0, 0)]
    elif name == "feed_quality_report":
        assert len(rows) == 10 and all(r.n == 0 for r in rows)
    elif name == "latency_histogram":
        assert len(rows) == 30 and all(r.cumulative == 0 and r.observations == 0 for r in rows)
    else:
        assert rows == []


@pytest.mark.parametrize("name", sorted(REFUSE))
def test_training_refuses_empty_input(spark, empty_dir, name):
    with pytest.raises(ValueError):
        jobs()[name](spark, empty_dir).collect()


def test_empty_validation_report(spark, empty_dir):
    with pytest.raises(market_jobs.TrainingDataError) as err:
        market_jobs.training_data_validate(spark, empty_dir)
    assert {r.split: r.ok for r in err.value.report.collect()} == {"train": False, "validation": False}
