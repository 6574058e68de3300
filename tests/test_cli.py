"""The command-line runner."""

import os

from murmur.__main__ import jobs, main
from murmur.plans import ops_jobs


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "feed_quality_report" in listed and "lstm_forecast_train" in listed
    assert "results_rows" not in jobs()


def test_runs_a_job_to_parquet(spark, scratch, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert main(["ops_counters", folder, "--out", f"{scratch}/out"]) == 0
    written = spark.read.parquet(f"{scratch}/out")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, ops_jobs.ops_counters(spark, folder).collect()))


def test_unknown_job_is_an_error(capsys):
    import pytest

    with pytest.raises(SystemExit) as exit_info:
        main(["no_such_job", "/nowhere"])
    assert exit_info.value.code == 2
    assert "unknown job" in capsys.readouterr().err
