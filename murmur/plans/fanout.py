"""The main streaming job: decode, label, and fan out to archive, results topic and
results table, with one checkpoint per branch and supervision across them.

Layout under ``out_root``: ``archive/`` (JSON), ``topics/<results topic>/`` (when
the connector is file based), ``results_table/`` (Parquet by load), and
``checkpoints/<branch>/``. Restarting with the same ``out_root`` resumes every
branch from its checkpoint, so nothing is lost or written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from murmur.sinks.topics import TopicConnector, Topics
from murmur.streaming.branches import start_archive, start_dead_letters, start_results, start_warehouse
from murmur.streaming.budget import is_budget_stop, start_budgeted_archive
from murmur.streaming.source import TopicSource
from murmur.streaming.supervisor import supervise


@dataclass(frozen=True)
class FanoutPaths:
    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def results_table(self) -> str:
        return f"{self.root}/results_table"

    @property
    def ledger(self) -> str:
        return f"{self.root}/budget_ledger"

    def checkpoint(self, branch: str) -> str:
        return f"{self.root}/checkpoints/{branch}"


def run_post_stream(
    spark: SparkSession,
    source: TopicSource,
    out_root: str,
    *,
    connector: TopicConnector | None = None,
    topics: Topics | None = None,
    write_limit: int | None = None,
    strict: bool = False,
    trigger: dict | None = None,
    timeout: float | None = None,
    branches: tuple[str, ...] = ("archive", "results", "warehouse"),
) -> dict[str, dict]:
    """Start the branches, wait, and stop the rest when one fails or the budget stops.

    ``write_limit`` puts the archive under a write budget (off by default). ``strict``
    lets only well-formed posts through and adds a branch for the other records, which
    go to the dead-letter topic.
    ``trigger`` defaults to processing everything available, then stopping.
    Returns the supervisor's report per branch.
    """
    paths = FanoutPaths(out_root.rstrip("/"))
    conn = connector or TopicConnector(format="text", root=f"{paths.root}/topics")
    trig = trigger or {"availableNow": True}
    if strict:
        branches = (*branches, "dead_letters")
    starters = {
        "archive": lambda: (
            start_archive(source.read_stream(spark), paths.archive, paths.checkpoint("archive"), strict=strict, trigger=trig)
            if write_limit is None
            else start_budgeted_archive(
                source.read_stream(spark), paths.archive, paths.ledger, paths.checkpoint("archive"),
                limit=write_limit, strict=strict, trigger=trig,
            )
        ),
        "results": lambda: start_results(source.read_stream(spark), conn, paths.checkpoint("results"), topics=topics, strict=strict, trigger=trig),
        "warehouse": lambda: start_warehouse(
            source.read_stream(spark), paths.results_table, paths.checkpoint("warehouse"), strict=strict, trigger=trig
        ),
        "dead_letters": lambda: start_dead_letters(
            source.read_stream(spark), conn, paths.checkpoint("dead_letters"), topics=topics, trigger=trig
        ),
    }
    queries = {}
    try:
        for name in branches:
            queries[name] = starters[name]()
    except Exception:
        # A branch that cannot start (bad options, missing connector) stops the others.
        for q in queries.values():
            q.stop()
        raise
    return supervise(queries, timeout=timeout, is_budget_stop=is_budget_stop)
