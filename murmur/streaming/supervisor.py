"""Supervision of several streaming queries started from one source.

When one query fails or a write budget stops it, the others are stopped cleanly
and the report says why each one ended.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql.streaming import StreamingQuery

FINISHED, FAILED, BUDGET, STOPPED, TIMEOUT = "finished", "failed", "budget_stop", "stopped", "timeout"


def supervise(
    queries: Mapping[str, StreamingQuery],
    *,
    timeout: float | None = None,
    is_budget_stop: Callable[[Exception], bool] = lambda error: False,
    poll_seconds: float = 0.2,
) -> dict[str, dict]:
    """Wait for the queries; on the first failure or budget stop, stop the rest.

    Returns ``{name: {"status": ..., "reason": ...}}``. A query that ends by itself
    (for example with an ``availableNow`` trigger) is ``finished``.
    """
    report: dict[str, dict] = {}
    deadline = None if timeout is None else time.monotonic() + timeout
    trouble = None
    while len(report) < len(queries):
        for name, q in queries.items():
            if name in report or q.isActive:
                continue
            err = q.exception()
            if err is None:
                report[name] = {"status": FINISHED, "reason": None}
            elif is_budget_stop(err):
                report[name] = {"status": BUDGET, "reason": "write budget reached"}
                trouble = trouble or name
            else:
                report[name] = {"status": FAILED, "reason": str(err)}
                trouble = trouble or name
        if trouble is not None or (deadline is not None and time.monotonic() > deadline):
            status = STOPPED if trouble is not None else TIMEOUT
            for name, q in queries.items():
                if name not in report:
                    q.stop()
                    report[name] = {
                        "status": status,
                        "reason": f"stopped after {trouble} ended" if trouble else "timed out",
                    }
            break
        if len(report) < len(queries):
            time.sleep(poll_seconds)
    return report
