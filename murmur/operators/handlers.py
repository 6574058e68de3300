"""Calling a caller-supplied handler on every message, with dead letters.

Each message's bytes must be strict UTF-8 holding one standard JSON document.
The parsed value goes to the handler; its return value is ignored and only
raising counts as failure. Records that cannot be parsed (reason ``decode``) or
whose handler raises (reason ``handler``) become dead letters carrying their
original bytes; one failure never stops the others.

The handler runs in Arrow batches on executors (``mapInPandas``). Spark may run a
task again after a failure, so the handler must be idempotent, and its output
should be persisted before it is split into accepted rows and dead letters.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.session import ship_package

ACCEPTED, DEAD_LETTER = "accepted", "dead_letter"
DECODE, HANDLER = "decode", "handler"

OUTCOME_SCHEMA = "record_id BIGINT, outcome STRING, reason STRING, error STRING, value BINARY"


def _reject_constant(name: str) -> Any:
    raise ValueError(f"not standard JSON: {name}")


def parse_strict(value: bytes | None) -> Any:
    """Parse bytes as strict UTF-8 standard JSON; raises ``ValueError`` otherwise.

    NaN and Infinity are rejected. Of repeated member names the last value counts.
    """
    if value is None:
        raise ValueError("null value")
    text = bytes(value).decode("utf-8")
    if not text:
        raise ValueError("empty value")
    return json.loads(text, parse_constant=_reject_constant)


def require_post_id(message: Any) -> None:
    """Default handler: a message must be a JSON object with a non-null ``id``."""
    if not isinstance(message, dict) or message.get("id") is None:
        raise ValueError("message is not an object with an id")


def apply_handler(
    records: DataFrame,
    handler: Callable[[Any], Any] = require_post_id,
    *,
    id_col: str = "record_id",
    value_col: str = "value",
) -> DataFrame:
    """Call ``handler`` on every record; one outcome row per input record (repeats included)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            outcome, reason, error = [], [], []
            for raw in pdf[value_col]:
                try:
                    message = parse_strict(raw)
                except (ValueError, TypeError, RecursionError) as exc:
                    outcome.append(DEAD_LETTER), reason.append(DECODE), error.append(str(exc))
                    continue
                try:
                    handler(message)
                except Exception as exc:
                    outcome.append(DEAD_LETTER), reason.append(HANDLER), error.append(str(exc))
                    continue
                outcome.append(ACCEPTED), reason.append(None), error.append(None)
            yield pd.DataFrame(
                {
                    "record_id": pdf[id_col],
                    "outcome": outcome,
                    "reason": reason,
                    "error": error,
                    "value": pdf[value_col],
                }
            )

    ship_package(records.sparkSession)
    return records.select(F.col(id_col), F.col(value_col)).mapInPandas(run, OUTCOME_SCHEMA)


def dead_letters(outcomes: DataFrame) -> DataFrame:
    """The dead-letter messages of an outcome table: original bytes, reason and error."""
    return outcomes.where(F.col("outcome") == DEAD_LETTER).select("record_id", "value", "reason", "error")
