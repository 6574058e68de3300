"""Service metrics that keep running as the operations log grows.

The log arrives in slices. Each slice is reduced once to one row of partial results per day
and to the ids of its new operations; both are published together, so a slice is added
whole or not at all. The metrics at the end of a day are the sums of all partial results up
to it. Neither adding nor reading looks at the log of earlier slices.

Copies of an operation share its time, so the ids are stored in order of their days, and a
slice is held against the ids of its own days only. Null and NaN durations count towards the counters but
not towards the histograms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.operators.ops_metrics import DEFAULT_LATENCY_BOUNDS
from murmur.session import stored
from murmur.sinks import files

_IDS, _DAYS = "ids", "days"


def _is(stage: str) -> Column:
    return F.col("stage") == stage


def _partials() -> dict[str, Column]:
    out = {
        "messages_processed": F.count_if(_is("message") & F.col("ok")),
        "api_calls": F.count_if(_is("api")),
        "api_errors": F.count_if(_is("api") & ~F.col("ok")),
        "active_connections": F.coalesce(F.sum(F.when(_is("connect"), F.col("delta"))), F.lit(0)).cast("long"),
    }
    timed = F.col("seconds").isNotNull() & ~F.isnan("seconds")
    for stage in ("message", "write"):
        own = _is(stage) & timed
        out |= {f"{stage}_{i}": F.count_if(own & (F.col("seconds") <= b)) for i, b in enumerate(DEFAULT_LATENCY_BOUNDS)}
        out[f"{stage}_seconds"] = F.coalesce(F.sum(F.when(own, F.col("seconds"))), F.lit(0.0))
    return out


class RunningMetrics:
    """The partial results of an operations log, kept in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _slices(self, part: str) -> list[str]:
        names = [n for n in files.child_names(self.spark, self.path) if n.startswith("slice=")]
        return [f"{self.path}/{n}/{part}" for n in names]

    def add(self, ops: DataFrame, name: str) -> bool:
        """Add a slice of the log under its ``name``; ``False`` if it was added before.

        Operations that an earlier slice brought are left out, under whatever name.
        """
        if files.exists(self.spark, f"{self.path}/slice={name}"):
            return False
        columns = ("op_id", "stage", "ok", "seconds", "delta")
        new = ops.select(F.to_date("ts").alias("day"), *columns).dropDuplicates(["op_id"])
        if known := self._slices(_IDS):
            days = [r.day for r in ops.select(F.to_date("ts").alias("day")).distinct().collect()]
            ids = self.spark.read.schema("op_id long, day date").parquet(*known)
            new = new.join(ids.where(F.col("day").isin(days)).select("op_id"), "op_id", "left_anti")
        new = stored(new, "new-operations")
        partials = new.groupBy("day").agg(*[c.alias(n) for n, c in _partials().items()])

        def publish(staging: str) -> None:
            new.select("op_id", "day").sortWithinPartitions("day").write.parquet(f"{staging}/{_IDS}")
            partials.write.parquet(f"{staging}/{_DAYS}")

        return files.write_once(self.spark, f"{self.path}/slice={name}", publish)

    def by_day(self) -> DataFrame:
        """The metrics as they stood at the end of each day with an operation."""
        names = list(_partials())
        schema = ", ".join(["day date", *[f"{n} {'double' if n.endswith('_seconds') else 'long'}" for n in names]])
        folders = self._slices(_DAYS)
        parts = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        # One row per day is left, which a single task can put in order.
        days = parts.groupBy("day").agg(*[F.sum(n).alias(n) for n in names])
        so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        days = days.select("day", *[F.sum(n).over(so_far).alias(n) for n in names])
        buckets = {s: F.array(*[f"{s}_{i}" for i in range(len(DEFAULT_LATENCY_BOUNDS))]).alias(f"{s}_buckets") for s in ("message", "write")}
        return days.select("day", *names[:4], buckets["message"], "message_seconds", buckets["write"], "write_seconds")
