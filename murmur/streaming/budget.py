"""Write budget: admit whole micro-batches to the archive until a limit, then stop.

Before admitting a batch the test is ``total + rows >= limit``, where ``total``
counts the rows of batches already admitted. When it holds the batch is refused,
the refusal is recorded and the query stops; otherwise the batch is archived and
recorded in a ledger. Admitted rows therefore never exceed ``limit - 1``.

The ledger is durable (one folder per admitted batch id, written once), so the total
survives restarts and a replayed batch is not counted twice. A refused batch
raises inside ``foreachBatch``, so Spark does not commit it: raising the limit
later and restarting on the same checkpoint processes it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.functions.messages import POST_FIELDS, decode_posts
from murmur.operators.feed import strict_post_decode
from murmur.operators.ordering import running_total
from murmur.sinks import files
from murmur.streaming.branches import ARCHIVE_OPTIONS

# Default budget of the archive, in records.
DEFAULT_WRITE_LIMIT = 100
REFUSAL_MARKER = "_refused"
LEDGER_SCHEMA = "batch_id BIGINT, source_batch BIGINT, rows BIGINT, total_after BIGINT"


class BudgetExceeded(RuntimeError):
    """Raised from a micro-batch that the write budget refuses."""


def is_budget_stop(error: Exception) -> bool:
    """True when a query failed because its write budget refused a batch."""
    return BudgetExceeded.__name__ in str(error)


def ledger_total(spark: SparkSession, ledger: str) -> int:
    if not any(n.startswith("batch=") for n in files.child_names(spark, ledger)):
        return 0
    row = read_ledger(spark, ledger).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("t")).first()
    return int(row["t"])


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Admitted batches: stream batch id, first source batch, rows and total after it."""
    if not any(n.startswith("batch=") for n in files.child_names(spark, ledger)):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger.rstrip('/')}/batch=*")


def refused(spark: SparkSession, ledger: str) -> bool:
    """True when the budget has refused a batch and stopped its query."""
    return files.exists(spark, f"{ledger.rstrip('/')}/{REFUSAL_MARKER}")


def start_budgeted_archive(
    records: DataFrame,
    archive_path: str,
    ledger_path: str,
    checkpoint: str,
    *,
    limit: int = DEFAULT_WRITE_LIMIT,
    source_batch_col: str | None = "batch_id",
    strict: bool = False,
    trigger: dict | None = None,
    name: str = "archive",
) -> StreamingQuery:
    """Archive decoded posts under a write budget; see the module docstring."""
    keep = (source_batch_col,) if source_batch_col and source_batch_col in records.columns else ()
    if strict:
        posts = strict_post_decode(records, keep).where(F.col("reason").isNull()).select(*keep, *POST_FIELDS)
    else:
        posts = decode_posts(records, "value", keep=keep)
    spark = records.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        entry = f"{ledger_path.rstrip('/')}/batch={batch_id:012d}"
        target = f"{archive_path.rstrip('/')}/batch={batch_id:012d}"
        stats = batch.agg(
            F.count(F.lit(1)).alias("n"),
            (F.min(keep[0]) if keep else F.lit(None).cast("long")).alias("src"),
        ).first()
        rows, source = int(stats["n"]), stats["src"]
        if rows == 0:
            return
        if files.exists(spark, entry):
            admitted_before = True
            total_after = None
        else:
            admitted_before = False
            total = ledger_total(spark, ledger_path)
            if total + rows >= limit:
                marker = f"{ledger_path.rstrip('/')}/{REFUSAL_MARKER}"
                if not files.exists(spark, marker):
                    files.write_text(spark, marker, f"{batch_id}\n")
                raise BudgetExceeded(
                    f"write budget of {limit} reached: {total} admitted, batch {batch_id} has {rows}"
                )
            total_after = total + rows
        out = batch.drop(*keep) if keep else batch
        if not files.write_once(spark, target, lambda staging: out.write.options(**ARCHIVE_OPTIONS).json(staging)):
            files.drain(batch)
        if not admitted_before:
            entry_row = spark.createDataFrame([(batch_id, source, rows, total_after)], LEDGER_SCHEMA).coalesce(1)
            files.write_once(spark, entry, lambda staging: entry_row.write.parquet(staging))

    w = posts.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode("append")
    if trigger:
        w = w.trigger(**trigger)
    return w.foreachBatch(write_batch).start()


def budget_admissions(feed: DataFrame, limit: int = DEFAULT_WRITE_LIMIT) -> DataFrame:
    """Batch form over landed records: admitted ``batch_id`` groups with rows and total after.

    Running totals only grow, so the admitted batches are exactly those whose
    running total stays below ``limit``.
    """
    per = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    totals = running_total(per, "batch_id", "rows", out="total_after")
    return totals.where(F.col("total_after") < limit).select("batch_id", "rows", "total_after")
