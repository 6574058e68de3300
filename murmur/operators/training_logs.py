"""Training-history analysis: early stopping, keep-best checkpoints, CSV logs.

A history row holds one epoch's metrics of one run. A restarted run logs some
epochs again, so each epoch uses its row with the latest ``logged_at``. Runs are
short (at most a few dozen epochs), so per-run windows sort small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

METRICS = ("loss", "mae", "val_loss", "val_mae")
LOG_HEADER = ("epoch", *METRICS)


def latest_epochs(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the row with the greatest ``logged_at``."""
    row = F.struct(*METRICS, "logged_at")
    g = history.groupBy("run_id", "epoch").agg(F.max_by(row, F.col("logged_at")).alias("_r"))
    return g.select("run_id", "epoch", *[F.col(f"_r.{m}").alias(m) for m in METRICS])


def _numeric(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def early_stopping(history: DataFrame, patience: int = 5, monitor: str = "val_loss") -> DataFrame:
    """Where early stopping on ``monitor`` stops, and the best epoch, per run.

    An epoch improves when its value is a number strictly below the best so far;
    NaN and null never improve. ``stop_epoch`` is the first epoch at least
    ``patience`` epochs after the last improvement (or after -1 with none).
    """
    e = latest_epochs(history)
    v = F.col(monitor)
    run = Window.partitionBy("run_id").orderBy("epoch")
    before = run.rowsBetween(Window.unboundedPreceding, -1)
    upto = run.rowsBetween(Window.unboundedPreceding, 0)
    prev_best = F.min(F.when(_numeric(v), v)).over(before)
    e = e.withColumn("_improves", _numeric(v) & (prev_best.isNull() | (v < prev_best)))
    e = e.withColumn(
        "_last_improve",
        F.coalesce(F.max(F.when(F.col("_improves"), F.col("epoch"))).over(upto), F.lit(-1)),
    )
    e = e.withColumn(
        "_stop",
        F.min(F.when(F.col("epoch") - F.col("_last_improve") >= patience, F.col("epoch"))).over(
            Window.partitionBy("run_id")
        ),
    )
    in_range = F.col("_stop").isNull() | (F.col("epoch") <= F.col("_stop"))
    best = F.max_by(F.struct("epoch", v.alias("v")), F.when(F.col("_improves") & in_range, F.col("epoch")))
    g = e.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("epochs_logged"),
        best.alias("_best"),
        F.first("_stop").alias("stop_epoch"),
    )
    return g.select(
        "run_id",
        "epochs_logged",
        F.col("_best.epoch").cast("int").alias("best_epoch"),
        F.col("_best.v").cast("double").alias("best_val_loss"),
        F.col("stop_epoch").cast("int"),
    )


def best_checkpoint(history: DataFrame, monitor: str = "val_loss") -> DataFrame:
    """Per run, the epoch a keep-best checkpoint holds: lowest number, earliest on ties."""
    e = latest_epochs(history).where(_numeric(F.col(monitor)))
    g = e.groupBy("run_id").agg(
        F.min_by(F.struct("epoch", monitor, "loss"), F.struct(monitor, "epoch")).alias("_b")
    )
    return g.select(
        "run_id",
        F.col("_b.epoch").cast("int").alias("epoch"),
        F.col(f"_b.{monitor}").alias("val_loss"),
        F.col("_b.loss").alias("loss"),
    )


CSV_OPTIONS = {"header": "true", "nanValue": "nan", "nullValue": "", "emptyValue": ""}
LOG_SCHEMA = "epoch INT, loss DOUBLE, mae DOUBLE, val_loss DOUBLE, val_mae DOUBLE"


def write_training_logs(history: DataFrame, path: str) -> None:
    """Write one CSV log per run under ``path/run_id=<id>/``, header first, epochs ascending.

    Each run's rows are sent to one task, so each run folder holds one file. The number of
    tasks is given, as by volume Spark would have very few of them create all the files.
    """
    e = latest_epochs(history)
    tasks = 2 * history.sparkSession.sparkContext.defaultParallelism
    (
        e.repartition(tasks, "run_id")
        .sortWithinPartitions("run_id", "epoch")
        .select("run_id", *LOG_HEADER)
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .partitionBy("run_id")
        .csv(path)
    )


def read_training_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV logs written by :func:`write_training_logs` (``nan`` as NaN, empty as null)."""
    df = spark.read.schema(LOG_SCHEMA + ", run_id BIGINT").options(**CSV_OPTIONS).csv(path)
    return df.select("run_id", *LOG_HEADER)


# Reference SQL (DuckDB) for the keep-best checkpoint and the exported logs.

BEST_CHECKPOINT_SQL = """
WITH latest AS (SELECT * FROM training_history
                QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1),
numeric AS (SELECT * FROM latest WHERE val_loss IS NOT NULL AND NOT isnan(val_loss))
SELECT run_id, CAST(epoch AS INTEGER) AS epoch, val_loss, loss FROM numeric
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_loss ASC, epoch ASC) = 1
"""

TRAINING_LOG_EXPORT_SQL = """
SELECT run_id, CAST(epoch AS INTEGER) AS epoch, loss, mae, val_loss, val_mae FROM training_history
QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
"""

EARLY_STOPPING_EPOCHS_SQL = """
WITH latest AS (SELECT run_id, epoch, val_loss FROM training_history
                QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1),
marked AS (
  SELECT *, (val_loss IS NOT NULL AND NOT isnan(val_loss)
             AND (prev_best IS NULL OR val_loss < prev_best)) AS improves
  FROM (SELECT *, min(CASE WHEN NOT isnan(val_loss) THEN val_loss END) OVER (
                   PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
        FROM latest)),
runs AS (
  SELECT *, coalesce(max(CASE WHEN improves THEN epoch END) OVER (
                PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1) AS last_improve
  FROM marked),
stops AS (SELECT run_id, min(epoch) FILTER (WHERE epoch - last_improve >= 5) AS stop_epoch, count(*) AS n
          FROM runs GROUP BY run_id),
best AS (SELECT r.run_id, arg_max(r.epoch, r.epoch) AS best_epoch, arg_max(r.val_loss, r.epoch) AS best_val_loss
         FROM runs r JOIN stops s USING (run_id)
         WHERE r.improves AND (s.stop_epoch IS NULL OR r.epoch <= s.stop_epoch) GROUP BY r.run_id)
SELECT s.run_id, CAST(s.n AS INTEGER) AS epochs_logged, CAST(b.best_epoch AS INTEGER) AS best_epoch,
       b.best_val_loss, CAST(s.stop_epoch AS INTEGER) AS stop_epoch
FROM stops s LEFT JOIN best b USING (run_id)
"""
