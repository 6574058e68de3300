"""Jobs over the operations log (``service_ops``) and the training history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators import ops_metrics, training_logs
from murmur.operators.running_metrics import RunningMetrics
from murmur.session import fresh_dir, use_utc
from murmur.sources.tables import SERVICE_OPS, TRAINING_HISTORY, read_table


def _ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, SERVICE_OPS)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, TRAINING_HISTORY)


def ops_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages processed, API calls and API errors."""
    return ops_metrics.ops_counters(_ops(spark, tables_dir))


def service_metrics_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service's metrics at the end of each day, from a log that is added week by week."""
    ops = _ops(spark, tables_dir)
    metrics = RunningMetrics(spark, fresh_dir(spark, "service-metrics"))
    week = F.to_date(F.date_trunc("week", "ts"))
    for (start,) in ops.select(week.alias("week")).distinct().orderBy("week").collect():
        metrics.add(ops.where(week == F.lit(start)), f"week-{start}")
    return metrics.by_day()


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative latency histograms of message processing and writes."""
    return ops_metrics.latency_histogram(_ops(spark, tables_dir))


def active_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open warehouse connections per resource."""
    return ops_metrics.active_connections(_ops(spark, tables_dir))


def active_connections_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections opened and closed per resource and hour, and the gauge after each hour."""
    return ops_metrics.active_connections_hourly(_ops(spark, tables_dir))


def ops_error_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations, failures and failure rate per stage and hour."""
    return ops_metrics.ops_error_rate_hourly(_ops(spark, tables_dir))


def latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency percentiles per stage and day."""
    return ops_metrics.latency_quantiles(_ops(spark, tables_dir))


def slow_operations_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten slowest operations of each stage."""
    return ops_metrics.slowest_operations(_ops(spark, tables_dir))


def resource_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations, failures, mean and longest duration per resource and day."""
    return ops_metrics.resource_health_daily(_ops(spark, tables_dir))


def early_stopping_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where early stopping with patience 5 stops each logged run, and its best epoch."""
    return training_logs.early_stopping(_history(spark, tables_dir))


def best_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The epoch a keep-best checkpoint holds at the end of each run."""
    return training_logs.best_checkpoint(_history(spark, tables_dir))


def training_log_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one CSV log per run and read the logs back."""
    out = fresh_dir(spark, "training_logs")
    training_logs.write_training_logs(_history(spark, tables_dir), out)
    return training_logs.read_training_logs(spark, out)
