"""Jobs over price ticks and exchange symbol payloads, and the return forecaster."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.forecast.compare import compare_feature_sets, weekly_backtest
from murmur.forecast.model import load_weights, score
from murmur.forecast.sequences import (
    build_sequences,
    check_training_data,
    latest_windows,
    log_return,
    price_windows,
    sample_windows,
    split_by_time,
    validate_training_data,
)
from murmur.forecast.train import TrainConfig, train
from murmur.operators import listed_prices, prices, symbols
from murmur.operators.market_mood import hourly_prices_and_mood, word_reactions
from murmur.session import fresh_dir, use_utc
from murmur.sinks.topics import TopicConnector, Topics, price_update_message, publish_by_key
from murmur.sources.tables import EXCHANGE_PAYLOADS, FEED_MESSAGES, PRICE_TICKS, read_table


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, PRICE_TICKS)


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, EXCHANGE_PAYLOADS)


def price_ticks_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated ticks: one row per tick with a normalised coin and a positive price."""
    return prices.clean_ticks(_ticks(spark, tables_dir))


def price_tick_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped ticks counted by reason."""
    return prices.tick_rejections(_ticks(spark, tables_dir))


def latest_price_per_coin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent valid price of every coin."""
    return prices.latest_price_per_coin(_ticks(spark, tables_dir))


def price_sentiment_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly prices of every coin beside the sentiment of the posts written in that hour."""
    return hourly_prices_and_mood(_ticks(spark, tables_dir), read_table(spark, tables_dir, FEED_MESSAGES))


def word_market_reaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word in posts, how the market moved in the hour after they were written."""
    return word_reactions(_ticks(spark, tables_dir), read_table(spark, tables_dir, FEED_MESSAGES))


def listed_coin_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed coin's latest price when each exchange catalogue was fetched, and its age."""
    return listed_prices.listed_coin_prices(_payloads(spark, tables_dir), _ticks(spark, tables_dir))


def price_updates_publish(spark: SparkSession, tables_dir: str, key: str = "main") -> DataFrame:
    """Publish each tick as a price-update message to the topic of ``key``; read it back."""
    topic = Topics().resolve(key)
    connector = TopicConnector(format="text", root=fresh_dir(spark, "topics"))
    publish_by_key(_ticks(spark, tables_dir).select(price_update_message().alias("value")), key, connector)
    return connector.read(spark, topic)


def symbol_catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the ordered symbol list of every payload as a table and read it back."""
    out = fresh_dir(spark, "symbol_catalog")
    symbols.symbol_catalog(_payloads(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def symbol_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payload: number of symbols and the first ten."""
    return symbols.symbol_preview(_payloads(spark, tables_dir))


def symbol_catalog_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct symbols of the newest payload that yielded any."""
    return symbols.latest_catalog(_payloads(spark, tables_dir))


def symbol_catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols listed or delisted between consecutive successful payloads."""
    return symbols.catalog_changes(_payloads(spark, tables_dir))


def price_sequences_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and validation samples of eight consecutive returns per coin."""
    return build_sequences(_ticks(spark, tables_dir))


class TrainingDataError(ValueError):
    """A failed training-data check; ``report`` holds the per-split report."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def training_data_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: samples with features and with labels; raises when a check fails."""
    report = validate_training_data(build_sequences(_ticks(spark, tables_dir))).cache()
    try:
        check_training_data(report)
    except ValueError as exc:
        raise TrainingDataError(str(exc), report) from exc
    return report


def lstm_forecast_train(spark: SparkSession, tables_dir: str, config: TrainConfig = TrainConfig()) -> DataFrame:
    """Train the return model across executors; returns the per-epoch history."""
    work = fresh_dir(spark, "lstm")
    return train(build_sequences(_ticks(spark, tables_dir)), work, config)


def forecast_next_return(spark: SparkSession, tables_dir: str, config: TrainConfig = TrainConfig()) -> DataFrame:
    """Train, load the saved best weights and predict each coin's next return."""
    work = fresh_dir(spark, "lstm")
    ticks = _ticks(spark, tables_dir)
    train(build_sequences(ticks), work, config)
    params = load_weights(spark, f"{work}/best_weights")
    scored = score(latest_windows(ticks), params)
    return scored.select("coin", "last_tick_id", F.element_at("y_hat", -1).alias("predicted"))


def forecast_with_sentiment(spark: SparkSession, tables_dir: str, config: TrainConfig = TrainConfig()) -> DataFrame:
    """Whether post sentiment lowers the error of forecasting a coin's next hourly return.

    Two models learn from the same samples, one from returns and one from returns and the
    balance of positive and negative posts in each hour.
    """
    hours = price_sentiment_hourly(spark, tables_dir).select(
        "coin",
        "hour_start",
        "close",
        F.when(F.col("posts") > 0, (F.col("positive") - F.col("negative")) / F.col("posts")).otherwise(0.0).alias("balance"),
    )
    windows = sample_windows(
        hours,
        key="coin",
        order=("hour_start",),
        features={"return": log_return("close"), "balance": "balance"},
        target="return",
        lookback=1,
    )
    feature_sets = {"price": [0], "price_sentiment": [0, 1]}
    return compare_feature_sets(split_by_time(windows, "hour_start"), feature_sets, fresh_dir(spark, "feature-sets"), config)


BACKTEST_WEEKS = (dt.date(2026, 2, 8), dt.date(2026, 2, 15), dt.date(2026, 2, 22))


def forecast_weekly_backtest(
    spark: SparkSession, tables_dir: str, weeks: tuple[dt.date, ...] = BACKTEST_WEEKS, config: TrainConfig = TrainConfig()
) -> DataFrame:
    """How the forecaster would have done in each week, trained on what was known at its start."""
    return weekly_backtest(price_windows(_ticks(spark, tables_dir)), "ts", weeks, fresh_dir(spark, "backtest"), config)
