"""DuckDB SQL stating the results of queries over the landed tables.

Each statement lives beside its query's code, named for what it computes; this
module only maps query names to them. The tables are DuckDB views under their
own names; timestamps are returned as UTC wall-clock values.
"""

from __future__ import annotations

from murmur.operators import feed, listed_prices, market_mood, ops_metrics, posts, symbols, training_logs

ORACLE_SQL: dict[str, str] = {
    "ops_counters": ops_metrics.OPS_COUNTERS_SQL,
    "latency_histogram": ops_metrics.LATENCY_HISTOGRAM_SQL,
    "active_connections": ops_metrics.ACTIVE_CONNECTIONS_SQL,
    "active_connections_hourly": ops_metrics.ACTIVE_CONNECTIONS_HOURLY_SQL,
    "ops_error_rate_hourly": ops_metrics.OPS_ERROR_RATE_HOURLY_SQL,
    "slow_operations_top": ops_metrics.SLOW_OPERATIONS_TOP_SQL,
    "resource_health_daily": ops_metrics.RESOURCE_HEALTH_DAILY_SQL,
    "best_checkpoint": training_logs.BEST_CHECKPOINT_SQL,
    "early_stopping_epochs": training_logs.EARLY_STOPPING_EPOCHS_SQL,
    "training_log_export": training_logs.TRAINING_LOG_EXPORT_SQL,
    "price_sentiment_hourly": market_mood.PRICE_SENTIMENT_HOURLY_SQL,
    "word_market_reaction": market_mood.WORD_REACTIONS_SQL,
    "listed_coin_prices": listed_prices.LISTED_COIN_PRICES_SQL,
    "label_fetched_posts": posts.LABEL_FETCHED_POSTS_SQL,
    "post_created_at": posts.POST_CREATED_AT_SQL,
    "sentiment_by_community": posts.SENTIMENT_BY_COMMUNITY_SQL,
    "newest_posts_per_community": posts.NEWEST_POSTS_PER_COMMUNITY_SQL,
    "newest_posts": posts.NEWEST_POSTS_SQL,
    "fetched_posts_upsert": posts.FETCHED_POSTS_UPSERT_SQL,
    "partition_offsets": feed.PARTITION_OFFSETS_SQL,
    "resent_messages": feed.RESENT_MESSAGES_SQL,
    "write_budget": feed.WRITE_BUDGET_SQL,
    "message_kinds": feed.MESSAGE_KINDS_SQL,
    "feed_price_updates": feed.FEED_PRICE_UPDATES_SQL,
    "dead_letter_summary": feed.DEAD_LETTER_SUMMARY_SQL,
    "consumer_dead_letter": feed.CONSUMER_DEAD_LETTER_SQL,
    "late_post_report": feed.LATE_POST_REPORT_SQL,
    "community_activity_top": feed.COMMUNITY_ACTIVITY_TOP_SQL,
    "raw_archive_partitioned": feed.RAW_ARCHIVE_PARTITIONED_SQL,
    "results_batch_insert": posts.RESULTS_BATCH_INSERT_SQL,
    "keyword_sentiment_custom": posts.KEYWORD_SENTIMENT_CUSTOM_SQL,
    "symbol_catalog_load": symbols.SYMBOL_CATALOG_LOAD_SQL,
    "symbol_preview": symbols.SYMBOL_PREVIEW_SQL,
    "symbol_catalog_latest": symbols.SYMBOL_CATALOG_LATEST_SQL,
    "symbol_catalog_changes": symbols.SYMBOL_CATALOG_CHANGES_SQL,
}
