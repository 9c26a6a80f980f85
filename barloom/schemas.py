"""Spark DDL schemas for the inputs and the two core tables."""

PRICES = ("open", "high", "low", "close")
MEASURES = (*PRICES, "volume")
BAR_KEY = ("symbol", "timestamp")
BAR_COLUMNS = (*BAR_KEY, *MEASURES)

# Ordering columns for messages with the same bar key; the message that sorts last is the latest.
MESSAGE_ORDER = ("recorded_at", "partition", "offset")

BARS_SCHEMA = "symbol STRING, timestamp TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE"
AVERAGES_SCHEMA = (
    "timestamp TIMESTAMP, symbol STRING, sma_7 DOUBLE, sma_30 DOUBLE, sma_60 DOUBLE"
)
MESSAGES_SCHEMA = "partition BIGINT, offset BIGINT, timestamp TIMESTAMP, topic STRING, key BINARY, value BINARY"
PATCHES_SCHEMA = f"patch_id BIGINT, {BARS_SCHEMA}"
VENDOR_BARS_SCHEMA = (
    "fetch_seq BIGINT, fetched_at TIMESTAMP, symbol STRING, bar_time TIMESTAMP, "
    "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, volume BIGINT"
)
DELIVERY_REPORTS_SCHEMA = "reported_at TIMESTAMP, feed STRING, symbol STRING, partition BIGINT, offset BIGINT, error STRING"
TRACKED_SYMBOLS_SCHEMA = "symbol STRING, company STRING"
WATCHLISTS_SCHEMA = "watchlist_id BIGINT, symbol STRING"
CHART_REQUESTS_SCHEMA = "request_id BIGINT, requested_at TIMESTAMP, panel STRING, symbol STRING, range_from TIMESTAMP, range_to TIMESTAMP"
TRADING_DAYS_SCHEMA = "session_date DATE"
