"""DuckDB SQL reference queries for the feeds, loads and moving averages."""

from barloom.plans.shared_sql import (
    SELECT_AVERAGES,
    BAR_COLUMNS_SQL,
    FINITE_BARS,
    FINITE_MEASURES,
    LATEST_VENDOR_BARS,
    IS_TRACKED,
    LATEST_MESSAGES,
    LATEST_PATCHES,
    averaged,
    full_window_mean_sql,
    trailing_window_sql,
    upsert_sql,
)

_TIME_TEXT = "replace(strftime({}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS timestamp"

_PUBLISHED_BARS_QUERY = f"SELECT symbol, {_TIME_TEXT.format('bar_time')}, {FINITE_MEASURES} FROM vendor_bars WHERE {IS_TRACKED}"

VENDOR_FEED_SCAN = f"""
SELECT CASE WHEN bar_time < '2024-08-21' THEN 'history' ELSE 'recent' END AS feed, symbol, bar_time AS timestamp,
       {FINITE_MEASURES}, fetch_seq
FROM vendor_bars WHERE {IS_TRACKED} AND bar_time >= '2020-01-01' AND bar_time < '2024-08-23'"""

HISTORY_FEED_PUBLISH = (
    f"{_PUBLISHED_BARS_QUERY} AND bar_time >= '2020-01-01' AND bar_time < '2024-08-21'"
)

RECENT_FEED_PUBLISH = (
    f"{_PUBLISHED_BARS_QUERY} AND bar_time::DATE IN ('2024-08-21', '2024-08-22')"
)

REPAIR_FEED_PUBLISH = f"""
WITH {LATEST_VENDOR_BARS}, {FINITE_BARS}
SELECT * REPLACE ({_TIME_TEXT.format("timestamp")})
FROM (SELECT {BAR_COLUMNS_SQL} FROM vendor WHERE {IS_TRACKED} AND symbol != '' EXCEPT FROM finite_bars)"""

FEED_DELIVERY_AUDIT = f"""
SELECT CASE WHEN bar_time < '2024-08-21' THEN 'history' ELSE 'recent' END AS feed, symbol,
       count(*) AS delivered, count(*) AS traced, count(DISTINCT bar_time) AS bars,
       min(bar_time) AS first_bar, max(bar_time) AS last_bar
FROM vendor_bars WHERE {IS_TRACKED} AND bar_time >= '2020-01-01' AND bar_time < '2024-08-23' GROUP BY ALL"""

FEEDS_TO_SMA_TABLE = f"""
WITH {LATEST_VENDOR_BARS},
{averaged(f"FROM vendor WHERE {IS_TRACKED} AND symbol != '' AND timestamp >= '2020-01-01' AND timestamp < '2024-08-23'")}
{SELECT_AVERAGES}"""

VENDOR_BULK_LOAD = f"WITH {LATEST_VENDOR_BARS} SELECT {BAR_COLUMNS_SQL}, versions FROM vendor WHERE symbol != ''"

ADJUSTED_BARS = f"""
WITH {LATEST_VENDOR_BARS},
factors AS (SELECT *, adj_close / close AS factor FROM vendor WHERE close > 0 AND adj_close > 0 AND isfinite(adj_close))
SELECT symbol, timestamp, open * factor AS open, high * factor AS high, low * factor AS low, adj_close AS close, volume,
       factor
FROM factors"""

CORPORATE_ACTIONS = f"""
WITH days AS (
    SELECT symbol, timestamp::DATE AS effective_date,
           arg_max(factor, timestamp) AS factor, arg_max(close, timestamp) AS close
    FROM ({ADJUSTED_BARS}) GROUP BY ALL
)
SELECT symbol, effective_date, lag(effective_date) OVER series AS previous_date,
       factor / lag(factor) OVER series AS step, close / lag(close) OVER series - 1 AS adjusted_return,
       CASE WHEN step >= 1.25 THEN 'split' WHEN step >= 1.005 THEN 'dividend'
            WHEN step <= 1 / 1.25 THEN 'reverse_split' WHEN step <= 1 / 1.005 THEN 'inconsistent' END AS kind
FROM days WINDOW series AS (PARTITION BY symbol ORDER BY effective_date) QUALIFY kind IS NOT NULL"""

BATCH_UPSERT_BARS = f"WITH {LATEST_PATCHES} {upsert_sql('patches', 'stored_bars')}"

ORDERED_BARS_EXPORT = """
SELECT *, year(timestamp)::INT AS year, row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS position
FROM stored_bars"""

SMA_TABLE_REFRESH = f"""
WITH {averaged(f"FROM stored_bars WHERE {IS_TRACKED} AND timestamp BETWEEN '2020-01-01' AND '2024-08-22'")}
{SELECT_AVERAGES}"""

SERIES_TABLE_AVERAGES = f"""WITH {averaged("FROM stored_bars WHERE timestamp >= '2020-01-01'")} {SELECT_AVERAGES}"""

SMA_INCREMENTAL_REFRESH = f"""
WITH {LATEST_PATCHES},
patched AS ({upsert_sql("patches", "stored_bars")}),
marked AS (
    SELECT patched.*, count(patch_id) OVER {trailing_window_sql(60)} > 0 AS affected
    FROM patched LEFT JOIN patches USING (symbol, timestamp) WHERE {IS_TRACKED} AND timestamp >= '2020-01-01'
),
{averaged("FROM marked")}
{SELECT_AVERAGES} WHERE affected"""

MESSAGES_TO_SMA_BATCH = f"""
WITH {LATEST_MESSAGES},
{averaged(f"FROM winners WHERE {IS_TRACKED} AND timestamp BETWEEN '2020-01-01' AND '2024-08-31'")}
{SELECT_AVERAGES}"""

MOVING_AVERAGE_CUSTOM = f"""
WITH {FINITE_BARS}
SELECT symbol, timestamp, {full_window_mean_sql("close", 20)} AS close_ma_20, {full_window_mean_sql("close", 200)} AS close_ma_200,
       {full_window_mean_sql("volume", 30)} AS volume_ma_30
FROM finite_bars"""
