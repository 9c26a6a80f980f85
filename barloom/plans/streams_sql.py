"""DuckDB reference SQL for the final output of the streaming queries, computed in one batch over the full log."""

from barloom.plans.shared_sql import (
    SELECT_AVERAGES,
    BAR_COLUMNS_SQL,
    SYMBOL_TIME_WINDOW,
    DECODED_MESSAGES,
    IS_TRACKED,
    USABLE_BARS,
    VALID_MESSAGES,
    LATEST_MESSAGES,
    LATEST_PATCHES,
    averaged,
    upsert_sql,
)

STREAM_INGEST_BARS = f"WITH {LATEST_MESSAGES} SELECT {BAR_COLUMNS_SQL} FROM winners"

STREAM_INGEST_RESUME = f"WITH {LATEST_MESSAGES} {upsert_sql('winners', 'stored_bars')}"

STREAM_INGEST_REPLAY = (
    f"WITH {LATEST_MESSAGES}, {LATEST_PATCHES} {upsert_sql('winners', 'patches')}"
)

_VALIDATION_COUNTS = "count(*) AS messages, count(*) - count(reason) AS accepted, count(reason) AS rejected"

STREAM_INGEST_LEDGER = f"""
WITH {DECODED_MESSAGES},
steps AS (
    SELECT *, coalesce(lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") - "offset" - 1, 0) AS skipped
    FROM decoded
)
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, {_VALIDATION_COUNTS},
       sum(skipped)::BIGINT AS lost, count(*) FILTER (skipped > 0) AS gaps,
       min("offset" + 1) FILTER (skipped > 0) AS first_lost
FROM steps GROUP BY ALL"""

STREAM_BATCH_COUNTS = (
    f"WITH {DECODED_MESSAGES} SELECT {_VALIDATION_COUNTS} FROM decoded"
)

STREAM_SMA_REFRESH = f"""
WITH {LATEST_MESSAGES},
final_bars AS ({upsert_sql("winners", "stored_bars")}),
{averaged(f"FROM final_bars WHERE {IS_TRACKED} AND timestamp >= '2020-01-01'")}
{SELECT_AVERAGES}"""

STREAM_WEEKLY_CANDLES = f"""
WITH {LATEST_MESSAGES}
SELECT symbol, date_trunc('week', timestamp)::DATE AS week_start, arg_min(open, timestamp) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, timestamp) AS close, sum(volume) AS volume, count(*) AS bars
FROM winners GROUP BY ALL"""

STREAM_MESSAGE_ARCHIVE = f"WITH {VALID_MESSAGES} SELECT * FROM valid"

STREAM_DROP_REPEATS = (
    f"WITH {VALID_MESSAGES} SELECT DISTINCT {BAR_COLUMNS_SQL} FROM valid"
)

STREAM_LATEST_QUOTE = f"""
WITH {LATEST_MESSAGES}
SELECT symbol, timestamp, close, volume, recorded_at AS updated_at,
       lag(timestamp) OVER series AS previous_timestamp, lag(close) OVER series AS previous_close,
       CASE WHEN previous_close > 0 THEN close / previous_close - 1 END AS change
FROM winners WINDOW series AS ({SYMBOL_TIME_WINDOW}) QUALIFY lead(timestamp) OVER series IS NULL"""

STREAM_PRICE_MOVE_ALERTS = f"""
WITH {VALID_MESSAGES}, {USABLE_BARS},
incoming AS (SELECT *, date_trunc('day', timestamp) AS day FROM valid WHERE {IS_TRACKED})
SELECT "partition", "offset", incoming.symbol, incoming.timestamp, incoming.close, usable.timestamp AS reference_at,
       usable.close AS reference_close, incoming.close / usable.close - 1 AS change
FROM incoming ASOF JOIN usable ON incoming.symbol = usable.symbol AND incoming.day > usable.timestamp
WHERE 20 * abs(incoming.close - usable.close) > usable.close"""

STREAM_INGEST_METRICS = f"""
WITH {DECODED_MESSAGES},
windowed AS (SELECT *, time_bucket(INTERVAL 30 MINUTE, recorded_at) - to_minutes(unnest([0, 30])) AS window_start
    FROM decoded)
SELECT "partition", window_start, count(*) AS messages, sum(coalesce(octet_length(value), 0))::BIGINT AS body_bytes,
       count(*) FILTER (reason IS NULL) AS valid, count(*) FILTER (reason = 'malformed') AS malformed,
       count(*) FILTER (reason = 'bad_key') AS bad_key, count(*) FILTER (reason = 'bad_number') AS bad_number
FROM windowed GROUP BY ALL"""

STREAM_FEED_BURSTS = f"""
WITH {VALID_MESSAGES},
paused AS (
    SELECT *, epoch_us(recorded_at) - epoch_us(lag(recorded_at)
           OVER (PARTITION BY symbol ORDER BY recorded_at)) AS pause FROM valid
),
numbered AS (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY symbol ORDER BY recorded_at) AS burst
    FROM paused)
SELECT symbol, min(recorded_at) AS burst_start, max(recorded_at) AS burst_end, count(*) AS messages,
       min(timestamp) AS oldest_bar, max(timestamp) AS newest_bar
FROM numbered GROUP BY symbol, burst"""

STREAM_DELIVERY_MATCH = """
WITH acknowledged AS (
    SELECT "partition", "offset", min(reported_at) AS reported_at FROM delivery_reports
    WHERE error IS NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL GROUP BY ALL
)
SELECT "partition", "offset",
       CASE WHEN timestamp IS NULL THEN 'lost' WHEN reported_at IS NULL THEN 'unreported'
            WHEN reported_at > timestamp + INTERVAL 5 MINUTE THEN 'slow' END AS status,
       timestamp AS recorded_at, reported_at
FROM bar_messages FULL JOIN acknowledged USING ("partition", "offset") WHERE status IS NOT NULL"""
