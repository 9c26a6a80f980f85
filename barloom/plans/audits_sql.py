"""DuckDB SQL reference queries for the audits of the message log and stored bars."""

from barloom.plans.shared_sql import (
    BAR_COLUMNS_SQL,
    SYMBOL_TIME_WINDOW,
    DECODED_MESSAGES,
    FINITE_BARS,
    MEASURES,
    LATEST_VENDOR_BARS,
    IS_TRACKED,
    VALID_MESSAGES,
    LATEST_MESSAGES,
    trailing_window_sql,
)

_MESSAGE_ORDER = 'ORDER BY recorded_at, "partition", "offset"'

MESSAGE_QUARANTINE = f"""
WITH {DECODED_MESSAGES} SELECT "partition", "offset", reason, octet_length(value)::INT AS body_bytes FROM decoded
WHERE reason IS NOT NULL"""

MESSAGE_FIELD_CENSUS = f"""
WITH {DECODED_MESSAGES},
named AS (SELECT recorded_at, body, unnest(list_distinct(json_keys(body))) AS field FROM objects),
kinds AS (SELECT *, json_type(body, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind FROM named)
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(recorded_at) AS first_seen, max(recorded_at) AS last_seen,
       field IN ('symbol', 'timestamp', 'open', 'high', 'low', 'close', 'volume') AS expected
FROM kinds GROUP BY ALL"""

DELIVERY_COUNTS = """
WITH reports AS (SELECT *, count(*) OVER (PARTITION BY feed, symbol, error) AS alike
    FROM (SELECT DISTINCT * FROM delivery_reports))
SELECT feed, symbol, count(*) FILTER (error IS NULL) AS delivered, count(error) AS failed,
       first(error ORDER BY alike DESC, error) FILTER (error IS NOT NULL) AS top_error, max(reported_at) AS last_report
FROM reports GROUP BY ALL"""

BAR_VERSION_HISTORY = f"""
WITH {VALID_MESSAGES},
compared AS (
    SELECT *, row_number() OVER bar = 1 OR {MEASURES} IS DISTINCT FROM lag({MEASURES}) OVER bar AS opens
    FROM valid WINDOW bar AS (PARTITION BY symbol, timestamp {_MESSAGE_ORDER})
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY symbol, timestamp {_MESSAGE_ORDER})::INT AS version
    FROM compared),
versions AS (SELECT {BAR_COLUMNS_SQL}, version, min(recorded_at) AS valid_from, count(*) AS messages FROM numbered GROUP BY ALL)
SELECT symbol, timestamp, version, open, high, low, close, volume, valid_from,
       lead(valid_from) OVER (PARTITION BY symbol, timestamp ORDER BY version) AS valid_to, messages
FROM versions"""

BARS_AS_KNOWN_AT = f"""
WITH {LATEST_MESSAGES},
known AS (
    SELECT * FROM valid WHERE recorded_at <= '2024-08-15 12:00:00'
    QUALIFY lead(1) OVER (PARTITION BY symbol, timestamp {_MESSAGE_ORDER}) IS NULL
)
SELECT {BAR_COLUMNS_SQL}, recorded_at AS known_since, final_close, {MEASURES} IS DISTINCT FROM final_measures AS revised
FROM known JOIN (SELECT symbol, timestamp, close AS final_close, {MEASURES} AS final_measures FROM winners)
USING (symbol, timestamp)"""

OFFSET_GAP_AUDIT = """
WITH gaps AS (
    SELECT "partition", lag("offset") OVER log + 1 AS first_missing, "offset" - 1 AS last_missing,
           last_missing - first_missing + 1 AS missing, lag(timestamp) OVER log AS before_time, timestamp AS after_time
    FROM bar_messages WINDOW log AS (PARTITION BY "partition" ORDER BY "offset") QUALIFY missing > 0
)
SELECT gaps.*, count(DISTINCT report."offset") AS acknowledged
FROM gaps LEFT JOIN (FROM delivery_reports WHERE error IS NULL) report
     ON report."partition" = gaps."partition" AND report."offset" BETWEEN first_missing AND last_missing
GROUP BY ALL"""

MESSAGE_ARRIVAL_PROFILE = f"""
WITH {VALID_MESSAGES},
kinds AS (
    SELECT *, CASE WHEN row_number() OVER bar > 1
                   THEN IF({MEASURES} IS NOT DISTINCT FROM lag({MEASURES}) OVER bar, 'repeat', 'correction')
                   ELSE IF(max(timestamp) OVER series > timestamp, 'late', 'new') END AS kind
    FROM valid
    WINDOW bar AS (PARTITION BY symbol, timestamp {_MESSAGE_ORDER}), series AS (PARTITION BY symbol {_MESSAGE_ORDER})
)
SELECT recorded_at::DATE AS record_date, kind, count(*) AS messages, count(DISTINCT symbol) AS symbols,
       min(timestamp) AS oldest_bar
FROM kinds GROUP BY ALL"""

EXACT_DISTINCT_BARS = f"""
WITH {VALID_MESSAGES},
periods AS (
    SELECT *, unnest(['day', 'week', 'all']) AS grain,
           unnest([recorded_at::DATE, date_trunc('week', recorded_at)::DATE, NULL]) AS period_start
    FROM valid
)
SELECT grain, period_start, count(*) AS messages, count(DISTINCT symbol) AS symbols,
       count(DISTINCT (symbol, timestamp)) AS bars
FROM periods GROUP BY ALL"""

EXACT_SYMBOL_TRAFFIC = f"""
WITH {VALID_MESSAGES},
counts AS (SELECT recorded_at::DATE AS record_date, symbol, count(*) AS messages FROM valid GROUP BY ALL)
SELECT *, sum(messages) OVER (PARTITION BY record_date)::BIGINT AS day_messages FROM counts"""

UNIVERSE_COVERAGE = """
WITH listed AS (SELECT symbol, count(*) AS listings FROM tracked_symbols GROUP BY ALL)
SELECT symbol,
       CASE WHEN count(timestamp) = 0 THEN 'no_bars' WHEN max(listings) IS NULL THEN 'untracked'
            ELSE 'covered' END AS status,
       coalesce(max(listings), 0) AS listings, count(timestamp) AS bars,
       count(*) FILTER (isfinite(close)) AS finite_closes,
       min(timestamp) AS first_bar, max(timestamp) AS last_bar
FROM listed FULL JOIN stored_bars USING (symbol) GROUP BY symbol"""

FEED_FRESHNESS = """
WITH last AS (
    SELECT symbol, max(session_date) AS last_session FROM stored_bars
    JOIN trading_days ON timestamp::DATE = session_date
    WHERE isfinite(close) AND close > 0 AND session_date <= '2024-08-22' GROUP BY ALL
),
counted AS (
    SELECT *, (SELECT count(*) FROM trading_days
               WHERE session_date > last_session AND session_date <= '2024-08-22')::INT AS sessions_behind
    FROM last
)
SELECT *, CASE WHEN sessions_behind IS NULL THEN 'never' WHEN sessions_behind = 0 THEN 'current'
               WHEN sessions_behind <= 5 THEN 'late' ELSE 'dormant' END AS status
FROM (SELECT DISTINCT symbol FROM tracked_symbols) LEFT JOIN counted USING (symbol)"""

_DIFF_EXPRESSIONS = ", ".join(
    f"CASE WHEN store.{name} IS DISTINCT FROM vendor.{name} THEN '{name}' END"
    for name in ("open", "high", "low", "close", "volume")
)

STORE_VENDOR_RECONCILIATION = f"""
WITH {LATEST_VENDOR_BARS}, {FINITE_BARS},
spans AS (SELECT symbol, min(timestamp) AS since, max(timestamp) AS until FROM vendor GROUP BY ALL),
store AS (SELECT * FROM finite_bars JOIN spans USING (symbol) WHERE timestamp BETWEEN since AND until)
SELECT symbol, timestamp,
       CASE WHEN since IS NULL THEN 'missing_in_store' WHEN versions IS NULL THEN 'missing_at_vendor'
            ELSE 'different' END AS status,
       CASE WHEN status = 'different' THEN concat_ws(',', {_DIFF_EXPRESSIONS}) END AS differing,
       store.close AS stored_close, vendor.close AS vendor_close
FROM store FULL JOIN vendor USING (symbol, timestamp) WHERE differing IS DISTINCT FROM ''"""

BAR_QUALITY_AUDIT = f"""
WITH {FINITE_BARS},
flags AS (
    SELECT symbol, open + high + low + close + volume IS NULL AS missing,
           coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, false) AS bad_price,
           coalesce(volume < 0, false) AS negative,
           open + high + low + close IS NOT NULL
                AND (high < open OR high < low OR high < close OR low > open OR low > close) AS crossed,
           timestamp::DATE NOT IN (FROM trading_days) AS stray
    FROM finite_bars
)
SELECT symbol, count(*) AS bars, count(*) FILTER (missing) AS missing_values, count(*) FILTER (bad_price) AS bad_prices,
       count(*) FILTER (negative) AS negative_volume, count(*) FILTER (crossed) AS bad_range,
       count(*) FILTER (stray) AS off_calendar,
       count(*) FILTER (NOT (missing OR bad_price OR negative OR crossed OR stray)) AS clean
FROM flags GROUP BY ALL"""

MISSING_SESSION_GAPS = """
WITH present AS (SELECT DISTINCT symbol, session_date FROM stored_bars
    JOIN trading_days ON timestamp::DATE = session_date),
spans AS (SELECT symbol, session_date AS since,
    lead(session_date) OVER (PARTITION BY symbol ORDER BY session_date) AS until FROM present)
SELECT symbol, min(session_date) AS gap_start, max(session_date) AS gap_end, count(*)::INT AS missing_days
FROM spans JOIN trading_days ON session_date > since AND session_date < until GROUP BY symbol, since"""

STALE_PRICE_RUNS = f"""
WITH {FINITE_BARS},
numbered AS (
    SELECT *, row_number() OVER ({SYMBOL_TIME_WINDOW}) - row_number() OVER (PARTITION BY symbol, close ORDER BY timestamp) AS run
    FROM finite_bars
)
SELECT symbol, min(timestamp) AS run_start, max(timestamp) AS run_end, close, count(*) AS bars,
       count(*) FILTER (volume > 0) AS traded_bars
FROM numbered WHERE close IS NOT NULL GROUP BY symbol, close, run HAVING bars >= 5"""

BLANKED_AVERAGE_SPANS = f"""
WITH {FINITE_BARS},
marked AS (
    SELECT *, bool_or(close IS NULL) OVER {trailing_window_sql(60)} AND row_number() OVER ({SYMBOL_TIME_WINDOW}) >= 60 AS blanked
    FROM finite_bars WHERE {IS_TRACKED} AND timestamp >= '2020-01-01'
),
numbered AS (SELECT *, count(*) FILTER (NOT blanked) OVER ({SYMBOL_TIME_WINDOW}) AS span FROM marked)
SELECT symbol, min(timestamp) AS span_start, max(timestamp) AS span_end, count(*) AS bars,
       count(*) FILTER (close IS NULL) AS holes
FROM numbered WHERE blanked GROUP BY symbol, span"""

PRICE_OUTLIERS = f"""
SELECT symbol, timestamp, close, median(close) OVER around AS median_close, close / median_close AS ratio
FROM stored_bars WHERE isfinite(close)
WINDOW around AS ({SYMBOL_TIME_WINDOW} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around >= 6 AND median_close > 0 AND (close > 1.5 * median_close OR close < 0.5 * median_close)"""
