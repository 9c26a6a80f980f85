"""DuckDB SQL reference queries for the charts."""

from barloom.plans.shared_sql import (
    SYMBOL_TIME_WINDOW,
    DAILY_CLOSES,
    FINITE_BARS,
    MONTHLY_CLOSES,
    USABLE_BARS,
    averaged,
)

_CHART_FILTER = "symbol = 'ZMAIN.XQ' AND timestamp BETWEEN '2024-07-16 09:59:40.555' AND '2024-08-22 21:42:39.723'"
_POSITION = "row_number() OVER (ORDER BY timestamp) AS position"
_AVERAGES_CTE = averaged("FROM stored_bars WHERE timestamp >= '2020-01-01'")
_CANDLE_AGGREGATES = """arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
       sum(volume) AS volume, count(*) AS bars"""
_BUCKET_WIDTH = "(epoch_us(range_to) - epoch_us(range_from)) // 100 + 1"
_BUCKET = f"((epoch_us(timestamp) - epoch_us(range_from)) // ({_BUCKET_WIDTH}))::INT AS bucket"
_REQUESTS = "(SELECT DISTINCT * FROM chart_requests)"

MA_CHART_SERIES = f"""
WITH {_AVERAGES_CTE}
SELECT timestamp, symbol, sma_7, sma_30, sma_60, {_POSITION} FROM by_second WHERE {_CHART_FILTER}"""

CANDLE_CHART_SERIES = f"""
WITH {FINITE_BARS}
SELECT *, CASE WHEN close >= open THEN 'up' WHEN close < open THEN 'down' END AS direction, {_POSITION}
FROM finite_bars WHERE {_CHART_FILTER}"""

CHART_REQUEST_CANDLES = f"""
WITH {FINITE_BARS}
SELECT request_id, {_BUCKET}, min(timestamp) AS first_bar, {_CANDLE_AGGREGATES}
FROM {_REQUESTS} JOIN finite_bars USING (symbol)
WHERE panel = 'candles' AND timestamp BETWEEN range_from AND range_to GROUP BY ALL"""

CHART_REQUEST_MA = f"""
WITH {_AVERAGES_CTE},
points AS (
    SELECT request_id, {_BUCKET}, timestamp, sma_7, sma_30, sma_60
    FROM {_REQUESTS} JOIN averaged USING (symbol) WHERE panel = 'ma' AND timestamp BETWEEN range_from AND range_to
)
SELECT * FROM points QUALIFY row_number() OVER (PARTITION BY request_id, bucket ORDER BY timestamp DESC) = 1"""

CHART_REQUEST_OUTCOMES = """
WITH asked AS (
    SELECT *, (SELECT count(*) FROM stored_bars bar
               WHERE bar.symbol = request.symbol AND timestamp BETWEEN range_from AND range_to
                 AND (panel = 'candles' OR panel = 'ma' AND timestamp >= '2020-01-01')) AS held
    FROM (SELECT DISTINCT * FROM chart_requests) request
)
SELECT requested_at::DATE AS request_date, panel,
       CASE WHEN panel IS NULL OR panel NOT IN ('ma', 'candles') THEN 'unknown_panel'
            WHEN symbol IS NULL OR range_from IS NULL OR range_to IS NULL THEN 'incomplete'
            WHEN range_from > range_to THEN 'reversed'
            WHEN symbol NOT IN (SELECT symbol FROM stored_bars) THEN 'unknown_symbol'
            WHEN held = 0 THEN 'empty_range' ELSE 'served' END AS outcome,
       count(*) AS requests, sum(held)::BIGINT AS bars
FROM asked GROUP BY ALL"""

PRICE_ASOF_LOOKUP = f"""
SELECT request_id, request.symbol, requested_at, timestamp AS bar_timestamp, close
FROM {_REQUESTS} request ASOF LEFT JOIN (FROM stored_bars WHERE isfinite(close)) bar
     ON request.symbol = bar.symbol AND requested_at >= timestamp"""

CANDLE_ROLLUP = f"""
WITH {FINITE_BARS}
SELECT symbol, grain, date_trunc(grain, timestamp)::DATE AS period_start, {_CANDLE_AGGREGATES}
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM finite_bars) GROUP BY ALL"""

EQUAL_VOLUME_CANDLES = f"""
WITH {FINITE_BARS},
shares AS (
    SELECT *, (sum(volume) OVER ({SYMBOL_TIME_WINDOW}) - volume) / sum(volume) OVER (PARTITION BY symbol) AS share
    FROM finite_bars WHERE volume > 0
)
SELECT symbol, floor(20 * share)::INT AS candle, min(timestamp) AS first_bar, max(timestamp) AS last_bar, {_CANDLE_AGGREGATES}
FROM shares GROUP BY ALL"""

CANDLE_PATTERNS = f"""
WITH {FINITE_BARS},
paired AS (
    SELECT *, lag(struct_pack(open, high, low, close)) OVER ({SYMBOL_TIME_WINDOW}) AS p
    FROM finite_bars WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
),
matched AS (
    SELECT symbol, timestamp, unnest([
        CASE WHEN close = open AND high > low THEN 'doji' END,
        CASE WHEN low > p.high THEN 'gap_up' END,
        CASE WHEN high < p.low THEN 'gap_down' END,
        CASE WHEN high < p.high AND low > p.low THEN 'inside' END,
        CASE WHEN open <= p.close AND p.close < p.open AND p.open < close THEN 'bullish_engulfing' END,
        CASE WHEN open >= p.close AND p.close > p.open AND p.open > close THEN 'bearish_engulfing' END
    ]) AS pattern, close
    FROM paired
)
SELECT * FROM matched WHERE pattern IS NOT NULL"""

CANDLE_STREAKS = f"""
WITH {FINITE_BARS},
coloured AS (SELECT *, CASE WHEN open > 0 AND close > 0 THEN IF(close >= open, 'up', 'down') END AS direction
    FROM finite_bars),
numbered AS (
    SELECT *, row_number() OVER ({SYMBOL_TIME_WINDOW}) - row_number()
           OVER (PARTITION BY symbol, direction ORDER BY timestamp) AS run FROM coloured
)
SELECT symbol, min(timestamp) AS streak_start, max(timestamp) AS streak_end, direction, count(*) AS bars,
       arg_max(close, timestamp) / arg_min(open, timestamp) - 1 AS change
FROM numbered WHERE direction IS NOT NULL GROUP BY symbol, direction, run HAVING bars >= 7"""

VOLUME_BY_PRICE = f"""
WITH {USABLE_BARS},
ranged AS (
    SELECT *, min(close) OVER (PARTITION BY symbol) AS lo, max(close) OVER (PARTITION BY symbol) AS hi
    FROM usable WHERE isfinite(volume) AND volume > 0
),
bins AS (
    SELECT symbol, IF(hi = lo, 0, least(floor((20 * (close - lo)) / (hi - lo)), 19))::INT AS bin, count(*) AS bars,
           min(close) AS min_close, max(close) AS max_close, sum(volume) AS volume
    FROM ranged GROUP BY ALL
)
SELECT *, volume / sum(volume) OVER (PARTITION BY symbol) AS share,
       row_number() OVER (PARTITION BY symbol ORDER BY volume DESC, bin) = 1 AS is_peak
FROM bins"""

WATCHLIST_REBASED_SERIES = f"""
WITH {DAILY_CLOSES},
rebased AS (
    SELECT symbol, session_date, 100 * close / first(close) OVER (PARTITION BY symbol ORDER BY session_date) AS value
    FROM daily WHERE session_date BETWEEN '2024-07-16' AND '2024-08-22'
)
SELECT watchlist_id, session_date, count(*) AS members, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM (SELECT DISTINCT * FROM watchlists) JOIN rebased USING (symbol) GROUP BY ALL"""

_MONTH_COLUMNS = ", ".join(
    f"max(change) FILTER (month(month) = {month}) AS m{month:02}"
    for month in range(1, 13)
)

MONTHLY_RETURN_GRID = f"""
WITH {MONTHLY_CLOSES},
moves AS (
    SELECT this.*, this.close / before.close - 1 AS change
    FROM monthly this LEFT JOIN monthly before ON before.symbol = this.symbol
        AND before.month = this.month - INTERVAL 1 MONTH
),
years AS (SELECT symbol, year(month)::INT AS year, {_MONTH_COLUMNS}, arg_max(close, month) AS close FROM moves
    GROUP BY ALL)
SELECT this.* EXCLUDE (close), this.close / before.close - 1 AS year_return
FROM years this LEFT JOIN years before ON before.symbol = this.symbol AND before.year = this.year - 1"""
