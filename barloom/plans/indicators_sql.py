"""DuckDB SQL reference queries for indicators and signals. Recursive ones are tested against Python loops instead."""

from barloom.plans.shared_sql import (
    SYMBOL_TIME_WINDOW,
    FINITE_BARS,
    IS_TRACKED,
    USABLE_BARS,
    averaged,
    full_window_mean_sql,
    trailing_window_sql,
)

_MEANS_CTE = f"""{USABLE_BARS},
means AS (
    SELECT *, {full_window_mean_sql("close", 7)} AS mean_7, {full_window_mean_sql("close", 30)} AS mean_30,
           {full_window_mean_sql("close", 60)} AS mean_60,
           lead(close) OVER series AS next_close, lead(timestamp) OVER series AS next_time,
           row_number() OVER series AS number
    FROM usable WINDOW series AS ({SYMBOL_TIME_WINDOW})
),
paired AS (
    SELECT *, unnest([7, 7, 30]) AS fast, unnest([30, 60, 60]) AS slow,
           unnest([mean_7, mean_7, mean_30]) AS fast_mean, unnest([mean_30, mean_60, mean_60]) AS slow_mean
    FROM means
),
sided AS (
    SELECT *, fast_mean - slow_mean > 1e-9 * slow_mean AS above, slow_mean - fast_mean > 1e-9 * slow_mean AS below
    FROM paired
)"""

_SIGNALS_CTE = f"""{_MEANS_CTE},
signals AS (
    SELECT *, IF(above, 'golden', 'death') AS signal FROM sided WHERE above OR below
    QUALIFY above != lag(above) OVER (PARTITION BY symbol, fast, slow ORDER BY timestamp)
)"""

SMA_CROSSOVERS = f"""
WITH {_SIGNALS_CTE}
SELECT symbol, timestamp, fast, slow, signal, fast_mean, slow_mean, close FROM signals WHERE (fast, slow) != (7, 60)"""

SMA_SCREENER = f"""
WITH {averaged(f"FROM stored_bars WHERE {IS_TRACKED} AND timestamp BETWEEN '2020-01-01' AND '2024-08-22'")},
latest AS (SELECT * FROM averaged QUALIFY lead(1) OVER ({SYMBOL_TIME_WINDOW}) IS NULL)
SELECT symbol, timestamp, close, sma_7, sma_30, sma_60, close / sma_60 - 1 AS stretch,
       CASE WHEN least(sma_7 - sma_30, sma_30 - sma_60) > 1e-9 * sma_60 THEN 'rising'
            WHEN least(sma_30 - sma_7, sma_60 - sma_30) > 1e-9 * sma_60 THEN 'falling' ELSE 'mixed' END AS trend,
       rank() OVER (ORDER BY round(close / sma_60 - 1, 6) DESC) AS rank
FROM latest WHERE sma_60 > 0"""

CROSSOVER_STRATEGY_RETURNS = f"""
WITH {_MEANS_CTE},
steps AS (
    SELECT *, lag(above, 1, false) OVER ({SYMBOL_TIME_WINDOW}) AS held_before
    FROM sided WHERE slow = 30 AND number >= 30 AND next_close IS NOT NULL
)
SELECT symbol, count(*) AS steps, count(*) FILTER (above) AS held_steps,
       count(*) FILTER (above AND NOT held_before) AS trades,
       product(IF(above, next_close / close, 1)) AS strategy_growth,
       arg_max(next_close, number) / arg_min(close, number) AS hold_growth
FROM steps GROUP BY ALL"""

CROSSOVER_FORWARD_RETURNS = f"""
WITH {_SIGNALS_CTE},
events AS (
    SELECT signal, year(start.timestamp)::INT AS year, horizon, later.close / start.close - 1 AS change
    FROM (SELECT *, unnest([7, 30, 60]) AS horizon FROM signals WHERE slow = 30) start
    JOIN means later ON later.symbol = start.symbol AND later.number = start.number + horizon
)
SELECT signal, year, horizon, count(*) AS events, avg(change) AS mean_return, median(change) AS median_return,
       avg((change > 0)::INT) AS gain_share
FROM events GROUP BY ALL"""

SMA_WINDOW_TUNING = f"""
WITH {_MEANS_CTE},
tried AS (
    SELECT symbol, fast, slow,
           product(IF(above, next_close / close, 1)) FILTER (next_time < '2024-01-01') AS train_growth,
           product(IF(above, next_close / close, 1)) FILTER (next_time >= '2024-01-01') AS test_growth
    FROM sided WHERE number >= 60 GROUP BY ALL HAVING train_growth IS NOT NULL AND test_growth IS NOT NULL
),
best AS (SELECT * FROM tried QUALIFY train_growth >= (1 - 1e-9) * max(train_growth) OVER (PARTITION BY symbol))
SELECT * FROM best QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fast, slow) = 1"""

BAR_RETURNS_VOLATILITY = f"""
WITH {USABLE_BARS},
ratios AS (SELECT symbol, timestamp, close / lag(close) OVER ({SYMBOL_TIME_WINDOW}) AS ratio FROM usable)
SELECT symbol, timestamp, ratio - 1 AS simple_return, ln(ratio) AS log_return,
       CASE WHEN count(ratio) OVER {trailing_window_sql(30)} = 30 THEN stddev_samp(ln(ratio))
            OVER {trailing_window_sql(30)} END AS volatility_30
FROM ratios"""

BOLLINGER_BANDS = f"""
WITH {USABLE_BARS},
spreads AS (SELECT *, {full_window_mean_sql("close", 20)} AS middle_band, stddev_pop(close) OVER {trailing_window_sql(20)} AS deviation
    FROM usable)
SELECT symbol, timestamp, close, middle_band, middle_band + 2 * deviation AS upper_band,
       middle_band - 2 * deviation AS lower_band
FROM spreads"""

CALENDAR_VWAP = f"""
WITH {USABLE_BARS}
SELECT symbol, timestamp, count(*) OVER days AS bars, avg(close) OVER days AS mean_close,
       sum(close * volume) OVER days / nullif(sum(volume) OVER days, 0) AS vwap
FROM usable WHERE isfinite(volume) AND volume >= 0
WINDOW days AS (PARTITION BY symbol ORDER BY epoch_us(timestamp) RANGE {30 * 86_400_000_000 - 1} PRECEDING)"""

YEAR_HIGH_LOW_BREAKOUTS = f"""
WITH {USABLE_BARS},
extremes AS (
    SELECT *, max(close) OVER look_back AS top, min(close) OVER look_back AS bottom,
           min(timestamp) OVER (PARTITION BY symbol) AS listed
    FROM usable
    WINDOW look_back AS (PARTITION BY symbol ORDER BY epoch_us(timestamp) RANGE BETWEEN {365 * 86_400_000_000} PRECEDING
        AND 1 PRECEDING)
),
beyond AS (
    SELECT symbol, timestamp, IF(close > top, 'high', 'low') AS kind, close,
           IF(close > top, top, bottom) AS previous_extreme
    FROM extremes WHERE (close > top OR close < bottom) AND listed <= timestamp - INTERVAL 365 DAY
)
SELECT beyond.*, max(earlier.timestamp) AS previous_at
FROM beyond JOIN usable earlier
     ON earlier.symbol = beyond.symbol AND earlier.close = previous_extreme AND earlier.timestamp < beyond.timestamp
GROUP BY ALL"""

VOLUME_SPIKES = f"""
WITH {FINITE_BARS}
SELECT symbol, timestamp, volume, avg(volume) OVER baseline AS baseline_volume, volume / baseline_volume AS ratio,
       CASE WHEN close >= open THEN 'up' WHEN close < open THEN 'down' END AS direction
FROM finite_bars WHERE volume >= 0
WINDOW baseline AS ({SYMBOL_TIME_WINDOW} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 30 AND sum(volume) OVER baseline > 0 AND sum(volume) OVER baseline < 10 * volume"""

ON_BALANCE_VOLUME = f"""
WITH {FINITE_BARS},
signed AS (
    SELECT symbol, timestamp,
           coalesce(sign(close - lag(close) OVER ({SYMBOL_TIME_WINDOW})) * greatest(volume, 0), 0) AS signed_volume
    FROM finite_bars WHERE close > 0
)
SELECT *, sum(signed_volume) OVER ({SYMBOL_TIME_WINDOW}) AS obv FROM signed"""

MAX_DRAWDOWN = f"""
WITH {USABLE_BARS},
falls AS (SELECT *, max(close) OVER ({SYMBOL_TIME_WINDOW}) AS peak, 1 - close / peak AS drawdown FROM usable),
worst AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, timestamp) = 1),
details AS (
    SELECT symbol, max(bar.timestamp) FILTER (bar.timestamp <= worst.timestamp AND bar.close = peak) AS peak_at,
           peak AS peak_close, worst.timestamp AS trough_at, worst.close AS trough_close,
           min(bar.timestamp) FILTER (bar.timestamp > worst.timestamp AND bar.close >= peak) AS recovered_at
    FROM worst JOIN usable bar USING (symbol) WHERE drawdown > 0 GROUP BY ALL
)
SELECT symbol, drawdown AS max_drawdown, details.* EXCLUDE (symbol) FROM worst LEFT JOIN details USING (symbol)"""
