"""DuckDB reference SQL for the market-wide queries, including the exact parts of approximate and model queries."""

from barloom.plans.shared_sql import (
    SYMBOL_TIME_WINDOW,
    DAILY_CLOSES,
    DAILY_RETURNS,
    MONTHLY_CLOSES,
    IS_TRACKED,
    USABLE_BARS,
)

SESSION_FORWARD_FILL = f"""
WITH {DAILY_CLOSES},
spans AS (SELECT *, lead(session, 1, session + 1) OVER (PARTITION BY symbol ORDER BY session) AS until FROM daily)
SELECT symbol, calendar.session_date, close, spans.session_date AS source_date,
       (calendar.session - spans.session)::INT AS stale_days
FROM spans JOIN calendar ON calendar.session >= spans.session AND calendar.session < until"""

TOP_MOVERS = f"""
WITH {DAILY_CLOSES}
SELECT session_date, IF(change > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY session_date, change > 0 ORDER BY abs(change) DESC, symbol)::INT AS rank, symbol,
       close, change
FROM changes WHERE change != 0 AND {IS_TRACKED} QUALIFY rank <= 10"""

MARKET_BREADTH = f"""
WITH {DAILY_CLOSES},
means AS (
    SELECT *, CASE WHEN count(*) OVER recent = 60 THEN avg(close) OVER recent END AS mean
    FROM changes WINDOW recent AS (PARTITION BY symbol ORDER BY session ROWS 59 PRECEDING)
),
counts AS (
    SELECT session_date, count(symbol) AS quoted, count(*) FILTER (close > previous) AS advancers,
           count(*) FILTER (close < previous) AS decliners, count(*) FILTER (close = previous) AS unchanged,
           count(*) FILTER (close - mean > 1e-9 * mean) AS above_sma_60
    FROM trading_days LEFT JOIN means USING (session_date) GROUP BY ALL
)
SELECT *, sum(advancers - decliners) OVER (ORDER BY session_date)::BIGINT AS ad_line FROM counts"""

EQUAL_WEIGHT_INDEX = f"""
WITH {DAILY_RETURNS},
days AS (
    SELECT session_date, count(symbol) AS members, avg(change) AS mean_return
    FROM trading_days LEFT JOIN (FROM returns WHERE {IS_TRACKED} AND symbol != 'ZMAIN.XQ') USING (session_date)
    GROUP BY ALL
)
SELECT *, 100 * product(1 + coalesce(mean_return, 0)) OVER (ORDER BY session_date) AS level FROM days"""

BENCHMARK_BETA = f"""
WITH {DAILY_RETURNS},
benchmark_returns AS (SELECT session, change AS market FROM returns WHERE symbol = 'ZMAIN.XQ')
SELECT symbol, count(*) AS days, regr_slope(change, market) AS beta, regr_intercept(change, market) AS alpha,
       CASE WHEN min(change) < max(change) THEN corr(change, market) ** 2 END AS r_squared
FROM returns JOIN benchmark_returns USING (session) WHERE symbol != 'ZMAIN.XQ'
GROUP BY symbol HAVING days >= 30 AND min(market) < max(market)"""

MOMENTUM_QUINTILES = f"""
WITH {MONTHLY_CLOSES},
moves AS (
    SELECT this.symbol, this.month, this.close / earlier.close - 1 AS momentum,
           later.close / this.close - 1 AS next_return
    FROM monthly this JOIN monthly earlier ON earlier.symbol = this.symbol
        AND earlier.month = this.month - INTERVAL 3 MONTH
    LEFT JOIN monthly later ON later.symbol = this.symbol AND later.month = this.month + INTERVAL 1 MONTH
),
ranked AS (
    SELECT *, (5 * (row_number() OVER (PARTITION BY month ORDER BY momentum, symbol) - 1) // count(*)
           OVER (PARTITION BY month) + 1)::INT AS quintile
    FROM moves
)
SELECT month, quintile, count(*) AS symbols, avg(momentum) AS mean_momentum, count(next_return) AS followed,
       avg(next_return) AS mean_next_return
FROM ranked GROUP BY ALL"""

TURNOVER_ROLLUP = rf"""
WITH {USABLE_BARS},
traded AS (
    SELECT *, regexp_extract(symbol, '\.([^.]*)$', 1) AS exchange, year(timestamp)::INT AS year,
           month(timestamp)::INT AS month
    FROM usable WHERE isfinite(volume) AND volume >= 0
)
SELECT CASE grouping(exchange, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'exchange'
       ELSE 'total' END AS level,
       exchange, year, month, count(*) AS bars, count(DISTINCT symbol) AS symbols, sum(volume) AS volume,
       sum(close * volume) AS turnover
FROM traded GROUP BY ROLLUP (exchange, year, month) HAVING bars > 0"""

VALUE_AT_RISK_BACKTEST = f"""
WITH {DAILY_RETURNS},
limits AS (
    SELECT *, list_sort(list(change) OVER (series ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING))[3] AS before,
           list_sort(list(change) OVER (series ROWS 249 PRECEDING))[3] AS after
    FROM returns WINDOW series AS (PARTITION BY symbol ORDER BY session) QUALIFY row_number() OVER series > 250
)
SELECT symbol, count(*) AS tested, -arg_max(after, session) AS value_at_risk,
       count(*) FILTER (change < before) AS breaches, tested * 3 / 251 AS expected_breaches,
       (breaches - expected_breaches) / sqrt(expected_breaches * 248 / 251) AS z_score
FROM limits GROUP BY symbol"""

_CORRELATIONS_CTE = f"""{DAILY_RETURNS},
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(DISTINCT watchlist_id) AS lists
    FROM watchlists a JOIN watchlists b USING (watchlist_id) WHERE a.symbol < b.symbol GROUP BY ALL
),
correlations AS (
    SELECT symbol_a, symbol_b, lists, count(*) AS days,
           CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
                THEN corr(a.change, b.change) END AS correlation
    FROM pairs JOIN returns a ON a.symbol = symbol_a JOIN returns b ON b.symbol = symbol_b AND b.session = a.session
    GROUP BY symbol_a, symbol_b, lists
)"""

WATCHLIST_CORRELATIONS = (
    f"WITH {_CORRELATIONS_CTE} SELECT * FROM correlations WHERE days >= 30"
)

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE {_CORRELATIONS_CTE},
linked AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
    FROM correlations WHERE days >= 60 AND correlation >= 0.6 AND 'ZMAIN.XQ' NOT IN (symbol_a, symbol_b)
),
reached AS (
    SELECT symbol, other FROM linked
    UNION SELECT reached.symbol, linked.other FROM reached JOIN linked ON linked.symbol = reached.other
),
degrees AS (SELECT symbol, count(*) AS links FROM linked GROUP BY ALL)
SELECT symbol, min(other) AS cluster, count(*) AS cluster_size, links FROM reached JOIN degrees USING (symbol)
GROUP BY ALL"""

ALL_DAILY_RETURNS = f"""
WITH {DAILY_RETURNS}
SELECT symbol, session_date, session, change FROM returns ORDER BY symbol, session"""

SORTED_BAR_RETURNS = f"""
WITH {USABLE_BARS},
moves AS (SELECT timestamp, close / lag(close) OVER ({SYMBOL_TIME_WINDOW}) - 1 AS change FROM usable)
SELECT date_trunc('month', timestamp)::DATE AS month, list(change ORDER BY change) AS changes
FROM moves WHERE change IS NOT NULL GROUP BY ALL"""

DIRECTION_EXAMPLES = f"""
WITH {DAILY_RETURNS}
SELECT today.symbol, today.session_date, tomorrow.change > 0 AS went_up, today.change,
       tomorrow.session_date AS next_date
FROM returns today JOIN returns tomorrow ON tomorrow.symbol = today.symbol AND tomorrow.session = today.session + 1"""

VOLATILITY_TEST_EXAMPLES = f"""
WITH {DAILY_RETURNS}
SELECT symbol, session_date, sqrt(avg(change * change) OVER past) AS past_rms,
       sqrt(avg(change * change) OVER ahead) AS realised_rms
FROM returns
WINDOW past AS (PARTITION BY symbol ORDER BY session RANGE 6 PRECEDING),
       ahead AS (PARTITION BY symbol ORDER BY session RANGE BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
QUALIFY count(*) OVER past = 7 AND count(*) OVER ahead = 7 AND session_date >= '2024-01-01'"""

SYMBOL_FEATURES = f"""
WITH {DAILY_RETURNS},
volumes AS (SELECT symbol, ln(1 + avg(volume)) AS log_volume FROM stored_bars WHERE isfinite(volume) AND volume >= 0
    GROUP BY ALL)
SELECT symbol, avg(change) AS mean_return, stddev_samp(change) AS volatility, coalesce(log_volume, 0) AS log_volume
FROM returns LEFT JOIN volumes USING (symbol) GROUP BY ALL HAVING count(*) >= 30"""
