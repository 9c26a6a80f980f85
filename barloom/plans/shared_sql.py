"""Common table expressions shared by the DuckDB reference queries.

The reference queries assume views named after the input tables, a UTC session and the default parameters.
They define the expected results and are written for clarity rather than scale.
"""

DECODED_MESSAGES = r"""
bodies AS (
    SELECT "partition", "offset", timestamp AS recorded_at, value, try(decode(value)) AS text FROM bar_messages
),
objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS body FROM bodies
),
fields AS (
    SELECT *, body ->> 'symbol' AS symbol, body ->> 'timestamp' AS time_text,
           [body ->> 'open', body ->> 'high', body ->> 'low', body ->> 'close', body ->> 'volume'] AS texts
    FROM objects
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text,
                    '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
                THEN try_cast(time_text AS TIMESTAMPTZ) END AS timestamp,
           [CASE WHEN isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END FOR t IN texts] AS numbers
    FROM fields
),
decoded AS (
    SELECT "partition", "offset", recorded_at, value, symbol, timestamp,
           numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close, numbers[5] AS volume,
           CASE WHEN body IS NULL THEN 'malformed'
                WHEN symbol IS NULL OR symbol = '' OR timestamp IS NULL
                    OR json_type(body, 'symbol') IN ('ARRAY', 'OBJECT', 'BOOLEAN') THEN 'bad_key'
                WHEN list_bool_or([NOT regexp_full_match(t, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity')
                    FOR t IN texts])
                THEN 'bad_number' END AS reason
    FROM typed
)"""

VALID_MESSAGES = f"{DECODED_MESSAGES}, valid AS (SELECT * EXCLUDE (value, reason) FROM decoded WHERE reason IS NULL)"

LATEST_MESSAGES = f"""{VALID_MESSAGES},
winners AS (
    SELECT * FROM valid
    QUALIFY row_number()
        OVER (PARTITION BY symbol, timestamp ORDER BY recorded_at DESC, "partition" DESC, "offset" DESC) = 1
)"""

LATEST_PATCHES = """
patches AS (
    SELECT * FROM bar_patches WHERE symbol != '' AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY patch_id DESC) = 1
)"""

BAR_COLUMNS_SQL = "symbol, timestamp, open, high, low, close, volume"
MEASURES = "(open, high, low, close, volume)"
FINITE_MEASURES = ", ".join(
    f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS {name}"
    for name in ("open", "high", "low", "close", "volume")
)
IS_TRACKED = "symbol IN (SELECT symbol FROM tracked_symbols)"
SYMBOL_TIME_WINDOW = "PARTITION BY symbol ORDER BY timestamp"

FINITE_BARS = (
    f"finite_bars AS (SELECT symbol, timestamp, {FINITE_MEASURES} FROM stored_bars)"
)
USABLE_BARS = (
    "usable AS (SELECT * FROM stored_bars WHERE isfinite(close) AND close > 0)"
)

LATEST_VENDOR_BARS = f"""
vendor AS (
    SELECT symbol, bar_time AS timestamp, {FINITE_MEASURES}, adj_close,
           count(DISTINCT fetch_seq) OVER (PARTITION BY symbol, bar_time) AS versions
    FROM vendor_bars WHERE bar_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetch_seq DESC) = 1
)"""

DAILY_CLOSES = f"""{USABLE_BARS},
calendar AS (SELECT session_date, row_number() OVER (ORDER BY session_date) AS session FROM trading_days),
daily AS (
    SELECT symbol, session_date, session, arg_max(close, timestamp) AS close
    FROM usable JOIN calendar ON timestamp::DATE = session_date GROUP BY ALL
),
changes AS (
    SELECT today.*, before.close AS previous, today.close / before.close - 1 AS change
    FROM daily today LEFT JOIN daily before ON before.symbol = today.symbol AND before.session = today.session - 1
)"""

DAILY_RETURNS = f"{DAILY_CLOSES}, returns AS (SELECT * FROM changes WHERE change BETWEEN -0.25 AND 0.25)"

MONTHLY_CLOSES = f"""{USABLE_BARS},
monthly AS (SELECT symbol, date_trunc('month', timestamp)::DATE AS month, arg_max(close, timestamp) AS close FROM usable
    GROUP BY ALL)"""


def trailing_window_sql(size: int) -> str:
    return f"({SYMBOL_TIME_WINDOW} ROWS {size - 1} PRECEDING)"


def full_window_mean_sql(column: str, size: int) -> str:
    """Build SQL for the mean over the trailing `size` rows, or null unless the window has `size` non-null values."""
    return f"CASE WHEN count({column}) OVER {trailing_window_sql(size)} = {size} THEN avg({column}) OVER {trailing_window_sql(size)} END"


def upsert_sql(source: str, target: str) -> str:
    """Build SQL that selects all `source` bars plus the `target` bars with no matching key in `source`."""
    return f"SELECT {BAR_COLUMNS_SQL} FROM {source} UNION ALL SELECT {BAR_COLUMNS_SQL} FROM {target} ANTI JOIN {source} USING (symbol, timestamp)"


def averaged(bars_sql: str) -> str:
    """Build the CTEs `averaged` (three moving averages per bar) and `by_second` (latest row per symbol and second)."""
    sma_columns = ", ".join(
        f"coalesce({full_window_mean_sql('close', size)}, 0) AS sma_{size}"
        for size in (7, 30, 60)
    )
    return f"""
averaged AS (SELECT *, {sma_columns} FROM (SELECT * REPLACE (CASE WHEN isfinite(close) THEN close END AS close)
    FROM ({bars_sql}))),
by_second AS (
    SELECT * REPLACE (date_trunc('second', timestamp) AS timestamp) FROM (
        SELECT * FROM averaged
        QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('second', timestamp) ORDER BY timestamp DESC) = 1
    )
)"""


SELECT_AVERAGES = "SELECT timestamp, symbol, sma_7, sma_30, sma_60 FROM by_second"
