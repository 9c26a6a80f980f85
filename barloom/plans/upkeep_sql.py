"""DuckDB reference SQL for the table maintenance queries."""

from barloom.plans.shared_sql import (
    BAR_COLUMNS_SQL,
    DECODED_MESSAGES,
    LATEST_VENDOR_BARS,
    IS_TRACKED,
    LATEST_MESSAGES,
    LATEST_PATCHES,
    averaged,
    upsert_sql,
)

_SINCE_2020 = "timestamp >= '2020-01-01'"
_COVERAGE_FILTER = f"{IS_TRACKED} AND {_SINCE_2020}"

_SELECT_BARS_WITH_AVERAGES = """
SELECT final.*, sma_7, sma_30, sma_60 FROM final LEFT JOIN by_second
    ON by_second.symbol = final.symbol AND by_second.timestamp = date_trunc('second', final.timestamp)"""

BAD_BAR_PURGE = f"""
WITH final AS (
    SELECT symbol, timestamp, close,
           CASE WHEN timestamp::DATE NOT IN (SELECT session_date FROM trading_days) THEN 'off_calendar'
                WHEN isfinite(close) AND close > 0 THEN 'kept' ELSE 'bad_close' END AS outcome
    FROM stored_bars
),
{averaged(f"FROM final WHERE outcome = 'kept' AND {_COVERAGE_FILTER}")}
{_SELECT_BARS_WITH_AVERAGES}"""

_REPAIRED_MEASURES = ", ".join(
    rf"""'{name}', CASE WHEN regexp_full_match(body ->> '{name}', '-?\d{{1,3}}(,\d{{3}})+(\.\d+)?')
        THEN to_json(replace(body ->> '{name}', ',', '')) ELSE body -> '{name}' END"""
    for name in ("open", "high", "low", "close", "volume")
)

QUARANTINE_REDRIVE = rf"""
WITH {DECODED_MESSAGES},
quarantined AS (SELECT "partition", "offset" FROM decoded WHERE reason IS NOT NULL),
mended AS (
    SELECT "partition", "offset", recorded_at AS timestamp,
           CASE WHEN reason IS NULL OR body IS NULL THEN decoded.value ELSE encode(json_object(
               'symbol', CASE WHEN json_exists(body, 'symbol') THEN body -> 'symbol' ELSE body -> 'Symbol' END,
               'timestamp', regexp_replace(body ->> 'timestamp', '^(\d\d)/(\d\d)/(\d{{4}})$', '\3-\2-\1'),
               {_REPAIRED_MEASURES})::VARCHAR) END AS value
    FROM decoded JOIN (SELECT "partition", "offset", body FROM objects) USING ("partition", "offset")
),
judged AS (
    WITH bar_messages AS (FROM mended), {LATEST_MESSAGES}
    SELECT valid."partition", valid."offset",
           CASE WHEN (valid."partition", valid."offset") = (winners."partition", winners."offset")
                THEN 'applied' ELSE 'superseded' END AS outcome,
           symbol, timestamp, winners.open, winners.high, winners.low, winners.close, winners.volume
    FROM valid JOIN winners USING (symbol, timestamp)
)
SELECT "partition", "offset", coalesce(outcome, 'rejected') AS outcome, {BAR_COLUMNS_SQL}
FROM quarantined LEFT JOIN judged USING ("partition", "offset")"""

SERVING_STORE_SYNC = f"""
WITH {LATEST_VENDOR_BARS}, {LATEST_MESSAGES}, {LATEST_PATCHES},
downloads AS (FROM vendor WHERE symbol != ''),
loaded AS ({upsert_sql("downloads", "stored_bars")}),
streamed AS ({upsert_sql("winners", "loaded")}),
final AS ({upsert_sql("patches", "streamed")}),
{averaged(f"FROM final WHERE {_COVERAGE_FILTER}")}
{_SELECT_BARS_WITH_AVERAGES}"""


def _stage_totals_sql(
    stage: str, bars_table: str, coverage_filter: str = _COVERAGE_FILTER
) -> str:
    return f"""
WITH {averaged(f"FROM {bars_table} WHERE {coverage_filter}")}
SELECT '{stage}' AS stage, symbol, bars, coalesce(averages, 0) AS averages, last_bar, close_sum,
       sma_7_sum, sma_30_sum, sma_60_sum
FROM (
    SELECT symbol, count(*) AS bars, max(timestamp) AS last_bar, sum(close) FILTER (isfinite(close)) AS close_sum
    FROM {bars_table} GROUP BY symbol
) LEFT JOIN (
    SELECT symbol, count(*) AS averages, sum(sma_7) AS sma_7_sum, sum(sma_30) AS sma_30_sum, sum(sma_60) AS sma_60_sum
    FROM by_second GROUP BY symbol
) USING (symbol)"""


NAMED_TABLES_PUBLISH = f"""
WITH {LATEST_PATCHES}, patched AS ({upsert_sql("patches", "stored_bars")})
({_stage_totals_sql("loaded", "stored_bars")}) UNION ALL ({_stage_totals_sql("patched", "patched")})"""

SYMBOL_LIST_SYNC = f"""
WITH {LATEST_VENDOR_BARS},
statuses AS (
    SELECT symbol, CASE WHEN NOT {IS_TRACKED} THEN 'retired'
                        WHEN symbol IN (SELECT symbol FROM stored_bars) THEN 'kept' ELSE 'added' END AS status
    FROM (SELECT symbol FROM stored_bars UNION SELECT symbol FROM tracked_symbols)
),
synced AS (
    SELECT {BAR_COLUMNS_SQL} FROM stored_bars WHERE {IS_TRACKED} UNION ALL
    SELECT {BAR_COLUMNS_SQL} FROM vendor JOIN statuses USING (symbol) WHERE status = 'added' AND symbol != '' AND {_SINCE_2020}
)
SELECT symbol, status, coalesce(old.bars, 0) AS bars_before, coalesce(new.bars, 0) AS bars_after,
       coalesce(old.averages, 0) AS averages_before, coalesce(new.averages, 0) AS averages_after,
       new.close_sum, new.sma_7_sum, new.sma_30_sum, new.sma_60_sum
FROM statuses LEFT JOIN ({_stage_totals_sql("before", "stored_bars", _SINCE_2020)}) old USING (symbol)
    LEFT JOIN ({_stage_totals_sql("after", "synced", _SINCE_2020)}) new USING (symbol)"""
