"""Download bars from a price vendor, distributing the requests across the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame

from barloom.operators.workers import pickle_module_by_value

# Returns one symbol's bars from the start date (inclusive) to the end date (exclusive), indexed by time.
Client = Callable[[str, date, date], pd.DataFrame]

# Maps vendor column names to internal column names.
VENDOR_COLUMNS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}

_DOWNLOAD_SCHEMA = "symbol STRING, bar_time TIMESTAMP, " + ", ".join(
    f"{name} DOUBLE" for name in VENDOR_COLUMNS.values()
)


def yahoo_finance(symbol: str, start: date, end: date) -> pd.DataFrame:
    """Fetch unadjusted daily bars. Requires the `yfinance` package on the executors."""
    try:
        import yfinance
    except ImportError as exc:
        raise ImportError(
            "install yfinance on the executors, or pass another client"
        ) from exc
    return yfinance.download(
        symbol,
        start=start,
        end=end,
        auto_adjust=False,
        multi_level_index=False,
        progress=False,
    )


def to_vendor_rows(symbol: str, bars: pd.DataFrame) -> pd.DataFrame:
    """Convert a client response to the internal column names and types."""
    measures = (
        bars.reindex(columns=list(VENDOR_COLUMNS))
        .rename(columns=VENDOR_COLUMNS)
        .astype(float)
    )
    return measures.assign(symbol=symbol, bar_time=pd.to_datetime(bars.index, utc=True))


def download(
    symbols: DataFrame, start: date, end: date, client: Client, max_connections: int
) -> DataFrame:
    """Call `client` once per distinct symbol, using at most `max_connections` concurrent tasks.

    Naive timestamps are treated as UTC, missing columns are filled with nulls, and extra columns are
    dropped. A request that raises fails its task, which Spark then retries.
    """

    def fetch_bars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from (
                to_vendor_rows(symbol, client(symbol, start, end))
                for symbol in batch["symbol"]
            )

    distinct_symbols = (
        symbols.select("symbol")
        .where("symbol != ''")
        .repartition(max_connections, "symbol")
        .distinct()
    )
    return distinct_symbols.mapInPandas(fetch_bars, _DOWNLOAD_SCHEMA)


pickle_module_by_value(__name__)
