"""Small edge-case market dataset with one dense series, one heavily duplicated bar key, and malformed rows.

All symbols, prices and messages, including the corrupted ones, are synthetic test data.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

INDEX = "ZMAIN.XQ"
SYMBOLS = [
    "AAA.QX",
    "aaa.qx",
    "AAA.QX ",
    "BBB.XZ",
    "CCC.A.XZ",
    "ĐDD.XQ",
    "NODOT",
    "😀.XQ",
    "\uff21.XQ",
    "FLAT.QX",
    "WILD.QX",
]
MEASURES = ("open", "high", "low", "close", "volume")
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -5.0]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["symbol", "topic", "feed", "error", "company", "panel"], pa.string()
    ),
    **dict.fromkeys(
        [
            "timestamp",
            "fetched_at",
            "bar_time",
            "reported_at",
            "requested_at",
            "range_from",
            "range_to",
        ],
        _TIMESTAMP_TYPE,
    ),
    **dict.fromkeys(
        ["partition", "offset", "fetch_seq", "patch_id", "watchlist_id", "request_id"],
        pa.int64(),
    ),
    **dict.fromkeys([*MEASURES, "adj_close"], pa.float64()),
    **dict.fromkeys(["key", "value"], pa.binary()),
    "session_date": pa.date32(),
}

INVALID_BODIES = [
    None,
    b"",
    b"heartbeat",
    b"\xff\xfe\x00",
    b"{}",
    b"[]",
    b"null",
    b'{"symbol": "AAA.QX", "timestamp": "2024-08-01"} trailing',
    b'{"symbol": "AAA.QX", "timestamp": "2024-08-01"}{"symbol": "BBB.XZ", "timestamp": "2024-08-01"}',
    b'{"symbol": "AAA.QX", "timestamp": "2024-08-01", "close": 1',
    b'{"symbol": "AAA.QX\xff", "timestamp": "2024-08-01"}',
    b'{"Symbol": "AAA.QX", "timestamp": "2024-08-01"}',
    b'{"symbol": "", "timestamp": "2024-08-01"}',
    b'{"symbol": "AAA.QX", "timestamp": "2023-02-29"}',
    b'{"symbol": "AAA.QX", "timestamp": "2024", "close": "x"}',
    b'{"symbol": "AAA.QX", "timestamp": "2024-08-01 10:00"}',
    b'{"symbol": "AAA.QX", "timestamp": "2024-08-01", "close": "1,200.5"}',
    b'{"symbol": "AAA.QX", "timestamp": "2024-08-01", "close": "1d"}',
    b'{"symbol": "AAA.QX", "timestamp": "2024-08-01", "high": true, "low": [1], "x": "{\\"a\\": 1}"}',
]


def at(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def write_table(path: Path, rows: list[dict], **type_overrides: pa.DataType) -> None:
    schema = pa.schema(
        [(name, type_overrides.get(name, _COLUMN_TYPES[name])) for name in rows[0]]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_edge_case_market(output_dir: Path) -> str:
    rng = random.Random(5)
    days = [
        day
        for n in range(640)
        if (day := date(2022, 12, 1) + timedelta(n)).weekday() < 5
        and rng.random() > 0.03
    ]
    bars = _bars(rng, days)
    messages = _generate_messages(rng, bars)
    tables = {
        "stored_bars": bars,
        "bar_messages": messages,
        "bar_patches": _generate_patches(rng, bars),
        "delivery_reports": _generate_delivery_reports(rng, messages),
        "chart_requests": _requests(rng, bars),
        "tracked_symbols": [
            {"symbol": s, "company": None}
            for s in [INDEX, INDEX, *SYMBOLS[:1], *SYMBOLS[3:], "NONE.XQ", ""]
        ],
        "watchlists": [
            {"watchlist_id": n, "symbol": s}
            for n in range(8)
            for s in rng.choices([INDEX, *SYMBOLS, None, "NONE.XQ"], k=1 + 2 * n)
        ],
        "trading_days": [{"session_date": day} for day in days],
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", rng.sample(rows, len(rows)))
    write_table(
        output_dir / "vendor_bars.parquet",
        _generate_vendor_bars(rng, bars),
        volume=pa.int64(),
    )
    return str(output_dir)


def _bars(rng: random.Random, days: list[date]) -> list[dict]:
    midnights = [at(day.year, day.month, day.day) for day in days]
    dense_times = {
        midnight + timedelta(seconds=rng.randrange(86_400))
        for midnight in midnights + midnights[-60:] * 12
    }
    dense_times |= {
        at(2024, 8, 5, 12) + timedelta(microseconds=9_000 * n) for n in range(130)
    }
    dense_times |= {
        at(2024, 7, 16, 9, 59, 40, 900_000),
        at(2024, 8, 22, 21, 42, 39, 900_000),
        at(2024, 8, 22),
        at(2042, 1, 1),
    }
    dense_times |= {
        at(1969, 12, 31, 23, 59, 59, 500_000),
        at(2019, 12, 31, 23, 59, 59),
        at(2020, 1, 1),
    }
    times_by_symbol = {INDEX: sorted(dense_times), "ONE.XQ": midnights[:1]}
    for symbol in SYMBOLS:
        sampled_times = [
            midnight
            for n, midnight in enumerate(midnights)
            if rng.random() > 0.02 and (symbol != "NODOT" or n // 70 != 2)
        ]
        times_by_symbol[symbol] = sampled_times[rng.choice([0, 0, 100]) :]
    market_returns = {day: rng.gauss(0, 0.02) for day in days}

    bars = []
    for symbol, timestamps in times_by_symbol.items():
        close, stale_bars_left = 100.0, 0
        for timestamp in timestamps:
            prev_close = close
            stale_bars_left = (
                stale_bars_left - 1
                if stale_bars_left
                else rng.choice([0] * 60 + [4, 9, 40])
            )
            if symbol != "FLAT.QX" and not stale_bars_left:
                noise = rng.gauss(0, 0.08 if symbol == "WILD.QX" else 0.008)
                market_return = market_returns.get(timestamp.date(), 0) * (
                    0.1 if symbol == INDEX else 1
                )
                close = round(close * math.exp(noise + market_return), 1) + 0.1
            open_price = rng.choice([prev_close, close, round(prev_close * 1.01, 1)])
            bar = {
                "symbol": symbol,
                "timestamp": timestamp,
                "open": open_price,
                "high": max(open_price, close) + rng.choice([0, 0.5, 2]),
                "low": min(open_price, close) - rng.choice([0, 0.5]),
                "close": close,
                "volume": rng.choice([0.0, 10.0, 20.0] * 5 + [300.0]),
            }
            if rng.random() < 0.02:
                bar[rng.choice(MEASURES)] = rng.choice([*EDGE_CASE_NUMBERS, close * 10])
            bars.append(bar)
    return bars


def _revise_bar(rng: random.Random, bar: dict) -> dict:
    """Return a copy of the bar that may have one measure changed, its timestamp shifted, or both."""
    overrides = rng.choice(
        [
            {},
            {},
            {"close": rng.choice([*EDGE_CASE_NUMBERS, 50.0, 130.0])},
            {"high": 500.0},
        ]
    )
    shift_micros = rng.choice([0] * 8 + [1, 86_400_000_000])
    return {
        **bar,
        **overrides,
        "timestamp": bar["timestamp"] + timedelta(microseconds=shift_micros),
    }


def _generate_messages(rng: random.Random, bars: list[dict]) -> list[dict]:
    source_bars = rng.choices(bars, k=500) * 2 + [bars[900]] * 500
    bodies = list(INVALID_BODIES) * 2
    for bar in source_bars:
        fields = _revise_bar(rng, bar)
        timestamp = fields["timestamp"]
        iso_with_offset = (timestamp + timedelta(hours=7)).replace(
            tzinfo=None
        ).isoformat() + "+07:00"
        fields["timestamp"] = rng.choice(
            [
                timestamp.replace(tzinfo=None).isoformat(" "),
                timestamp.isoformat().replace("+00:00", "Z"),
                iso_with_offset,
            ]
        )
        if rng.random() < 0.1:
            fields |= {
                "volume": "20",
                "source": {"close": -1},
                "note": 'a "quoted" \\ {note}',
            }
        bodies.append(
            json.dumps(
                fields, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
            ).encode()
        )
    rng.shuffle(bodies)

    offsets, messages = {0: 0, 1: 2**40, 5: 17}, []
    for body in bodies:
        partition = rng.choice([0, 0, 0, 1, 5])
        offsets[partition] += rng.choice([1] * 15 + [2, 60])
        recorded_at = at(2024, 8, 10) + timedelta(
            minutes=30 * rng.randrange(300), microseconds=rng.choice([0, 0, 0, 1])
        )
        metadata = {
            "partition": partition,
            "offset": offsets[partition],
            "timestamp": recorded_at,
        }
        messages.append(
            {
                **metadata,
                "topic": "bars",
                "key": rng.choice([None, b"OTHER"]),
                "value": body,
            }
        )
    return messages


def _generate_patches(rng: random.Random, bars: list[dict]) -> list[dict]:
    patches = [
        _revise_bar(rng, bar)
        for bar in rng.choices(bars, k=20) * 2 + [bars[900], bars[0], bars[2]]
    ]
    patches += [
        {**bars[0], "symbol": None},
        {**bars[0], "symbol": ""},
        {**bars[0], "timestamp": None},
        {**bars[5], "symbol": "NONE.XQ"},
    ]
    return [{"patch_id": patch_id, **patch} for patch_id, patch in enumerate(patches)]


def _generate_vendor_bars(rng: random.Random, bars: list[dict]) -> list[dict]:
    fetched_bars = [
        bar
        for bar in bars
        if bar["symbol"] in (INDEX, "AAA.QX", "aaa.qx", "ĐDD.XQ") and rng.random() < 0.9
    ]
    fetched_bars += [_revise_bar(rng, bar) for bar in rng.choices(fetched_bars, k=200)]
    fetched_bars += [{**bars[0], "timestamp": None}, {**bars[50], "symbol": ""}]
    rows = [
        {
            "fetch_seq": fetch_seq,
            "fetched_at": at(2024, 8, 30),
            "symbol": bar["symbol"],
            "bar_time": bar["timestamp"],
            **{name: bar[name] for name in MEASURES[:4]},
            "adj_close": rng.choice([90.0] * 30 + EDGE_CASE_NUMBERS),
            "volume": (
                int(bar["volume"])
                if bar["volume"] is not None and math.isfinite(bar["volume"])
                else None
            ),
        }
        for fetch_seq, bar in enumerate(fetched_bars)
    ]
    rows += rng.choices(rows, k=40) + [rows[700]] * 400
    return rng.sample(rows, len(rows))


def _generate_delivery_reports(rng: random.Random, messages: list[dict]) -> list[dict]:
    reports = []
    for message in rng.choices(messages, k=2 * len(messages)):
        error = rng.choice([None] * 8 + ["", "timed out", "Đ"])
        reports.append(
            {
                "reported_at": message["timestamp"]
                + timedelta(minutes=rng.choice([0, 0, 5, 6])),
                "feed": rng.choice(["history", "recent"]),
                "symbol": rng.choice([INDEX, None, *SYMBOLS]),
                "partition": rng.choice([message["partition"]] * 30 + [None, 9]),
                "offset": (
                    None
                    if error and rng.random() < 0.8
                    else message["offset"] + rng.choice([0] * 5 + [1, -2])
                ),
                "error": error,
            }
        )
    return reports


def _requests(rng: random.Random, bars: list[dict]) -> list[dict]:
    spans = [timedelta(microseconds=n) for n in (0, 99, 100, 150, 1_000_000)]
    spans += [timedelta(days=n) for n in (-1, 1, 40, 128, 900)]
    requests = []
    for request_id in range(240):
        bar = rng.choice(bars if request_id % 3 else bars[:1_300])
        span = rng.choice(spans)
        start = bar["timestamp"] - rng.choice([0, 0.5, 1]) * span
        request = {
            "request_id": request_id,
            "requested_at": bar["timestamp"]
            + timedelta(microseconds=rng.choice([-1, 0, 1])),
            "panel": rng.choice(["ma", "candles"]),
            "symbol": rng.choice([bar["symbol"]] * 20 + ["NONE.XQ"]),
            "range_from": start,
            "range_to": start + span,
        }
        if rng.random() < 0.1:
            request[rng.choice(["panel", "symbol", "range_from", "range_to"])] = None
        requests.append(request)
    return requests + requests[:20]
