"""Tests for the message wire format. All message bodies, including the corrupt ones, are synthetic."""

import json
import math
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom import schemas
from barloom.analytics.log import profile_json_fields
from barloom.functions.wire import decode_messages, encode_bar, decode_valid_bars
from tests.awkward_market import at
from tests.build import create_df, message, messages
from tests.compare import assert_results_equal, to_records

VALID_BODY = (
    '{"symbol": "AAA.VN", "timestamp": "2024-08-16 00:00:00", '
    '"open": 100.0, "high": 104.0, "low": 99.0, "close": 103.0, "volume": 1.2E7}'
)


def replace_in_body(old: str, new: str) -> bytes:
    assert old in VALID_BODY
    return VALID_BODY.replace(old, new).encode()


def timed(text: str) -> bytes:
    return replace_in_body("2024-08-16 00:00:00", text)


ACCEPTED_CASES = [
    (VALID_BODY.encode(), {}),
    (replace_in_body(": ", ":").replace(b", ", b","), {}),
    (f" \n{VALID_BODY}\r\n".encode(), {}),
    (replace_in_body("103.0", '"103.0"'), {}),
    (replace_in_body("103.0", "1.03e+2"), {}),
    (replace_in_body("103.0", "103"), {}),
    (replace_in_body("103.0", "-0.5"), {"close": -0.5}),
    (
        replace_in_body(
            "}", ', "source": {"close": -1}, "note": "' + "x" * 200_000 + '"}'
        ),
        {},
    ),
    (replace_in_body("}", ', "close": 7}'), {"close": 7.0}),
    *(
        (replace_in_body("103.0", missing), {"close": None})
        for missing in ("null", "NaN", "Infinity", "-Infinity", "1e999")
    ),
    (replace_in_body('"close"', '"Close"'), {"close": None}),
    (replace_in_body("AAA.VN", " Đa "), {"symbol": " Đa "}),
    (replace_in_body("AAA.VN", r"Đ\"a"), {"symbol": 'Đ"a'}),
    (timed("2024-08-16"), {}),
    (timed("2024-08-16T00:00:00Z"), {}),
    (timed("2024-08-16 00:00:00+07:00"), {"timestamp": at(2024, 8, 15, 17)}),
    (
        timed("2024-08-16T00:00:00.5-03:30"),
        {"timestamp": at(2024, 8, 16, 3, 30, 0, 500_000)},
    ),
    (
        timed("2024-02-29 23:59:59.999999"),
        {"timestamp": at(2024, 2, 29, 23, 59, 59, 999_999)},
    ),
]

REJECTED_CASES = {
    "malformed": [
        None,
        b"",
        b" ",
        b"null",
        b"42",
        b"heartbeat",
        b"\xff\xfe\x9c",
        VALID_BODY[:-1].encode(),
        f"[{VALID_BODY}]".encode(),
        f"{VALID_BODY} x".encode(),
        f"{VALID_BODY}]".encode(),
        f"{VALID_BODY}{VALID_BODY}".encode(),
        f"{VALID_BODY},{VALID_BODY}".encode(),
        replace_in_body('"', "'"),
        replace_in_body("}", ",}"),
        replace_in_body("103.0", "0103.0"),
        replace_in_body("103.0", "103."),
        replace_in_body("AAA", "A\tA"),
        VALID_BODY.encode().replace(b"AAA", b"A\xffA"),
    ],
    "bad_key": [
        b"{}",
        replace_in_body('"AAA.VN"', "null"),
        replace_in_body("AAA.VN", ""),
        replace_in_body("symbol", "Symbol"),
        replace_in_body("103.0", '"x"').replace(b"AAA.VN", b""),
        *map(
            timed,
            [
                "NaT",
                "2024",
                "16/08/2024",
                "2023-02-29 00:00:00",
                "2024-08-16 24:00:00",
                "2024-08-16 10:00",
            ],
        ),
        *map(
            timed,
            [
                "2024-8-16",
                " 2024-08-16",
                r"2024-08-16\n",
                "2024-08-16 00:00:00.1234567",
                "2024-08-16Z",
            ],
        ),
    ],
    "bad_number": [
        replace_in_body("103.0", invalid_number)
        for invalid_number in (
            '""',
            '"abc"',
            '"1,200.5"',
            '" 1"',
            '"1d"',
            '"0x10"',
            "true",
            "[1]",
            '{"raw": 1}',
        )
    ],
}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Ho_Chi_Minh"])
def test_decodes_valid_bodies_regardless_of_session_time_zone(spark, settings, zone):
    settings("spark.sql.session.timeZone", zone)
    messages_df = messages(
        spark, [message(n, body) for n, (body, _) in enumerate(ACCEPTED_CASES)]
    )
    base_record = {**json.loads(VALID_BODY), "timestamp": at(2024, 8, 16)}
    expected = [
        {"offset": n, **base_record, **overrides}
        for n, (_, overrides) in enumerate(ACCEPTED_CASES)
    ]
    assert_results_equal(
        decode_valid_bars(messages_df).select("offset", *schemas.BAR_COLUMNS), expected
    )


@pytest.mark.parametrize("reason", REJECTED_CASES)
def test_invalid_bodies_report_first_rejection_reason(spark, reason):
    messages_df = messages(
        spark, [message(n, body) for n, body in enumerate(REJECTED_CASES[reason])]
    )
    decoded = to_records(decode_messages(messages_df))
    assert [(row["value"], row["reason"]) for row in decoded] == [
        (body, reason) for body in REJECTED_CASES[reason]
    ]


def test_encoding_writes_all_seven_fields_with_utc_timestamp(spark, settings):
    settings("spark.sql.session.timeZone", "America/New_York")
    timestamps = [at(2024, 3, 10, 2, 30), at(2024, 11, 3, 6, 30, 0, 120_000)]
    bars_df = create_df(
        spark,
        schemas.BARS_SCHEMA,
        [("A", ts, 1.0, math.inf, None, math.nan, 12345678.0) for ts in timestamps],
    )
    measures = {
        "open": 1.0,
        "high": None,
        "low": None,
        "close": None,
        "volume": 12345678.0,
    }
    assert [json.loads(body) for (body,) in bars_df.select(encode_bar()).collect()] == [
        {"symbol": "A", "timestamp": "2024-03-10 02:30:00", **measures},
        {"symbol": "A", "timestamp": "2024-11-03 06:30:00.120000", **measures},
    ]


_measure_strategy = st.none() | st.floats(allow_nan=False, allow_infinity=False)
_bar_strategy = st.tuples(
    st.text(min_size=1),
    st.datetimes(datetime(1900, 1, 1), timezones=st.just(UTC)),
    *[_measure_strategy] * 5,
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(_bar_strategy, min_size=20, max_size=60))
def test_encode_decode_round_trip(spark, rows):
    bars_df = create_df(spark, schemas.BARS_SCHEMA, rows)
    messages_df = bars_df.select(
        F.lit(0).alias("partition"),
        F.lit(0).alias("offset"),
        "timestamp",
        encode_bar().cast("binary").alias("value"),
    )
    assert to_records(
        decode_valid_bars(messages_df).select(*bars_df.columns)
    ) == to_records(bars_df)


def test_field_profile_distinguishes_types_and_counts_duplicate_keys_once(spark):
    bodies = [
        rb'{"a": "1", "b": "true", "c": "{\"x\": 1}", "d": "[", "e": "", "": "null", "q\"\\": 1}',
        b'{"a": 1, "b": false, "c": {"x": 1, "x": 2}, "d": ["s"], "e": null}',
        b'{"a": "first", "a": -Infinity, "symbol": NaN}',
        b'{"a": 1} and more',
        b'{"a": "never closed',
    ]
    profile = to_records(
        profile_json_fields(
            messages(spark, [message(n, body) for n, body in enumerate(bodies)])
        )
    )
    assert {(row["field"], row["json_type"]): row["messages"] for row in profile} == {
        **{(name, "string"): 1 for name in ("a", "b", "c", "d", "e", "")},
        ('q"\\', "number"): 1,
        ("a", "number"): 2,
        ("b", "boolean"): 1,
        ("c", "object"): 1,
        ("d", "array"): 1,
        ("e", "null"): 1,
        ("symbol", "number"): 1,
    }
