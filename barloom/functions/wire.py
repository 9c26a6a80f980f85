"""Serialization and validation for the wire format, which is one JSON object per bar.

An invalid message is rejected with the first matching reason:

* `malformed`: the body is not exactly one UTF-8 JSON object. Unquoted NaN and Infinity are allowed.
* `bad_key`: the symbol is missing, empty or neither a string nor a finite number, or the timestamp is not a
  valid, complete date.
* `bad_number`: a measure is present but is neither a number nor a string containing only a JSON number.
  For example, "+5", ".5" and "007" are rejected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.measures import finite_or_null, finite_columns
from barloom.functions.times import format_timestamp
from barloom.schemas import BAR_COLUMNS, BAR_KEY, MEASURES, MESSAGE_ORDER

REJECT_REASONS = ("malformed", "bad_key", "bad_number")

# Parse every field as a string so that quoted numbers are preserved and invalid ones can be reported.
_TEXT_FIELDS = "STRUCT<" + ", ".join(f"{name}: STRING" for name in BAR_COLUMNS) + ">"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches through the next unquoted NaN or Infinity. Spark's allowNonNumericNumbers would also accept forms like +INF.
_BARE_NON_FINITE = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"NI-]++|-(?!I))*+)(?:NaN|-?Infinity)'

_JSON_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_TIMESTAMP = r"^\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?\z"
_NUMBER = rf"^(?:{_JSON_NUMBER}|NaN|-?Infinity)\z"

# The layout produced by the feeds: all seven fields in order, with no escapes, time zone or quoted numbers.
# Invalid UTF-8 bytes are decoded as U+FFFD, so the pattern excludes that character too.
_FEED_LAYOUT = (
    r'^\{"symbol": ?+"[^"\\\x00-\x1f\uFFFD]++", ?+"timestamp": ?+"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{6})?+"'
    + "".join(f', ?+"{name}": ?+(?:{_JSON_NUMBER}|null)' for name in MEASURES)
    + r"\}\z"
)


def encode_bar() -> Column:
    """Serialize the bar in the current row as a JSON message body. Non-finite measures become null."""
    measures = [finite_or_null(name).alias(name) for name in MEASURES]
    return F.to_json(
        F.struct("symbol", format_timestamp().alias("timestamp"), *measures),
        {"ignoreNullFields": "false"},
    )


def body_text() -> Column:
    """Return the message body as a string, or null if it is not valid UTF-8."""
    return F.expr("try_validate_utf8(STRING(value))")


def has_feed_layout() -> Column:
    """Check whether the body exactly matches the feed layout, which guarantees that it is a single JSON object."""
    return F.col("value").cast("string").rlike(_FEED_LAYOUT)


def with_json_object(
    df: DataFrame,
    output_col: str,
    json_col: Column,
    schema: str,
    non_finite: str = "null",
) -> DataFrame:
    """Parse `json_col` into a struct or map column, which is null unless the input is exactly one JSON object.

    Unquoted NaN and Infinity are replaced with the JSON value `non_finite`.

    `from_json` stops after the first value and ignores trailing content. To detect that, the input is
    wrapped in an array ending with a random sentinel that producers cannot predict. The input is a
    single object if and only if the sentinel is parsed as the second and last element.
    """
    sentinel = uuid.uuid4().hex
    strict_json = F.regexp_replace(json_col, _BARE_NON_FINITE, f"$1 {non_finite} ")
    wrapped_json = F.concat(
        F.lit("["), strict_json, F.lit(f',{{"symbol":"{sentinel}"}}]')
    )
    parsed = _with_pushdown_barrier(
        df, _parsed=F.from_json(wrapped_json, f"ARRAY<{schema}>", _JSON_OPTIONS)
    )
    object_sql = f"CASE WHEN size(_parsed) = 2 THEN IF(_parsed[1]['symbol'] = '{sentinel}', _parsed[0], NULL) END"
    return parsed.withColumn(output_col, F.expr(object_sql)).drop("_parsed")


def symbol_text(field: str) -> str:
    """Build SQL that reads a symbol from the parsed `fields`, returning null for an array, object or boolean.

    These are indistinguishable from strings once parsed, so the JSON type is checked against the raw body.
    """
    body_sql = f"try_parse_json(regexp_replace(STRING(value), r'{_BARE_NON_FINITE}', '$1null'))"
    return (
        f"CASE WHEN fields.{field} NOT RLIKE r'^([\\[{{]|true$|false$)' "
        f"OR schema_of_variant(try_variant_get({body_sql}, '$.{field}')) = 'STRING' THEN fields.{field} END"
    )


def parse_encoded_fields(messages: DataFrame) -> DataFrame:
    """Parse messages produced by `encode_bar` without validation, leaving the timestamp as a string."""
    schema = "symbol STRING, timestamp STRING, " + ", ".join(
        f"{name} DOUBLE" for name in MEASURES
    )
    return messages.select(
        F.from_json(F.col("value").cast("string"), schema).alias("fields")
    ).select("fields.*")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each batch or streaming message into its log position, `value`, `reason` and typed bar columns.

    `reason` is null for valid messages. The bar columns are undefined for invalid messages.
    """
    raw_fields = _extract_raw_fields(messages).withColumn(
        "bar_time", F.expr("try_cast(time_text AS TIMESTAMP)")
    )
    bad_number_sql = " OR ".join(
        f"fields.{name} NOT RLIKE r'{_NUMBER}'" for name in MEASURES
    )
    reason = F.expr(
        "CASE WHEN usual IS NOT TRUE AND fields IS NULL THEN 'malformed' "
        "WHEN symbol_text IS NULL OR symbol_text = '' OR bar_time IS NULL THEN 'bad_key' "
        f"WHEN {bad_number_sql} THEN 'bad_number' END"
    )
    validated = _with_pushdown_barrier(
        raw_fields,
        reason=reason,
        symbol=F.col("symbol_text"),
        timestamp=F.col("bar_time"),
    )
    measure_exprs = (f"try_cast({name} AS DOUBLE) AS {name}" for name in MEASURES)
    return validated.selectExpr(
        *MESSAGE_ORDER, "value", "reason", *BAR_KEY, *measure_exprs
    ).withColumns(finite_columns())


def select_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the log position and bar columns of each valid decoded message."""
    return decoded.where("reason IS NULL").select(*MESSAGE_ORDER, *BAR_COLUMNS)


def select_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the log position, rejection reason and raw body of each invalid decoded message."""
    return decoded.where("reason IS NOT NULL").select(*MESSAGE_ORDER, "reason", "value")


def decode_valid_bars(messages: DataFrame) -> DataFrame:
    """Decode messages and return the log position and bar columns of the valid ones."""
    return select_valid_messages(decode_messages(messages))


def _extract_raw_fields(messages: DataFrame) -> DataFrame:
    """Extract each message's symbol, timestamp (with time zone) and measures as strings.

    Nearly all bodies match the feed layout and are flagged as `usual`. These take a fast path that splits
    on quotes, halving the parse time. The rest are parsed into `fields` by Spark's JSON parser.
    """
    is_feed_layout = has_feed_layout().alias("usual")
    flagged = messages.select(
        F.col("timestamp").alias("recorded_at"),
        "partition",
        "offset",
        "value",
        is_feed_layout,
    )
    parsed = with_json_object(
        flagged, "fields", F.when(~F.col("usual"), body_text()), _TEXT_FIELDS
    )
    tokenized = parsed.withColumn(
        "pieces", F.expr("""IF(usual, split(STRING(value), '"'), NULL)""")
    )

    # Token order: {  symbol  :  <symbol>  ,  timestamp  :  <time>  ,  open  :<number>,  high  :<number>, ...
    symbol_index, time_index, open_index = 3, 7, 10
    ts_col = "fields.timestamp"
    zoned_ts_sql = (
        f"CASE WHEN usual THEN pieces[{time_index}] || 'Z' WHEN {ts_col} NOT RLIKE r'{_TIMESTAMP}' THEN NULL "
        f"WHEN length({ts_col}) = 10 THEN {ts_col} || ' 00:00:00Z' "
        f"WHEN endswith({ts_col}, 'Z') OR substr({ts_col}, -6, 1) IN ('+', '-') THEN {ts_col} ELSE {ts_col} || 'Z' END"
    )
    measure_exprs = (
        f"IF(usual, substring_index(substr(pieces[{open_index + 2 * i}], 2), '{delimiter}', 1), fields.{name}) AS {name}"
        for i, (name, delimiter) in enumerate(zip(MEASURES, ",,,,}"))
    )
    symbol_sql = (
        f"IF(usual, pieces[{symbol_index}], {symbol_text('symbol')}) AS symbol_text"
    )
    return tokenized.selectExpr(
        *MESSAGE_ORDER,
        "value",
        "fields",
        "usual",
        symbol_sql,
        f"{zoned_ts_sql} AS time_text",
        *measure_exprs,
    )


def _with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so that Catalyst can't inline them into later filters."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
