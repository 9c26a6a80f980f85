"""Analytics on the topic's message log: JSON fields, bar versions, offset gaps, deliveries and volume.

Functions that take `bars` expect the output of `wire.decode_valid_bars`: the log position and typed
bar of each valid message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.times import Moment, timestamp_literal, utc_date
from barloom.functions.wire import (
    body_text,
    decode_messages,
    has_feed_layout,
    with_json_object,
)
from barloom.operators.series import Series, max_fold, total
from barloom.schemas import BAR_COLUMNS, BAR_KEY, MEASURES, MESSAGE_ORDER
from barloom.sources.scratch import materialize

_MEASURES = f"struct({', '.join(MEASURES)})"
_MESSAGE = f"struct({', '.join((*MESSAGE_ORDER, *MEASURES))})"

# Matches a JSON string literal. The closing quote is optional to prevent backtracking.
_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Count messages per top-level field and JSON type, with first-seen and last-seen timestamps.

    Most payloads match the feed layout and contain no nulls, so their fields are known without parsing.
    They are counted under a null placeholder field, which is then expanded to every standard field.
    """
    is_standard = has_feed_layout() & ~F.col("value").cast("string").contains("null")
    field_counts = (
        _explode_field_types(
            messages.select("timestamp", "value", is_standard.alias("is_standard"))
        )
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    standard_fields = ", ".join(
        f"('{name}', '{'number' if name in MEASURES else 'string'}')"
        for name in BAR_COLUMNS
    )
    fields_sql = f"inline(IF(field IS NULL, array({standard_fields}), array(struct(field AS col1, json_type AS col2))))"
    profile = (
        field_counts.selectExpr(
            f"{fields_sql} AS (field, json_type)", "messages", "first", "last"
        )
        .groupBy("field", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
    return profile.withColumn("expected", F.col("field").isin(*BAR_COLUMNS))


def _explode_field_types(messages: DataFrame) -> DataFrame:
    """Explode each payload into one row per `field` with its `json_type`, or one null-field row if `is_standard`.

    When parsed as text, the string "1" and the number 1 are indistinguishable. Every string, including
    keys, is therefore prefixed with `s` before parsing, so a value's first character identifies its type.
    """
    prefixed_json = F.when(
        ~F.col("is_standard"), F.regexp_replace(body_text(), _JSON_STRING, '"s$1')
    )
    payloads = with_json_object(
        messages, "body", prefixed_json, "MAP<STRING, STRING>", non_finite="0"
    ).selectExpr(
        "timestamp",
        "IF(is_standard, array(NULL), map_keys(body)) AS names",
        "map_values(body) AS texts",
    )
    # For duplicate keys, keep only the last value.
    reversed_keys_sql = "IF(size(array_distinct(names)) < size(names), reverse(names), NULL) AS repeated"
    fields = (
        payloads.selectExpr("*", reversed_keys_sql)
        .selectExpr("timestamp", "repeated", "texts", "posexplode(names) AS (at, name)")
        .where(
            "repeated IS NULL OR at + array_position(repeated, name) = size(repeated)"
        )
    )
    return fields.selectExpr(
        "timestamp",
        "substr(name, 2) AS field",
        "CASE coalesce(left(texts[at], 1), 'n') WHEN 's' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' "
        "WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END AS json_type",
    )


def summarize_deliveries(reports: DataFrame) -> DataFrame:
    """Per feed and symbol: messages delivered, sends failed, the commonest error and the last report.

    A report that was logged twice counts once.
    """
    by_outcome = reports.distinct().groupBy("feed", "symbol", "error")
    outcome_counts = by_outcome.agg(
        F.count("*").alias("reports"), F.max("reported_at").alias("last_report")
    )
    return outcome_counts.groupBy("feed", "symbol").agg(
        F.expr("sum(IF(error IS NULL, reports, 0)) AS delivered"),
        F.expr("sum(IF(error IS NULL, 0, reports)) AS failed"),
        F.expr(
            "min(IF(error IS NULL, NULL, struct(-reports, error))).error AS top_error"
        ),
        F.max("last_report").alias("last_report"),
    )


def trace_deliveries(reports: DataFrame, messages: DataFrame) -> DataFrame:
    """Count successful delivery reports and their matching messages per feed and symbol.

    Reports are joined to messages on partition, offset and symbol. `bars`, `first_bar` and `last_bar`
    describe the distinct bar timestamps of the matched messages. Duplicate or unmatched reports make
    `delivered` exceed `traced`.
    """
    join_keys = ["partition", "offset", "symbol"]
    acknowledged = (
        reports.where("error IS NULL")
        .groupBy("feed", *join_keys)
        .agg(F.count("*").alias("reports"))
    )
    decoded = decode_messages(messages).select(
        *join_keys, "timestamp", F.lit(True).alias("found")
    )
    by_bar = acknowledged.join(decoded, join_keys, "left").groupBy("feed", *BAR_KEY)
    counts_per_bar = by_bar.agg(
        F.sum("reports").alias("reports"), F.count("found").alias("found")
    )
    return counts_per_bar.groupBy("feed", "symbol").agg(
        F.sum("reports").alias("delivered"),
        F.sum("found").alias("traced"),
        F.count("timestamp").alias("bars"),
        F.min("timestamp").alias("first_bar"),
        F.max("timestamp").alias("last_bar"),
    )


def build_version_history(bars: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar, with versions numbered from 1 and validity ranges in record time.

    A message starts a new version if its measures differ from those of the bar's previous message.
    """
    series = Series.split(materialize(bars), BAR_KEY, MESSAGE_ORDER, before=1, after=1)
    measures = F.expr(_MEASURES)
    series = series.with_columns(
        _opens=~measures.eqNullSafe(F.lag(measures).over(series.window)),
        _replaced_at=F.when(
            measures != F.lead(measures).over(series.window),
            F.lead("recorded_at").over(series.window),
        ),
    )
    versioned = series.running(version=total(F.col("_opens").cast("int"))).to_frame()
    return versioned.groupBy(
        *BAR_KEY, F.col("version").cast("int").alias("version")
    ).agg(
        *(F.max(name).alias(name) for name in MEASURES),
        F.min("recorded_at").alias("valid_from"),
        F.max("_replaced_at").alias("valid_to"),
        F.count("*").alias("messages"),
    )


def get_bars_as_of(bars: DataFrame, cutoff: Moment) -> DataFrame:
    """Return each bar as of record time `cutoff`, with its final close and whether it has been `revised` since."""
    message = F.expr(_MESSAGE)
    latest_versions = bars.groupBy(*BAR_KEY).agg(
        F.max(F.when(F.col("recorded_at") <= timestamp_literal(cutoff), message)).alias(
            "known"
        ),
        F.max(message).alias("final"),
    )
    unchanged_sql = " AND ".join(f"known.{name} <=> final.{name}" for name in MEASURES)
    return latest_versions.where("known IS NOT NULL").selectExpr(
        *BAR_KEY,
        *(f"known.{name}" for name in MEASURES),
        "known.recorded_at AS known_since",
        "final.close AS final_close",
        f"NOT ({unchanged_sql}) AS revised",
    )


def find_offset_gaps(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Find missing offset ranges between retained messages and count the `acknowledged` offsets in each.

    Acknowledged offsets are unioned with the messages, and each row looks up the preceding message.
    This assigns them to their gap without a range join.
    """
    acknowledged = reports.where(
        "error IS NULL AND partition IS NOT NULL AND offset IS NOT NULL"
    )
    offsets = messages.select("partition", "offset", "timestamp").unionByName(
        acknowledged.select("partition", "offset"), allowMissingColumns=True
    )
    offsets = materialize(
        offsets.groupBy("partition", "offset").agg(
            F.max("timestamp").alias("timestamp")
        )
    )
    message = F.expr("IF(timestamp IS NULL, NULL, struct(offset, timestamp))")
    series = Series.split(offsets, ["partition"], ["offset"]).running(
        before=max_fold(message).excluding_current()
    )
    in_or_after_gap = series.to_frame().where(
        "timestamp IS NULL OR offset - 1 > before.offset"
    )
    gaps = in_or_after_gap.groupBy("partition", "before").agg(
        F.max(message).alias("after"),
        F.count_if(F.isnull("timestamp")).alias("acknowledged"),
    )
    return gaps.where("before IS NOT NULL AND after IS NOT NULL").selectExpr(
        "partition",
        "before.offset + 1 AS first_missing",
        "after.offset - 1 AS last_missing",
        "after.offset - before.offset - 1 AS missing",
        "before.timestamp AS before_time",
        "after.timestamp AS after_time",
        "acknowledged",
    )


def summarize_arrivals(bars: DataFrame) -> DataFrame:
    """Count messages per record date and arrival kind: 'new', 'late', 'repeat' or 'correction'."""
    bars = materialize(bars)
    by_symbol = (
        Series.split(bars, ["symbol"], MESSAGE_ORDER)
        .running(_newest=max_fold("timestamp"))
        .to_frame()
    )
    by_bar = Series.split(by_symbol, BAR_KEY, MESSAGE_ORDER, before=1, like=bars)
    with_previous = by_bar.with_columns(
        _before=F.lag(F.expr(_MEASURES)).over(by_bar.window)
    ).to_frame()
    kind = F.expr(
        f"CASE WHEN _before = {_MEASURES} THEN 'repeat' WHEN _before IS NOT NULL THEN 'correction' "
        "WHEN _newest > timestamp THEN 'late' ELSE 'new' END"
    )
    return with_previous.groupBy(
        utc_date("recorded_at").alias("record_date"), kind.alias("kind")
    ).agg(
        F.count("*").alias("messages"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("timestamp").alias("oldest_bar"),
    )


def estimate_distinct_counts(bars: DataFrame) -> DataFrame:
    """Return exact message counts and approximate distinct symbol and bar counts at 'day', 'week' and 'all' grain.

    HyperLogLog sketches are built once per day and merged for the coarser grains.
    """
    daily_sketches = bars.groupBy(utc_date("recorded_at").alias("day")).agg(
        F.count("*").alias("messages"),
        F.hll_sketch_agg("symbol", _DISTINCT_SKETCH_BITS).alias("symbols"),
        F.hll_sketch_agg(F.xxhash64(*BAR_KEY), _DISTINCT_SKETCH_BITS).alias("bars"),
    )
    periods = daily_sketches.selectExpr(
        "*",
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', DATE(NULL)) AS (grain, period_start)",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("messages").alias("messages"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("symbols", "bars")
        ),
    )


def find_frequent_symbols(bars: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the symbols with more than `min_share` of each record date's messages, with estimated counts.

    Uses a daily frequent-items sketch instead of exact per-symbol counts. The sketch is sized to keep its
    error below `min_share / 20`, and symbols slightly below `min_share` are included to avoid false negatives.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(100 / min_share)
    daily_top_k = bars.groupBy(utc_date("recorded_at").alias("record_date")).agg(
        F.count("*").alias("day_messages"),
        F.expr(f"approx_top_k(symbol, {top_k}, {max_items_tracked}) AS top"),
    )
    candidates = daily_top_k.selectExpr(
        "record_date", "inline(top) AS (symbol, messages)", "day_messages"
    )
    return candidates.where(F.col("messages") > 0.9 * min_share * F.col("day_messages"))
