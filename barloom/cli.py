"""Command-line entry points for the jobs: `python -m barloom <command> --help`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barloom import schemas
from barloom.analytics.averages import HISTORY_START
from barloom.analytics.charts import get_candle_series, get_panel_series
from barloom.functions.times import as_utc
from barloom.jobs.averages import refresh_averages, repair_averages, report_rows_written
from barloom.jobs.exports import export_bars, export_candles
from barloom.jobs.feeds import (
    Feed,
    download_feed,
    land_downloads,
    publish,
    publish_and_trace,
    publish_repairs,
)
from barloom.jobs.loads import apply_patches, load_vendor_bars
from barloom.jobs.pipeline import run_pipeline
from barloom.jobs.purge import purge_bars
from barloom.jobs.quarantine import quarantine
from barloom.jobs.redrive import redrive
from barloom.jobs.serving import sync_serving_store
from barloom.jobs.symbol_list import apply_symbol_list
from barloom.operators.selection import Symbols
from barloom.plans.catalog import available_queries
from barloom.session import build_session
from barloom.sources.editions import VersionedOutput
from barloom.sources.external import ExternalTable
from barloom.sources.landed import LandedFiles
from barloom.sources.scratch import materialize
from barloom.sources.series_table import SeriesTable
from barloom.sources.serving import ServingStore
from barloom.sources.topic import FolderTopic, KafkaTopic, Topic, stream_files
from barloom.sources.vendor_client import Client, yahoo_finance
from barloom.sources.vendor_source import (
    read_live_vendor,
    register_vendor_source,
    count_vendor_scans,
)
from barloom.sources.warehouse import Warehouse
from barloom.streaming.archive import archive_messages, pass_on_new_versions
from barloom.streaming.ingest import (
    ingest,
    ingest_with_averages,
    ingest_with_weekly_candles,
)
from barloom.streaming.ledger import Ledger
from barloom.streaming.monitoring import (
    maintain_feed_bursts,
    maintain_ingest_metrics,
    match_deliveries,
)
from barloom.streaming.quotes import maintain_quote_board, raise_price_alerts
from barloom.streaming.runner import StreamRun

_TABLE = "{table}"

_TOPIC_STREAMS = {
    "archive": archive_messages,
    "distinct-versions": pass_on_new_versions,
    "quote-board": maintain_quote_board,
    "metrics": maintain_ingest_metrics,
    "bursts": maintain_feed_bursts,
}


class Context:
    """Turns the parsed options into the objects that the jobs take."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.mirrors: dict[str, ExternalTable] = {}

    @cached_property
    def warehouse(self) -> Warehouse:
        warehouse = Warehouse(
            self.spark, self.options.warehouse, self.options.namespace
        )
        if self.options.register:
            warehouse.register(bars_name=self.options.bars_name)
        return warehouse

    def writing(self, *tables: str) -> Warehouse:
        """The warehouse, after noting the mirrors, if asked for, of the tables that a command writes."""
        given = dict(self.options.mirror_option)
        if (
            self.options.mirror
            and len(tables) > 1
            and not any(_TABLE in value for value in given.values())
        ):
            raise SystemExit(
                f"this command writes {' and '.join(tables)}, so a --mirror-option must contain {_TABLE}"
            )
        deleter = (
            pkgutil.resolve_name(self.options.mirror_delete)
            if self.options.mirror_delete
            else None
        )
        for table in tables if self.options.mirror else ():
            options = {
                name: value.replace(_TABLE, table) for name, value in given.items()
            }
            self.mirrors[table] = ExternalTable(self.options.mirror, options, deleter)
        return self.warehouse

    def update_mirrors(self, *_: object) -> None:
        for table, store in self.mirrors.items():
            self.warehouse.mirror(table, store)

    @property
    def topic(self) -> Topic:
        if self.options.kafka:
            return KafkaTopic(
                self.spark,
                self.options.kafka,
                self.options.topic,
                dict(self.options.kafka_option),
            )
        return FolderTopic(
            self.spark, self.options.topic, partitions=self.options.partitions
        )

    @property
    def feed(self) -> Feed:
        day = self.options.run_date
        return (
            Feed.history(day, self.options.start)
            if self.options.feed == "history"
            else Feed.recent(day)
        )

    @property
    def vendor_bars(self) -> DataFrame:
        return self.read(self.options.vendor, schemas.VENDOR_BARS_SCHEMA)

    @property
    def symbols(self) -> Symbols:
        if self.options.symbol_table:
            return self.read(self.options.symbol_table, schemas.TRACKED_SYMBOLS_SCHEMA)
        return self.options.symbols

    @property
    def symbol_table(self) -> DataFrame:
        if (symbols := self.symbols) is None:
            raise SystemExit("this needs --symbols or --symbol-table")
        return (
            symbols
            if isinstance(symbols, DataFrame)
            else self.spark.createDataFrame(zip(symbols), "symbol STRING")
        )

    @property
    def client(self) -> Client:
        return (
            pkgutil.resolve_name(self.options.client)
            if self.options.client
            else yahoo_finance
        )

    @property
    def stream_run(self) -> StreamRun:
        return StreamRun(
            self.options.progress,
            self.options.follow,
            self.options.replay,
            self.options.counts,
        )

    def files(self, location: str, schema: str) -> LandedFiles:
        return LandedFiles(self.spark, location, schema, self.options.format)

    def read(self, location: str, schema: str) -> DataFrame:
        return self.files(location, schema).read()

    def deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(self.options.rows, truncate=False)


def _download(job: Context) -> None:
    """Download a feed's dates from the vendor and append them to the vendor table."""
    landed = land_downloads(
        job.feed,
        job.symbol_table,
        job.options.vendor,
        job.client,
        job.options.connections,
    )
    print(f"{landed} rows landed")


def _publish(job: Context) -> None:
    """Publish a feed to the topic, from the landed downloads or, without --vendor, straight from the vendor."""
    feed, options = job.feed, job.options
    if options.vendor:
        rows = job.vendor_bars
    elif options.symbols:
        rows = materialize(
            read_live_vendor(
                job.spark,
                options.symbols,
                feed.covers(),
                options.client,
                options.connections,
            )
        )
    else:
        rows = materialize(
            download_feed(feed, job.symbol_table, job.client, options.connections)
        )
    print(
        f"{publish(feed, rows, job.symbols, job.topic, options.reports)} messages delivered"
    )


def _feeds(job: Context) -> None:
    """Publish both feeds with a report for every message, and trace each report to its message."""
    options = job.options
    if not options.reports:
        raise SystemExit("tracing deliveries needs --reports")
    job.deliver(
        publish_and_trace(
            job.vendor_bars,
            job.symbols,
            job.topic,
            options.reports,
            options.run_date,
            options.start,
        )
    )


def _repair(job: Context) -> None:
    """Publish the vendor's newest version of every bar that the bars table lacks or has otherwise."""
    delivered = publish_repairs(
        job.warehouse.bars.bars(),
        job.vendor_bars,
        job.symbols,
        job.topic,
        job.options.reports,
    )
    print(f"{delivered} messages delivered")


def _ingest(job: Context) -> None:
    """Stream the topic into the bars table."""
    topic = job.topic
    run = job.stream_run
    options = job.options
    warehouse = (
        job.writing("bars", "sma")
        if options.maintain == "averages"
        else job.writing("bars")
    )
    shared = {"strict": options.strict, "after_batch": job.update_mirrors}
    if options.ledger or options.fail_on_gap:
        shared["ledger"] = Ledger(
            job.spark,
            options.ledger or warehouse.location("ledger"),
            options.fail_on_gap,
        )
    if options.maintain == "averages":
        ingest_with_averages(
            topic, warehouse, job.symbols, run, options.start, **shared
        )
    elif options.maintain == "weekly-candles":
        ingest_with_weekly_candles(topic, warehouse, run, **shared)
    else:
        ingest(topic, warehouse, run, **shared)


def _averages(job: Context) -> None:
    """Compute the moving averages from the bars table and upsert them."""
    warehouse = job.writing("sma")
    start = job.options.start
    end = job.options.run_time
    written = refresh_averages(
        warehouse.bars.bars(start, end), warehouse, job.symbols, start, end
    )
    job.deliver(report_rows_written(written, warehouse))


def _pipeline(job: Context) -> None:
    """Run both feeds, the ingest and the averages job in turn."""
    warehouse = job.writing("bars", "sma")
    options = job.options
    written = run_pipeline(
        job.vendor_bars,
        job.symbols,
        job.topic,
        warehouse,
        options.run_date,
        options.start,
        options.reports,
    )
    job.deliver(report_rows_written(written, warehouse))


def _load(job: Context) -> None:
    """Load vendor bars straight into the bars table."""
    print(
        f"{load_vendor_bars(job.vendor_bars, job.writing('bars')).count()} bars written"
    )


def _patch(job: Context) -> None:
    """Upsert typed corrections into the bars table."""
    warehouse = (
        job.writing("bars", "sma")
        if job.options.repair_averages
        else job.writing("bars")
    )
    written = apply_patches(
        job.read(job.options.patches, schemas.PATCHES_SCHEMA), warehouse
    )
    if job.options.repair_averages:
        repair_averages(written, warehouse, job.symbols, job.options.start)
    print(f"{written.count()} bars written")


def _validate(job: Context) -> None:
    """Check the topic's messages and set the invalid ones aside, without ingesting."""
    tally = quarantine(
        job.topic.read(), job.warehouse.rejected_messages, job.options.strict
    )
    print(f"{tally.messages} messages: {tally.valid} valid, {tally.rejected} rejected")


def _redrive(job: Context) -> None:
    """Mend the quarantined messages whose only fault is notation, and upsert their bars."""
    job.deliver(redrive(job.writing("bars")).groupBy("outcome").count())


def _serve(job: Context) -> None:
    """Take in new downloads, messages and patches, keeping the averages and a serving store in step."""
    options = job.options
    sync_serving_store(
        job.warehouse,
        ServingStore(job.spark, options.store),
        job.symbols,
        (
            job.files(options.vendor, schemas.VENDOR_BARS_SCHEMA)
            if options.vendor
            else None
        ),
        job.topic if options.topic else None,
        job.files(options.patches, schemas.PATCHES_SCHEMA) if options.patches else None,
        options.start,
    )


def _track(job: Context) -> None:
    """Apply a symbol list: load the history of new symbols, and archive and delete the bars of unlisted ones."""
    warehouse = job.writing("bars", "sma")
    store = ServingStore(job.spark, job.options.store)
    vendor = job.vendor_bars if job.options.vendor else job.client
    statuses = apply_symbol_list(
        warehouse, store, job.symbol_table, vendor, job.options.start
    )
    job.deliver(statuses.groupBy("status").count())


def _purge(job: Context) -> None:
    """Delete the bars off the calendar or without a usable close, repair the averages, and list unused folders."""
    calendar = job.read(job.options.calendar, schemas.TRADING_DAYS_SCHEMA)
    print(
        *purge_bars(job.writing("bars", "sma"), calendar, job.options.start), sep="\n"
    )


def _watch(job: Context) -> None:
    """Run one of the streams that derive a table from the topic."""
    topic = job.topic
    warehouse = job.warehouse
    run = job.stream_run
    if job.options.stream == "alerts":
        raise_price_alerts(topic, warehouse.bars.create(), job.symbols, warehouse, run)
    elif job.options.stream == "deliveries":
        if not job.options.reports:
            raise SystemExit("the deliveries stream needs --reports")
        match_deliveries(
            topic,
            stream_files(
                job.spark, job.options.reports, schemas.DELIVERY_REPORTS_SCHEMA
            ),
            warehouse,
            run,
        )
    else:
        _TOPIC_STREAMS[job.options.stream](topic, warehouse, run)


def _chart(job: Context) -> None:
    """Fetch the series behind a chart panel from the warehouse."""
    symbol = job.options.symbol
    start = job.options.since
    end = job.options.until
    if job.options.panel == "ma":
        job.deliver(
            get_panel_series(
                job.warehouse.averages.read(start, end), symbol, start, end
            )
        )
    else:
        job.deliver(
            get_candle_series(job.warehouse.bars.bars(start, end), symbol, start, end)
        )


def _sql(job: Context) -> None:
    """Run a Spark SQL query over the views `bars` and `sma`, and `vendor`, which asks the vendor for what it needs."""
    job.warehouse.create().bars.bars().createOrReplaceTempView("bars")
    job.warehouse.averages.read().createOrReplaceTempView("sma")
    vendor = register_vendor_source(job.spark).read.load(
        format="vendor", client=job.options.client or ""
    )
    vendor.createOrReplaceTempView("vendor")
    result = job.spark.sql(job.options.statement)
    if count_vendor_scans(result) > 1:
        raise SystemExit(
            "a statement can read `vendor` only once, since Spark would use one filter for all its scans"
        )
    job.deliver(result)


def _export(job: Context) -> None:
    """Export the bars in series order, as a bucketed series table or as longer candles, replacing an earlier export."""
    bars = job.warehouse.bars.bars()
    destination = job.options.destination
    if job.options.what == "series":
        SeriesTable(job.spark, destination).write(bars)
    else:
        (export_bars if job.options.what == "bars" else export_candles)(
            bars, destination
        )
    print(VersionedOutput(job.spark, destination).current())


def _compact(job: Context) -> None:
    """Rewrite the years of the bars and averages that have changes, and list the folders that this leaves unused."""
    for table in (job.warehouse.bars, job.warehouse.averages):
        if not table.is_new():
            table.compact()
            print(*table.superseded(), sep="\n")


def _query(job: Context) -> None:
    """Run a ready-made query over a folder of input tables."""
    query = available_queries()[job.options.name]
    job.deliver(
        query(
            job.spark,
            job.options.data,
            **_parse_query_arguments(query, dict(job.options.set)),
        )
    )


def _parse_query_arguments(query: Callable, texts: dict[str, str]) -> dict[str, object]:
    """The query's optional parameters from their texts: dates in ISO form, numbers and mappings as JSON."""
    declared = dict(list(inspect.signature(query).parameters.items())[2:])
    if unknown := texts.keys() - declared.keys():
        raise SystemExit(
            f"{query.__name__} takes {', '.join(declared) or 'no parameters'}, not {', '.join(unknown)}"
        )
    readers = {
        "date": date.fromisoformat,
        "Moment": as_utc,
        "str": str,
        "str | None": str,
    }
    return {
        name: readers.get(declared[name].annotation, json.loads)(text)
        for name, text in texts.items()
    }


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag, type=pair, action="append", default=[], metavar="NAME=VALUE", help=meaning
    )


def _build_option_groups() -> dict[str, argparse.ArgumentParser]:
    """The options that several commands share."""
    groups: dict[str, argparse.ArgumentParser] = {}

    def group(name: str) -> argparse.ArgumentParser:
        return groups.setdefault(name, argparse.ArgumentParser(add_help=False))

    warehouse = group("warehouse")
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    warehouse.add_argument("--namespace", default="market")
    warehouse.add_argument(
        "--register",
        action="store_true",
        help="enter <namespace>.bars and .sma in the catalog",
    )
    warehouse.add_argument(
        "--bars-name",
        default="bars",
        help="another catalog name for the bars, such as data",
    )

    for topic, required in ((group("topic"), True), (group("optional_topic"), False)):
        topic.add_argument(
            "--topic",
            required=required,
            help="message folder, or topic name with --kafka",
        )
        topic.add_argument(
            "--partitions",
            type=int,
            help="of a message folder (default: Spark's shuffle partitions)",
        )
        topic.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
        _add_key_value_option(
            topic, "--kafka-option", "an option of Spark's Kafka connector"
        )

    symbols = group("symbols")
    listed = symbols.add_mutually_exclusive_group()
    listed.add_argument(
        "--symbols",
        nargs="+",
        metavar="SYMBOL",
        help="symbols to process (default: all)",
    )
    listed.add_argument("--symbol-table", help="table of the symbols to process")
    symbols.add_argument(
        "--start",
        type=as_utc,
        default=HISTORY_START,
        help="where the history starts (%(default)s)",
    )

    stream = group("stream")
    stream.add_argument(
        "--progress", help="where to save progress (default: inside the warehouse)"
    )
    stream.add_argument(
        "--follow",
        metavar="INTERVAL",
        help="keep running, e.g. '30 seconds' (default: catch up)",
    )
    stream.add_argument(
        "--replay",
        action="store_true",
        help="start again from the earliest retained message",
    )
    stream.add_argument(
        "--counts", help="store each batch's size and duration in this folder"
    )

    client = group("client")
    client.add_argument(
        "--client",
        metavar="MODULE:FUNCTION",
        help="how to ask the vendor (default: yfinance)",
    )
    client.add_argument(
        "--connections",
        type=int,
        default=8,
        help="tasks to deal the symbols to (%(default)s)",
    )

    mirror = group("mirror")
    mirror.add_argument(
        "--mirror",
        metavar="FORMAT",
        help="also write the rows to a store through this connector",
    )
    _add_key_value_option(
        mirror,
        "--mirror-option",
        f"an option of that connector; {_TABLE} stands for bars or sma",
    )
    mirror.add_argument(
        "--mirror-delete",
        metavar="MODULE:FUNCTION",
        help="how to delete there (default: write nulls)",
    )

    output = group("output")
    output.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    output.add_argument("--rows", type=int, default=20, help="rows to show")

    today = datetime.now(UTC).date()
    group("run_date").add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today,
        help="default: today in UTC",
    )
    group("feed").add_argument("feed", choices=["history", "recent"])
    group("vendor").add_argument(
        "--vendor", required=True, help="location of the vendor's downloads"
    )
    group("optional_vendor").add_argument(
        "--vendor", help="location of the vendor's downloads"
    )
    group("store").add_argument("store", help="location of the serving store")
    group("reports").add_argument("--reports", help="folder of delivery reports")
    group("strict").add_argument(
        "--strict", action="store_true", help="fail on any invalid message"
    )
    return groups


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barloom", description="Price-bar feeds, ingest and analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    formats = ["parquet", "csv", "json", "orc"]
    parser.add_argument(
        "--format",
        default="parquet",
        choices=formats,
        help="of the vendor, patch and symbol files",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    groups = _build_option_groups()
    now = datetime.now(UTC)

    def command(
        handler: Callable[[Context], None], *shared: str, **more
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        purpose = handler.__doc__
        parents = [groups[group] for group in shared]
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose, **more
        )
        added.set_defaults(handler=handler)
        return added

    command(_download, "feed", "vendor", "client", "symbols", "run_date")
    command(
        _publish,
        "feed",
        "optional_vendor",
        "client",
        "symbols",
        "run_date",
        "topic",
        "reports",
    )
    command(_feeds, "vendor", "symbols", "run_date", "topic", "reports", "output")
    command(_repair, "vendor", "symbols", "warehouse", "topic", "reports")

    streamed = command(
        _ingest, "topic", "warehouse", "stream", "symbols", "strict", "mirror"
    )
    streamed.add_argument(
        "--maintain",
        choices=["averages", "weekly-candles"],
        help="update this after every batch",
    )
    streamed.add_argument(
        "--ledger", help="record each batch's offsets and losses in this folder"
    )
    streamed.add_argument(
        "--fail-on-gap", action="store_true", help="fail at the first missing offset"
    )

    command(_averages, "warehouse", "symbols", "mirror", "output").add_argument(
        "--run-time", type=as_utc, default=now, help="default: now"
    )
    command(
        _pipeline,
        "vendor",
        "symbols",
        "run_date",
        "topic",
        "warehouse",
        "reports",
        "mirror",
        "output",
    )
    command(_load, "vendor", "warehouse", "mirror")

    patch = command(_patch, "warehouse", "symbols", "mirror")
    patch.add_argument("patches", help="location of the patches")
    patch.add_argument(
        "--repair-averages",
        action="store_true",
        help="also rewrite the averages that they affect",
    )

    command(_validate, "topic", "warehouse", "strict")
    command(_redrive, "warehouse", "mirror", "output")
    command(
        _serve, "store", "warehouse", "symbols", "optional_topic", "optional_vendor"
    ).add_argument("--patches", help="location of the patches")
    command(
        _track,
        "store",
        "warehouse",
        "symbols",
        "optional_vendor",
        "client",
        "mirror",
        "output",
    )

    purge = command(_purge, "warehouse", "mirror")
    purge.add_argument(
        "--calendar",
        required=True,
        help="table of the trading days; bars on any other date go",
    )
    purge.add_argument(
        "--start",
        type=as_utc,
        default=HISTORY_START,
        help="where the averages start (%(default)s)",
    )

    watch = command(_watch, "topic", "warehouse", "stream", "symbols", "reports")
    watch.add_argument("stream", choices=[*_TOPIC_STREAMS, "alerts", "deliveries"])

    chart = command(_chart, "warehouse", "output")
    chart.add_argument("panel", choices=["ma", "candles"])
    chart.add_argument("symbol")
    chart.add_argument("--since", type=as_utc, required=True)
    chart.add_argument("--until", type=as_utc, default=now)

    command(_sql, "warehouse", "client", "output").add_argument("statement")

    export = command(_export, "warehouse")
    export.add_argument("what", choices=["bars", "series", "candles"])
    export.add_argument("destination")

    command(_compact, "warehouse")

    queries = available_queries()
    listing = "\n".join(
        f"  {name}\n      {inspect.getdoc(function)}"
        for name, function in queries.items()
    )
    query = command(
        _query,
        "output",
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("--data", required=True, help="folder of the input tables")
    _add_key_value_option(
        query, "--set", "a parameter of the query, such as symbol=BKZJW.QX"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    job = Context(build_session(master=options.master), options)
    options.handler(job)
    job.update_mirrors()
