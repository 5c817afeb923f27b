"""Order-flow analytics on Spark. Paths may be on any file system that Spark supports."""

import argparse
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.catalog import IDLE_MINUTES, IngestPolicy
from tickloom.operators.diagnostics import Thresholds
from tickloom.operators.speed import LARGE_TRADE_THRESHOLD
from tickloom.plans import (
    end_to_end,
    features,
    incremental,
    ingest,
    learning,
    maintenance,
    reports,
)
from tickloom.queries import find_queries
from tickloom.runtime import build_session
from tickloom.schemas import DEFAULT_PREFIX, LOG_KINDS
from tickloom.sources.exports import CODEC, export_parquet
from tickloom.sources.lake import Lake, Load
from tickloom.sources.logs import (
    CapturedLogSource,
    FolderLogSource,
    LogSource,
    TableLogSource,
)
from tickloom.sources.periods import GRAINS
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.capture import SessionLogs
from tickloom.streaming.control import await_all
from tickloom.streaming.live import start_table_refresh, start_feed_bars_refresh
from tickloom.streaming.log_ingest import ingest_line_stream

EXIT_MISSING_INPUT = 1

LOG_SOURCES = {
    "files": FolderLogSource,
    "captured": CapturedLogSource,
    "shipped": TableLogSource,
}

INCREMENTAL_TABLES = {
    "bars": incremental.Bars,
    "quote-pressure": incremental.QuotePressure,
    "trade-speed": incremental.RollingTradeSpeed,
    "dataset": incremental.SequentialDataset,
    "board": incremental.SymbolBoard,
    "alerts": incremental.RegimeAlerts,
    "spans": incremental.ActivitySpans,
}

_FLAG = {"action": "store_true"}
_THRESHOLD_ARGS = {
    f"--{field.name.replace('_', '-')}": {"type": field.type, "default": field.default}
    for field in fields(Thresholds)
}
_ARGUMENTS = {
    "logs": {"help": "folder of CSV logs"},
    "lake": {"help": "folder of the Parquet lake"},
    "features": {"help": "folder of the three feature tables"},
    "bars": {"help": "stored bar table"},
    "tables": {"help": "folder of input tables, each stored as <name>.parquet"},
    "table": {"choices": INCREMENTAL_TABLES},
    "query": {
        "choices": sorted(find_queries()),
        "metavar": "query",
        "help": "%(choices)s",
    },
    "model": {"choices": learning.MODELS},
    "model_file": {"help": "JSON file of the fitted model"},
    "out": {"help": "where to write"},
    "--prefix": {"default": DEFAULT_PREFIX, "help": "first part of the log names"},
    "--source": {
        "choices": LOG_SOURCES,
        "default": "files",
        "help": "how the logs are held",
    },
    "--base": {"help": "an older lake that this one continues; it is only read"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "time of the run, in UTC (default: now)",
    },
    "--idle-minutes": {"type": float, "default": IDLE_MINUTES},
    "--keep-csv": {**_FLAG, "help": "never mark a log as archivable"},
    "--any-day": {
        **_FLAG,
        "help": "mark logs as archivable on other days than Sunday too",
    },
    "--codec": {"default": CODEC, "help": "Parquet compression"},
    "--kind": {
        "choices": [kind.name for kind in LOG_KINDS],
        "default": LOG_KINDS[0].name,
    },
    "--day": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "only this day; repeatable",
    },
    "--symbol": {"help": "only this symbol, matched exactly"},
    "--large-trade": {
        "type": float,
        "default": LARGE_TRADE_THRESHOLD,
        "help": "least size of a large trade",
    },
    "--by-symbol": {**_FLAG, "help": "report on each symbol by itself"},
    "--grain": {
        "choices": GRAINS,
        "default": "day",
        "help": "period that is rewritten at a time",
    },
    "--buckets": {
        "type": int,
        "default": incremental.NUM_BUCKETS,
        "help": "symbol groups per period",
    },
    "--every": {
        "help": "keep running, for example every '10 seconds' (default: catch up and end)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of so many files",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "help": "learn only from earlier minutes (UTC)",
    },
    **_THRESHOLD_ARGS,
}
_LOG_ARGS = ("logs", "--prefix", "--source")
_LAKE_ARGS = ("lake", "--base")
_POLICY_ARGS = ("--as-of", "--idle-minutes", "--keep-csv", "--any-day")
_STREAMING_ARGS = ("--every", "--files-per-batch")
_REPORT_ARGS = ("--by-symbol", *_THRESHOLD_ARGS)
_ANALYSIS_ARGS = ("--symbol", "--large-trade", *_REPORT_ARGS)
_LAYOUT_ARGS = ("--grain", "--buckets")

_COMMANDS: dict[str, tuple[Callable, tuple[str, ...]]] = {}


def _command(name: str, *arguments: str) -> Callable:
    def register(job: Callable) -> Callable:
        _COMMANDS[name] = (job, arguments)
        return job

    return register


def _get_log_source(spark: SparkSession, args: Namespace) -> LogSource:
    return LOG_SOURCES[args.source](spark, args.logs, args.prefix)


def _get_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.base)


def _read_stream(spark: SparkSession, args: Namespace, table_name: str) -> DataFrame:
    return stream_table(spark, args.tables, table_name, args.files_per_batch)


def _build_ingest_policy(args: Namespace) -> IngestPolicy:
    as_of = args.as_of or datetime.now(UTC)
    return IngestPolicy(
        as_of, args.idle_minutes, args.keep_csv, sunday_only=not args.any_day
    )


def _build_thresholds(args: Namespace) -> Thresholds:
    return Thresholds(
        **{field.name: getattr(args, field.name) for field in fields(Thresholds)}
    )


def _get_group_columns(args: Namespace) -> list[str]:
    return ["symbol"] if args.by_symbol else []


def _get_analysis_params(args: Namespace) -> tuple:
    return (
        args.symbol,
        _build_thresholds(args),
        _get_group_columns(args),
        args.large_trade,
    )


def _print_totals(load: Load) -> int:
    totals = load.read("totals").first()
    print(json.dumps(totals.asDict()))
    return totals.exit_code


@_command("capture", "tables", "out", *_STREAMING_ARGS)
def _capture(spark: SparkSession, args: Namespace) -> None:
    """Record trade_feed, quote_feed and logger_settings as session logs."""
    session_logs = SessionLogs(spark, args.out, args.every)
    await_all(session_logs.capture_all(args.tables, args.files_per_batch))


@_command("ingest", *_LOG_ARGS, *_LAKE_ARGS, *_POLICY_ARGS, "--codec")
def _ingest(spark: SparkSession, args: Namespace) -> int:
    """Ingest idle logs into the lake. Exits with code 2 if a log could not be read."""
    load = ingest.ingest_logs(
        _get_log_source(spark, args),
        _get_lake(spark, args),
        _build_ingest_policy(args),
        args.codec,
    )
    return _print_totals(load)


@_command("quarantine", *_LOG_ARGS, "out")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the invalid log lines that block ingestion, with the rejection reason."""
    ingest.quarantine_bad_lines(_get_log_source(spark, args), args.out)


@_command("reconcile", *_LOG_ARGS, *_LAKE_ARGS, "out")
def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Compare each ingested log's row count with its source CSV file."""
    export_parquet(
        maintenance.audit_lake(_get_log_source(spark, args), _get_lake(spark, args)),
        args.out,
    )


@_command("repair", *_LOG_ARGS, *_LAKE_ARGS, *_POLICY_ARGS, "--kind")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Re-ingest logs that have grown since they were ingested."""
    kind = next(kind for kind in LOG_KINDS if kind.name == args.kind)
    replaced_df = maintenance.repair_lake(
        _get_log_source(spark, args),
        _get_lake(spark, args),
        _build_ingest_policy(args),
        kind,
    )
    print(json.dumps({"replaced": replaced_df.count()}))


@_command("compact", *_LAKE_ARGS, "out", "--day")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the lake into a new lake partitioned by kind and day."""
    maintenance.compact_lake(_get_lake(spark, args), args.out, args.day)


@_command("bars", *_LAKE_ARGS, "out", "--symbol")
def _bars(spark: SparkSession, args: Namespace) -> None:
    """Build the one-minute order-flow bars."""
    features.build_bars(_get_lake(spark, args), args.out, args.symbol)


@_command("quote-pressure", *_LAKE_ARGS, "out", "--symbol")
def _quote_pressure(spark: SparkSession, args: Namespace) -> None:
    """Build one-minute spread, imbalance and depth features."""
    features.build_quote_pressure(_get_lake(spark, args), args.out, args.symbol)


@_command("trade-speed", *_LAKE_ARGS, "out", "--symbol", "--large-trade")
def _trade_speed(spark: SparkSession, args: Namespace) -> None:
    """Build one-minute trade rate and size features."""
    features.build_trade_speed(
        _get_lake(spark, args), args.out, args.symbol, args.large_trade
    )


@_command("features", *_LAKE_ARGS, "out", "--symbol", "--large-trade")
def _features(spark: SparkSession, args: Namespace) -> None:
    """Build all three feature tables in one directory."""
    features.build_features(
        _get_lake(spark, args), args.out, args.symbol, args.large_trade
    )


@_command("dataset", "features", "out", "--symbol")
def _dataset(spark: SparkSession, args: Namespace) -> None:
    """Export the joined features as OUT.parquet, OUT.csv, OUT.json and OUT.preview.csv."""
    features.export_dataset(spark, args.features, args.out, args.symbol)


@_command("report", "features", "out", *_REPORT_ARGS)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Write diagnostics, statistics, top-N rankings and chart data."""
    reports.build_market_report(
        spark,
        args.features,
        args.out,
        _build_thresholds(args),
        _get_group_columns(args),
    )


@_command("highlow", "bars", "out", "--by-symbol")
def _highlow(spark: SparkSession, args: Namespace) -> None:
    """Write the bars with the most buying and selling at their high and low."""
    reports.build_highlow_report(
        spark, args.bars, args.out, by=_get_group_columns(args)
    )


@_command("analyse", *_LAKE_ARGS, "out", *_ANALYSIS_ARGS)
def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Write the features, the dataset and both reports."""
    end_to_end.analyse_lake(
        _get_lake(spark, args), args.out, *_get_analysis_params(args)
    )


@_command(
    "run", *_LOG_ARGS, *_LAKE_ARGS, "out", *_POLICY_ARGS, "--codec", *_ANALYSIS_ARGS
)
def _run(spark: SparkSession, args: Namespace) -> int:
    """Ingest new logs, then analyse the whole lake. Uses the same exit codes as ingest."""
    log_source = _get_log_source(spark, args)
    lake = _get_lake(spark, args)
    policy = _build_ingest_policy(args)
    result = end_to_end.logs_to_reports(
        log_source, lake, args.out, policy, *_get_analysis_params(args), args.codec
    )
    return _print_totals(result.conversion)


@_command("upsert", "table", *_LAKE_ARGS, "out", *_LAYOUT_ARGS)
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table with the logs ingested since its last update."""
    table = INCREMENTAL_TABLES[args.table](spark, args.out, args.grain, args.buckets)
    table.catch_up(_get_lake(spark, args))


@_command("live", "table", "tables", "out", *_LAYOUT_ARGS, *_STREAMING_ARGS)
def _live(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the ticks and quotes file streams."""
    table = INCREMENTAL_TABLES[args.table](spark, args.out, args.grain, args.buckets)
    streams = [_read_stream(spark, args, name) for name in table.inputs]
    await_all([start_table_refresh(table, *streams, every=args.every)])


@_command("live-feed-bars", "tables", "out", *_LAYOUT_ARGS, *_STREAMING_ARGS)
def _live_feed_bars(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update one-minute bars directly from the trade_feed stream."""
    trades_df = _read_stream(spark, args, "trade_feed")
    read_settings = partial(read_table, spark, args.tables, "logger_settings")
    table = incremental.FeedBars(spark, args.out, args.grain, args.buckets)
    await_all([start_feed_bars_refresh(table, trades_df, read_settings, args.every)])


@_command("live-ingest", "tables", "out", "--prefix", *_STREAMING_ARGS)
def _live_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the log_lines stream into a lake, quarantining invalid lines."""
    lines_df = _read_stream(spark, args, "log_lines")
    await_all(
        [ingest_line_stream(lines_df, Lake(spark, args.out), args.prefix, args.every)]
    )


@_command("train", "model", "features", "model_file", "--before")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model to the feature tables and save it."""
    learning.train(
        spark, learning.MODELS[args.model], args.features, args.model_file, args.before
    )


@_command("score", "model", "features", "model_file", "out")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Write a saved model's prediction or label for every bar."""
    learning.score(
        spark, learning.MODELS[args.model], args.features, args.model_file, args.out
    )


@_command("query", "query", "tables", "out")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Write the result of a predefined query as Parquet."""
    export_parquet(find_queries()[args.query](spark, args.tables), args.out)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    try:
        return args.job(spark or build_session(), args) or 0
    except FileNotFoundError as error:
        print(error, file=sys.stderr)
        return EXIT_MISSING_INPUT
