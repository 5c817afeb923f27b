"""Partial aggregates of recent trading that can be merged with later records in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, struct

from tickloom.functions.clock import interval
from tickloom.functions.columns import named
from tickloom.functions.numbers import total
from tickloom.functions.trades import BUY, SELL, side_volume, signed_volume
from tickloom.operators.ends import LOG_BLOCK_KEY, last_record, with_block_position
from tickloom.operators.frames import preceding_rows_window, so_far, union_all
from tickloom.operators.quotes import BOOK_FIELDS, parse_quotes
from tickloom.operators.ticks import minute_bucket
from tickloom.schemas import MINUTE_KEY

_BAR_SUM_COLUMNS = (
    "contracts_total",
    "contracts_buy",
    "contracts_sell",
    "trades_count",
)
_SPAN_SUM_COLUMNS = ("trades_count", "contracts_total", "delta_contracts")


def build_partial_feed_bars(trades: DataFrame) -> DataFrame:
    """Build one partial bar per trade. The feed has no sequence, so price breaks timestamp ties."""
    timestamped_price = struct("utc_now", "price")
    return minute_bucket(trades).select(
        *MINUTE_KEY,
        *named(
            first=timestamped_price,
            last=timestamped_price,
            high_price=col("price"),
            low_price=col("price"),
            contracts_total=col("size"),
            contracts_buy=side_volume(BUY),
            contracts_sell=side_volume(SELL),
            trades_count=lit(1),
        ),
    )


def merge_feed_bars(pieces: DataFrame) -> DataFrame:
    """Merge partial bars into one row per symbol and minute."""
    return pieces.groupBy("minute", "symbol").agg(
        *(F.min(name).alias(name) for name in ("first", "low_price")),
        *(F.max(name).alias(name) for name in ("last", "high_price")),
        *(total(name).alias(name) for name in _BAR_SUM_COLUMNS),
    )


def finalize_feed_bars(merged: DataFrame) -> DataFrame:
    """Project merged partial bars to the output schema."""
    return merged.select(
        *MINUTE_KEY,
        col("first.price").alias("open_price"),
        "high_price",
        "low_price",
        col("last.price").alias("close_price"),
        *_BAR_SUM_COLUMNS,
        (col("contracts_buy") - col("contracts_sell")).alias("delta_contracts"),
    )


def build_snapshot_updates(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build snapshot updates per symbol and log block. Unparseable quotes add only the symbol."""

    def aggregate_by_block(records: DataFrame, **aggregates: Column) -> DataFrame:
        blocks = with_block_position(minute_bucket(records)).groupBy(
            "symbol", *LOG_BLOCK_KEY
        )
        return blocks.agg(*named(**aggregates)).select("symbol", *aggregates)

    trade_updates = aggregate_by_block(
        ticks,
        trade=last_record("price", among=col("price").isNotNull()),
        trades_count=count("*"),
        cvd_contracts=F.sum(signed_volume()),
    )
    quote = last_record(*BOOK_FIELDS, among=col("spread").isNotNull())
    return union_all(
        [trade_updates, aggregate_by_block(parse_quotes(quotes), quote=quote)]
    )


def merge_board(updates: DataFrame) -> DataFrame:
    """Merge updates per symbol, keeping the latest trade and quote by event time, not arrival."""
    return updates.groupBy("symbol").agg(
        *(F.max(name).alias(name) for name in ("trade", "quote")),
        *(total(name).alias(name) for name in ("trades_count", "cvd_contracts")),
    )


def finalize_symbol_snapshot(merged: DataFrame) -> DataFrame:
    """Project merged snapshot updates to the output schema."""
    return merged.select(
        "symbol",
        col("trade.utc_now").alias("trade_at"),
        col("trade.price").alias("last_price"),
        col("quote.utc_now").alias("quote_at"),
        *(f"quote.{name}" for name in BOOK_FIELDS),
        "trades_count",
        "cvd_contracts",
    )


def build_minute_spans(ticks: DataFrame) -> DataFrame:
    """Build one span per symbol and traded minute, from its first tick to its last."""
    return (
        minute_bucket(ticks)
        .groupBy(*MINUTE_KEY)
        .agg(
            F.min("utc_now").alias("started_at"),
            F.max("utc_now").alias("ended_at"),
            count("*").alias("trades_count"),
            total("size").alias("contracts_total"),
            total(signed_volume()).alias("delta_contracts"),
        )
        .drop("minute")
    )


def merge_spans(spans: DataFrame, max_gap_minutes: float) -> DataFrame:
    """Merge each symbol's spans that overlap or are at most ``max_gap_minutes`` apart."""
    if max_gap_minutes < 1:
        raise ValueError(
            "spans are built from whole minutes, so the gap must be at least one"
        )
    max_prev_end = F.max("ended_at").over(
        preceding_rows_window(["symbol"], ["started_at"])
    )
    is_new_span = col("started_at") > max_prev_end + interval(minutes=max_gap_minutes)
    # Among rows with the same start time only the first can open a new span, so it must sort first.
    span_no = count_if("breaks").over(
        so_far(["symbol"], ["started_at", desc("breaks")])
    )
    return (
        spans.withColumn("breaks", is_new_span)
        .withColumn("span_no", span_no)
        .groupBy("symbol", "span_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(total(name).alias(name) for name in _SPAN_SUM_COLUMNS),
        )
        .drop("span_no")
    )
