"""Daily counts of missing, duplicate, out-of-order and unparseable market data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, last, lead, when

from tickloom.functions.clock import to_day
from tickloom.functions.numbers import total
from tickloom.functions.trades import side_sign
from tickloom.operators.frames import union_all
from tickloom.operators.profiles import DAY_KEY
from tickloom.operators.quotes import BOOK_FIELDS, parse_book
from tickloom.operators.slices import with_slices


def _group_by_symbol_day(records: DataFrame):
    return records.groupBy("symbol", to_day("utc_now").alias("day"))


def _count_tick_issues(ticks: DataFrame) -> DataFrame:
    def count_ticks_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    tick_counts = ticks.groupBy("symbol", "utc_now", "price", "size", "side").count()
    return _group_by_symbol_day(tick_counts).agg(
        F.sum("count").alias("ticks_count"),
        count_ticks_where(col("price").isNull()).alias("missing_price"),
        count_ticks_where(col("size").isNull()).alias("missing_size"),
        count_ticks_where(side_sign() == 0).alias("unknown_side"),
        F.sum(col("count") - 1).alias("repeated_ticks"),
    )


def _count_out_of_order_ticks(ticks: DataFrame) -> DataFrame:
    """Count ticks timestamped before the previous tick in their log, slicing large logs."""
    timestamp = col("utc_now")
    prev_ts = col("before")
    next_ts = col("after")
    slice_window = Window.partitionBy("source_file", "slice").orderBy("seq")
    slice_stats = (
        with_slices(ticks, ["source_file"], ["seq"])
        .withColumns(
            {
                "before": lag(timestamp).over(slice_window),
                "after": lead(timestamp).over(slice_window),
            }
        )
        .groupBy("source_file", "slice", "symbol", to_day(timestamp).alias("day"))
        .agg(
            count_if(timestamp < prev_ts).alias("inside"),
            F.max(when(prev_ts.isNull(), timestamp)).alias("opening"),
            F.max(when(next_ts.isNull(), timestamp)).alias("closing"),
        )
    )
    file_window = Window.partitionBy("source_file").orderBy("slice")
    preceding_window = file_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        slice_stats.withColumn(
            "before", last("closing", ignorenulls=True).over(preceding_window)
        )
        .groupBy(*DAY_KEY)
        .agg(
            (F.sum("inside") + count_if(col("opening") < prev_ts)).alias(
                "clock_reversals"
            )
        )
    )


def _count_quote_issues(quotes: DataFrame) -> DataFrame:
    bid, bid_size, ask, ask_size = map(col, BOOK_FIELDS)
    is_unparseable = bid.isNull() | bid_size.isNull() | ask.isNull() | ask_size.isNull()
    return _group_by_symbol_day(parse_book(quotes)).agg(
        count("*").alias("quotes_count"),
        count_if(is_unparseable).alias("unreadable_quotes"),
        count_if(ask < bid).alias("crossed_quotes"),
        count_if((bid_size == 0) & (ask_size == 0)).alias("zero_depth_quotes"),
    )


def data_quality_daily(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count data quality issues per symbol and day with data. A record may have several issues."""
    counts = union_all(
        [
            _count_tick_issues(ticks),
            _count_out_of_order_ticks(ticks),
            _count_quote_issues(quotes),
        ]
    )
    return counts.groupBy(*DAY_KEY).agg(
        *(total(name).alias(name) for name in counts.columns if name not in DAY_KEY)
    )
