"""Top-of-book analytics: trade-to-quote joins, trade costs, book pressure and order flow."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tickloom.functions.clock import (
    MINUTE_MICROS,
    SECOND_MICROS,
    to_day,
    epoch_micros,
    floor_div,
    from_epoch_micros,
)
from tickloom.functions.numbers import total
from tickloom.functions.trades import BUY, SELL, has_priced_volume, side_sign
from tickloom.operators.asof import asof_join
from tickloom.operators.bars import minute_flow
from tickloom.operators.quotes import (
    BOOK_FIELDS,
    parse_book,
    parse_quotes,
    two_sided_quotes,
)
from tickloom.operators.slices import (
    TAPE_SLICE_KEY,
    tape_slice_window,
    with_tape_slices,
)
from tickloom.schemas import MINUTE_KEY, TICKS

# A quote older than this is considered stale.
MAX_QUOTE_AGE_SECONDS = 60


def trades_with_quotes(
    ticks: DataFrame, quotes: DataFrame, max_age_seconds: float = MAX_QUOTE_AGE_SECONDS
) -> DataFrame:
    """Join each trade to the latest two-sided quote received at or before it, from any session."""
    joined = asof_join(
        ticks,
        two_sided_quotes(quotes),
        list(BOOK_FIELDS),
        max_age_seconds,
        {"quote": 0},
        quotes,
    )
    return joined.select(
        "source_file",
        "seq",
        *TICKS.columns,
        *(col("quote")[name].alias(name) for name in BOOK_FIELDS),
        col("quote.age_micros").alias("quote_age_micros"),
    )


def trade_costs_daily(
    ticks: DataFrame,
    quotes: DataFrame,
    horizon_seconds: float = 60,
    max_age_seconds: float = MAX_QUOTE_AGE_SECONDS,
) -> DataFrame:
    """Compute the effective spread and price impact per symbol and day.

    Both are size-weighted and doubled to be comparable with a quoted spread. A trade is measured
    only if a valid mid exists both at its timestamp and ``horizon_seconds`` later.
    """
    valid_trades = ticks.filter(has_priced_volume() & col("side").isin(BUY, SELL))
    offsets = {"now": 0, "later": horizon_seconds}
    joined = asof_join(
        valid_trades,
        two_sided_quotes(quotes),
        ["mid"],
        max_age_seconds,
        offsets,
        quotes,
    )
    mid = col("now.mid")
    later_mid = col("later.mid")
    weight = when(mid.isNotNull() & later_mid.isNotNull(), col("size"))

    def weighted_cost(price: Column) -> Column:
        return F.sum(weight * 2 * side_sign() * (price - mid)) / F.sum(weight)

    return joined.groupBy("symbol", to_day("utc_now").alias("day")).agg(
        count("*").alias("trades_count"),
        count(weight).alias("measured_count"),
        weighted_cost(col("price")).alias("effective_spread"),
        weighted_cost(later_mid).alias("price_impact"),
    )


def _time_weighted_terms(
    duration_micros: Column, spread: Column, imbalance: Column
) -> dict[str, Column]:
    """Return a quote's contributions to its minute's time-weighted averages."""
    return {
        "covered_micros": duration_micros,
        "spread_micros": when(spread.isNotNull(), duration_micros),
        "spread_area": spread * duration_micros,
        "imbalance_micros": when(imbalance.isNotNull(), duration_micros),
        "imbalance_area": imbalance * duration_micros,
    }


def _aggregate_quote_slices(quotes: DataFrame, max_age_micros: int) -> DataFrame:
    """Sum the time-weighted terms of each slice, excluding its last quote.

    Also returns the slice's first and last timestamps and the last quote's spread and imbalance.
    """
    ts, next_ts = col("at"), col("next_at")
    slice_terms = _time_weighted_terms(
        when(next_ts.isNotNull(), least(next_ts - ts, lit(max_age_micros))),
        col("spread"),
        col("book_imbalance"),
    )
    return (
        parse_quotes(with_tape_slices(quotes))
        .withColumn("next_utc", lead("utc_now").over(tape_slice_window()))
        .withColumns(
            {"at": epoch_micros("utc_now"), "next_at": epoch_micros("next_utc")}
        )
        .groupBy(*TAPE_SLICE_KEY)
        .agg(
            *(F.sum(term).alias(name) for name, term in slice_terms.items()),
            F.min(ts).alias("first_at"),
            F.max(ts).alias("last_at"),
            F.max(when(next_ts.isNull(), col("spread"))).alias("last_spread"),
            F.max(when(next_ts.isNull(), col("book_imbalance"))).alias(
                "last_imbalance"
            ),
        )
    )


def time_weighted_pressure(
    quotes: DataFrame, max_age_seconds: float = MAX_QUOTE_AGE_SECONDS
) -> DataFrame:
    """Compute the time-weighted average spread and imbalance per minute.

    A quote is in effect until it expires or the next one arrives, parseable or not. Only the last
    quote of a slice can extend past it, so only its duration depends on the following slices.
    """
    max_age_micros = round(max_age_seconds * SECOND_MICROS)
    slices = _aggregate_quote_slices(quotes, max_age_micros)
    last_ts = col("last_at")
    valid_until = col("until")
    minute_no = col("reached")
    next_ts = lead("first_at").over(
        Window.partitionBy("symbol").orderBy("minute", "slice")
    )
    minutes = sequence(
        floor_div(last_ts, MINUTE_MICROS), floor_div(valid_until, MINUTE_MICROS)
    )
    minute_start = minute_no * MINUTE_MICROS
    last_quote_terms = _time_weighted_terms(
        least(valid_until, minute_start + MINUTE_MICROS)
        - greatest(last_ts, minute_start),
        col("last_spread"),
        col("last_imbalance"),
    )
    is_slice_minute = col("minutes_on") == 0
    sums = [
        (total(when(is_slice_minute, col(name))) + total(term)).alias(name)
        for name, term in last_quote_terms.items()
    ]
    return (
        slices.withColumn("until", least(next_ts, last_ts + max_age_micros))
        .select("*", posexplode(minutes).alias("minutes_on", "reached"))
        .groupBy("symbol", "reached")
        .agg(*sums)
        .filter(col("covered_micros") > 0)
        .select(
            "symbol",
            from_epoch_micros(minute_start).alias("minute"),
            "covered_micros",
            try_divide("spread_area", "spread_micros").alias("spread_twa"),
            try_divide("imbalance_area", "imbalance_micros").alias("imbalance_twa"),
        )
    )


def _order_flow_imbalance(before: Column, after: Column) -> Column:
    """Return the net size added to the bid minus the net size added to the ask between two quotes.

    This is the order flow imbalance of Cont, Kukanov and Stoikov (2014).
    """

    def size_if(condition: Column, size: Column) -> Column:
        return when(condition, size).otherwise(0.0)

    return (
        size_if(after["bid"] >= before["bid"], after["bid_size"])
        - size_if(after["bid"] <= before["bid"], before["bid_size"])
        - size_if(after["ask"] <= before["ask"], after["ask_size"])
        + size_if(after["ask"] >= before["ask"], before["ask_size"])
    )


def _is_repriced(before: Column, after: Column) -> Column:
    return (after["bid"] != before["bid"]) | (after["ask"] != before["ask"])


def book_flow_1m(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute top-of-book order flow imbalance per minute, joined with the traded delta.

    Only fully parsed quotes are compared, and never across midnight.
    """
    prev_book = col("before")
    book = col("book")
    opening_book = col("opening")
    slices = (
        parse_book(with_tape_slices(quotes))
        .dropna(subset=list(BOOK_FIELDS))
        .withColumn("book", struct(*BOOK_FIELDS))
        .withColumns(
            {
                "before": lag("book").over(tape_slice_window()),
                "position": row_number().over(tape_slice_window()),
            }
        )
        .groupBy(*TAPE_SLICE_KEY)
        .agg(
            count("*").alias("quotes"),
            count_if(_is_repriced(prev_book, book)).alias("changes"),
            F.sum(_order_flow_imbalance(prev_book, book)).alias("flow"),
            min_by("book", "position").alias("opening"),
            max_by("book", "position").alias("closing"),
        )
    )
    day_window = Window.partitionBy("symbol", "day").orderBy("minute", "slice")
    book_flow = (
        slices.withColumn("day", to_day("minute"))
        .withColumn("before", lag("closing").over(day_window))
        .groupBy("day", *MINUTE_KEY)
        .agg(
            F.sum("quotes").alias("quotes_used"),
            (F.sum("changes") + count_if(_is_repriced(prev_book, opening_book))).alias(
                "price_changes"
            ),
            F.sum(col("flow") + _order_flow_imbalance(prev_book, opening_book)).alias(
                "book_flow"
            ),
        )
        .drop("day")
    )
    traded_delta = minute_flow(ticks).select(*MINUTE_KEY, "delta_contracts")
    return book_flow.join(traded_delta, list(MINUTE_KEY), "left")
