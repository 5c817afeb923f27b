"""Quote dump parsing and one-minute spread, imbalance and depth aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    try_divide,
    when,
)

from tickloom.functions.numbers import DECIMAL_CHARACTERS, finite_or_null
from tickloom.operators.frames import time_first_key, with_columns_no_pushdown
from tickloom.operators.ticks import filter_symbol, minute_bucket
from tickloom.schemas import MINUTE_KEY

# Top-of-book columns mapped to their property names, in the order they appear in a dump.
BOOK_FIELDS = {"bid": "Bid", "bid_size": "BidSize", "ask": "Ask", "ask_size": "AskSize"}

PRESSURE_MEASURES = (
    "spread_avg",
    "imbalance_avg",
    "imbalance_max",
    "imbalance_min",
    "bid_size_avg",
    "ask_size_avg",
    "quotes_count",
)

_AVERAGED_COLUMNS = ("spread", "imbalance", "bid_size", "ask_size")


def _values_pattern(char_class: str) -> str:
    """Build a regex for the top-of-book fields, starting after the leading ``Bid=``."""
    return r",\s*".join(
        f"{name}={char_class}+" for name in BOOK_FIELDS.values()
    ).removeprefix("Bid=")


_ANY_VALUES_PATTERN = _values_pattern("[^,]")
_NUMERIC_VALUES_PATTERN = _values_pattern(f"[{DECIMAL_CHARACTERS}]")


def parse_book(quotes: DataFrame) -> DataFrame:
    """Replace ``quote_dump`` with parsed ``bid``, ``bid_size``, ``ask`` and ``ask_size`` columns.

    Values are comma-delimited and come from the first consecutive occurrence of the four
    properties. If there is no match, all four are null; a value that is not a finite decimal
    number becomes null without affecting the others. No rows are dropped.
    """
    # Fast path for nearly all dumps: one regex captures the values only if all look numeric.
    pattern = f"Bid=(?:({_NUMERIC_VALUES_PATTERN})(?![^,])|{_ANY_VALUES_PATTERN})"
    numeric_values = regexp_extract("quote_dump", pattern, 1)
    # Fallback for malformed dumps: replace non-numeric values with NaN before casting.
    raw_values = regexp_extract("quote_dump", f"Bid=({_ANY_VALUES_PATTERN})", 1)
    sanitized_values = regexp_replace(
        raw_values, f"(^|=)[{DECIMAL_CHARACTERS}]*+[^,]++", "=NaN"
    )
    text = col("_values")
    extracted = quotes.withColumn("_values", numeric_values)
    extracted = extracted.withColumn(
        "_values", split(when(text != "", text).otherwise(sanitized_values), ",")
    )

    def parse_value(position: int) -> Column:
        value = substring_index(get("_values", position), "=", -1)
        return when(size("_values") == len(BOOK_FIELDS), value.try_cast("double"))

    parsed = extracted.withColumns(
        {name: parse_value(i) for i, name in enumerate(BOOK_FIELDS)}
    )
    book_cols = {name: finite_or_null(name) for name in BOOK_FIELDS}
    return with_columns_no_pushdown(parsed.drop("quote_dump", "_values"), **book_cols)


def quote_mid(book: DataFrame) -> DataFrame:
    """Add ``mid``, the midpoint of bid and ask."""
    return book.withColumn("mid", (col("bid") + col("ask")) / 2)


def quote_spread(book: DataFrame) -> DataFrame:
    """Add ``spread``, which is negative for a crossed quote."""
    return book.withColumn("spread", col("ask") - col("bid"))


def book_imbalance(book: DataFrame) -> DataFrame:
    """Add ``book_imbalance``, from -1 (all asks) to 1 (all bids); null without depth."""
    bid_size = col("bid_size")
    ask_size = col("ask_size")
    return book.withColumn(
        "book_imbalance", try_divide(bid_size - ask_size, bid_size + ask_size)
    )


def parse_quotes(quotes: DataFrame) -> DataFrame:
    """Parse quotes and add their mid, spread and book imbalance."""
    return book_imbalance(quote_spread(quote_mid(parse_book(quotes))))


def two_sided_quotes(quotes: DataFrame) -> DataFrame:
    """Return the parsed quotes that have both a bid and an ask."""
    return parse_quotes(quotes).dropna(subset=["bid", "ask"])


def pressure_sums(quotes: DataFrame) -> DataFrame:
    """Compute per-minute sums and counts, which, unlike means, can be merged incrementally."""
    return (
        minute_bucket(parse_quotes(quotes))
        .withColumnRenamed("book_imbalance", "imbalance")
        .groupBy(*time_first_key(MINUTE_KEY))
        .agg(
            *(F.sum(name).alias(f"{name}_sum") for name in _AVERAGED_COLUMNS),
            *(count(name).alias(f"{name}_count") for name in _AVERAGED_COLUMNS),
            F.max("imbalance").alias("imbalance_max"),
            F.min("imbalance").alias("imbalance_min"),
            count("*").alias("quotes_count"),
        )
    )


def merge_pressure_sums(sums: DataFrame) -> DataFrame:
    """Merge partial ``pressure_sums`` aggregates into one row per symbol and minute."""
    additive_cols = [name for name in sums.columns if name.endswith(("_sum", "_count"))]
    return sums.groupBy(*MINUTE_KEY).agg(
        *(F.sum(name).alias(name) for name in additive_cols),
        F.max("imbalance_max").alias("imbalance_max"),
        F.min("imbalance_min").alias("imbalance_min"),
    )


def pressure_from_sums(sums: DataFrame) -> DataFrame:
    """Compute the final means from ``pressure_sums``."""
    means = {
        f"{name}_avg": try_divide(f"{name}_sum", f"{name}_count")
        for name in _AVERAGED_COLUMNS
    }
    return sums.withColumns(means).select(*MINUTE_KEY, *PRESSURE_MEASURES)


def quote_pressure(quotes: DataFrame) -> DataFrame:
    """Aggregate spread, imbalance and depth per symbol and minute with quotes.

    Quotes are equally weighted. Unparseable quotes contribute only to ``quotes_count``.
    """
    return pressure_from_sums(pressure_sums(quotes))


def quote_pressure_1m(quotes: DataFrame, symbol: str | None = None) -> DataFrame:
    """Build the quote pressure table, optionally filtered to one symbol."""
    return quote_pressure(filter_symbol(quotes, symbol))
