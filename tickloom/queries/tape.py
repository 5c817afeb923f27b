"""Queries that depend on the exact order of trades and quotes."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import book, lead_bars, tape
from tickloom.queries import inputs
from tickloom.queries.features import BARS_SQL, PARSED_QUOTES_SQL, TAPE_SQL
from tickloom.queries.profiles import PRICED_TAPE_SQL


def cvd_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Build one-minute OHLC candles of trade-by-trade cumulative delta."""
    return tape.cvd_candles(inputs.ticks(spark, folder))


CVD_CANDLES_SQL = f"""
SELECT symbol, minute, first(cvd - buy + sell ORDER BY place) AS cvd_open,
       greatest(cvd_open, max(cvd)) AS cvd_high, least(cvd_open, min(cvd)) AS cvd_low,
       last(cvd ORDER BY place) AS cvd_close
FROM (SELECT *, sum(buy - sell) OVER (PARTITION BY symbol ORDER BY place) AS cvd FROM ({TAPE_SQL}))
GROUP BY symbol, minute
"""


def aggressor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find bursts of consecutive trades with the same aggressor side."""
    return tape.aggressor_runs(inputs.ticks(spark, folder))


AGGRESSOR_RUNS_SQL = f"""
WITH marked AS (
    SELECT *, side = lag(side) OVER along
              AND utc_now <= lag(utc_now) OVER along + INTERVAL 100 MILLISECOND AS continues
    FROM ({TAPE_SQL}) WINDOW along AS (PARTITION BY symbol ORDER BY place))
SELECT first(source_file ORDER BY place) AS source_file, first(seq ORDER BY place) AS seq, symbol,
       side, min(utc_now) AS started_at, max(utc_now) AS ended_at, count(*) AS trades_count,
       sum(vol) AS contracts_total, min(price) AS low_price, max(price) AS high_price,
       count(DISTINCT price) AS price_levels
FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE)
                    OVER (PARTITION BY symbol ORDER BY place) AS run
      FROM marked)
WHERE side IN ('BUY', 'SELL') GROUP BY symbol, side, run HAVING count(*) >= 3
"""


def volume_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trades into volume bars of about 500 contracts each."""
    return tape.volume_bars(inputs.ticks(spark, folder))


VOLUME_BARS_SQL = f"""
SELECT symbol, floor(before / 500)::BIGINT AS bar_no, min(utc_now) AS started_at,
       max(utc_now) AS ended_at, first(price ORDER BY place) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY place) AS close_price,
       sum(size) AS contracts_total, sum(buy - sell) AS delta_contracts, count(*) AS trades_count
FROM (SELECT *, sum(size) OVER (PARTITION BY symbol ORDER BY place) - size AS before
      FROM ({PRICED_TAPE_SQL}))
GROUP BY ALL
"""


def delta_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trades into bars that close when absolute delta reaches 50 contracts."""
    return lead_bars.delta_bars(inputs.ticks(spark, folder))


def trades_with_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each trade to the best bid and ask prevailing when it was received."""
    return book.trades_with_quotes(
        inputs.ticks(spark, folder), inputs.quotes(spark, folder)
    )


# The last two-sided quote per symbol and timestamp.
_PREVAILING_QUOTES_SQL = f"""
SELECT symbol, utc_now, struct_pack(bid, bid_size, ask, ask_size, mid, utc_now) AS book
FROM ({PARSED_QUOTES_SQL}) WHERE bid IS NOT NULL AND ask IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, utc_now ORDER BY source_file DESC, seq DESC) = 1
"""
TRADES_WITH_QUOTES_SQL = f"""
SELECT source_file, seq, utc_now, symbol, price, size, side, book.bid, book.bid_size, book.ask,
       book.ask_size, epoch_us(utc_now) - epoch_us(book.utc_now) AS quote_age_micros
FROM (SELECT t.*, CASE WHEN q.utc_now >= t.utc_now - INTERVAL 60 SECOND THEN q.book END AS book
      FROM ticks t ASOF LEFT JOIN ({_PREVAILING_QUOTES_SQL}) q
           ON t.symbol = q.symbol AND t.utc_now >= q.utc_now)
"""


def trade_costs_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the effective spread and one-minute price impact per symbol and day."""
    return book.trade_costs_daily(
        inputs.ticks(spark, folder), inputs.quotes(spark, folder)
    )


TRADE_COSTS_SQL = f"""
WITH standing AS ({_PREVAILING_QUOTES_SQL}),
priced AS (
    SELECT t.symbol, t.day, t.price, t.buy - t.sell AS signed, t.size, a.book.mid AS mid,
           b.book.mid AS later,
           a.utc_now >= t.utc_now - INTERVAL 60 SECOND AND b.utc_now >= t.utc_now AS measured
    FROM (SELECT *, utc_now + INTERVAL 60 SECOND AS horizon FROM ({PRICED_TAPE_SQL})) t
    ASOF LEFT JOIN standing a ON t.symbol = a.symbol AND t.utc_now >= a.utc_now
    ASOF LEFT JOIN standing b ON t.symbol = b.symbol AND t.horizon >= b.utc_now
    WHERE t.side IN ('BUY', 'SELL'))
SELECT symbol, day, count(*) AS trades_count, count(*) FILTER (measured) AS measured_count,
       sum(2 * signed * (price - mid)) FILTER (measured) / sum(size) FILTER (measured)
           AS effective_spread,
       sum(2 * signed * (later - mid)) FILTER (measured) / sum(size) FILTER (measured)
           AS price_impact
FROM priced GROUP BY symbol, day
"""


def time_weighted_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average spread and imbalance per minute, weighted by quote duration."""
    return book.time_weighted_pressure(inputs.quotes(spark, folder))


TIME_WEIGHTED_PRESSURE_SQL = f"""
WITH standing AS (
    SELECT *, least(lead(utc_now) OVER (PARTITION BY symbol ORDER BY utc_now, source_file, seq),
                    utc_now + INTERVAL 60 SECOND) AS ends
    FROM ({PARSED_QUOTES_SQL})),
shares AS (
    SELECT *, epoch_us(least(ends, minute + INTERVAL 1 MINUTE))
              - epoch_us(greatest(utc_now, minute)) AS micros
    FROM (SELECT *, date_trunc('minute', utc_now) + to_minutes(unnest([0, 1])) AS minute
          FROM standing))
SELECT symbol, minute, sum(micros)::BIGINT AS covered_micros,
       sum(spread * micros) / sum(micros) FILTER (spread IS NOT NULL) AS spread_twa,
       sum(book_imbalance * micros) / sum(micros) FILTER (book_imbalance IS NOT NULL)
           AS imbalance_twa
FROM shares WHERE micros > 0 GROUP BY symbol, minute
"""


def book_flow_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Compute top-of-book order flow imbalance per minute, joined with the traded delta."""
    return book.book_flow_1m(inputs.quotes(spark, folder), inputs.ticks(spark, folder))


BOOK_FLOW_SQL = f"""
WITH compared AS (
    SELECT *, lag(struct_pack(bid, bid_size, ask, ask_size)) OVER (
                  PARTITION BY symbol, utc_now::DATE ORDER BY utc_now, source_file, seq) AS was
    FROM ({PARSED_QUOTES_SQL})
    WHERE bid IS NOT NULL AND bid_size IS NOT NULL AND ask IS NOT NULL AND ask_size IS NOT NULL),
flows AS (
    SELECT symbol, date_trunc('minute', utc_now) AS minute, count(*) AS quotes_used,
           count(*) FILTER (bid <> was.bid OR ask <> was.ask) AS price_changes,
           coalesce(sum((bid >= was.bid)::INT * bid_size - (bid <= was.bid)::INT * was.bid_size
                        - (ask <= was.ask)::INT * ask_size + (ask >= was.ask)::INT * was.ask_size),
                    0) AS book_flow
    FROM compared GROUP BY ALL)
SELECT flows.*, delta_contracts FROM flows LEFT JOIN ({BARS_SQL}) USING (symbol, minute)
"""
