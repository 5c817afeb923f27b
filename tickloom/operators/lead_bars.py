"""Delta bars, which close when net buy or sell volume reaches a fixed number of contracts.

Each bar boundary depends on the previous one, so window functions cannot compute them. Each symbol
is still processed in parallel, split by day and into slices on high-volume days, in three steps:

1. Each slice computes its state transitions: the few trades at which a bar carried over from
   earlier slices could close and, for each, the resulting closed bar count and ending delta.
2. A sequential pass over a symbol's transitions, one row per slice, resolves the entry states.
3. Each slice splits its own trades into bars, starting from its entry state.

A bar's delta is the exact sum of its signed sizes, rounded once. The same sum closes the bar and is
reported, so neither depends on the slicing. Sums are serialized between tasks as fraction strings.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, row_number, struct

from tickloom.functions.clock import to_day
from tickloom.functions.numbers import total
from tickloom.functions.trades import signed_volume
from tickloom.operators.slices import with_slices
from tickloom.schemas import TAPE_ORDER

_SLICE_KEY = ["symbol", "day", "slice"]

_SLICE_SCHEMA = "symbol string, day date, slice int"
_TRANSITIONS_SCHEMA = (
    f"{_SLICE_SCHEMA}, net string, "
    "moved array<string>, closes array<bigint>, left_open array<string>"
)
_ENTRY_STATES_SCHEMA = f"{_SLICE_SCHEMA}, first_bar bigint, lead string"
_PARTIAL_BARS_SCHEMA = (
    f"{_SLICE_SCHEMA}, bar_no bigint, closed_any boolean, utc_now_min timestamp_ntz, "
    "utc_now_max timestamp_ntz, count_all bigint, size_sum double, price_max double, "
    "price_min double, delta double"
)


def _exact_close_threshold(delta_threshold: float) -> Fraction:
    """Return the smallest exact sum of doubles that rounds to at least ``delta_threshold``."""
    midpoint = (
        Fraction(delta_threshold) + Fraction(math.nextafter(delta_threshold, 0))
    ) / 2
    return (
        midpoint
        if float(midpoint) == delta_threshold
        else midpoint + Fraction(math.ulp(0)) / 2
    )


class _DeltaPath:
    """A slice's cumulative delta, stored in ``moved`` in integer units of ``1 / scale`` contracts."""

    def __init__(self, trades: pa.Table, threshold: Fraction):
        deltas, inverse_indices = np.unique(
            trades["delta"].to_numpy(), return_inverse=True
        )
        ratios = [delta.as_integer_ratio() for delta in deltas.tolist()]
        self.scale = max(denominator for _, denominator in ratios)
        scaled_deltas = [
            numerator * (self.scale // denominator) for numerator, denominator in ratios
        ]
        self.moved = np.cumsum(np.array(scaled_deltas, object)[inverse_indices])
        self.limit, self.reach = threshold, math.ceil(threshold * self.scale)
        # Min/max segment tree over 1, 2, 4, ... trades, so searches can skip blocks within bounds.
        self._extremes = [(self.moved, self.moved)]
        for _ in range(len(trades).bit_length()):
            lows, highs = self._extremes[-1]
            pair_starts = np.arange(0, len(lows), 2)
            lows = np.minimum.reduceat(lows, pair_starts)
            highs = np.maximum.reduceat(highs, pair_starts)
            self._extremes.append((lows, highs))

    def at(self, index: int) -> Fraction:
        return Fraction(int(self.moved[index]), self.scale)

    def _first_outside(self, start: int, low: int, high: int) -> int | None:
        level, index = 0, start
        while index << level < len(self.moved):
            lows, highs = self._extremes[level]
            if low < lows[index] and highs[index] < high:
                level, index = (
                    (level + 1, index // 2 + 1) if index % 2 else (level, index + 1)
                )
            elif level:
                level, index = level - 1, 2 * index
            else:
                return index
        return None

    def closes(self, start: int, offset: Fraction) -> Iterator[int]:
        """Yield the indices of trades that close a bar, from ``start`` onward.

        The open bar's delta is ``offset`` plus the slice's cumulative delta.
        """
        low = math.floor((-self.limit - offset) * self.scale)
        high = math.ceil((self.limit - offset) * self.scale)
        while (close_index := self._first_outside(start, low, high)) is not None:
            yield close_index
            start = close_index + 1
            baseline = self.moved[close_index]
            low = baseline - self.reach
            high = baseline + self.reach


def _compute_transitions(trades: pa.Table, threshold: Fraction) -> pa.Table:
    path = _DeltaPath(trades.sort_by("position"), threshold)
    # A carried-over bar can only close on a new high or low of the cumulative delta, and must
    # close by the time their range reaches twice the threshold.
    prefix_sums = np.concatenate([[0], path.moved])
    delta_range = np.maximum.accumulate(prefix_sums) - np.minimum.accumulate(
        prefix_sums
    )
    candidates = np.flatnonzero(
        (delta_range[1:] > delta_range[:-1]) & (delta_range[:-1] < 2 * path.reach)
    ).tolist()

    # Memoize outcomes, since different first closes quickly converge on the same later closes.
    outcomes: dict[int, tuple[int, str]] = {}
    for candidate in reversed(candidates):
        close_indices, cached = [candidate], None
        for close_index in path.closes(candidate + 1, -path.at(candidate)):
            if cached := outcomes.get(close_index):
                break
            close_indices.append(close_index)
        later_count, ending_delta = cached or (
            0,
            str(path.at(-1) - path.at(close_indices[-1])),
        )
        for count, close_index in enumerate(
            reversed(close_indices), start=later_count + 1
        ):
            outcomes[close_index] = (count, ending_delta)

    string_list_type = pa.list_(pa.string())
    return pa.table(
        {
            **{name: trades[name][:1] for name in _SLICE_KEY},
            "net": [str(path.at(-1))],
            "moved": pa.array(
                [[str(path.at(c)) for c in candidates]], string_list_type
            ),
            "closes": pa.array(
                [[outcomes[c][0] for c in candidates]], pa.list_(pa.int64())
            ),
            "left_open": pa.array(
                [[outcomes[c][1] for c in candidates]], string_list_type
            ),
        }
    )


def _resolve_entry_states(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the open bar's number and delta at the start of each slice. Input must be sorted."""
    symbol, bar_no, delta = None, 0, Fraction()
    for batch in batches:
        first_bars, entry_deltas = [], []
        for row in batch.to_pylist():
            if row["symbol"] != symbol:
                symbol, bar_no, delta = row["symbol"], 0, Fraction()
            first_bars.append(bar_no)
            entry_deltas.append(str(delta))
            transitions = zip(
                map(Fraction, row["moved"]), row["closes"], row["left_open"]
            )
            matches = (
                (n, Fraction(residual))
                for change, n, residual in transitions
                if abs(delta + change) >= threshold
            )
            closed_count, delta = next(matches, (0, delta + Fraction(row["net"])))
            bar_no += closed_count
        entry_states = batch.select(_SLICE_KEY).append_column(
            "first_bar", pa.array(first_bars, pa.int64())
        )
        yield entry_states.append_column("lead", pa.array(entry_deltas, pa.string()))


def _split_slice_into_bars(trades: pa.Table, threshold: Fraction) -> pa.Table:
    """Aggregate a slice into partial bars. ``delta`` includes carry-over from earlier slices."""
    trades = trades.sort_by("position")
    path = _DeltaPath(trades, threshold)
    entry_delta = Fraction(trades["lead"][0].as_py())
    is_close = np.zeros(len(trades), bool)
    is_close[list(path.closes(0, entry_delta))] = True
    end_indices = [*np.flatnonzero(is_close[:-1]), -1]
    later_deltas = (
        (after - before) / path.scale
        for before, after in pairwise(path.moved[end_indices].tolist())
    )
    bar_no = trades["first_bar"][0].as_py() + np.cumsum(is_close) - is_close
    return (
        trades.append_column("closed", pa.array(is_close))
        .append_column("bar_no", pa.array(bar_no))
        .group_by([*_SLICE_KEY, "bar_no"], use_threads=False)
        .aggregate(
            [
                ("closed", "any"),
                ("utc_now", "min"),
                ("utc_now", "max"),
                ([], "count_all"),
                ("size", "sum"),
                ("price", "max"),
                ("price", "min"),
            ]
        )
        .sort_by("bar_no")
        .append_column(
            "delta",
            pa.array([float(entry_delta + path.at(end_indices[0])), *later_deltas]),
        )
    )


def delta_bars(ticks: DataFrame, delta_threshold: float = 50) -> DataFrame:
    """Build bars per symbol that close when absolute delta reaches ``delta_threshold`` contracts.

    Delta resets to zero for each new bar. A symbol's last bar may still be open.
    """
    if delta_threshold <= 0:
        raise ValueError("the lead that closes a bar must be positive")
    threshold = _exact_close_threshold(delta_threshold)
    sliced_df = with_slices(
        ticks.withColumn("day", to_day("utc_now")), ["symbol", "day"], TAPE_ORDER
    )
    trades = sliced_df.select(
        *_SLICE_KEY,
        "utc_now",
        "price",
        "size",
        signed_volume().alias("delta"),
        row_number()
        .over(Window.partitionBy(_SLICE_KEY).orderBy(*TAPE_ORDER))
        .alias("position"),
    )
    entry_states = (
        trades.select(*_SLICE_KEY, "delta", "position")
        .groupBy(_SLICE_KEY)
        .applyInArrow(
            lambda table: _compute_transitions(table, threshold), _TRANSITIONS_SCHEMA
        )
        .repartition("symbol")
        .sortWithinPartitions(_SLICE_KEY)
        .mapInArrow(
            lambda batches: _resolve_entry_states(batches, threshold),
            _ENTRY_STATES_SCHEMA,
        )
    )
    return (
        trades.join(entry_states, _SLICE_KEY)
        .groupBy(_SLICE_KEY)
        .applyInArrow(
            lambda table: _split_slice_into_bars(table, threshold), _PARTIAL_BARS_SCHEMA
        )
        .groupBy("symbol", "bar_no")
        .agg(
            F.max("closed_any").alias("closed"),
            F.min("utc_now_min").alias("started_at"),
            F.max("utc_now_max").alias("ended_at"),
            F.sum("count_all").alias("trades_count"),
            total("size_sum").alias("contracts_total"),
            max_by("delta", struct("day", "slice")).alias("delta_contracts"),
            F.max("price_max").alias("high_price"),
            F.min("price_min").alias("low_price"),
        )
    )
