"""Top-k rankings of bars. Each task keeps only its local top rows to minimize the shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from tickloom.functions.columns import ColumnLike, named
from tickloom.operators.bars import AT_HIGH_COLUMNS, AT_LOW_COLUMNS
from tickloom.operators.frames import existing_columns, union_all
from tickloom.schemas import MINUTE_KEY

FLOW_TOP_K = 5
EXTREME_TOP_K = 10
PREVIEW_ROWS = 20


@dataclass(frozen=True)
class LeaderboardSpec:
    """Definition of a leaderboard: the top ``places`` bars ranked by one measure."""

    name: str
    measure: str
    places: int
    smallest_first: bool = False

    @property
    def score(self) -> Column:
        return -col(self.measure) if self.smallest_first else col(self.measure)


def flow_leaderboard_specs(k: int = FLOW_TOP_K) -> list[LeaderboardSpec]:
    """Return the volume and delta leaderboard specs. Neither delta leaderboard filters by sign."""
    return [
        LeaderboardSpec("top_volume", "contracts_total", k),
        LeaderboardSpec("top_positive_delta", "delta_contracts", k),
        LeaderboardSpec(
            "top_negative_delta", "delta_contracts", k, smallest_first=True
        ),
    ]


def extreme_leaderboard_specs(k: int = EXTREME_TOP_K) -> list[LeaderboardSpec]:
    """Return the leaderboard specs for buy and sell volume at the bar's high and low."""
    return [
        LeaderboardSpec(name.removeprefix("contracts_"), name, k)
        for name in (*AT_HIGH_COLUMNS, *AT_LOW_COLUMNS)
    ]


def top_k_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``."""
    if not by:
        df = df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ranked_df = df.select(rank.alias("rank"), "*").filter(col("rank") <= k)
    return ranked_df.withColumn("rank", col("rank").cast("bigint"))


def top_bars(
    bars: DataFrame, score: Column, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` bars by score, nulls last. Ties are broken by symbol, then minute."""
    return top_k_rows(
        bars, [score.desc_nulls_last(), *existing_columns(bars, MINUTE_KEY)], k, by
    )


def top_volume(
    features: DataFrame, k: int = FLOW_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` bars with the highest volume."""
    return top_bars(features, col("contracts_total"), k, by)


def top_positive_delta(
    features: DataFrame, k: int = FLOW_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` bars with the highest delta, even if it is not positive."""
    return top_bars(features, col("delta_contracts"), k, by)


def top_negative_delta(
    features: DataFrame, k: int = FLOW_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` bars with the lowest delta, even if it is not negative."""
    return top_bars(features, -col("delta_contracts"), k, by)


def highlow_view(bars: DataFrame) -> DataFrame:
    """Select the bar key, high and low prices and volumes at each, skipping missing columns."""
    return bars.select(
        existing_columns(
            bars,
            (*MINUTE_KEY, "high_price", "low_price", *AT_HIGH_COLUMNS, *AT_LOW_COLUMNS),
        )
    )


def top_at_extreme(
    bars: DataFrame,
    side: str,
    extreme: str,
    k: int = EXTREME_TOP_K,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` bars by ``buy`` or ``sell`` volume at the ``high`` or ``low``."""
    return top_bars(highlow_view(bars), col(f"contracts_{side}_at_{extreme}"), k, by)


def latest_rows(features: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's last ``n`` rows by minute, then symbol, with ``idx`` 0 for the oldest."""
    latest_df = top_k_rows(features, [desc("minute"), desc("symbol")], n, by)
    idx = count("*").over(Window.partitionBy(*by)) - col("rank")
    return latest_df.withColumn("idx", idx).drop("rank")


def leaderboards(
    bars: DataFrame, specs: Sequence[LeaderboardSpec], by: Sequence[str] = ()
) -> DataFrame:
    """Combine leaderboards into one table of ``board``, ``rank``, the bar columns and ``value``."""
    if by:
        # Rank all leaderboards in one window to avoid a shuffle per leaderboard.
        entries = [struct(*_leaderboard_entry_columns(spec)) for spec in specs]
        max_k = max(spec.places for spec in specs)
        candidates = bars.select("*", inline(array(*entries)))
        ranked_df = top_bars(candidates, col("score"), max_k, [*by, "board"])
    else:
        ranked_df = union_all(
            top_bars(bars, spec.score, spec.places).select(
                "*", *_leaderboard_entry_columns(spec)
            )
            for spec in specs
        )
    top_df = ranked_df.filter(col("rank") <= col("places"))
    return top_df.select("board", "rank", *bars.columns, "value")


def _leaderboard_entry_columns(spec: LeaderboardSpec) -> list[Column]:
    return named(
        board=lit(spec.name),
        places=lit(spec.places),
        score=spec.score,
        value=col(spec.measure),
    )


def highlow_report(
    bars: DataFrame, k: int = EXTREME_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top bars by aggressive buy and sell volume at their high and low."""
    return leaderboards(highlow_view(bars), extreme_leaderboard_specs(k), by).drop(
        "value"
    )


def report_leaderboards(
    features: DataFrame,
    k: int = FLOW_TOP_K,
    preview_rows: int = PREVIEW_ROWS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top minutes by volume and delta, plus the first rows as a ``preview`` board."""
    preview_df = top_k_rows(features, MINUTE_KEY, preview_rows, by)
    leaderboards_df = leaderboards(features, flow_leaderboard_specs(k), by).drop(
        "value"
    )
    return leaderboards_df.unionByName(preview_df.withColumn("board", lit("preview")))


def leaderboards_by_symbol(bars: DataFrame) -> DataFrame:
    """Compute all seven leaderboards for each symbol."""
    ranked_df = leaderboards(
        bars, [*flow_leaderboard_specs(), *extreme_leaderboard_specs()], ["symbol"]
    )
    return ranked_df.select("symbol", "board", "rank", "minute", "value")
