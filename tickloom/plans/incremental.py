"""Tables that are updated incrementally, one load at a time, from streams or newly ingested logs.

Each load is first reduced to mergeable partial aggregates, and only the affected partitions (period
and symbol bucket) are read and rewritten. There is no state in executor memory and no watermark, so
records that arrive days late are still included. A load's changes are committed atomically with its
load ID, which makes it safe to retry or interrupt a load.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, hour, lit, xxhash64

from tickloom.functions.clock import to_day, interval
from tickloom.functions.columns import named
from tickloom.operators import activity, bars, quotes, regime, speed
from tickloom.operators.dataset import join_features
from tickloom.operators.frames import union_all
from tickloom.operators.leaderboards import top_k_rows
from tickloom.plans.applied import (
    APPLIED_FILES,
    LogCheckpoint,
    ChangeSet,
    RecordsByInput,
)
from tickloom.runtime import ScratchTables, broadcast_if_small, run_concurrently
from tickloom.schemas import LOG_KINDS, MINUTE_KEY
from tickloom.sources.lake import Lake
from tickloom.sources.periods import UNDATED, Part, PeriodTables

NUM_BUCKETS = 8

# Maximum number of loads whose price levels can accumulate in a partition before it is compacted.
MAX_UNMERGED_LOADS = 4


def _symbol_hour_key() -> Column:
    """Hash a row's symbol and hour. Collisions only cause hours to be recomputed together."""
    return xxhash64("symbol", to_day("minute"), hour("minute"))


class AffectedPartitions(NamedTuple):
    """The partitions of a one-minute table that a load affects, and their affected symbol-hours."""

    parts: set[Part]
    hours: DataFrame

    def inside(self, df: DataFrame) -> DataFrame:
        return df.join(
            self.hours, _symbol_hour_key() == col("symbol_hour"), "left_semi"
        )

    def outside(self, df: DataFrame) -> DataFrame:
        return df.join(
            self.hours, _symbol_hour_key() == col("symbol_hour"), "left_anti"
        )


class IncrementalUpdate(ScratchTables):
    """The changes that one ``load`` makes to ``tables``."""

    def __init__(self, tables: PeriodTables, load: int):
        super().__init__()
        self.tables, self.load = tables, load
        self.cleared: set[Part] = set()

    def clear(self, table: str, needs_rebuild: Callable[[Part], bool]) -> None:
        """Clear the partitions that this load rebuilds, and mark them as affected."""
        partitions = set(filter(needs_rebuild, self.tables.parts(table)))
        self.tables.clear(table, partitions)
        self.cleared |= partitions

    def merge(
        self,
        table: str,
        aggregates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        time_col: str | None = None,
    ) -> set[Part]:
        """Merge new partial aggregates into the stored ones, and return the affected partitions."""
        aggregates = self.store(aggregates)
        affected = (
            self.tables.parts_of(aggregates, time_col or lit(None)) | self.cleared
        )
        self.tables.replace(
            table,
            combine(self.with_stored(table, aggregates, affected)),
            time_col,
            affected,
        )
        return affected

    def touched_by(self, df: DataFrame) -> AffectedPartitions:
        """Return the partitions and symbol-hours affected by a load's stored one-minute rows."""
        partition_key = concat_ws(
            "/", self.tables.period_of("minute"), self.tables.bucket()
        )
        by_hour = df.groupBy(
            "symbol", *named(day=to_day("minute"), hour=hour("minute"))
        )
        hours = by_hour.agg(F.min("minute").alias("minute"))
        hours = self.store(
            hours.select(*named(part=partition_key, symbol_hour=_symbol_hour_key()))
        )
        hour_counts = dict(hours.groupBy("part").count().collect())
        return AffectedPartitions(
            set(map(Part.named, hour_counts)) | self.cleared,
            broadcast_if_small(hours.select("symbol_hour"), sum(hour_counts.values())),
        )

    def with_stored(
        self, table: str, df: DataFrame, partitions: set[Part]
    ) -> DataFrame:
        return (
            union_all([df, self.tables.read(table, partitions)])
            if self.tables.has(table)
            else df
        )


@dataclass
class IncrementalTable(ABC):
    """A table stored in ``folder``, partitioned by ``day`` or, for high-volume feeds, by ``hour``.

    Each period is split into ``buckets`` symbol buckets. More buckets make late records cheaper to
    process, but make a full load write more files.
    """

    inputs: ClassVar[tuple[str, ...]] = ("ticks",)

    # The base tables that all others derive from, if they partition every record by its own date.
    # A single day can then be rebuilt; otherwise its bucket's entire history must be rebuilt.
    daily_sums: ClassVar[tuple[str, ...]] = ()

    spark: SparkSession
    folder: str
    grain: str = "day"
    buckets: int = NUM_BUCKETS

    def tables(self) -> PeriodTables:
        return PeriodTables(self.spark, self.folder, self.grain, self.buckets)

    @abstractmethod
    def merge(self, update: IncrementalUpdate, *records: DataFrame) -> None:
        """Merge new records, one DataFrame per entry in ``inputs``, into the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last load."""

    def apply(self, load: int, *records: DataFrame) -> None:
        """Apply a load idempotently. Load IDs must increase; an already applied ID is skipped."""
        tables = self.tables()
        if tables.last_load is None or load > tables.last_load:
            with IncrementalUpdate(tables, load) as update:
                self.merge(update, *records)
            tables.commit(load)

    def apply_new_files(self, *records: DataFrame) -> None:
        """Compare the given logs with the checkpoint, and apply the changes as the next load.

        New logs, new days in a log and appended records are added incrementally. Any other change
        rebuilds the affected days, which fails unless the other logs for those days are also given.
        """
        tables = self.tables()
        incoming = dict(zip(self.inputs, records, strict=True))
        tables.commit(self._reconcile(tables, incoming, lambda days: incoming))

    def catch_up(self, lake: Lake) -> None:
        """Apply the lake's additions and repairs since the last call as the next load.

        The lake's position is committed with the load, so an update reads only the new data and
        the days in which a repair modified or deleted records.
        """
        tables, position = self.tables(), lake.position()
        is_same_lake = tables.source_position.keys() == position.keys()

        def read_records(
            lake_slice: Lake, days: list[date] | None = None
        ) -> RecordsByInput:
            return {
                kind.table: lake_slice.records(kind, days, is_same_lake).dropna(
                    subset="symbol"
                )
                for kind in LOG_KINDS
                if kind.table in self.inputs
            }

        changes = lake.between(tables.source_position, position)
        if is_same_lake and lake.is_filled_line_by_line():
            # These lines arrive exactly once and in any order, so all of them are new.
            checkpoint = LogCheckpoint(tables)
            load = self._take_in(
                tables, checkpoint, checkpoint.adding(read_records(changes))
            )
        else:
            read_days = partial(read_records, lake.between({}, position))
            load = self._reconcile(
                tables, read_records(changes), read_days, changes.files()
            )
        tables.commit(load, position)

    def _reconcile(
        self,
        tables: PeriodTables,
        incoming: RecordsByInput,
        read_days: Callable[[list[date]], RecordsByInput],
        logs: DataFrame | None = None,
    ) -> int:
        """Add the new records in ``incoming``, and rebuild modified days using ``read_days``.

        ``logs`` lists additional logs that ``incoming`` covers, even if it has no rows from them.
        """
        checkpoint = LogCheckpoint(tables)
        with ScratchTables() as scratch:
            changes = checkpoint.compare(incoming, logs, scratch)
            if rebuild_days := changes.redone:
                if not self.daily_sums:
                    buckets = {day.bucket for day in rebuild_days}
                    rebuild_days = {
                        day for day in checkpoint.days() if day.bucket in buckets
                    }
                reloaded = read_days(
                    sorted({date.fromisoformat(day.period) for day in rebuild_days})
                )
                available_dfs = [
                    *reloaded.values(),
                    *incoming.values(),
                    *([] if logs is None else [logs]),
                ]
                source_files = union_all(
                    df.select("source_file").distinct() for df in available_dfs
                )
                checkpoint.require_logs(rebuild_days, source_files)
                needs_rebuild = checkpoint.day_part().isin(*map(str, rebuild_days))
                new_records = {
                    name: df.filter(~needs_rebuild).unionByName(
                        reloaded[name].filter(needs_rebuild)
                    )
                    for name, df in changes.fresh.items()
                }
                changes = checkpoint.adding(new_records, rebuild_days)
            return self._take_in(tables, checkpoint, changes)

    def _take_in(
        self, tables: PeriodTables, checkpoint: LogCheckpoint, changes: ChangeSet
    ) -> int:
        new_records, _, rebuild_days = changes
        buckets = {day.bucket for day in rebuild_days}

        def needs_rebuild(part: Part) -> bool:
            day = Part(part.period.partition("T")[0], part.bucket)
            return day in rebuild_days if self.daily_sums else part.bucket in buckets

        with IncrementalUpdate(tables, (tables.last_load or 0) + 1) as update:
            for table in self.daily_sums or set(tables.names()) - {APPLIED_FILES}:
                update.clear(table, needs_rebuild)
            run_concurrently(
                self.spark,
                partial(self.merge, update, *new_records.values()),
                partial(checkpoint.note, update.load, changes),
            )
        return update.load


def _split_at_first_affected(
    stored: set[Part], changed: set[Part]
) -> tuple[set[Part], set[Part]]:
    """Split each changed bucket's partitions into those before its first change, and the rest."""
    first_period = {part.bucket: part.period for part in sorted(changed, reverse=True)}
    partitions = {part for part in stored | changed if part.bucket in first_period}
    unaffected = {
        part for part in partitions if part.period < first_period[part.bucket]
    }
    return unaffected, partitions - unaffected


def _revise_bars(
    update: IncrementalUpdate, ticks: DataFrame
) -> tuple[DataFrame, set[Part]]:
    """Store the ticks' price levels. Return the affected partitions' bars, and those partitions.

    A few late logs affect nearly every partition, but few bars in each. A load's levels are
    therefore appended, and merged with the stored levels only for symbol-hours with new ticks.
    """
    tables = update.tables
    extra_aggs = [F.max("last_load").alias("last_load")]
    new_levels = bars.build_partial_bars(ticks).withColumn(
        "last_load", lit(update.load).cast("bigint")
    )
    stored = tables.parts("parts")
    affected = update.touched_by(tables.append("parts", new_levels, "minute"))
    updated_bars = bars.assemble_bars(
        tables.read("parts", affected.parts - stored), extra=extra_aggs
    )
    if overlapping := affected.parts & stored:
        if to_compact := {
            p
            for p in overlapping
            if len(tables.folders_of("parts", p)) > MAX_UNMERGED_LOADS
        }:
            compacted = bars.merge_partial_bars(
                tables.read("parts", to_compact), extra=extra_aggs
            )
            tables.replace("parts", compacted, "minute", to_compact)
        # Repartition by the bar key so that both aggregations share one shuffle.
        levels = affected.inside(tables.read("parts", overlapping)).repartition(
            *MINUTE_KEY
        )
        rebuilt_bars = bars.assemble_bars(
            bars.merge_partial_bars(levels, extra=extra_aggs), extra=extra_aggs
        )
        updated_bars = union_all(
            [
                updated_bars,
                rebuilt_bars,
                affected.outside(tables.read("bars", overlapping)),
            ]
        )
    return updated_bars, affected.parts


def _merge_bars(update: IncrementalUpdate, ticks: DataFrame) -> set[Part]:
    """Update the ticks' bars and their buckets' later cumulative deltas; return the partitions."""
    tables, (updated_bars, changed) = update.tables, _revise_bars(update, ticks)
    unaffected, affected = _split_at_first_affected(tables.parts("bars"), changed)
    updated_bars = update.with_stored("bars", updated_bars, affected - changed)
    # Seed the running total with each earlier period's net delta to avoid reading its bars.
    with_history = bars.cumulative_delta(
        update.with_stored("net_delta", updated_bars, unaffected)
    )
    updated_bars = with_history.dropna(subset="last_load")
    columns = (*MINUTE_KEY, *bars.BAR_MEASURES, "last_load")
    stored_bars = tables.replace(
        "bars", updated_bars.select(*columns), "minute", affected
    )
    net_delta = (
        stored_bars.groupBy("symbol", tables.period_of("minute"))
        .agg(
            F.max("minute").alias("minute"),
            F.sum("delta_contracts").alias("delta_contracts"),
        )
        .select(*MINUTE_KEY, "delta_contracts")
    )
    tables.replace("net_delta", net_delta, "minute", affected)
    return affected


def _merge_pressure(update: IncrementalUpdate, dumps: DataFrame) -> set[Part]:
    sums = quotes.pressure_sums(dumps)
    return update.merge("pressure", sums, quotes.merge_pressure_sums, "minute")


class Bars(IncrementalTable):
    """One-minute bars. ``last_load`` is the latest load that contributed a tick to each bar."""

    daily_sums = ("parts",)

    def merge(self, update: IncrementalUpdate, ticks: DataFrame) -> None:
        _merge_bars(update, ticks)

    def read(self) -> DataFrame:
        return self.tables().read("bars")


class QuotePressure(IncrementalTable):
    """One-minute quote pressure, stored as sums so quotes are weighted equally across loads."""

    inputs = ("quotes",)
    daily_sums = ("pressure",)

    def merge(self, update: IncrementalUpdate, dumps: DataFrame) -> None:
        _merge_pressure(update, dumps)

    def read(self) -> DataFrame:
        return quotes.pressure_from_sums(self.tables().read("pressure"))


@dataclass
class SequentialDataset(IncrementalTable):
    """The three feature tables and their join. Quotes may arrive before or after their ticks."""

    inputs = ("ticks", "quotes")
    daily_sums = ("parts", "pressure", "speed")

    large_trade: float = speed.LARGE_TRADE_THRESHOLD

    def merge(
        self, update: IncrementalUpdate, ticks: DataFrame, dumps: DataFrame
    ) -> None:
        sums = speed.speed_sums(ticks, self.large_trade)
        bar_partitions, pressure_partitions, _ = run_concurrently(
            self.spark,
            partial(_merge_bars, update, ticks),
            partial(_merge_pressure, update, dumps),
            partial(update.merge, "speed", sums, speed.merge_speed_sums, "minute"),
        )
        tables = update.tables
        affected = bar_partitions | pressure_partitions
        dataset = join_features(
            bars.select_output_columns(tables.read("bars", affected)),
            quotes.pressure_from_sums(tables.read("pressure", affected)),
            speed.speed_from_sums(tables.read("speed", affected)),
        )
        tables.replace("dataset", dataset, "minute", affected)

    def read(self) -> DataFrame:
        return self.tables().read("dataset")


@dataclass
class RollingTradeSpeed(IncrementalTable):
    """Trade rate and large trades over multi-minute sliding windows with a one-minute slide."""

    window_minutes: int = 5
    large_trade: float = speed.LARGE_TRADE_THRESHOLD

    def merge(self, update: IncrementalUpdate, ticks: DataFrame) -> None:
        sums = speed.rolling_speed_sums(ticks, self.window_minutes, self.large_trade)
        combine = partial(speed.merge_speed_sums, key=speed.WINDOW_KEY)
        update.merge("windows", sums, combine, "window_start")

    def read(self) -> DataFrame:
        return speed.rolling_speed_from_sums(
            self.tables().read("windows"), self.window_minutes
        )


class FeedBars(IncrementalTable):
    """Basic one-minute bars from captured trades, which have no log sequence number yet."""

    daily_sums = ("bars",)

    def merge(self, update: IncrementalUpdate, trades: DataFrame) -> None:
        update.merge(
            "bars",
            activity.build_partial_feed_bars(trades),
            activity.merge_feed_bars,
            "minute",
        )

    def read(self) -> DataFrame:
        return activity.finalize_feed_bars(self.tables().read("bars"))


class SymbolBoard(IncrementalTable):
    """The latest snapshot per symbol: last trade, best bid and ask, and cumulative delta."""

    inputs = ("ticks", "quotes")

    def merge(
        self, update: IncrementalUpdate, ticks: DataFrame, dumps: DataFrame
    ) -> None:
        update.merge(
            "board", activity.build_snapshot_updates(ticks, dumps), activity.merge_board
        )

    def read(self) -> DataFrame:
        return activity.finalize_symbol_snapshot(self.tables().read("board"))


@dataclass
class ActivitySpans(IncrementalTable):
    """Each symbol's ticks sessionized into continuous spans. A late tick may merge two spans.

    Spans are partitioned by end time, so those ending well before a load's first tick are skipped.
    """

    max_gap_minutes: float = 5

    def merge(self, update: IncrementalUpdate, ticks: DataFrame) -> None:
        tables = update.tables
        spans = update.store(activity.build_minute_spans(ticks))
        lookback_start = col("started_at") - interval(minutes=self.max_gap_minutes)
        _, affected = _split_at_first_affected(
            tables.parts("spans"), tables.parts_of(spans, lookback_start)
        )
        spans = update.with_stored("spans", spans, affected)
        merged_spans = activity.merge_spans(spans, self.max_gap_minutes)
        tables.replace("spans", merged_spans, "ended_at", affected)

    def read(self) -> DataFrame:
        return self.tables().read("spans")


@dataclass
class RegimeAlerts(IncrementalTable):
    """One alert for each interval in which a symbol satisfies the regime rule.

    Late ticks can update or retract alerts, so the rule is re-evaluated from the first period that
    a load affects, using the last bars of earlier periods as lookback. Alerts are partitioned by
    the minute in which they cleared, so every alert that can still change is in a recomputed
    partition.
    """

    daily_sums = ("deltas",)

    rule: regime.RegimeRule = regime.RegimeRule()

    def merge(self, update: IncrementalUpdate, ticks: DataFrame) -> None:
        def sum_deltas(deltas: DataFrame) -> DataFrame:
            return deltas.groupBy(*MINUTE_KEY).agg(
                *named(delta_contracts=F.sum("delta_contracts"))
            )

        def get_latest_bars(df: DataFrame, *by: str) -> DataFrame:
            latest = top_k_rows(df, [desc("minute")], self.rule.bars, by)
            return latest.select(*MINUTE_KEY, "delta_contracts", "alert")

        new_deltas = bars.minute_flow(ticks).select(*MINUTE_KEY, "delta_contracts")
        tables = update.tables
        changed = update.merge("deltas", new_deltas, sum_deltas, "minute")

        unaffected, affected = _split_at_first_affected(tables.parts("deltas"), changed)
        lookback_bars = (
            get_latest_bars(tables.read("last_bars", unaffected), "symbol")
            if unaffected
            else None
        )
        flagged = regime.with_alert(
            tables.read("deltas", affected), self.rule, lookback_bars
        )
        recomputed = flagged.withColumn("period", tables.period_of("minute")).filter(
            ~col("is_lead_in")
        )
        period_end_bars = get_latest_bars(recomputed, "symbol", "period")
        alert_partitions = affected | {Part(UNDATED, part.bucket) for part in affected}
        partition_key = concat_ws(
            "/", tables.period_of("cleared_minute"), tables.bucket()
        )
        alerts = regime.build_alert_intervals(flagged).filter(
            partition_key.isin([*map(str, alert_partitions)])
        )
        run_concurrently(
            self.spark,
            partial(tables.replace, "last_bars", period_end_bars, "minute", affected),
            partial(
                tables.replace, "alerts", alerts, "cleared_minute", alert_partitions
            ),
        )

    def read(self) -> DataFrame:
        return self.tables().read("alerts")
