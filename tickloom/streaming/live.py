"""Refresh incremental tables from streaming sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.feed import capture_ticks
from tickloom.operators.frames import union_all
from tickloom.plans.incremental import FeedBars, IncrementalTable
from tickloom.streaming.capture import Settings
from tickloom.streaming.control import start


def _checkpoint(table: IncrementalTable) -> str:
    tables = table.tables()
    checkpoint = tables.folder / "_checkpoint"
    # A new checkpoint restarts batch IDs at 0, which the table would skip as already applied.
    if tables.last_load is not None and not checkpoint.exists():
        raise ValueError(
            f"{tables.folder.path} holds loads that did not come from a stream"
        )
    return checkpoint.path


def start_table_refresh(
    table: IncrementalTable, *streams: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that refreshes a table from one stream for each of its ``inputs``.

    The streams share one query, so the table has a single writer however they interleave. Each
    micro-batch is applied as one load. Batch IDs come from a checkpoint in the table's folder, so
    a batch replayed after a restart is detected and skipped.
    """
    inputs = dict(zip(table.inputs, streams, strict=True))
    columns = {name: stream.columns for name, stream in inputs.items()}

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_dfs = [
            batch_df.filter(col("_input") == name).select(columns[name])
            for name in inputs
        ]
        table.apply(batch_id, *input_dfs)

    tagged_df = union_all(
        stream.withColumn("_input", lit(name)) for name, stream in inputs.items()
    )
    return start(tagged_df, apply_batch, _checkpoint(table), every)


def start_feed_bars_refresh(
    table: FeedBars,
    trades: DataFrame,
    load_settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Refresh bars directly from the trade feed, applying the same filters as tick capture."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, capture_ticks(batch_df, load_settings()))

    return start(trades, apply_batch, _checkpoint(table), every)
