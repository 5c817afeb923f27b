"""Ingest shipped log lines as they arrive, without waiting for files to become idle."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators import log_lines
from tickloom.operators.frames import union_all
from tickloom.runtime import run_concurrently
from tickloom.schemas import DEFAULT_PREFIX, LOG_KINDS
from tickloom.sources.lake import Lake
from tickloom.streaming.control import start


def ingest_line_stream(
    lines: DataFrame,
    lake: Lake,
    prefix: str = DEFAULT_PREFIX,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of ``file_name``, ``line_no`` and ``line`` into a dedicated lake.

    Each micro-batch becomes one load, with a table per log kind, a ``quarantine`` table for invalid
    lines and a ``headers`` table listing the files whose headers were seen. The tables are
    published atomically, and replayed batches are skipped.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if lake.has_load(batch_id):
            return
        validated_df = log_lines.validate_lines(
            log_lines.with_kind(batch_df, prefix)
        ).persist()
        valid_df = log_lines.filter_valid_lines(validated_df)
        tables = {
            kind.table: log_lines.typed_records(valid_df, kind) for kind in LOG_KINDS
        }
        tables["headers"] = validated_df.filter(col("line_no") <= 0).select("file_name")
        load = lake.begin_load(batch_id)
        try:
            load.write("quarantine", log_lines.bad_lines(validated_df))
            run_concurrently(
                lake.spark, *(partial(load.write, *table) for table in tables.items())
            )
        finally:
            validated_df.unpersist()
        load.publish()

    if not lake.ledger().isEmpty():
        raise ValueError(
            f"{lake.folder.path} is filled by conversion runs; use a lake of its own"
        )
    return start(
        lines, ingest_batch, f"{lake.folder.path}/_checkpoint", trigger_interval
    )


def summarize_ingested_logs(lake: Lake, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Summarize each log processed by ``ingest_line_stream``.

    Returns the loaded row count, quarantined line count and time range per log.
    """
    loaded_dfs = [
        lake.table(kind.table).select(col("source_file").alias("file_name"), "utc_now")
        for kind in LOG_KINDS
    ]
    summary_df = (
        union_all([*loaded_dfs, lake.table("quarantine"), lake.table("headers")])
        .groupBy("file_name")
        .agg(
            count("utc_now").alias("loaded_rows"),
            count("reason").alias("quarantined_lines"),
            F.min("utc_now").alias("first_utc"),
            F.max("utc_now").alias("last_utc"),
        )
    )
    return log_lines.with_kind(summary_df, prefix).select(
        "file_name", "kind", *summary_df.columns[1:]
    )
