"""Incremental upserts into stored tables as converted logs arrive in the lake."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.functions.clock import utc_literal
from tickloom.plans.applied import filter_by_source_logs
from tickloom.plans.incremental import Bars, IncrementalTable, SequentialDataset
from tickloom.queries import inputs
from tickloom.queries.features import BARS_SQL
from tickloom.runtime import ScratchTables, run_concurrently
from tickloom.sources.tables import read_table

# Cutoff times of the scheduled refreshes. A final refresh loads all remaining logs.
REFRESH_TIMES = (datetime(2025, 3, 4, 16, 2), datetime(2025, 3, 7, 16, 2))


def _replay_refreshes(
    table: IncrementalTable, folder: str, refresh_times: Sequence[datetime]
) -> DataFrame:
    """Refresh a table from the lake as of each refresh time, then from its current state."""
    input_dfs = [read_table(table.spark, folder, name) for name in table.inputs]
    lake_files = read_table(table.spark, folder, "lake_files")
    conversion_times = lake_files.groupBy("source_file").agg(
        F.min("converted_at").alias("converted_at")
    )
    with ScratchTables() as scratch:
        source_files = (df.select("source_file").distinct() for df in input_dfs)
        jobs = (
            partial(scratch.store, df.join(conversion_times, "source_file", "left"))
            for df in source_files
        )
        log_dfs = run_concurrently(table.spark, *jobs)
        for cutoff in refresh_times:
            before_cutoff = col("converted_at") < utc_literal(cutoff)
            with ScratchTables() as batch_scratch:
                batch_dfs = (
                    filter_by_source_logs(*pair, before_cutoff, batch_scratch)
                    for pair in zip(input_dfs, log_dfs)
                )
                table.apply_new_files(*batch_dfs)
    table.apply_new_files(*input_dfs)
    return table.read()


def features_upsert(
    spark: SparkSession, folder: str, refresh_times: Sequence[datetime] = REFRESH_TIMES
) -> DataFrame:
    """Return the stored bars after three incremental loads of tick logs, including late arrivals."""
    return _replay_refreshes(
        Bars(spark, inputs.create_output_path(spark, "bars")), folder, refresh_times
    )


BARS_WITH_LAST_LOAD_SQL = f"""
SELECT * FROM ({BARS_SQL})
JOIN (SELECT symbol, date_trunc('minute', utc_now) AS minute,
             max(CASE WHEN converted_at < TIMESTAMP '2025-03-04 16:02:00' THEN 1
                      WHEN converted_at < TIMESTAMP '2025-03-07 16:02:00' THEN 2
                      ELSE 3 END)::BIGINT AS last_load
      FROM ticks LEFT JOIN lake_files USING (source_file) GROUP BY ALL) USING (symbol, minute)
"""


def dataset_upsert(
    spark: SparkSession, folder: str, refresh_times: Sequence[datetime] = REFRESH_TIMES
) -> DataFrame:
    """Return the stored dataset after three loads. A minute's ticks and quotes may load separately."""
    table = SequentialDataset(spark, inputs.create_output_path(spark, "dataset"))
    return _replay_refreshes(table, folder, refresh_times)
