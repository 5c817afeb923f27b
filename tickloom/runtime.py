"""Spark session setup and execution helpers shared by all jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.folder import Folder, TemporaryFolder

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"

# For rows of up to 200 bytes, such as file names, this is at most 100 MB per executor.
BROADCAST_ROWS = 500_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on these settings or the session time zone."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return TemporaryFolder(Folder(spark, checkpoint_dir), label)


def _write_and_read(
    rows: DataFrame, folder: Folder, compression: str = "zstd"
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compression: str = "zstd") -> DataFrame:
    """Materialize a DataFrame to a shared scratch table that survives executor loss."""
    return _write_and_read(
        rows, create_scratch_folder(rows.sparkSession, "table"), compression
    )


class ScratchTables(ExitStack):
    """Intermediate tables that are removed at the end of a ``with`` block."""

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the result is only readable until the block exits."""
        return _write_and_read(
            rows, self.enter_context(create_scratch_folder(rows.sparkSession, "step"))
        )

    def store_instead(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` before deleting all earlier tables, since it may depend on them."""
        with self.pop_all():
            return self.store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for a ``with`` block. Partitions are recomputed on executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if the row count is within ``BROADCAST_ROWS``. Assumes narrow rows."""
    row_count = rows.count() if row_count is None else row_count
    return broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all shuffle partitions to parallelize costly downstream work."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently. Wait for all, then raise the first failure, if any."""
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
