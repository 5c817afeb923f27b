"""Batch and streaming readers for market tables stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import TABLE_SCHEMAS
from tickloom.sources.folder import Folder, escape_glob


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{escape_glob(folder)}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream with its declared schema: existing files first, then new ones."""
    (Folder(spark, folder) / f"{name}.parquet").require("table")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a single file or a folder of files.
    return reader.parquet(f"{escape_glob(folder)}/{{{name}.parquet}}")
