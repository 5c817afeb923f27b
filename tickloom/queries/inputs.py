"""Shared query helpers for reading market tables and creating scratch output locations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.catalog import IngestPolicy
from tickloom.operators.dataset import minute_features
from tickloom.runtime import materialize, create_scratch_folder
from tickloom.sources.lake import Lake
from tickloom.sources.tables import read_table

# Policy for the Sunday run that captured the log folder listing in the input tables.
LISTING_INGEST_POLICY = IngestPolicy(as_of=datetime(2025, 3, 9, 12))

# Default symbol for single-symbol queries.
PRIMARY_SYMBOL = "/KZQ:XAURA"


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ticks")


def quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quotes")


def dataset(spark: SparkSession, folder: str) -> DataFrame:
    return minute_features(ticks(spark, folder), quotes(spark, folder))


def materialize_dataset(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Materialize the dataset, or only the given columns, to avoid recomputing it on reuse."""
    return materialize(dataset(spark, folder).select(list(columns) or "*"))


def create_output_path(spark: SparkSession, name: str) -> str:
    """Return a job output path inside a new scratch folder."""
    return f"{create_scratch_folder(spark, 'query').path}/{name}"


def create_scratch_lake(spark: SparkSession, folder: str) -> Lake:
    """Create a lake that reads base tables from ``folder`` and writes changes to a scratch path."""
    return Lake(spark, create_output_path(spark, "lake"), base=folder)
