"""Lossless result writers and readers. Each writer overwrites the previous result at its path."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources.folder import Folder, escape_glob

CODEC = "zstd"

# By default, Spark truncates timestamps to milliseconds, trims strings and backslash-escapes quotes.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIME_FORMAT,
}
JSON_OPTIONS = {"ignoreNullFields": False, "timestampNTZFormat": TIME_FORMAT}


def _create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if ``path`` is a file or contains non-Spark output."""
    folder = Folder(rows.sparkSession, path)
    if folder.is_file():
        raise FileExistsError(f"{path} is not an earlier result: it is a single file")
    names = folder.find("[!_.]*")
    if unexpected_names := [name for name in names if not name.startswith("part-")]:
        raise FileExistsError(
            f"{path} is not an earlier result: it holds {unexpected_names[0]}"
        )
    return rows.write.mode("overwrite")


def export_parquet(rows: DataFrame, path: str, compression: str = CODEC) -> DataFrame:
    """Write Parquet and return the stored rows."""
    _create_overwrite_writer(rows, path).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def export_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header per part file, nulls as empty fields and empty strings as ``""``."""
    _create_overwrite_writer(rows, path).options(**CSV_OPTIONS).csv(path)


def export_ndjson(rows: DataFrame, path: str) -> None:
    """Write one JSON object per line, including null fields."""
    _create_overwrite_writer(rows, path).options(**JSON_OPTIONS).json(path)


def load_parquet(spark: SparkSession, path: str, what: str) -> DataFrame:
    """Read a Parquet result. If it is missing, raise an error that describes it using ``what``."""
    Folder(spark, path).require(what)
    return spark.read.parquet(escape_glob(path))


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``export_csv``."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    # Empty fields always read as null. A unique nullValue sentinel keeps ``""`` an empty string.
    return reader.csv(escape_glob(path), schema, nullValue=uuid.uuid4().hex)


def load_ndjson(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read newline-delimited JSON written by ``export_ndjson``."""
    return spark.read.options(**JSON_OPTIONS, mode="FAILFAST").json(
        escape_glob(path), schema
    )
