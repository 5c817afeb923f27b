"""Legacy lake layout: a flat folder of per-log Parquet files, each with its own inferred schema."""

import json
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    expr,
    lit,
    pandas_udf,
    regexp_extract,
    regexp_replace,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import LongType, StructType

from tickloom.functions.clock import floor_div, from_epoch_micros
from tickloom.functions.text import extract_file_name
from tickloom.operators.ticks import union_sessions
from tickloom.runtime import cached, create_local_dataframe
from tickloom.schemas import LOG_KINDS, TABLE_SCHEMAS, LogKind
from tickloom.sources.files import resolve_file_system
from tickloom.sources.folder import Folder, escape_glob

_FILE_HASH = "xxhash64(_metadata.file_path)"


def _read_footer_schema(uri: str) -> str:
    """Read a file's schema from its Parquet footer and return it as JSON.

    Nanosecond timestamps are mapped to int64 because Spark can read them only as numbers.
    """
    file_system, path = resolve_file_system(quote(uri, safe="%/:@"))
    schema = StructType()
    with pq.ParquetFile(
        path, filesystem=file_system, coerce_int96_timestamp_unit="us"
    ) as file:
        for field in file.schema_arrow:
            is_ns_timestamp = (
                pa.types.is_timestamp(field.type) and field.type.unit == "ns"
            )
            arrow_type = pa.int64() if is_ns_timestamp else field.type
            schema.add(
                field.name, from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
            )
    return schema.json()


def _read_footer_schemas(uris: pd.Series) -> pd.Series:
    return uris.map(_read_footer_schema)


def _read_files_with_schema(
    spark: SparkSession, schema: StructType, glob: str, file_filter: Column
) -> DataFrame:
    """Read files that share a schema, deriving missing ``source_file`` or ``seq`` from metadata."""
    source_file = regexp_replace(
        extract_file_name("_metadata.file_path"), r"\.parquet\z", ".csv"
    )
    lineage_cols = {"source_file": source_file, "seq": col("_metadata.row_index") + 1}
    derived_cols = {
        name: value for name, value in lineage_cols.items() if name not in schema.names
    }
    if schema["utc_now"].dataType == LongType():
        derived_cols["utc_now"] = from_epoch_micros(floor_div(col("utc_now"), 1000))
    return (
        spark.read.schema(schema)
        .parquet(glob)
        .where(file_filter)
        .withColumns(derived_cols)
    )


def _build_file_filter(files_df: DataFrame) -> Column:
    """Build a path hash predicate that lets Spark prune its listing before opening any file."""
    (hashes,) = files_df.agg(
        concat_ws(",", collect_list(col("hash").cast("string")))
    ).first()
    return expr(f"{_FILE_HASH} IN ({hashes})") if hashes else lit(False)


def session_file_pattern(kind: LogKind) -> str:
    return f"*__{kind.name}.parquet"


def read_session_files(spark: SparkSession, folder: str, kind: LogKind) -> DataFrame:
    """Read all ``*__<kind>.parquet`` files as one typed table, raising if there are none.

    Executors read the Parquet footers, and files that share a schema are scanned together. The
    driver collects only the distinct schemas and the path hashes of files whose schema differs
    from the most common one.
    """
    pattern = session_file_pattern(kind)
    if not Folder(spark, folder).has(pattern):
        raise FileNotFoundError(f"no {pattern} files in {folder}")
    glob = f"{escape_glob(folder)}/{pattern}"
    footer_schema = pandas_udf(_read_footer_schemas, "string")(
        "_metadata.file_path"
    ).alias("schema")
    listing_df = spark.read.format("binaryFile").load(glob)
    session_dfs = [create_local_dataframe(spark, kind.lake_schema)]
    with cached(
        listing_df.select(expr(_FILE_HASH).alias("hash"), footer_schema)
    ) as files_df:
        schemas = files_df.groupBy("schema").count().orderBy(desc("count")).collect()
        for rank, (schema_json, _) in enumerate(schemas):
            matches_schema = col("schema") == schema_json
            file_filter = (
                _build_file_filter(files_df.where(matches_schema))
                if rank
                else ~_build_file_filter(files_df.where(~matches_schema))
            )
            schema = StructType.fromJson(json.loads(schema_json))
            session_dfs.append(
                _read_files_with_schema(spark, schema, glob, file_filter)
            )
    return union_sessions(*session_dfs).select(kind.lake_columns)


def list_converted_logs(spark: SparkSession, folder: str) -> DataFrame:
    """List the logs that already have a legacy Parquet file, so they are not converted again."""
    pattern = f"{{{','.join(map(session_file_pattern, LOG_KINDS))}}}"
    if not (lake := Folder(spark, folder)).has(pattern):
        return create_local_dataframe(spark, TABLE_SCHEMAS["lake_files"])
    # A converted log may also be a folder of part files.
    stem_pattern = rf"([^/]*__(?:{'|'.join(kind.name for kind in LOG_KINDS)}))\.parquet(?:/[^/]*)?\z"
    source_file = concat(
        extract_file_name(regexp_extract("_metadata.file_path", stem_pattern, 1)),
        lit(".csv"),
    )
    listing_df = spark.read.format("binaryFile").load(
        f"{escape_glob(lake.path)}/{pattern}"
    )
    converted_at = lit(None).cast("timestamp_ntz").alias("converted_at")
    return listing_df.select(source_file.alias("source_file"), converted_at).distinct()
