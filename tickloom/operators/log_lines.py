"""Validate raw log lines and parse them into typed records.

The input has one row per line: ``file_name``, ``kind``, ``line_no`` (0 is the header) and ``line``
including its terminator. Lines are validated independently, so a log can be split at any line and
an unclosed quote cannot corrupt later lines. The same operators work in batch and streaming.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    lit,
    posexplode,
    raise_error,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from tickloom.functions.clock import cast_log_time, parse_log_time
from tickloom.functions.columns import named
from tickloom.functions.numbers import parse_decimal
from tickloom.functions.text import (
    split_csv_fields,
    csv_value,
    has_csv_fields,
    parse_log_name,
    strip_line_end,
)
from tickloom.operators.frames import with_columns_no_pushdown
from tickloom.operators.leaderboards import top_k_rows
from tickloom.runtime import broadcast_if_small, materialize
from tickloom.schemas import DEFAULT_PREFIX, LOG_KINDS, LogKind

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_FIELD_PARSERS = {
    "timestamp_ntz": cast_log_time,
    "double": parse_decimal,
    "string": lambda text: text,
}

# Patterns that values must match for their column to be inferred as numeric.
_INTEGER_PATTERN = r"^[+-]?\d{1,18}\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def case_by_kind(build_expr: Callable[[LogKind], Column]) -> Column:
    """Build a conditional expression that branches on the row's ``kind``."""
    return coalesce(
        *(when(col("kind") == kind.name, build_expr(kind)) for kind in LOG_KINDS)
    )


def with_kind(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Add ``kind`` from the file name and drop lines from files that are not session logs."""
    kind = parse_log_name("file_name", prefix)["kind"]
    return with_columns_no_pushdown(lines, kind=kind).filter(col("kind") != "")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a validation failure ``reason``, which is null for valid lines.

    The first matching reason is used: ``unreadable`` (a null line, marking a part of a file that
    could not be read), ``torn`` (no trailing LF), ``header`` (line 0 is not the expected header),
    ``fields`` (malformed fields or wrong field count) or ``time`` (the first field is not a valid
    log timestamp). An unparseable number or quote dump does not invalidate a line.
    """
    record = col("record")
    is_header = case_by_kind(
        lambda kind: record.isin(kind.header, BYTE_ORDER_MARK + kind.header)
    )
    is_well_formed = case_by_kind(lambda kind: has_csv_fields(record, len(kind.fields)))
    reason = (
        when(col("line").isNull(), "unreadable")
        .when(~col("line").endswith("\n"), "torn")
        .when(col("line_no") == 0, when(~is_header, "header"))
        .when(~is_well_formed, "fields")
        .when(parse_log_time(col("_time")).isNull(), "time")
    )
    stripped_df = lines.withColumn("record", strip_line_end("line"))
    with_time_df = stripped_df.withColumn(
        "_time", csv_value(substring_index(record, ",", 1))
    )
    return with_columns_no_pushdown(with_time_df, reason=reason).drop("record", "_time")


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines that block conversion, unchanged, with their failure reasons."""
    return validated_df.dropna(subset=["reason"]).select(
        "file_name", "line_no", "reason", "line"
    )


def filter_valid_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reason").isNull())


def require_readable(lines: DataFrame) -> DataFrame:
    """Pass lines through unchanged, raising at execution time if a file was unreadable."""
    read_error = raise_error(concat(lit("cannot read "), "file_name"))
    # Guard both columns so that a filter on either cannot drop the row before it is checked.
    guard = when(col("line").isNull(), read_error)
    return lines.withColumns(
        {name: guard.otherwise(col(name)) for name in ("line_no", "line")}
    )


def _extract_records(lines: DataFrame) -> DataFrame:
    records = lines.filter((col("line_no") > 0) & col("line").isNotNull())
    return records.withColumn("record", strip_line_end("line"))


def _fields(kind: LogKind) -> Column:
    return split_csv_fields(col("record"), len(kind.fields))


def typed_records(lines: DataFrame, kind: LogKind) -> DataFrame:
    """Parse valid lines of one kind into its declared schema, with ``source_file`` and ``seq``."""
    matching_lines = lines.filter(col("file_name").endswith(f"__{kind.name}.csv"))
    raw_df = (
        _extract_records(matching_lines)
        .withColumn("fields", _fields(kind))
        .select(
            col("file_name").alias("source_file"),
            col("line_no").alias("seq"),
            *(
                csv_value(get("fields", i)).alias(name)
                for i, name in enumerate(kind.columns)
            ),
        )
    )
    return cast_to_schema(raw_df, kind)


def cast_to_schema(raw_df: DataFrame, kind: LogKind) -> DataFrame:
    """Cast valid records to their declared types. ``NA`` is null as a number but kept as a symbol."""
    return raw_df.withColumns(
        {name: _FIELD_PARSERS[data_type](col(name)) for name, data_type in kind.fields}
    )


def _csv_row_count() -> Column:
    return greatest(count_if(col("line").endswith("\n")) - 1, lit(0)).alias("csv_rows")


def csv_row_counts(lines: DataFrame) -> DataFrame:
    """Count newline-terminated lines per log, valid or not, excluding the header."""
    return lines.groupBy("file_name").agg(_csv_row_count())


def line_audit(validated_df: DataFrame) -> DataFrame:
    """Return the row count, header validity and invalid line count for each log."""
    return validated_df.groupBy("file_name").agg(
        _csv_row_count(),
        bool_or((col("line_no") == 0) & col("reason").isNull()).alias("has_header"),
        count("reason").alias("bad_lines"),
    )


def _narrowest_type(value: Column) -> Column:
    # Numbers and timestamps start with a sign, decimal point or digit, which all sort before ":".
    return (
        when(value >= ":", "string")
        .when(value.rlike(_INTEGER_PATTERN), "bigint")
        .when(value.rlike(_DECIMAL_PATTERN), "double")
        .when(parse_log_time(value).isNotNull(), "timestamp")
        .when(value.isNotNull(), "string")
    )


def infer_log_types(validated_df: DataFrame, sample_size: int = 1000) -> DataFrame:
    """Infer column types from each log's first records and count type mismatches in the rest.

    This shows what schema inference would get wrong; the data lake uses declared types.
    """
    records = _extract_records(filter_valid_lines(validated_df)).withColumn(
        "fields", case_by_kind(_fields)
    )
    sample_ends = materialize(
        top_k_rows(records, ["line_no"], sample_size, ["file_name"])
        .filter(col("rank") == sample_size)
        .select("file_name", col("line_no").alias("sample_end"))
    )
    value_type = col("fit")
    is_sampled = col("sampled")
    # Skip the first field, which has already been validated as a timestamp.
    field_indices = range(1, max(len(kind.fields) for kind in LOG_KINDS))
    values = {f"field_{i}": csv_value(get("fields", i)) for i in field_indices}
    types = [_narrowest_type(col(name)).alias(name) for name in values]
    field_count = case_by_kind(lambda kind: lit(len(kind.fields)))
    exploded_types = posexplode(
        F.slice(array(lit("timestamp"), *values), 1, field_count)
    )
    # Each log has few distinct type combinations, so aggregate before exploding.
    type_counts = (
        records.join(broadcast_if_small(sample_ends), "file_name", "left")
        .withColumns(
            {"sampled": col("line_no") <= coalesce("sample_end", "line_no"), **values}
        )
        .groupBy("file_name", "kind", "sampled", *types)
        .count()
        .select(
            "file_name",
            "kind",
            "sampled",
            "count",
            exploded_types.alias("position", "fit"),
        )
    )

    def try_infer_type(type_name: str, compatible_types: list[str]) -> Column:
        mismatches = F.sum(
            when(
                ~is_sampled & ~value_type.isin(compatible_types), col("count")
            ).otherwise(0)
        )
        sample_matches = bool_and(when(is_sampled, value_type.isin(compatible_types)))
        return when(
            sample_matches,
            struct(*named(inferred_type=lit(type_name), misfits=mismatches)),
        )

    first_match = coalesce(
        try_infer_type("bigint", ["bigint"]),
        try_infer_type("double", ["bigint", "double"]),
        try_infer_type("timestamp", ["timestamp"]),
    )
    return (
        type_counts.groupBy("file_name", "kind", "position")
        .agg(first_match.alias("verdict"))
        .select(
            "file_name",
            case_by_kind(lambda kind: lit(kind.columns))[col("position")].alias(
                "column_name"
            ),
            coalesce("verdict.inferred_type", lit("string")).alias("inferred_type"),
            zeroifnull("verdict.misfits").alias("misfits"),
        )
    )
