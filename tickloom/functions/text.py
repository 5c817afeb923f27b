"""String expressions for log file names and CSV records."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    url_decode,
    when,
)

from tickloom.functions.columns import ColumnLike, as_column
from tickloom.schemas import LOG_KINDS

# Characters that Windows forbids in a file name. They are replaced on every platform.
UNSAFE_FILENAME_PATTERN = r'[\x00-\x1f"<>|:*?\\/]'

# One CSV field: either quoted with embedded quotes doubled, or free of commas and quotes.
CSV_FIELD_PATTERN = r'(?:"[^"]*(?:""[^"]*)*+"|[^,"]*)'


def replace_line_breaks(text: ColumnLike) -> Column:
    """Replace each CR and LF with a space. Null becomes an empty string."""
    return coalesce(regexp_replace(text, r"[\r\n]", " "), lit(""))


def sanitize_file_name(text: ColumnLike, default: str) -> Column:
    """Replace unsafe file name characters with ``_``. Returns ``default`` if null or blank."""
    is_non_blank = as_column(text).rlike(r"\P{IsWhite_Space}")
    return when(
        is_non_blank, regexp_replace(text, UNSAFE_FILENAME_PATTERN, "_")
    ).otherwise(default)


def build_log_name(
    prefix: ColumnLike, key: ColumnLike, session: ColumnLike, kind: ColumnLike
) -> Column:
    return concat(concat_ws("__", prefix, key, session, kind), lit(".csv"))


def log_name_pattern(prefix: str) -> str:
    """Build a regex that matches a full log name and captures its symbol key, session and kind.

    A key may itself contain ``__``, so the name is matched with an anchored regex rather than split.
    """
    kinds = "|".join(kind.name for kind in LOG_KINDS)
    return rf"(?s)^{re.escape(prefix)}__(.+)__(\d{{8}}_\d{{6}})__({kinds})\.csv\z"


def parse_log_name(file_name: ColumnLike, prefix: str) -> dict[str, Column]:
    """Extract ``kind``, ``symbol_key`` and ``session`` from a log name; all empty if no match."""
    pattern = log_name_pattern(prefix)
    groups = {"kind": 3, "symbol_key": 1, "session": 2}
    return {
        part: regexp_extract(file_name, pattern, group)
        for part, group in groups.items()
    }


def extract_log_session(file_name: ColumnLike) -> Column:
    """Extract the session from a log name, regardless of its prefix."""
    return substring_index(substring_index(file_name, "__", -2), "__", 1)


def extract_file_name(uri: ColumnLike) -> Column:
    """Extract the decoded file name from a percent-encoded file URI."""
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))


def strip_line_end(line: ColumnLike) -> Column:
    """Strip the trailing LF or CRLF from a single line."""
    line = as_column(line)
    return when(line.endswith("\r\n"), substring_index(line, "\r\n", 1)).otherwise(
        substring_index(line, "\n", 1)
    )


def has_csv_fields(record: Column, num_fields: int) -> Column:
    """Check whether the record consists of exactly ``num_fields`` well-formed fields."""
    num_commas = octet_length(record) - octet_length(replace(record, lit(",")))
    matches_pattern = record.rlike(rf"^{','.join([CSV_FIELD_PATTERN] * num_fields)}\z")
    return when(record.contains('"'), matches_pattern).otherwise(
        num_commas == num_fields - 1
    )


def split_csv_fields(record: Column, num_fields: int | None = None) -> Column:
    """Split a well-formed CSV record into fields, preserving their quotes.

    Records without quotes skip regex extraction. If ``num_fields`` is given, so do records where
    only the last field is quoted, which covers nearly every record in a quote log.
    """
    leading_fields = (
        substring_index(record, ",", num_fields - 1) if num_fields else record
    )
    regex_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({CSV_FIELD_PATTERN}),"), 1
    )
    return when(leading_fields.contains('"'), regex_fields).otherwise(
        split(record, ",", num_fields or -1)
    )


def csv_value(field: Column) -> Column:
    """Unquote a CSV field, returning null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
