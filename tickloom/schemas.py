"""Names, keys and declared schemas of the market tables."""

from dataclasses import dataclass

DEFAULT_PREFIX = "mdlog"

MINUTE_KEY = ("symbol", "minute")

# Timestamps can repeat or go backwards, so source file and sequence number act as tiebreakers.
TAPE_ORDER = ("utc_now", "source_file", "seq")


@dataclass(frozen=True)
class LogKind:
    """File name suffix, lake table and fields for one of a session's three log types."""

    name: str
    table: str
    fields: tuple[tuple[str, str], ...]

    @property
    def columns(self) -> list[str]:
        return [column for column, _ in self.fields]

    @property
    def header(self) -> str:
        return ",".join(self.columns)

    @property
    def lake_columns(self) -> list[str]:
        return [*self.columns, "source_file", "seq"]

    @property
    def lake_schema(self) -> str:
        fields_ddl = ", ".join(
            f"{column} {data_type}" for column, data_type in self.fields
        )
        return f"{fields_ddl}, source_file string, seq bigint"


TICKS = LogKind(
    "ticks_simple",
    "ticks",
    (
        ("utc_now", "timestamp_ntz"),
        ("symbol", "string"),
        ("price", "double"),
        ("size", "double"),
        ("side", "string"),
    ),
)
QUOTES = LogKind(
    "quotes",
    "quotes",
    (("utc_now", "timestamp_ntz"), ("symbol", "string"), ("quote_dump", "string")),
)
EVENTS = LogKind(
    "events",
    "session_events",
    (("utc_now", "timestamp_ntz"), ("event", "string"), ("details", "string")),
)
LOG_KINDS = (TICKS, QUOTES, EVENTS)

TABLE_SCHEMAS = {
    **{kind.table: kind.lake_schema for kind in LOG_KINDS},
    "lake_files": "source_file string, converted_at timestamp_ntz",
    "ledger": (
        "file_name string, kind string, status string, csv_rows bigint, published_rows bigint, "
        "mtime timestamp_ntz, as_of timestamp_ntz"
    ),
    "totals": (
        "converted bigint, skipped bigint, failed bigint, published_files bigint, "
        "published_rows bigint, exit_code bigint"
    ),
    "replaced": "source_file string, rows_before bigint",
    "log_files": "file_name string, length bigint, mtime timestamp_ntz, mtime_after timestamp_ntz",
    "log_lines": "file_name string, line_no bigint, line string",
    "quarantine": "file_name string, line_no bigint, reason string, line string",
    "headers": "file_name string",
    "logger_settings": (
        "change_id bigint, logger_id bigint, utc_now timestamp_ntz, event string, details string, "
        "instrument string, enable_logging boolean, log_quotes boolean, file_prefix string, "
        "min_trade_size double"
    ),
    "trade_feed": (
        "logger_id bigint, utc_now timestamp_ntz, symbol string, price double, size double, "
        "aggressor string"
    ),
    "quote_feed": (
        "logger_id bigint, utc_now timestamp_ntz, symbol string, "
        "quote struct<bid:double, bid_size:double, ask:double, ask_size:double, quote_no:bigint>"
    ),
}
