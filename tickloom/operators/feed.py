"""Transform the live feed into log records. Applied by the streaming logger to each micro-batch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    explode,
    lead,
    lit,
    map_entries,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, MapType

from tickloom.functions.clock import instant_to_utc, session_stamp
from tickloom.functions.columns import ColumnLike
from tickloom.functions.numbers import finite_or_null, plain_decimal
from tickloom.functions.text import (
    build_log_name,
    replace_line_breaks,
    sanitize_file_name,
)
from tickloom.functions.trades import BUY, SELL, UNKNOWN
from tickloom.operators.frames import (
    join_group_aggregates,
    merge_aggregates,
    so_far,
    union_all,
)
from tickloom.operators.quotes import BOOK_FIELDS
from tickloom.operators.slices import latest, running_before
from tickloom.operators.ticks import filter_min_size, minute_bucket
from tickloom.schemas import DEFAULT_PREFIX, EVENTS, LOG_KINDS, QUOTES, TICKS, LogKind

UNKNOWN_SYMBOL = "UNKNOWN_SYMBOL"

SESSION_KEY = ("symbol_key", "session")

# Maps quote fields to their names in a quote dump. Unlisted fields keep their original names.
DUMP_FIELD_NAMES = {**BOOK_FIELDS, "quote_no": "Id"}

# Up to this many settings changes per logger and minute, comparing each row with all is cheapest.
_MAX_CHANGES_PER_MINUTE = 16


def with_receipt_time(feed: DataFrame) -> DataFrame:
    """Add ``utc_now`` as the current time if the column is missing.

    In a streaming query this is the micro-batch timestamp, which is stable across batch retries.
    """
    if "utc_now" in feed.columns:
        return feed
    return feed.withColumn("utc_now", instant_to_utc(current_timestamp()))


def label_side(feed: DataFrame) -> DataFrame:
    """Add ``side`` from the feed's aggressor flag."""
    aggressor = col("aggressor")
    side = (
        when(aggressor == "Buy", BUY).when(aggressor == "Sell", SELL).otherwise(UNKNOWN)
    )
    return feed.withColumn("side", side)


def mask_non_finite(
    feed: DataFrame, columns: tuple[str, ...] = ("price", "size")
) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return feed.withColumns({name: finite_or_null(name) for name in columns})


def flatten_text(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Replace line breaks in text columns so that each record occupies exactly one log line."""
    return df.withColumns({name: replace_line_breaks(name) for name in columns})


def session_keys(settings: DataFrame, started_at: ColumnLike = "utc_now") -> DataFrame:
    """Add the log file name components for the session that each settings row starts."""
    return settings.withColumns(
        {
            "prefix": sanitize_file_name("file_prefix", DEFAULT_PREFIX),
            "symbol_key": sanitize_file_name("instrument", UNKNOWN_SYMBOL),
            "session": session_stamp(started_at),
        }
    )


def _format_property(name: Column, value: Column, data_type: DataType) -> Column:
    is_float = isinstance(data_type, DoubleType | FloatType)
    text = plain_decimal(value.cast("double")) if is_float else value.cast("string")
    return concat(name, lit("="), coalesce(text, lit("null")))


def encode_quotes(feed: DataFrame, type_name: str = "Quote") -> DataFrame:
    """Serialize the ``quote`` struct or map into ``quote_dump`` as ``Quote {Bid=412.5, ... }``."""
    quote = col("quote")
    quote_type = feed.schema["quote"].dataType
    if isinstance(quote_type, MapType):
        entries = map_entries(quote)
        properties = [
            transform(
                entries,
                lambda e: _format_property(e.key, e.value, quote_type.valueType),
            )
        ]
    else:
        properties = [
            _format_property(
                lit(DUMP_FIELD_NAMES.get(f.name, f.name)), quote[f.name], f.dataType
            )
            for f in quote_type.fields
        ]
    dump = concat(lit(f"{type_name} {{"), concat_ws(", ", *properties), lit(" }"))
    return feed.withColumn("quote_dump", when(quote.isNull(), "null").otherwise(dump))


def _join_settings_by_minute(feed: DataFrame, terms: DataFrame) -> DataFrame:
    """As-of join settings using a window over each logger's distinct minutes instead of its rows.

    Each row is then compared with the settings version in effect at the start of its minute and
    with any changes during that minute.
    """
    join_key = ["logger_id", "minute"]
    valid_to = lead("utc_now").over(
        Window.partitionBy("logger_id").orderBy("utc_now", "term")
    )
    interval = struct(col("utc_now").alias("since"), "term", valid_to.alias("until"))
    intervals = minute_bucket(terms).select(*join_key, interval.alias("span"))
    feed = minute_bucket(feed)
    # Feed minutes have a null span, so they sort before that minute's changes and are forward-filled.
    active_interval = latest("span").over(so_far(["logger_id"], ["minute", "span"]))
    candidates = union_all([feed.select(join_key).distinct(), intervals]).withColumn(
        "span", active_interval
    )
    event_time, valid_from, valid_to = map(col, ("utc_now", "span.since", "span.until"))
    return (
        feed.join(candidates, join_key)
        .filter(
            (valid_from <= event_time) & (valid_to.isNull() | (event_time < valid_to))
        )
        .withColumn("term", col("span.term"))
    )


def _join_settings_by_timestamp(feed: DataFrame, terms: DataFrame) -> DataFrame:
    """As-of join settings over slices of each logger's distinct timestamps, without row fan-out."""
    join_key = ["logger_id", "utc_now"]
    timestamps = merge_aggregates([feed.select(join_key).distinct(), terms], join_key)
    filled_df = running_before(
        timestamps, ["logger_id"], ["utc_now"], latest, before=col("term")
    )
    active_settings = filled_df.select(
        *join_key, coalesce("term", "before").alias("term")
    )
    return join_group_aggregates(
        feed, active_settings.dropna(subset=["term"]), join_key
    )


def with_settings(feed: DataFrame, settings: DataFrame) -> DataFrame:
    """As-of join each feed row to its logger's settings, dropping rows that predate all settings.

    The join uses only event time, so late and replayed rows get the same settings. If several
    changes share a timestamp, the highest ``change_id`` takes precedence.
    """
    setting_columns = (
        "enable_logging",
        "log_quotes",
        "min_trade_size",
        "prefix",
        *SESSION_KEY,
    )
    version = struct("change_id", *setting_columns).alias("term")
    terms = session_keys(settings).select("logger_id", "utc_now", version)
    change_counts = minute_bucket(settings).groupBy("logger_id", "minute").count()
    has_few_changes = change_counts.filter(
        col("count") > _MAX_CHANGES_PER_MINUTE
    ).isEmpty()
    joined_df = (
        _join_settings_by_minute if has_few_changes else _join_settings_by_timestamp
    )(feed, terms)
    return joined_df.select(
        *feed.columns, *(col("term")[name].alias(name) for name in setting_columns)
    )


def _filter_logging_enabled(feed: DataFrame, settings: DataFrame) -> DataFrame:
    enabled_df = with_settings(with_receipt_time(feed), settings).filter(
        "enable_logging"
    )
    return enabled_df.withColumn(
        "symbol", replace_line_breaks(coalesce("symbol", "symbol_key"))
    )


def _to_log_records(df: DataFrame, kind: LogKind) -> DataFrame:
    file_name = build_log_name("prefix", *SESSION_KEY, lit(kind.name))
    return df.select(file_name.alias("file_name"), *SESSION_KEY, *kind.columns)


def capture_ticks(trade_feed: DataFrame, settings: DataFrame) -> DataFrame:
    """Build the tick records to log, each with its target file name and session."""
    trades = filter_min_size(
        _filter_logging_enabled(trade_feed, settings), col("min_trade_size")
    )
    return _to_log_records(mask_non_finite(label_side(trades)), TICKS)


def capture_quotes(quote_feed: DataFrame, settings: DataFrame) -> DataFrame:
    """Build the quote records to log, each with its target file name and session."""
    quotes = _filter_logging_enabled(quote_feed, settings).filter("log_quotes")
    return _to_log_records(flatten_text(encode_quotes(quotes), ("quote_dump",)), QUOTES)


def capture_events(settings: DataFrame) -> DataFrame:
    """Build one event record for each logger start or settings change with logging enabled."""
    sessions = session_keys(settings.filter("enable_logging"))
    return _to_log_records(flatten_text(sessions, ("event", "details")), EVENTS)


def opened_logs(settings: DataFrame) -> DataFrame:
    """List the three log files opened per settings row with logging enabled, even if left empty."""
    kinds = explode(lit([kind.name for kind in LOG_KINDS]))
    logs = session_keys(settings.filter("enable_logging")).withColumn("kind", kinds)
    return logs.select(
        build_log_name("prefix", *SESSION_KEY, "kind").alias("file_name"), "kind"
    )
