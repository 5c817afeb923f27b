"""As-of join: match each record to the latest state at or before its timestamp.

Records and states are unioned into one timeline and states are forward-filled, so a record never
matches more than one state. The timeline is partitioned into time blocks, and a state that has not
expired by the end of its block is replicated to the next. Blocks can therefore be processed
independently.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, struct, when

from tickloom.functions.clock import SECOND_MICROS, epoch_micros, floor_div
from tickloom.operators.frames import union_all
from tickloom.operators.slices import SlicePartitioner, latest
from tickloom.schemas import TAPE_ORDER

# Block width as a multiple of the maximum state age, so about one state in ten is replicated.
_BLOCK_WIDTH_FACTOR = 10

# States sort before records on timestamp ties, so the join includes exact matches.
_SORT_COLUMNS = ("_at", "_is_record", "source_file", "seq")


def asof_join(
    records: DataFrame,
    states: DataFrame,
    value_columns: Sequence[str],
    max_age_seconds: float,
    lookahead_seconds: Mapping[str, float],
    state_keys: DataFrame | None = None,
) -> DataFrame:
    """Join each record to its symbol's latest state as of each lookahead offset.

    Every entry of ``lookahead_seconds`` adds a struct column with the state's ``value_columns`` and
    its ``age_micros``, or null if there is no state within ``max_age_seconds``.

    ``state_keys`` is an optional cheaper DataFrame with the same timestamps, such as the unparsed
    quotes. It is only used to detect skewed blocks.
    """
    max_age = round(max_age_seconds * SECOND_MICROS)
    offsets = {
        name: round(seconds * SECOND_MICROS)
        for name, seconds in lookahead_seconds.items()
    }
    ts = col("_at")
    block_width = max(_BLOCK_WIDTH_FACTOR * max_age, SECOND_MICROS)

    def assign_block(df: DataFrame, is_record: bool) -> DataFrame:
        tagged = df.withColumns(
            {"_at": epoch_micros("utc_now"), "_is_record": lit(is_record)}
        )
        return tagged.withColumn("_block", floor_div(ts, block_width))

    # Looking ahead from a record is equivalent to shifting the states back in time.
    valid_blocks = sequence(
        floor_div(ts, block_width), floor_div(ts + max_age, block_width)
    )
    shifted_states = (
        assign_block(
            states.select(
                "symbol", *TAPE_ORDER, struct(*value_columns).alias("_state")
            ),
            False,
        )
        .withColumn("_ahead", explode(lit(sorted(set(offsets.values())))))
        .withColumn("_at", ts - col("_ahead"))
        .withColumn("_block", explode(valid_blocks))
    )
    candidates = {
        name: when(col("_ahead") == micros, struct(ts, "_state.*"))
        for name, micros in offsets.items()
    }
    tagged_records = assign_block(records, True)
    keys = assign_block(states if state_keys is None else state_keys, False)
    partitioner = SlicePartitioner(
        union_all([tagged_records, keys]), ("_block", "symbol"), _SORT_COLUMNS
    )
    timeline = partitioner.running_before(
        union_all([tagged_records, shifted_states]), latest, **candidates
    )

    def get_matched_state(name: str) -> Column:
        age = (ts - col(name)["_at"]).alias("age_micros")
        state = struct(*(col(name)[field].alias(field) for field in value_columns), age)
        return when(age <= max_age, state).alias(name)

    return timeline.filter("_is_record").select(
        *records.columns, *map(get_matched_state, offsets)
    )
