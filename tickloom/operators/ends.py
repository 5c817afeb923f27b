"""Find the first and last record of each group without sorting.

Records are ordered by timestamp, source file and sequence number. A min or max over that struct
would be simpler, but Spark can only aggregate structs by sorting the entire input. Within one file
and minute the sort key fits in a single integer, so a hash aggregation by ``LOG_BLOCK_KEY`` finds
the boundary records of each block, and only those few are compared as structs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    min_by,
    shiftleft,
    shiftright,
    struct,
    when,
)

from tickloom.functions.clock import micros_between

LOG_BLOCK_KEY = ("minute", "source_file", "seq_block")

# The microsecond offset within a minute uses 26 bits of a positive bigint, leaving 37 for seq.
_SEQ_BITS = 37


def with_block_position(records: DataFrame) -> DataFrame:
    """Add ``seq_block`` and ``place``, the sort key within a block. Requires ``minute``."""
    micros = micros_between("minute", "utc_now")
    seq = col("seq").cast("bigint")
    position = shiftleft(micros, _SEQ_BITS) + seq.bitwiseAND(2**_SEQ_BITS - 1)
    return records.withColumns(
        {"seq_block": shiftright(seq, _SEQ_BITS), "place": position}
    )


def _boundary_record(
    agg_fn: Callable, agg_by_fn: Callable, columns: Sequence[str], among: Column | bool
) -> Column:
    timestamp, position = (when(lit(among), col(name)) for name in ("utc_now", "place"))
    fields = (agg_by_fn(name, position).alias(name) for name in ("seq", *columns))
    record = struct(agg_fn(timestamp).alias("utc_now"), "source_file", *fields)
    return when(agg_fn(timestamp).isNotNull(), record)


def first_record(*columns: str, among: Column | bool = True) -> Column:
    """Aggregate a block to its first record's timestamp, source file, ``seq`` and ``columns``.

    Only records matching ``among`` are considered; the result is null if none match.
    """
    return _boundary_record(F.min, min_by, columns, among)


def last_record(*columns: str, among: Column | bool = True) -> Column:
    """Like ``first_record``, but for the last record in the block."""
    return _boundary_record(F.max, max_by, columns, among)
