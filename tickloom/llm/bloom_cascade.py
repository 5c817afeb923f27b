"""Exact membership within a known universe using a Bloom filter cascade (Larisch et al., 2017).

The first filter contains the member keys. The second contains the first filter's false positives
(non-members), the third contains the second's false positives (members), and so on until a filter
has none. Spark aggregates the bits, and a lookup is a column expression that needs no join.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    col,
    collect_list,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    sort_array,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from tickloom.runtime import ScratchTables

# The filters are embedded in the query plan. This limit fits about three million member keys.
MAX_BYTES = 8 << 20

_MIN_HASHES = 6


class BloomFilter(NamedTuple):
    level: int
    hashes: int
    bits: int
    words: Column | None = None

    def positions(self, key: Column) -> Column:
        seeds = (lit(self.level << 8 | hash_index) for hash_index in range(self.hashes))
        return array(*(pmod(xxhash64(seed, key), lit(self.bits)) for seed in seeds))

    def passes(self, key: Column) -> Column:
        def is_set(position: Column) -> Column:
            return getbit(self.words[shiftright(position, 6)], position % 64) == 1

        return forall(self.positions(key), is_set)


def _create_empty_filter(
    level: int, num_included: int, num_excluded: int
) -> BloomFilter:
    """Create an empty filter sized to yield fewer false positives than it has included keys."""
    num_hashes = max(
        _MIN_HASHES, math.ceil(math.log2(max(num_excluded, 1) / num_included))
    )
    return BloomFilter(
        level, num_hashes, 64 * math.ceil(num_included * num_hashes / math.log(2) / 64)
    )


def _populate_filter(empty_filter: BloomFilter, keys_df: DataFrame) -> BloomFilter:
    set_bits_df = keys_df.select(
        explode(empty_filter.positions(col("key"))).alias("at")
    ).selectExpr("shiftright(at, 6) AS id", "shiftleft(1L, int(at % 64)) AS word")
    zero_words_df = keys_df.sparkSession.range(empty_filter.bits // 64).withColumn(
        "word", lit(0)
    )
    words_df = (
        set_bits_df.union(zero_words_df).groupBy("id").agg(bit_or("word").alias("word"))
    )
    ordered_words = sort_array(collect_list(struct("id", "word")))["word"]
    # Embed the words in the plan as one string literal; Spark constant-folds it back to an array.
    (words_json,) = words_df.agg(to_json(ordered_words)).first()
    return empty_filter._replace(
        words=split(lit(words_json.strip("[]")), ",").cast("array<long>")
    )


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
) -> list[BloomFilter] | None:
    """Build filters that separate ``key`` values in ``members_df`` from the rest of ``universe_df``.

    Returns None if the filters would exceed ``max_bytes``. Null keys are ignored.
    """
    cascade: list[BloomFilter] = []
    with ScratchTables() as scratch:
        included_df = scratch.store(members_df.select("key").dropna().distinct())
        excluded_df = universe_df.select("key").dropna()
        (num_excluded,) = excluded_df.agg(approx_count_distinct("key")).first()
        while num_included := included_df.count():
            empty_filter = _create_empty_filter(
                len(cascade), num_included, num_excluded
            )
            if sum(bloom.bits for bloom in [*cascade, empty_filter]) > 8 * max_bytes:
                return None
            cascade.append(_populate_filter(empty_filter, included_df))
            false_positives_df = excluded_df.filter(cascade[-1].passes(col("key")))
            if len(cascade) == 1:
                false_positives_df = false_positives_df.distinct().exceptAll(
                    included_df
                )
            included_df, excluded_df, num_excluded = (
                scratch.store(false_positives_df),
                included_df,
                num_included,
            )
    return cascade


def cascade_contains(cascade: list[BloomFilter], key: Column) -> Column:
    """Check whether a key from the universe is a member.

    A key is a member if it passes an odd number of consecutive filters, starting from the first.
    """
    is_member = lit(len(cascade) % 2 == 1)
    for bloom in reversed(cascade):
        is_member = when(bloom.passes(key), is_member).otherwise(bloom.level % 2 == 1)
    return is_member
