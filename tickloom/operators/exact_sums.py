"""Order-independent summation of doubles.

When a sum determines a bar number or breaks a tie, its last bit matters, and with ordinary addition
that bit depends on the partitioning. Each value is therefore split into fixed-width binary digits
(*limbs*), which are summed as integers. The total is rounded once, as in ``math.fsum``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, when, zeroifnull

from tickloom.functions.numbers import finite_or_null

# More than 500 billion limbs of this width can be summed without overflowing a bigint.
_LIMB_BITS = 24
_MANTISSA_BITS, _LEAST_EXPONENT = 53, -1074


class ExactSum:
    """Limb representation of a column. Scans it once to find how many limbs keep full precision."""

    def __init__(self, df: DataFrame, column: str):
        self._column = column
        magnitude = F.abs(finite_or_null(column))
        min_fractional, max_magnitude = df.agg(
            F.min(when(magnitude != rint(magnitude), magnitude)), F.max(magnitude)
        ).first()
        min_exponent = (
            max(math.frexp(min_fractional)[1] - _MANTISSA_BITS, _LEAST_EXPONENT)
            if min_fractional
            else 0
        )
        max_exponent = math.frexp(max_magnitude or 1)[1] - 1
        positions = range(
            max_exponent // _LIMB_BITS, min_exponent // _LIMB_BITS - 1, -1
        )
        self._weights = [
            2.0 ** max(position * _LIMB_BITS, _LEAST_EXPONENT) for position in positions
        ]
        self.limbs = [f"_limb_{i}" for i in range(len(positions))]

    def split(self, df: DataFrame) -> DataFrame:
        """Add the ``limbs`` columns for each value, which can then be summed in any order."""
        df = df.withColumn("_rest", col(self._column))
        for limb, weight in zip(self.limbs, self._weights):
            digit = (col("_rest") / weight).cast("bigint")
            df = df.withColumns({limb: digit, "_rest": col("_rest") - digit * weight})
        return df.drop("_rest")

    def rounded(
        self, df: DataFrame, name: str, limbs: Sequence[str] | None = None
    ) -> DataFrame:
        """Combine the summed limbs into the double column ``name``. Null limbs count as 0."""
        total, compensation = col(name), col("_lost")
        df = df.withColumns({name: lit(0.0), "_lost": lit(0.0)})
        for limb, weight in zip(limbs or self.limbs, self._weights, strict=True):
            term = zeroifnull(limb) * weight
            # Knuth's two-sum recovers the exact rounding error of each addition.
            rounded_term = (total + term) - total
            error = (total - ((total + term) - rounded_term)) + (term - rounded_term)
            df = df.withColumns({name: total + term, "_lost": compensation + error})
        return df.withColumn(name, total + compensation).drop("_lost")
