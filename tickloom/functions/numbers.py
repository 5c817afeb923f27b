"""Expressions for parsing, formatting and summing prices and sizes."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    concat_ws,
    flatten,
    format_string,
    instr,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    rpad,
    sequence,
    substring_index,
    transform,
    translate,
    when,
)

from tickloom.functions.columns import ColumnLike, as_column

# Null marker for numeric log fields.
MISSING = "NA"

# Listed explicitly: Java matches a character class without ranges using a single table lookup.
DECIMAL_CHARACTERS = "-+.0123456789eE "


def total(amount: ColumnLike) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def finite_or_null(number: ColumnLike) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), as_column(number))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null.

    A plain cast would also accept ``1d`` and ``0x1p3``.
    """
    return finite_or_null(
        when(~text.rlike(f"[^{DECIMAL_CHARACTERS}]"), text.try_cast("double"))
    )


def plain_decimal(number: ColumnLike) -> Column:
    """Format a number as its shortest round-trip string, with no exponent or trailing ``.0``."""
    number = as_column(number)
    text = number.cast("string")
    return (
        when(text.endswith(".0"), substring_index(text, ".", 1))
        .when(text.contains("E"), _format_plain_decimal(number))
        .otherwise(text)
    )


def _shortest_digits(magnitude: Column) -> Column:
    """Return the shortest round-trip form of a positive number as ``<digits>e<exponent>``."""

    def decompose(precision: int) -> tuple[Column, Column]:
        text = format_string(f"%.{precision - 1}e", magnitude)
        digits = translate(substring_index(text, "e", 1), ".", "").cast("bigint")
        return digits, substring_index(text, "e", -1).cast("int") - (precision - 1)

    def round_trips(text: Column) -> Column:
        return text.cast("double") == magnitude

    def round_both_ways(parts: Column, num_dropped: Column) -> Column:
        """Drop trailing digits and return both rounding candidates, nearest first."""
        divisor = F.pow(10, num_dropped).cast("bigint")
        truncated = call_function("div", parts[0], divisor)
        rounds_up = 2 * (parts[0] % divisor) >= divisor
        roundings = (
            truncated + increment.cast("int") for increment in (rounds_up, ~rounds_up)
        )
        return array(
            *(concat_ws("e", digits, parts[1] + num_dropped) for digits in roundings)
        )

    def find_shortest(parts: Column) -> Column:
        candidates = transform(
            sequence(lit(17), lit(0)), lambda n: round_both_ways(parts, n)
        )
        return F.filter(flatten(candidates), round_trips)[0]

    # Distinct 15-digit decimals map to distinct normal doubles, so skip the search if the
    # 15-digit form round-trips.
    fast_path = concat_ws("e", *decompose(15))
    fallback = transform(array(array(*decompose(18))), find_shortest)[0]
    return when(
        round_trips(fast_path) & (magnitude >= sys.float_info.min), fast_path
    ).otherwise(fallback)


def _format_plain_decimal(number: Column) -> Column:
    def expand_exponent(scientific: Column) -> Column:
        digits = regexp_replace(scientific, "0*e.*", "")
        point_pos = (
            instr(scientific, "e")
            - 1
            + substring_index(scientific, "e", -1).cast("int")
        )
        return (
            when(
                point_pos <= 0, concat(lit("0."), repeat(lit("0"), -point_pos), digits)
            )
            .when(point_pos >= length(digits), rpad(digits, point_pos, "0"))
            .otherwise(overlay(digits, lit("."), point_pos + 1, 0))
        )

    sign = when(number < 0, "-").otherwise("")
    # Bind the large expression through a one-element array to avoid repeating it at every use.
    return concat(
        sign, transform(array(_shortest_digits(F.abs(number))), expand_exponent)[0]
    )
