"""Exact decimal arithmetic on rates, and numeric string parsing. All rounding is half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    call_function,
    lit,
    regexp_extract,
    replace,
    rint,
    shiftleft,
    struct,
    try_divide,
    when,
)

from ratehouse.schemas import DECIMAL_18_4, DECIMAL_18_6

# The smallest magnitude that overflows decimal(18,6).
VALUE_LIMIT = 1e12

_INTEGER_PATTERN = r"(?U)\A\s*+([+-]?[0-9]++)\s*+\z"
_DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def to_decimal_scale4(number: Column) -> Column:
    """Cast to decimal(18,4), the type used by facts, marts and alerts; null on overflow."""
    return number.try_cast(DECIMAL_18_4)


def to_decimal_scale6(number: Column) -> Column:
    """Cast to decimal(18,6), the type used for published values; null on overflow or non-finite input."""
    return number.try_cast(DECIMAL_18_6)


def fits_decimal_scale6(number: Column) -> Column:
    """Return whether a double fits in decimal(18,6). False for NaN, which Spark orders above all numbers."""
    return F.abs(number) < VALUE_LIMIT


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two decimals and round to six decimal places; null on division by zero or overflow.

    Uses doubles unless the quotient is very large or near a rounding tie. Those cases fall back to slower integral
    division of decimals in units of 0.0000005; plain decimal division would round twice and could be off by one in
    the last digit.
    """
    estimate = try_divide(numerator.cast("double"), denominator.cast("double")) * 1e6
    can_use_double = (F.abs(estimate) < 1e10) & (
        F.abs(estimate - rint(estimate)) < 0.4999
    )
    fast_ratio = rint(estimate).cast("bigint") * lit(Decimal("0.000001"))
    fallback_ratio = call_function("div", numerator * 2_000_000, denominator) * lit(
        Decimal("0.0000005")
    )
    # Above twice the largest representable ratio, the integral division itself could overflow.
    return when(can_use_double, to_decimal_scale6(fast_ratio)).when(
        F.abs(estimate) < 2e6 * VALUE_LIMIT, to_decimal_scale6(fallback_ratio)
    )


def unit_change(
    value: Column, nominal: Column, prev_value: Column, prev_nominal: Column
) -> Column:
    """Return the relative change in the unit rate to six decimal places. A common denominator keeps it exact."""
    return rounded_ratio(
        value * prev_nominal - prev_value * nominal, prev_value * nominal
    )


def unit_rate(value: Column, nominal: Column) -> Column:
    """Return roubles per currency unit. Dividing two integers once ensures equal rates give identical doubles."""
    millionths = rint(value.cast("double") * 1e6)
    return try_divide(millionths, nominal * 1e6)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer without separators, ignoring surrounding whitespace; null if invalid."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("int")


def parse_decimal(text: Column) -> Column:
    """Parse a number as decimal(18,6), accepting a decimal comma or point and an optional exponent; null if invalid."""
    normalized = replace(regexp_extract(text, _DECIMAL_PATTERN, 1), lit(","), lit("."))
    # The decimal cast rejects 0e99 and takes minutes to rescale 1e-99999999, although both round to zero.
    rounds_to_zero = (text.contains("e") | text.contains("E")) & (
        F.abs(normalized.try_cast("double")) < 1e-7
    )
    return to_decimal_scale6(when(rounds_to_zero, "0").otherwise(normalized))


def to_millionths(value: Column) -> Column:
    """Convert a published value to an integer number of millionths."""
    return (value * 1_000_000).cast("bigint")


def unit_rate_sort_key(value: Column, nominal: Column) -> Column:
    """Return a struct sort key that orders positive unit rates exactly.

    Distinct fractions with denominators below 2^31 differ within 62 fractional bits, computed here by long division.
    """
    digits, dividend = [], to_millionths(value)
    for position in range(3):
        digits.append(
            call_function("div", dividend, nominal).alias(f"digit_{position}")
        )
        dividend = shiftleft(dividend % nominal, 31)
    return struct(*digits)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return an exact array sort key for a proper fraction of integers below 10^28: its first 63 decimal digits."""

    def long_division_step(acc: Column, _: Column) -> Column:
        dividend = acc["rest"] * 10**9
        digits = array_append(
            acc["digits"], call_function("div", dividend, denominator)
        )
        return struct(
            digits.alias("digits"),
            (dividend % denominator).cast("decimal(28,0)").alias("rest"),
        )

    initial = struct(
        array().cast("array<bigint>").alias("digits"),
        numerator.cast("decimal(28,0)").alias("rest"),
    )
    return aggregate(array_repeat(lit(0), 7), initial, long_division_step)["digits"]
