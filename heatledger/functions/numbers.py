"""Arithmetic on doubles (used in reports) and decimals (used in the store).

Reports compare unrounded doubles and round the exact binary value for display, so 2.0035 is shown
as 2.003. The store rounds the decimal representation before comparing, so it holds 2.004.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatledger.schemas import STORED_NUMBER

# Doubles are split at these powers of two into parts of at most 26 significant bits.
SUM_UNITS = (2.0**26, 1.0, 2.0**-26)


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def round_measurement(value: Column, places: int = 3) -> Column:
    """Round the exact binary value of a double, ties to even.

    Scaling by a power of ten can introduce a false tie. The scaling error, recovered exactly from
    the value's high and low bits, determines which way to round in that case.
    """
    scale = 10.0**places
    scaled = value * scale
    high_part = value.cast("float").cast("double")
    error = (high_part * scale - scaled) + (value - high_part) * scale
    correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) / 2
    ).otherwise(0.0)
    return F.when(
        F.abs(scaled) < 2.0**53, F.rint(scaled + correction) / scale
    ).otherwise(value)


def split_for_exact_sum(value: Column) -> list[Column]:
    """Split a double into parts that can each be summed in any order without rounding error.

    Sums are exact for up to 2^27 values between 2^-27 and 2^52 in magnitude, and still far more
    precise than a double beyond those bounds. Adding and subtracting a constant whose least
    significant bit equals one unit rounds the value to a multiple of that unit.
    """
    shifts = [1.5 * 2**52 * unit for unit in SUM_UNITS]
    rounded = [(value + shift) - shift for shift in shifts]
    return [
        rounded[0],
        *(fine - coarse for coarse, fine in zip(rounded, [*rounded[1:], value])),
    ]


def compensated_sum(partial_sums: Column) -> Column:
    """Add up an array containing the sum of each ``split_for_exact_sum`` part.

    Uses compensated summation so that the result is rounded only once.
    """
    total, compensation = partial_sums[0], F.lit(0.0)
    for part in (partial_sums[index + 1] for index in range(len(SUM_UNITS))):
        previous, total = total, total + part
        compensation = compensation + ((previous - total) + part)
    return F.nanvl(total + compensation, total)


def to_stored(value: Column) -> Column:
    """Convert a double to the store's decimal type, returning null on overflow.

    Rounds the decimal representation, ties away from zero.
    """
    thousandths = _round_to_thousandths(value).cast("bigint").cast("decimal(7,0)")
    return F.when(
        fits_stored_decimal(value), (thousandths * Decimal("0.001")).cast(STORED_NUMBER)
    )


def fits_stored_decimal(value: Column) -> Column:
    """Check whether a double's magnitude stays below 10000 when rounded as in ``to_stored``."""
    return F.abs(value) < 9999.9995


def round_as_written(value: Column) -> Column:
    """Round like ``to_stored``, but return a double so that large values do not overflow."""
    return F.when(F.abs(value) < 1e12, _round_to_thousandths(value) / 1000).otherwise(
        value
    )


def _round_to_thousandths(value: Column) -> Column:
    """Return the value as a whole number of thousandths, rounding ties away from zero.

    The decimal representation is a tie exactly when the value equals the double nearest to that
    midpoint. A division detects this without the cost of formatting the number as a string.
    """
    lower = F.rint(F.abs(value) * 1000 - 0.5)
    return F.signum(value) * (
        lower + (F.abs(value) >= (lower + 0.5) / 1000).cast("int")
    )


def stored_sum(value: Column | str) -> Column:
    """Sum stored decimals exactly, using the widest type that Spark aggregates as an integer."""
    column = F.col(value) if isinstance(value, str) else value
    return F.sum(column.cast("decimal(8,3)")).cast("decimal(20,3)")


def exact_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide as decimals and round once, ties away from zero. Returns null on division by zero."""
    return F.round(F.try_divide(numerator.cast("decimal(21,4)"), denominator), places)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded exactly to two decimal places."""
    return exact_ratio(part * 100, total, 2).cast("decimal(5,2)")


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
