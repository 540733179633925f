"""Exact monetary arithmetic and thresholds for grading error rates."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rxsieve.schema import TOTAL_TYPE

PERCENT_TYPE = DecimalType(5, 2)

# Maximum error rate, in percent, for each grade; anything higher is a D.
GRADE_THRESHOLDS = {"A": 5, "B": 10, "C": 20}

# Maximum error rate, as a fraction, for each colour band; anything higher is red.
BAND_THRESHOLDS = {"green": 0.05, "yellow": 0.10}


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return ((F.col(amount) if isinstance(amount, str) else amount) * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * F.lit(Decimal("0.01"))).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts; null if there are none.

    Summing integer cents is as exact as summing high-precision decimals, and about twice as fast.
    """
    return from_cents(F.sum(to_cents(amount)))


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null total with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts; 0.00 if there are none."""
    return zero_if_null(total(amount))


def decimal_literal(value: float) -> Column:
    """Convert ``value`` to an exact decimal literal, so 0.15 does not become 0.1499999."""
    return F.lit(Decimal(str(value)))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, exact even for values too large for floating point."""
    return F.call_function("div", dividend, divisor)


def divide_half_up(
    dividend: Column, divisor: Column, result_type: DecimalType
) -> Column:
    """Divide counts or amounts, rounding once and half away from zero.

    A decimal quotient is already rounded, and double rounding can be off by a cent, so this uses
    integer division. Returns null if the divisor is 0 or the quotient overflows ``result_type``.
    """
    wide_type = DecimalType(28, 2)
    half_units = integer_divide(
        dividend.cast(wide_type) * (2 * 10**result_type.scale),
        F.nullif(divisor.cast(wide_type), F.lit(0)),
    )
    half_unit = Decimal(5).scaleb(-result_type.scale - 1)
    return F.round(half_units * F.lit(half_unit), result_type.scale).try_cast(
        result_type
    )


def prorate(amount: Column, part: Column, whole: Column) -> Column:
    """Scale ``amount`` by the ratio of two counts, ``part / whole``, rounding once to the cent.

    Divides first and prorates the remainder separately, since the direct product can overflow.
    """
    cents = to_cents(amount)
    wide_type = DecimalType(19, 0)
    carry = divide_half_up(
        (cents % whole).cast(wide_type) * part.cast(wide_type), whole, wide_type
    )
    return from_cents(integer_divide(cents, whole) * part + carry)


def percentage(
    part: Column, whole: Column, result_type: DecimalType = PERCENT_TYPE
) -> Column:
    """Return ``part`` as a rounded percentage of ``whole``; null if ``whole`` is 0."""
    return divide_half_up(part * 100, whole, result_type)


def _label_by_threshold(
    value: Column, thresholds: dict[str, float], default: str
) -> Column:
    cases = [
        F.when(value <= threshold, label) for label, threshold in thresholds.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def grade(error_rate_pct: Column) -> Column:
    """Map a rounded error percentage to a quality grade, A to D. A null rate gets a D."""
    return _label_by_threshold(error_rate_pct, GRADE_THRESHOLDS, "D")


def error_band(error_rate: Column) -> Column:
    """Map an unrounded error fraction to its colour band."""
    return _label_by_threshold(error_rate, BAND_THRESHOLDS, "red")
