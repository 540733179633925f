"""Date and timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def dispensing_month() -> Column:
    """Truncate the dispensing date to the first day of its month, as ``month_start``."""
    return F.trunc("dispensing_date", "month").alias("month_start")


def month_index(date: Column | str) -> Column:
    """Convert ``date`` to a month index, where consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_index_to_date(index: Column) -> Column:
    """Convert a :func:`month_index` value to the first day of that month."""
    return F.make_date(
        F.floor(index / 12).cast("int"), F.pmod(index, F.lit(12)) + 1, F.lit(1)
    )


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """Return the date dimension columns used to slice reports."""
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "month_start": F.trunc(date, "month"),
    }


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Floor ``timestamp`` to the start of its UTC tumbling window of length ``period_micros``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)))
