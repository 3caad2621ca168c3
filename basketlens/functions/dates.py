"""Date arithmetic with the floor semantics of elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start, end) -> Column:
    """Whole days from ``start`` to ``end``, elapsed time floored.

    12:50 on one day to midnight two days later is 1 day; six hours backwards
    is -1.  ``datediff`` counts calendar boundaries instead and would give 2.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def days_to_weeks(days) -> Column:
    """Whole days divided by 7, the fraction kept."""
    return _col(days).cast("double") / F.lit(7.0)


def ts_literal(value: str) -> Column:
    """A timestamp without time zone from text such as '2024-12-11 00:00:00'."""
    return F.lit(value).cast("timestamp_ntz")
