"""Rental durations between a pickup and a return timestamp.

All timestamps are wall-clock ``TIMESTAMP_NTZ`` values, so no session time
zone or daylight-saving rule ever enters the arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
MINUTE_US = 60_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(pickup, ret) -> Column:
    """Signed wall-clock time from pickup to return, in microseconds."""
    return F.timestamp_diff("MICROSECOND", _col(pickup), _col(ret))


def fractional_days(pickup, ret) -> Column:
    """Signed elapsed time as a floating-point number of days."""
    return elapsed_micros(pickup, ret) / F.lit(float(DAY_US))


def whole_days(pickup, ret) -> Column:
    """Elapsed whole 24-hour periods, truncated toward zero (47 h -> 1, -36 h -> -1)."""
    return F.timestamp_diff("DAY", _col(pickup), _col(ret))


def interval_day_part(pickup, ret) -> Column:
    """Day field of the day-to-second interval ``return - pickup``.

    Days are never folded into months, and the field carries the interval's
    sign, so it equals :func:`whole_days`.
    """
    return F.extract(F.lit("DAY"), _col(ret) - _col(pickup)).cast("long")


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def epoch_day(us) -> Column:
    """Day number (floor) of an epoch-microsecond value."""
    us = _col(us)
    return ((us - F.pmod(us, F.lit(DAY_US))) / F.lit(DAY_US)).cast("long")


def time_of_day_micros(us) -> Column:
    """Microseconds since midnight of an epoch-microsecond value."""
    return F.pmod(_col(us), F.lit(DAY_US))
