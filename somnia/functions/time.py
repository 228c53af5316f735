"""Zone-less time arithmetic.

All study times are wall-clock ``timestamp_ntz`` values.  The helpers here
never consult the session time zone: they convert to and from microseconds
since the epoch with ``timestampdiff`` / ``timestampadd``, which are exact for
``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
NOON_SECONDS = 43_200


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))


def from_micros(us: Column | str) -> Column:
    """``timestamp_ntz`` from microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", _col(us), F.expr(_EPOCH))


def floor_seconds(ts: Column | str, seconds: int = 30) -> Column:
    """Floor a ``timestamp_ntz`` to a multiple of ``seconds`` (30 s epochs by default)."""
    us = to_micros(ts)
    step = seconds * MICROS_PER_SECOND
    return from_micros(us - F.pmod(us, F.lit(step)))


def floor_to_minute(ts: Column | str) -> Column:
    return floor_seconds(ts, 60)


def second_of_day(ts: Column | str) -> Column:
    """Whole seconds since midnight of the wall-clock time."""
    t = _col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def noon_date(ts: Column | str) -> Column:
    """The date that names the noon-to-noon day holding ``ts`` (date of ts - 12 h)."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(-12), _col(ts)))


def clock_offset(ts: Column | str) -> Column:
    """Seconds since the most recent noon, in [0, 86400): a common overnight clock."""
    return F.pmod(second_of_day(ts) - NOON_SECONDS, F.lit(SECONDS_PER_DAY)).cast("int")
