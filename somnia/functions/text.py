"""Text parsing helpers for the study's export formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_between(c: Column | str, prefix: str, suffix: str) -> Column:
    """Text between the first ``prefix`` and the next ``suffix``; NULL when absent or empty.

    Plain ``instr`` / ``substring`` arithmetic: it runs inside generated code
    without a regular-expression engine per row.
    """
    s = _col(c)
    start = F.instr(s, prefix)
    rest = F.substring(s, start + F.lit(len(prefix)), F.lit(1 << 30))
    end = F.instr(rest, suffix)
    return F.when((start > 0) & (end > 1), F.substring(rest, F.lit(1), end - F.lit(1)))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


DAY_FIRST_PATTERN = r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}$"


def parse_day_first(c: Column | str) -> Column:
    """Parse ``dd.MM.yyyy HH:mm:ss`` (lab exports) to ``timestamp_ntz``; NULL if malformed."""
    s = strip_whitespace(c)
    return F.when(s.rlike(DAY_FIRST_PATTERN), F.to_timestamp_ntz(s, F.lit("dd.MM.yyyy HH:mm:ss")))


CLOCK_PATTERN = r"^\d{1,2}:\d{1,2}:\d{1,2}$"


def clean_clock_time(c: Column | str) -> Column:
    """Diary clock time as ``HH:mm:ss`` text, or NULL when unusable.

    A value is kept only when it has exactly two ':'; then every character
    other than digits and ':' is removed and the rest must read as a valid
    time of day.  ``~22:45:00 pm`` gives ``22:45:00``; ``23:15`` and ``n/a``
    give NULL.
    """
    s = _col(c)
    kept = F.when(F.regexp_count(s, F.lit(":")) == 2, F.regexp_replace(s, r"[^0-9:]", ""))
    parts = F.split(kept, ":")
    h, m, sec = (parts.getItem(i).cast("int") for i in range(3))
    valid = (
        kept.rlike(CLOCK_PATTERN)
        & h.between(0, 23)
        & m.between(0, 59)
        & sec.between(0, 59)
    )
    return F.when(valid, F.format_string("%02d:%02d:%02d", h, m, sec))


def date_at_clock(d: Column | str, clock: Column | str) -> Column:
    """``timestamp_ntz`` from a date and a clean ``HH:mm:ss`` clock string; NULL if either is missing."""
    return F.to_timestamp_ntz(
        F.concat(F.date_format(_col(d), "yyyy-MM-dd"), F.lit(" "), _col(clock)),
        F.lit("yyyy-MM-dd HH:mm:ss"),
    )
