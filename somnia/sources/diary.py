"""Sleep diaries: sheets of nights and naps turned into lights-off / lights-on intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnia.functions.text import clean_clock_time, date_at_clock

NAP_SHEET = "naps"
SINGLE_DATE_SHEET = "single_date"


def subject_from_participant(c) -> F.Column:
    """Participant numbers are trimmed and upper-cased to match subject ids."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def _cleaned(diary: DataFrame) -> DataFrame:
    return diary.distinct().select(
        "sheet",
        subject_from_participant("participant_no").alias("subject_id"),
        "date_gotosleep",
        "date_finalawake",
        "gotosleep",
        "finalawake",
        clean_clock_time("gotosleep").alias("off_clock"),
        clean_clock_time("finalawake").alias("on_clock"),
    )


def sleep_diary_intervals(diary: DataFrame) -> DataFrame:
    """Clean lights-off / lights-on intervals per subject from every diary sheet.

    Dated sheets and naps carry a date for both ends.  The ``single_date``
    sheet has one diary date: lights-on is the next day, and lights-off is the
    diary date when its hour is above 12, else the next day.  Rows whose times
    fail cleaning or that miss a date are dropped.  Intervals that do not move forward are kept
    (they hold no epoch); rows that differ only in formatting collapse to one
    interval per subject, lights-off and kind.
    """
    c = _cleaned(diary).where(F.col("off_clock").isNotNull() & F.col("on_clock").isNotNull())
    single = F.col("sheet") == SINGLE_DATE_SHEET
    off_hour = F.substring("off_clock", 1, 2).cast("int")
    off_date = F.when(
        single,
        F.when(off_hour > 12, F.col("date_gotosleep")).otherwise(F.date_add("date_gotosleep", 1)),
    ).otherwise(F.col("date_gotosleep"))
    on_date = F.when(single, F.date_add("date_gotosleep", 1)).otherwise(F.col("date_finalawake"))
    out = c.select(
        "subject_id",
        "sheet",
        date_at_clock(off_date, "off_clock").alias("lights_off"),
        date_at_clock(on_date, "on_clock").alias("lights_on"),
        (F.col("sheet") == NAP_SHEET).alias("is_nap"),
    ).where(F.col("lights_off").isNotNull() & F.col("lights_on").isNotNull())
    best = out.groupBy("subject_id", "lights_off", "is_nap").agg(
        F.min(F.struct("sheet", "lights_on")).alias("k")
    )
    return best.select(
        "subject_id", F.col("k.sheet").alias("sheet"), "lights_off", F.col("k.lights_on").alias("lights_on"), "is_nap"
    )


def diary_nights(diary: DataFrame) -> DataFrame:
    """Night intervals only (naps removed), de-duplicated per subject and lights-off/-on."""
    return (
        sleep_diary_intervals(diary)
        .where(~F.col("is_nap"))
        .select("subject_id", "lights_off", "lights_on")
        .distinct()
    )


def diary_quality_report(diary: DataFrame) -> DataFrame:
    """Per sheet: all rows, repeated rows, and of distinct rows those missing a
    time, carrying an unusable time (or no date to go with it), or kept."""
    totals = diary.groupBy("sheet").agg(F.count(F.lit(1)).alias("n_rows"))
    c = _cleaned(diary)
    missing = (
        F.col("gotosleep").isNull()
        | F.col("finalawake").isNull()
        | (F.trim("gotosleep") == "")
        | (F.trim("finalawake") == "")
    )
    dated = F.col("date_gotosleep").isNotNull() & ((F.col("sheet") == SINGLE_DATE_SHEET) | F.col("date_finalawake").isNotNull())
    kept = F.col("off_clock").isNotNull() & F.col("on_clock").isNotNull() & dated
    per = c.groupBy("sheet").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(~missing & ~kept).alias("n_bad_time"),
        F.count_if(~missing & kept).alias("n_kept"),
    )
    return totals.join(per, "sheet").select(
        "sheet",
        "n_rows",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
        "n_missing",
        "n_bad_time",
        "n_kept",
    )
