"""Parsers of the external scorers: lab stages, actigraphy minutes, baseline scores, lab markers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnia.functions.labels import (
    KNOWN_STAGES,
    UNSCORABLE_STAGES,
    interval_status_code,
    stage_state,
)
from somnia.functions.text import parse_day_first, strip_whitespace, text_between
from somnia.functions.time import floor_seconds, from_micros, to_micros

PSG_PREFIX, PSG_SUFFIX = "LAB_", "_PSG"
MARKER_PREFIX, MARKER_SUFFIX = "LAB_", "_markers.txt"
AWS_PREFIX, AWS_SUFFIX = "mesa-sleep-", "_Date_time.csv"
BASELINE_PREFIX, BASELINE_SUFFIX = "biobank_", ".csv"


def stage_lines(lines: DataFrame) -> DataFrame:
    """Data lines of lab stage files split into subject, time and stage text.

    Line 1 of each file is a free-text header and is skipped.  The time is the
    text before the first ',' (``dd.MM.yyyy HH:mm:ss``), the stage the text
    after the first ';' with surrounding white space removed.
    """
    return lines.where(F.col("line_no") > 1).select(
        text_between("file_name", PSG_PREFIX, PSG_SUFFIX).alias("subject_id"),
        "file_name",
        "line_no",
        parse_day_first(F.substring_index("line", ",", 1)).alias("epoch_ts"),
        strip_whitespace(
            F.substring("line", F.instr(F.col("line"), ";") + 1, 1 << 30)
        ).alias("stage"),
    )


def parse_psg_stages(lines: DataFrame) -> DataFrame:
    """One 0/1 lab sleep label per subject and 30 s epoch.

    Unscorable epochs (A, Artefact) are dropped, Wake gives 0 and N1-N3, REM
    give 1.  Any other stage stops the job with an error naming the value.
    When a subject has one time twice, the line with the larger line_no wins.
    """
    parsed = stage_lines(lines)
    known = F.col("stage").isin(*KNOWN_STAGES)
    checked = parsed.where(
        F.when(known, ~F.col("stage").isin(*UNSCORABLE_STAGES)).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("unknown sleep stage '"),
                    F.coalesce(F.col("stage"), F.lit("NULL")),
                    F.lit("' in "),
                    F.col("file_name"),
                    F.lit(" line "),
                    F.col("line_no").cast("string"),
                )
            ).cast("boolean")
        )
    )
    return (
        checked.groupBy("subject_id", "epoch_ts")
        .agg(F.max_by(stage_state(F.col("stage")), F.col("line_no")).alias("psg_sleep"))
        .select("subject_id", "epoch_ts", F.col("psg_sleep").cast("int"))
    )


def unscorable_share(lines: DataFrame) -> DataFrame:
    """Per subject: data lines, unscorable (A / Artefact) lines and their percentage."""
    parsed = stage_lines(lines)
    return parsed.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_psg_lines"),
        F.count_if(F.col("stage").isin(*UNSCORABLE_STAGES)).alias("n_unscorable"),
    ).withColumn("artefact_pct", 100.0 * F.col("n_unscorable") / F.col("n_psg_lines"))


def unknown_stages(lines: DataFrame) -> DataFrame:
    """Stage values outside the known set, with counts: the report behind a failed parse."""
    parsed = stage_lines(lines)
    return (
        parsed.where(~F.coalesce(F.col("stage").isin(*KNOWN_STAGES), F.lit(False)))
        .groupBy("stage")
        .agg(F.count(F.lit(1)).alias("n"), F.min("file_name").alias("first_file"))
    )


def parse_aws_labels(minutes: DataFrame) -> DataFrame:
    """Actigraphy sleep state and interval status per subject and minute.

    The export records 1 = wake, so ``aws_sleep = 1 - sleep_wake``; values
    other than 0 and 1 become NULL.  Interval status ACTIVE and REST give 0,
    REST-S gives 1, anything else NULL.  Repeated rows count once.
    """
    sw = F.col("sleep_wake")
    rows = minutes.select(
        text_between("file_name", AWS_PREFIX, AWS_SUFFIX).alias("subject_id"),
        F.col("date_time").alias("minute_ts"),
        F.when(sw.isin(0, 1), F.lit(1) - sw).cast("int").alias("aws_sleep"),
        interval_status_code(F.col("interval_status")).alias("aws_interval_status"),
    )
    # Rows equal in file and minute are copies, so one row per key is exact.
    return rows.dropDuplicates(["subject_id", "minute_ts"])


# Baseline time text: a 26-character wall-clock time, then an optional signed +hhmm offset
# and a zone name, e.g. "2022-05-24 19:14:24.933000+0100 [Europe/London]".
BASELINE_WALL = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}"
BASELINE_OFFSET = r"^[+-]\d{4}$"
WALL_LENGTH = 26


def baseline_times(scores: DataFrame) -> DataFrame:
    """Baseline rows with subject, wall-clock time, UTC time and the 0/1 score."""
    wall = F.to_timestamp_ntz(F.substring("time", 1, WALL_LENGTH), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    offset = F.substring("time", WALL_LENGTH + 1, 5)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.substring(offset, 2, 2).cast("int")
    mm = F.substring(offset, 4, 2).cast("int")
    offset_s = F.when(offset.rlike(BASELINE_OFFSET), sign * (hh * 3600 + mm * 60))
    return scores.where(F.col("time").rlike(BASELINE_WALL)).select(
        text_between("file_name", BASELINE_PREFIX, BASELINE_SUFFIX).alias("subject_id"),
        wall.alias("wall_ts"),
        from_micros(to_micros(wall) - F.coalesce(offset_s, F.lit(0)).cast("long") * 1_000_000).alias(
            "utc_ts"
        ),
        F.col("sleep").cast("int").alias("biobank_sleep"),
    )


def baseline_subjects(scores: DataFrame) -> DataFrame:
    """Subjects with any third-party score row."""
    return scores.select(text_between("file_name", BASELINE_PREFIX, BASELINE_SUFFIX).alias("subject_id")).distinct()


def unparsed_baseline_times(scores: DataFrame) -> DataFrame:
    """Per file: rows, rows whose time text can't be read and so have no place on the grid, and one such text."""
    bad = ~F.coalesce(F.col("time").rlike(BASELINE_WALL), F.lit(False))
    return scores.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(bad).alias("n_unparsed"), F.min(F.when(bad, F.col("time"))).alias("example")
    )


def parse_baseline(scores: DataFrame, zone: str = "wall") -> DataFrame:
    """Third-party scores on the 30 s grid, one per subject and epoch.

    ``zone='wall'`` keeps the local wall clock (zone offset ignored); ``'utc'``
    subtracts each row's signed offset first.  When two rows of a subject fall
    in one epoch the earlier original time wins.
    """
    if zone not in ("wall", "utc"):
        raise ValueError("zone must be 'wall' or 'utc'")
    t = baseline_times(scores)
    ts = F.col("wall_ts") if zone == "wall" else F.col("utc_ts")
    name = "epoch_ts" if zone == "wall" else "epoch_ts_utc"
    return (
        t.withColumn(name, floor_seconds(ts, 30))
        .groupBy("subject_id", name)
        .agg(F.min_by("biobank_sleep", ts).alias("biobank_sleep"))
    )


def light_marker_durations(lines: DataFrame) -> DataFrame:
    """Per lab event file: the last Lights Off and last Lights On (by line) and hours between."""
    ts = parse_day_first(F.substring_index("line", ",", 1))
    off = F.col("line").contains("Lights Off")
    on = F.col("line").contains("Lights On")
    tagged = lines.select(
        text_between("file_name", MARKER_PREFIX, MARKER_SUFFIX).alias("subject_id"),
        "line_no",
        F.when(off, ts).alias("off_ts"),
        F.when(on, ts).alias("on_ts"),
        off.alias("is_off"),
        on.alias("is_on"),
    )
    agg = tagged.groupBy("subject_id").agg(
        F.max_by("off_ts", F.when(F.col("is_off"), F.col("line_no"))).alias("lights_off"),
        F.max_by("on_ts", F.when(F.col("is_on"), F.col("line_no"))).alias("lights_on"),
    )
    return agg.withColumn(
        "hours",
        F.timestamp_diff("SECOND", F.col("lights_off"), F.col("lights_on")).cast("double") / 3600.0,
    )
