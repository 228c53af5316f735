"""Data-quality reports over keyed source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnia.functions.time import MICROS_PER_SECOND, to_micros
from somnia.operators.ordered import reading_bucket, spread

READINGS_PER_SECOND = 100


def duplicate_key_report(rows: DataFrame, keys: Sequence[str], source: str) -> DataFrame:
    """One row for ``source``: rows, distinct keys, keys held by more than one row and the extra rows.

    The per-key counts are a partial-then-final aggregate on the key, and the
    summary a global aggregate of one row, so nothing is collected per key.
    """
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_keys"),
        F.count_if(F.col("_n") > 1).cast("long").alias("n_duplicated_keys"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).cast("long").alias("n_extra_rows"),
    ).select(F.lit(source).alias("source"), "*")


def device_file_audit(samples: DataFrame) -> DataFrame:
    """Repeated, missing and shared readings, longest gap and coverage of each raw device file.

    Rows of a file with the same time are one reading.  Readings are shuffled
    once, by subject and ten minutes, where repeats, readings shared with the
    subject's other files and gaps all show; these parts of a file are then
    joined up from one row each.
    """
    missing = F.isnan("x") | F.isnan("y") | F.isnan("z")
    rows = samples.select("subject_id", reading_bucket("time").alias("part"), "file_name", "time", missing.alias("missing"))
    readings = spread(rows, "subject_id", "part").groupBy("subject_id", "part", "time", "file_name").agg(F.count(F.lit(1)).alias("n"), F.bool_or("missing").alias("missing"))
    files = F.count(F.lit(1)).over(Window.partitionBy("subject_id", "part", "time"))
    at = to_micros("time")
    gap = at - F.lag(at).over(Window.partitionBy("subject_id", "part", "file_name").orderBy("time"))
    parts = readings.withColumns({"files": files, "gap": gap}).groupBy("subject_id", "file_name", "part").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if("missing").alias("n_missing"),
        F.count_if(F.col("files") > 1).alias("n_shared"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max("gap").alias("gap"),
    )
    before = F.lag("last_time").over(Window.partitionBy("subject_id", "file_name").orderBy("part"))
    joined = parts.withColumn("gap", F.greatest("gap", to_micros("first_time") - to_micros(before)))
    totals = joined.groupBy("subject_id", "file_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_missing").alias("n_missing"),
        F.sum("n_shared").alias("n_shared"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("gap"),
    )
    seconds = (to_micros("last_time") - to_micros("first_time")) / MICROS_PER_SECOND
    return totals.select(
        "subject_id",
        "file_name",
        "n_rows",
        (F.col("n_rows") - F.col("n_readings")).alias("n_repeated"),
        "n_missing",
        "n_shared",
        "first_time",
        "last_time",
        (F.col("gap") / MICROS_PER_SECOND).alias("longest_gap_seconds"),
        (100.0 * F.col("n_readings") / (READINGS_PER_SECOND * seconds + 1)).alias("coverage_pct"),
    )
