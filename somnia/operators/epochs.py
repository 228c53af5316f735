"""Converted epoch tables: de-duplication, grid alignment and per-epoch magnitudes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnia.functions.time import floor_seconds
from somnia.operators.ordered import day_bucket, sequence_context

ARRAY_COLUMNS = ("x", "y", "z", "temp")
EPOCHS_PER_RECORD = 1000


def distinct_epochs(epochs: DataFrame) -> DataFrame:
    """Repeated (subject, epoch_ts) rows counted once (such rows are copies)."""
    return epochs.dropDuplicates(["subject_id", "epoch_ts"])


def normalized_epochs(epochs: DataFrame) -> DataFrame:
    """One epoch per subject and 30 s grid time; the earlier original time wins a clash."""
    e = distinct_epochs(epochs).withColumn("_floor", floor_seconds("epoch_ts", 30))
    best = e.groupBy("subject_id", "_floor").agg(
        F.min_by(F.struct("epoch_ts", *ARRAY_COLUMNS), F.col("epoch_ts")).alias("e")
    )
    return best.select(
        "subject_id",
        F.col("_floor").alias("epoch_ts"),
        F.col("e.epoch_ts").alias("raw_epoch_ts"),
        *[F.col(f"e.{c}").alias(c) for c in ARRAY_COLUMNS],
    )


def magnitude_delta(epochs: DataFrame) -> DataFrame:
    """Element-wise vector norm of pooled x, y, z and its first difference (first element 0)."""
    norm = F.transform(
        F.arrays_zip("x", "y", "z"),
        lambda s: F.sqrt(s["x"] * s["x"] + s["y"] * s["y"] + s["z"] * s["z"]),
    )
    e = epochs.withColumn("norm", norm)
    delta = F.transform(
        "norm", lambda v, i: F.when(i == 0, F.lit(0.0)).otherwise(v - F.col("norm")[i - 1])
    )
    return e.select("subject_id", "epoch_ts", "norm", delta.alias("delta"))


def pack_sequences(epochs: DataFrame, size: int = EPOCHS_PER_RECORD) -> DataFrame:
    """Each subject's epochs in time order, packed into numbered records of at most ``size``.

    A record holds lists of equal length: the epochs' numbers, times and
    arrays.  Time gaps don't start a new record.  Epochs are numbered day by
    day, so no task orders a whole recording and no row exceeds ``size`` epochs.
    """
    columns = ["epoch_ts", *ARRAY_COLUMNS]
    days = distinct_epochs(epochs).select("subject_id", *columns, day_bucket("epoch_ts").alias("_day"))
    numbered = sequence_context(days, ["subject_id"], ["epoch_ts"], "_day", position="epoch_id")
    record = F.floor(F.col("epoch_id") / size).cast("long")
    packed = numbered.groupBy("subject_id", record.alias("record")).agg(F.array_sort(F.collect_list(F.struct("epoch_id", *columns))).alias("e"))
    return packed.select("subject_id", "record", *[F.col("e")[c].alias(c) for c in ("epoch_id", *columns)])


def unpack_sequences(records: DataFrame) -> DataFrame:
    """One row for each epoch of packed records."""
    columns = ["epoch_id", "epoch_ts", *ARRAY_COLUMNS]
    return records.select("subject_id", F.explode(F.arrays_zip(*columns)).alias("e")).select("subject_id", *[F.col("e")[c].alias(c) for c in columns])
