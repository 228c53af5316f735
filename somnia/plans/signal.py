"""Jobs over raw accelerometer readings and converted epochs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.operators import epochs as ep
from somnia.operators import quality
from somnia.operators import signal as sig
from somnia.tables import read_table


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accel_samples")


def convert_device_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings -> normalised, max-pooled 30 s epochs per subject (row-count epoching)."""
    return sig.convert_to_epochs(_samples(spark, folder))


def mean_pooled_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings -> normalised 30 s epochs of block means with the vector norm, the second model's input."""
    return sig.mean_pooled_epochs(_samples(spark, folder))


def full_rate_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings -> normalised 30 s epochs with all 3,000 readings, the input for any later choice of pooling."""
    return sig.full_rate_epochs(_samples(spark, folder))


def sample_epoch_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Which readings form each 3000-sample epoch: time range, files and NaN readings per epoch."""
    return sig.epoch_assignment_summary(_samples(spark, folder))


def channel_zscore_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-subject mean and sample deviation of each raw channel over all readings."""
    return sig.channel_stats(_samples(spark, folder))


def resample_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Each device file's readings on a uniform 100 Hz clock, nearest reading per tick."""
    return sig.resample_uniform(_samples(spark, folder))


def approx_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate movement-magnitude percentiles (5, 50, 95) per subject over all readings."""
    return sig.activity_quantiles(_samples(spark, folder))


def device_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated, missing and shared readings, longest gap and coverage of each device file, to check before conversion."""
    return quality.device_file_audit(_samples(spark, folder))


def pending_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects with raw device files but no converted epochs yet, with their files and readings."""
    done = read_table(spark, folder, "epoch_features").select("subject_id").distinct()
    raw = _samples(spark, folder).groupBy("subject_id").agg(
        F.countDistinct("file_name").alias("n_files"), F.count(F.lit(1)).alias("n_samples")
    )
    return raw.join(done, "subject_id", "left_anti")


def normalized_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Converted epochs with repeats dropped and times floored to the 30 s grid."""
    return ep.normalized_epochs(read_table(spark, folder, "epoch_features"))


def packed_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's whole recording as ordered records of at most 1,000 epochs, for models that read whole nights."""
    return ep.pack_sequences(read_table(spark, folder, "epoch_features"))


def magnitude_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Per epoch, the vector norm of the pooled x, y, z values and its first difference."""
    return ep.magnitude_delta(normalized_epochs(spark, folder))
