"""Jobs that build and split model-ready context windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somnia.functions.time import floor_to_minute
from somnia.operators import windows as win
from somnia.plans import inputs
from somnia.tables import read_table

VALIDATION_MODULUS = 10
HOLDOUT_EVERY = 5
SAMPLE_FRACTION = 0.1


def all_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Both sets of 21-epoch windows with their arrays (lazy; shared by the model jobs)."""
    return win.training_windows(read_table(spark, folder, "epoch_features"), inputs.psg_labels(spark, folder))


def labelled_windows(spark: SparkSession, folder: str) -> DataFrame:
    return all_windows(spark, folder).where(F.col("split") == win.LABELLED)


def build_training_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Converted epochs joined with lab labels, cut into 21-epoch context windows per set."""
    return all_windows(spark, folder).select(
        "subject_id", "split", "central_epoch_id", "central_epoch_ts", "label", "epoch_id"
    )


def window_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled window flattened to the model's 63 x 5 matrix (x, y, z, norm, temp)."""
    w = labelled_windows(spark, folder)
    return w.select("subject_id", "central_epoch_id", "label", win.feature_matrix(w).alias("features"))


def windows_with_both_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Lab-labelled windows whose centre minute has an actigraphy state too (``aws_sleep``)."""
    w = labelled_windows(spark, folder).withColumn("minute_ts", floor_to_minute("central_epoch_ts"))
    aws = inputs.aws_labels(spark, folder).where(F.col("aws_sleep").isNotNull())
    return w.join(aws.select("subject_id", "minute_ts", "aws_sleep"), ["subject_id", "minute_ts"])


def aws_labelled_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows chosen by lab-label presence but labelled with the actigraphy state of the centre minute."""
    return windows_with_both_labels(spark, folder).select(
        "subject_id",
        "central_epoch_id",
        "central_epoch_ts",
        F.col("aws_sleep").cast("float").alias("label"),
        F.col("label").alias("gate_label"),
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class training weights 0.5 / class share over labelled windows."""
    counts = labelled_windows(spark, folder).groupBy(F.col("label").cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # At most two rows (one per class): the total is a window over the whole tiny table.
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", share.cast("double")).withColumn("weight", 0.5 / F.col("share"))


def modulo_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled windows split by centre position mod 10: counts and sleep share per split."""
    w = labelled_windows(spark, folder)
    split = F.when(F.pmod("central_epoch_id", F.lit(VALIDATION_MODULUS)) == 0, F.lit("validation")).otherwise(
        F.lit("train")
    )
    return w.groupBy(split.alias("split")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").cast("double").alias("sleep_share")
    )


def subject_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Lab-labelled subjects in 3 contiguous cross-validation folds of sorted ids."""
    return win.subject_folds(inputs.psg_labels(spark, folder), 3)


def search_folds(spark: SparkSession, folder: str, k: int = 3, seed: int = 12345) -> DataFrame:
    """Shuffled folds of the lab-labelled subjects without the test subjects, for a model search.

    Cohorts have neighbouring ids; the shuffle spreads them over the folds.
    """
    subjects = inputs.psg_labels(spark, folder).select("subject_id").distinct()
    test = win.every_nth_subject(subjects, HOLDOUT_EVERY)
    return win.shuffled_folds(subjects.join(test, "subject_id", "left_anti"), k, seed)


def holdout_split(spark: SparkSession, folder: str, test_subjects: list[str] | None = None) -> DataFrame:
    """Per subject, whether its labelled windows are test or train, with the window count.

    The default test list is every fifth lab-labelled subject in sorted order.
    """
    if test_subjects is None:
        test = win.every_nth_subject(inputs.psg_labels(spark, folder), HOLDOUT_EVERY)
    else:
        test = spark.createDataFrame([(s,) for s in test_subjects], "subject_id string")
    w = labelled_windows(spark, folder).groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_windows"))
    flagged = w.join(test.withColumn("_test", F.lit(True)), "subject_id", "left")
    return flagged.select(
        "subject_id",
        F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")).alias("split"),
        "n_windows",
    )


def window_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 10% hash sample of labelled windows for explanation work."""
    w = labelled_windows(spark, folder)
    return win.hash_sample(w, ["subject_id", "central_epoch_id"], SAMPLE_FRACTION).select(
        "subject_id", "central_epoch_id", "label"
    )
