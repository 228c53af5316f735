"""The study model's prediction files: ordinary and out-of-fold scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnia.functions.labels import DEFAULT_THRESHOLD, binary_prediction

CV_FILE_PREFIX = "model_excl_"


def is_cv_file(c="file_name") -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.startswith(CV_FILE_PREFIX)


def binary_predictions(preds: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every prediction row with its strict-threshold 0/1 prediction."""
    return preds.select(
        "file_name", "subject_id", "epoch_ts", "score", binary_prediction("score", threshold).alias("pred")
    )


def current_predictions(preds: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One current score per subject and epoch.

    An out-of-fold row beats an ordinary one; between rows of the same kind
    the larger score wins, then the smaller file name.  The rule is a pure
    maximum over a set, so merging files in any order or any number of times
    gives the same result.  Rows from the same epoch are combined with a
    partial (map-side) aggregate before the shuffle.
    """
    ranked = preds.select(
        "subject_id",
        "epoch_ts",
        F.struct(
            (~is_cv_file()).alias("ordinary"),
            (-F.col("score")).alias("neg_score"),
            F.col("file_name"),
        ).alias("k"),
    )
    best = ranked.groupBy("subject_id", "epoch_ts").agg(F.min("k").alias("k"))
    return best.select(
        "subject_id",
        "epoch_ts",
        (-F.col("k.neg_score")).alias("score"),
        binary_prediction(-F.col("k.neg_score"), threshold).alias("pred"),
        (~F.col("k.ordinary")).alias("is_cv"),
        F.col("k.file_name").alias("file_name"),
    )


def prediction_overlap(preds: DataFrame) -> DataFrame:
    """Epochs scored both by an ordinary and by an out-of-fold file."""
    cv = is_cv_file()
    return (
        preds.groupBy("subject_id", "epoch_ts")
        .agg(
            F.min(F.when(~cv, F.col("file_name"))).alias("ordinary_file"),
            F.min(F.when(cv, F.col("file_name"))).alias("cv_file"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("ordinary_file").isNotNull() & F.col("cv_file").isNotNull())
    )
