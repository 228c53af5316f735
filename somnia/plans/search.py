"""Search over the classifier's input: how long a window, and how finely pooled the signal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.operators import ml
from somnia.operators import signal as sig
from somnia.operators.joins import bounded_broadcast
from somnia.operators.ordered import sequence_context
from somnia.operators.windows import context_windows, feature_matrix
from somnia.plans import inputs
from somnia.plans.windows import search_folds
from somnia.session import materialize, scratch_path
from somnia.sinks import append_log, new_run_id
from somnia.tables import read_table

WINDOW_SIZES = (3, 11, 21)
POOL_SIZES = (100, 1000)

#: Kernel widths of the study's convolutional network; each layer takes every second step.
NETWORK_KERNELS = (8, 5, 3)

EPOCHS_PER_DAY = 2880
CHANNELS = tuple(sig.EPOCH_CHANNELS.values())
SCORE_FIELDS = "window_size int, pool_size int, fold int, f1_macro double"


def fits_network(window_size: int, pool_size: int) -> bool:
    """Whether the network's layers leave at least one step of a window."""
    steps = sig.ROWS_PER_EPOCH * window_size // pool_size
    for kernel in NETWORK_KERNELS:
        steps = 1 + (steps - kernel) // 2
        if steps <= 0:
            return False
    return True


def labelled_pooled_epochs(samples: DataFrame, labels: DataFrame, folds: DataFrame, pool_size: int) -> DataFrame:
    """Pooled epochs of the folds' subjects that have a label, numbered per subject in time order."""
    raw = samples.join(bounded_broadcast(folds), "subject_id", "left_semi")
    epochs = sig.pool_epochs(sig.full_rate_epochs(raw), pool_size)
    known = labels.select("subject_id", "epoch_ts", F.col("psg_sleep").cast("int").alias("label"))
    rows = epochs.join(known, ["subject_id", "epoch_ts"]).withColumn("_day", F.floor(F.col("epoch_id") / EPOCHS_PER_DAY))
    numbered = sequence_context(rows, ["subject_id"], ["epoch_id"], "_day", position="position").drop("_day")
    return numbered.join(bounded_broadcast(folds), "subject_id")


def _windows(epochs: DataFrame, window_size: int) -> DataFrame:
    """Feature vectors of all runs of ``window_size`` labelled epochs, with the centre's label and the fold."""
    found = context_windows(epochs, ["subject_id", "fold"], "position", ["label", *CHANNELS], window_size)
    arrays = found.select("fold", F.col("w")[window_size // 2]["label"].alias("label"), *[F.col("w")[c].alias(c) for c in CHANNELS])
    return arrays.select("fold", "label", array_to_vector(feature_matrix(arrays, fill_missing=True)).alias("features"))


def _fold_score(rows: DataFrame, fold: int) -> float | None:
    """Macro F1 on one fold of a classifier fitted on the others; a single class to train on is the prediction."""
    train, test = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
    classes = [r["label"] for r in train.select("label").distinct().collect()]
    return ml.macro_f1(test.withColumn("pred", F.lit(classes[0])) if len(classes) == 1 else ml.score(ml.fit_classifier(train), test))


def search_inputs(epochs: DataFrame, pooled_by: int, window_sizes: Sequence[int], pool_sizes: Sequence[int]) -> tuple[DataFrame, DataFrame]:
    """Every setting with its status and mean score, and the score of every fold.

    epochs: those of :func:`labelled_pooled_epochs`, pooled by ``pooled_by``, of which every pool size is a multiple.
    """
    spark = epochs.sparkSession
    sizes = epochs.groupBy("subject_id", "fold").agg(F.count("*").alias("n"))
    settings, scores = [], []
    for window_size in window_sizes:
        n_windows = F.greatest(F.col("n") - (window_size - 1), F.lit(0))
        per_fold = {r["fold"]: r["n"] for r in sizes.groupBy("fold").agg(F.sum(n_windows).alias("n")).where("n > 0").collect()}
        for pool_size in pool_sizes:
            status = "infeasible" if not fits_network(window_size, pool_size) else "unscored" if len(per_fold) < 2 else "scored"
            found = []
            if status == "scored":
                rows = materialize(_windows(sig.pool_epochs(epochs, pool_size // pooled_by), window_size))
                found = [(window_size, pool_size, fold, _fold_score(rows, fold)) for fold in sorted(per_fold)]
            scores += found
            settings.append((window_size, pool_size, sum(per_fold.values()), status, sum(s[3] for s in found) / len(found) if found else None))
    best = max((s for s in settings if s[4] is not None), key=lambda s: s[4], default=None)
    board = [(*s, s is best) for s in settings]
    fields = "window_size int, pool_size int, n_windows bigint, status string, mean_f1 double, is_best boolean"
    return spark.createDataFrame(board, fields), spark.createDataFrame(scores, SCORE_FIELDS)


def window_and_pool_search(
    spark: SparkSession,
    folder: str,
    window_sizes: Sequence[int] = WINDOW_SIZES,
    pool_sizes: Sequence[int] = POOL_SIZES,
    log_dir: str | None = None,
) -> DataFrame:
    """Cross-validated search over window length and pooling, listing settings that can't work.

    The readings are epoched once, pooled by the finest size, and every
    setting's features come from that table.  Settings that the study's
    network can't take are listed without being trained.  The score of every
    fold is appended to the run log at ``log_dir``, by default below the
    checkpoint folder.
    """
    finest = min(pool_sizes)
    if any(p % finest for p in pool_sizes):
        raise ValueError(f"pool sizes must be multiples of the finest, {finest}")
    folds = materialize(search_folds(spark, folder))
    epochs = materialize(labelled_pooled_epochs(read_table(spark, folder, "accel_samples"), inputs.psg_labels(spark, folder), folds, finest))
    board, scores = search_inputs(epochs, finest, window_sizes, pool_sizes)
    append_log(scores, log_dir or scratch_path(spark, "window-search-log"), new_run_id(), "window_search")
    return board
