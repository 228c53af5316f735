"""The model's quality against lab labels, kept current while predictions arrive.

Each delivery is compared with the scores stored so far, and only epochs with a
new or better-ranked score are counted: what they add, less what the replaced
score had added.  A delivery writes its changes and counts below its own batch
number and reads earlier batches only, so running it again after a failure
gives the same files and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.functions.labels import binary_prediction
from somnia.operators.evaluation import class_values, summary_values
from somnia.session import materialize
from somnia.sinks import read_if_exists
from somnia.sources.predictions import is_cv_file
from somnia.streaming.sources import read_parquet_stream

COUNTS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
KEY = ["subject_id", "epoch_ts"]


def _ranked(predictions: DataFrame) -> DataFrame:
    """The best row of each epoch; a smaller ``k`` ranks higher: out-of-fold first, then the larger score, then the file name."""
    k = F.struct((~is_cv_file()).alias("ordinary"), (-F.col("score")).alias("neg_score"), F.col("file_name"))
    return predictions.groupBy(*KEY).agg(F.min(k).alias("k"))


def _changes(batch: DataFrame, labels: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Labelled epochs whose current score this batch sets or replaces, with the prediction before and after."""
    new = materialize(_ranked(batch).join(labels, KEY).withColumn("day", F.to_date("epoch_ts")))
    if earlier is None:
        replaced = new.select(*KEY, "k").limit(0)
    else:
        days = [r["day"] for r in new.select("day").distinct().collect()]
        replaced = earlier.where(F.col("day").isin(days)).groupBy(*KEY).agg(F.min("k").alias("k"))
    joined = new.join(replaced.withColumnRenamed("k", "old"), KEY, "left").where("old is null or k < old")
    pred = lambda k: binary_prediction(-F.col(f"{k}.neg_score"), 0.5)
    return joined.select(*KEY, "day", "k", "psg_sleep", pred("k").alias("pred"), F.when(F.col("old").isNotNull(), pred("old")).alias("old_pred"))


def _count(changes: DataFrame) -> DataFrame:
    """What the changes add to each subject's counts."""
    is_cell = lambda truth, p, pred: F.coalesce((F.col("psg_sleep") == truth) & (F.col(p) == pred), F.lit(False)).cast("int")
    return changes.groupBy("subject_id").agg(*[F.sum(is_cell(t, "pred", p) - is_cell(t, "old_pred", p)).alias(c) for c, (t, p) in COUNTS.items()])


def _batch_writer(labels: DataFrame, table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_if_exists(spark, f"{table_dir}/changes")
        earlier = None if stored is None else stored.where(F.col("batch_id") < batch_id)
        path = f"{table_dir}/changes/batch_id={batch_id}"
        found = _changes(batch, labels, earlier)
        stable = materialize(found)  # reads the folder that it is written to
        stable.write.mode("overwrite").partitionBy("day").parquet(path)
        _count(stable).write.mode("overwrite").parquet(f"{table_dir}/counts/batch_id={batch_id}")

    return write


def start_scorecard(spark: SparkSession, predictions_path: str, labels: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start (or restart) the stream; labels: subject_id, epoch_ts and psg_sleep, complete."""
    known = materialize(labels.select(*KEY, "psg_sleep"))
    stream = read_parquet_stream(spark, predictions_path)
    w = stream.writeStream.foreachBatch(_batch_writer(known, table_dir)).option("checkpointLocation", checkpoint_dir)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def read_scorecard(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts, F1 and sleep shares per subject and, with subject_id NULL, over all subjects."""
    stored = read_if_exists(spark, f"{table_dir}/counts")
    if stored is None:
        stored = spark.createDataFrame([], "subject_id string, tp bigint, fp bigint, fn bigint, tn bigint")
    counts = stored.rollup("subject_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
    counts = counts.withColumn("n", F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))
    tp, fp, fn, n = (F.col(c) for c in ("tp", "fp", "fn", "n"))
    return summary_values(counts).select(
        "subject_id",
        "n",
        *COUNTS,
        class_values(tp, fp, fn)["f1"].alias("f1_sleep"),
        "f1_macro",
        ((tp + fn) / n).alias("label_rate"),
        ((tp + fp) / n).alias("predicted_rate"),
    )
