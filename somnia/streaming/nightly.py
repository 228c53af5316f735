"""Nightly model sleep metrics kept current as prediction files arrive.

Each micro-batch of prediction rows is stored under its batch id (a replay
overwrites it), then the nightly metrics of the subjects it touched are
recomputed from all stored predictions and overwritten per subject.  The
result equals the batch nightly report's model rows over the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.operators.ordered import spread_if_large
from somnia.operators.sleep import sleep_summary, stack_sources
from somnia.operators.timeline import exclude_lab_day, participation_grid, tag_nights
from somnia.sources.predictions import current_predictions
from somnia.streaming.sources import read_parquet_stream


def model_nightly_metrics(grid: DataFrame, nights: DataFrame, predictions: DataFrame) -> DataFrame:
    """Model-only nightly metrics from a participation grid, diary nights and raw prediction rows."""
    tagged = tag_nights(exclude_lab_day(grid), nights).where(F.col("episode_id") > 0)
    model = current_predictions(predictions).select("subject_id", "epoch_ts", "pred")
    tl = tagged.join(model, ["subject_id", "epoch_ts"], "left")
    states = stack_sources(tl, {"model": "pred"}, keep=["episode_id"])
    return sleep_summary(states, ["source", "subject_id", "episode_id"]).select(
        "source", "subject_id", F.col("episode_id").cast("int"), "trt", "tst", "seef", "sol", "waso"
    )


def _batch_writer(participation: DataFrame, nights: DataFrame, table_dir: str):
    store = f"{table_dir}/predictions"
    metrics_dir = f"{table_dir}/nightly"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
        touched = spark.read.parquet(f"{store}/batch_id={batch_id}").select("subject_id").distinct()
        preds = spark.read.parquet(store).drop("batch_id").join(touched, "subject_id", "left_semi")
        preds = spread_if_large(preds, preds.count(), "subject_id", "epoch_ts")
        grid = participation_grid(participation.join(touched, "subject_id", "left_semi"))
        out = model_nightly_metrics(grid, nights.join(touched, "subject_id", "left_semi"), preds)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("subject_id")
            .parquet(metrics_dir)
        )

    return write


def start_nightly_summary(
    spark: SparkSession,
    predictions_path: str,
    participation: DataFrame,
    nights: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    stream = read_parquet_stream(spark, predictions_path)
    w = stream.writeStream.foreachBatch(_batch_writer(participation, nights, table_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


NIGHTLY_SCHEMA = (
    "source string, subject_id string, episode_id int, trt double, tst double, seef double, sol double, waso double"
)


def read_nightly_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current nightly table; read with its schema, so a run that found no nights reads as empty."""
    return spark.read.schema(NIGHTLY_SCHEMA).parquet(f"{table_dir}/nightly").select(
        "source", "subject_id", "episode_id", "trt", "tst", "seef", "sol", "waso"
    )
