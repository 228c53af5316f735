"""Continuous per-subject 30 s epoch movement from a stream of accelerometer readings.

Design: every micro-batch is reduced to partial aggregates per (subject,
epoch) - counts, sums and maxima, which merge exactly - and written under
its own batch id.  A replayed batch overwrites its own folder, so a restart
from the checkpoint never double counts; late readings simply add another
partial.  After each batch the touched (subject, day) partitions of the
epoch table are recomputed from the partials and overwritten in place.
The stream keeps no aggregation state, so its memory does not grow with
the number of epochs seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.functions.time import floor_seconds
from somnia.streaming.sources import read_parquet_stream

KEY = ["subject_id", "epoch_ts"]


def activity_partials(readings: DataFrame) -> DataFrame:
    """Mergeable partial aggregates of a batch of readings per subject and 30 s clock epoch."""
    valid = ~(F.isnan("x") | F.isnan("y") | F.isnan("z"))
    norm = F.when(valid, F.sqrt(F.col("x") ** 2 + F.col("y") ** 2 + F.col("z") ** 2))
    temp = F.when(~F.isnan("temperature"), F.col("temperature"))
    return (
        readings.withColumn("epoch_ts", floor_seconds("time", 30))
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count(norm).alias("n_valid"),
            F.sum(norm).alias("sum_norm"),
            F.max(norm).alias("max_norm"),
            F.sum(temp).alias("sum_temperature"),
            F.count(temp).alias("n_temperature"),
        )
        .withColumn("day", F.to_date("epoch_ts"))
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial aggregates into the final epoch activity rows."""
    m = partials.groupBy(*KEY).agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_valid").alias("n_valid"),
        F.sum("sum_norm").alias("sum_norm"),
        F.max("max_norm").alias("max_norm"),
        F.sum("sum_temperature").alias("sum_temperature"),
        F.sum("n_temperature").alias("n_temperature"),
    )
    return m.select(
        *KEY,
        F.col("n_readings").cast("long"),
        F.col("n_valid").cast("long"),
        F.when(F.col("n_valid") > 0, F.col("sum_norm") / F.col("n_valid")).alias("mean_norm"),
        "max_norm",
        F.when(F.col("n_temperature") > 0, F.col("sum_temperature") / F.col("n_temperature")).alias(
            "mean_temperature"
        ),
    )


def _batch_writer(table_dir: str):
    partial_dir = f"{table_dir}/partials"
    epoch_dir = f"{table_dir}/epochs"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = activity_partials(batch)
        parts.write.mode("overwrite").partitionBy("subject_id", "day").parquet(f"{partial_dir}/batch_id={batch_id}")
        touched = spark.read.parquet(f"{partial_dir}/batch_id={batch_id}").select("subject_id", "day").distinct()
        days = [r["day"] for r in touched.select("day").distinct().collect()]  # so that only their folders are read
        history = spark.read.parquet(partial_dir).where(F.col("day").isin(days)).join(touched, ["subject_id", "day"], "left_semi")
        merged = merge_partials(history).withColumn("day", F.to_date("epoch_ts"))
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("subject_id", "day")
            .parquet(epoch_dir)
        )

    return write


def start_epoch_activity(
    spark: SparkSession,
    source_path: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream from a Parquet source path; returns the StreamingQuery."""
    stream = read_parquet_stream(spark, source_path, max_files_per_trigger)
    w = stream.writeStream.foreachBatch(_batch_writer(table_dir)).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_epoch_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current epoch activity table."""
    return spark.read.parquet(f"{table_dir}/epochs").select(
        "subject_id", "epoch_ts", "n_readings", "n_valid", "mean_norm", "max_norm", "mean_temperature"
    )
