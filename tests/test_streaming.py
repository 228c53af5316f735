"""Streaming jobs: restart from the checkpoint without double counting, late files merged exactly."""

import os

from pyspark.sql import functions as F

from somnia.operators.evaluation import confusion_counts
from somnia.streaming import activity
from somnia.streaming.sources import read_parquet_stream
from somnia.tables import read_table
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")
SCORED = data_dir("sf0.01")


def batch_activity(readings):
    return activity.merge_partials(activity.activity_partials(readings))


def rows(df):
    # Means are sums over partials merged in a different order, so compare them to 1e-9.
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_epoch_activity_restart_and_late_files(spark, scratch):
    readings = read_table(spark, SMALL, "accel_samples")
    source = os.path.join(scratch, "incoming")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    # First delivery: every reading before the median time; then the stream runs to completion.
    cut = readings.select(F.percentile_approx("time", 0.5)).first()[0]
    readings.where(F.col("time") < cut).write.mode("append").parquet(source)
    activity.start_epoch_activity(spark, source, table, ckpt).awaitTermination()
    first = activity.read_epoch_activity(spark, table)
    assert rows(first) == rows(batch_activity(readings.where(F.col("time") < cut)))

    # A restart with nothing new changes nothing.
    activity.start_epoch_activity(spark, source, table, ckpt).awaitTermination()
    assert rows(activity.read_epoch_activity(spark, table)) == rows(first)

    # The rest arrives later, including rows of epochs already reported.
    readings.where(F.col("time") >= cut).write.mode("append").parquet(source)
    activity.start_epoch_activity(spark, source, table, ckpt).awaitTermination()
    assert rows(activity.read_epoch_activity(spark, table)) == rows(batch_activity(readings))


def test_single_file_stream_reads_the_table(spark):
    path = os.path.join(SMALL, "participation.parquet")
    q = read_parquet_stream(spark, path).writeStream.format("memory").queryName("participation_stream").trigger(
        availableNow=True
    ).start()
    q.awaitTermination()
    assert spark.table("participation_stream").count() == read_table(spark, SMALL, "participation").count()
