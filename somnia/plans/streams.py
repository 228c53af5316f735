"""Streaming jobs run to completion over the files present now (available-now trigger).

Each run writes its tables and stream checkpoint to a fresh folder under the
shared checkpoint root and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnia.plans import inputs
from somnia.session import scratch_path
from somnia.streaming import activity, nightly, scorecard
from somnia.tables import read_table, table_path


def stream_epoch_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Readings streamed into per-subject 30 s epoch movement (late rows merged exactly)."""
    root = scratch_path(spark, "epoch-activity")
    q = activity.start_epoch_activity(
        spark, table_path(folder, "accel_samples"), f"{root}/table", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return activity.read_epoch_activity(spark, f"{root}/table")


def stream_nightly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly model sleep metrics updated as prediction files stream in."""
    root = scratch_path(spark, "nightly-summary")
    q = nightly.start_nightly_summary(
        spark,
        table_path(folder, "model_predictions"),
        read_table(spark, folder, "participation"),
        inputs.nights(spark, folder),
        f"{root}/table",
        f"{root}/checkpoint",
    )
    q.awaitTermination()
    return nightly.read_nightly_summary(spark, f"{root}/table")


def live_model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The model's counts, F1 and sleep shares against lab labels, updated as prediction files stream in."""
    root = scratch_path(spark, "scorecard")
    q = scorecard.start_scorecard(
        spark, table_path(folder, "model_predictions"), inputs.psg_labels(spark, folder), f"{root}/table", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return scorecard.read_scorecard(spark, f"{root}/table")
