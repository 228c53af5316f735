"""Access to the study's tables.

A study folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Functions take the folder as an argument so the same jobs run on local files
or on object-store URIs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STUDY_TABLES = (
    "accel_samples",
    "epoch_features",
    "psg_stage_lines",
    "light_marker_lines",
    "aws_minute_labels",
    "baseline_scores",
    "model_predictions",
    "participation",
    "sleep_diary",
    "demographics",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one study table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))
