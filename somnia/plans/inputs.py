"""Parsed inputs shared by many jobs, built lazily from a study folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnia.operators.timeline import (
    epoch_phases,
    merge_scorer_timeline,
    participation_grid,
    tag_nights,
    valid_periods,
)
from somnia.operators.timeline import exclude_lab_day as drop_lab_day
from somnia.sources import diary as diary_src
from somnia.session import materialize
from somnia.sources import labels
from somnia.tables import read_table


def psg_labels(spark: SparkSession, folder: str) -> DataFrame:
    return labels.parse_psg_stages(read_table(spark, folder, "psg_stage_lines"))


def aws_labels(spark: SparkSession, folder: str) -> DataFrame:
    return labels.parse_aws_labels(read_table(spark, folder, "aws_minute_labels"))


def baseline_wall(spark: SparkSession, folder: str) -> DataFrame:
    return labels.parse_baseline(read_table(spark, folder, "baseline_scores"), zone="wall")


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_predictions")


def diary_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return diary_src.sleep_diary_intervals(read_table(spark, folder, "sleep_diary"))


def nights(spark: SparkSession, folder: str) -> DataFrame:
    return diary_src.diary_nights(read_table(spark, folder, "sleep_diary"))


def grid(spark: SparkSession, folder: str) -> DataFrame:
    return participation_grid(read_table(spark, folder, "participation"))


def timeline(spark: SparkSession, folder: str, epochs: DataFrame | None = None) -> DataFrame:
    """The merged scorer timeline over ``epochs`` (default: the participation grid)."""
    g = grid(spark, folder) if epochs is None else epochs
    return merge_scorer_timeline(
        g,
        predictions(spark, folder),
        baseline_wall(spark, folder),
        psg_labels(spark, folder),
        aws_labels(spark, folder),
        phases=epoch_phases(valid_periods(read_table(spark, folder, "participation"))),
    )


def scored_epochs(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Some columns of the timeline, computed once and kept, for jobs that read it several times."""
    return materialize(timeline(spark, folder).select("subject_id", "epoch_ts", *columns))


def night_timeline(spark: SparkSession, folder: str, exclude_lab_day: bool = True) -> DataFrame:
    """Timeline epochs tagged with diary nights; the lab day is removed first when asked."""
    g = grid(spark, folder)
    if exclude_lab_day:
        g = drop_lab_day(g)
    tagged = tag_nights(g, nights(spark, folder))
    return timeline(spark, folder, tagged)
