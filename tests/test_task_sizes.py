"""Large tables are dealt to more tasks, so that no task has to hold more rows."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from somnia.operators import ordered, quality, timeline
from somnia.operators import signal as sig
from somnia.plans import search

START = dt.datetime(2022, 3, 1, 12)


@pytest.fixture()
def readings(spark, monkeypatch):
    """600 readings, of which a task is to take about ten."""
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 10)
    rows = [("S", "a", START + dt.timedelta(minutes=i), 1.0 * i, 2.0, 3.0, 20.0) for i in range(600)]
    return spark.createDataFrame(rows, "subject_id string, file_name string, time timestamp_ntz, x double, y double, z double, temperature double")


@pytest.fixture()
def recording(spark, monkeypatch):
    """3,000 readings, which make one epoch and of which a task is to take about a hundred; and what is dealt to tasks."""
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 100)
    seen = []
    monkeypatch.setattr(sig, "spread", lambda df, *keys: seen.append(ordered.spread(df, *keys)) or seen[-1])
    time = F.lit(START) + F.make_dt_interval(secs=F.col("id") / 100)
    values = [F.sin("id").alias(c) for c in ("x", "y", "z", "temperature")]
    return spark.range(3000).select(F.lit("S").alias("subject_id"), F.lit("a").alias("file_name"), time.cast("timestamp_ntz").alias("time"), *values), seen


def dealt(df):
    """To how many tasks each shuffle by a set number deals its rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r"hashpartitioning\([^\n]*, (\d+)\), REPARTITION_BY_NUM", plan)]


def test_file_audit(readings):
    assert dealt(quality.device_file_audit(readings)) == [60]


@pytest.mark.parametrize("job", [sig.convert_to_epochs, sig.mean_pooled_epochs, sig.epoch_assignment_summary, sig.assign_epochs])
def test_epoching(readings, monkeypatch, job):
    seen = []
    monkeypatch.setattr(sig, "spread", lambda df, *keys: seen.append(ordered.spread(df, *keys)) or seen[-1])
    job(readings, 3)
    assert [s.rdd.getNumPartitions() for s in seen] == [60]


def test_full_rate_epochs(readings):
    assert dealt(sig.full_rate_epochs(readings, 3)) == [60, 60]


def test_epochs_of_a_window_search(recording, spark):
    samples, seen = recording
    labels = spark.createDataFrame([("S", START, 1)], "subject_id string, epoch_ts timestamp_ntz, psg_sleep int")
    folds = spark.createDataFrame([("S", 1)], "subject_id string, fold int")
    assert search.labelled_pooled_epochs(samples, labels, folds, 1000).count() == 1
    assert [s.rdd.getNumPartitions() for s in seen] == [30]


def test_resampling(readings):
    assert dealt(sig.resample_uniform(readings, hz=1)) == [60]


def test_enrolment_grid(readings, spark):
    period = spark.createDataFrame([("S", START, START + dt.timedelta(hours=5))], "subject_id string, start_timestamp timestamp_ntz, end_timestamp timestamp_ntz")
    assert dealt(timeline.participation_grid(period)) == [61]
