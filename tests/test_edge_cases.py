"""Hand-worked cases at the edges of diaries, enrolment periods, scorers and residuals."""

import datetime as dt

from pyspark.sql import functions as F

from somnia.operators import evaluation
from somnia.sources import diary, labels

NIGHT = dt.datetime(2022, 3, 1, 23)


def test_diary_row_without_wake_date_is_dropped_and_counted(spark):
    day = dt.date(2022, 3, 1)
    rows = [("PLWD", "P1", day, "22:00:00", None, "07:00:00"), ("PLWD", "P1", day, "22:30:00", dt.date(2022, 3, 2), "07:00:00"), ("single_date", "P2", day, "22:00:00", None, "07:00:00")]
    table = spark.createDataFrame(rows, "sheet string, participant_no string, date_gotosleep date, gotosleep string, date_finalawake date, finalawake string")
    assert sorted((r.subject_id, r.lights_off.minute) for r in diary.sleep_diary_intervals(table).collect()) == [("P1", 30), ("P2", 0)]
    report = {r.sheet: (r.n_missing, r.n_bad_time, r.n_kept) for r in diary.diary_quality_report(table).collect()}
    assert report == {"PLWD": (0, 1, 1), "single_date": (0, 0, 1)}


def test_scorer_without_pairs_keeps_its_cells_and_rows(spark):
    pairs = spark.createDataFrame([("model", 1, 1), ("aws", None, 1), ("aws", 0, None)], "source string, truth int, pred int")
    counts = evaluation.confusion_counts(pairs, ["source"])
    cells = evaluation.confusion_cells(counts, ["source"]).where("source = 'aws'")
    assert sorted((r.truth, r.predicted, r.n) for r in cells.collect()) == [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 0)]
    report = evaluation.classification_report(counts, ["source"]).groupBy("source").agg(F.count("*").alias("n"))
    assert {r.source: r.n for r in report.collect()} == {"model": 5, "aws": 5}


def test_unreadable_baseline_times_are_reported(spark):
    rows = [("biobank_P1.csv", "2022-05-24 19:14:24.933000+0100 [Europe/London]", 1.0), ("biobank_P1.csv", "24/05/2022", 0.0), ("biobank_P1.csv", None, 0.0)]
    report = labels.unparsed_baseline_times(spark.createDataFrame(rows, "file_name string, time string, sleep double"))
    assert [tuple(r) for r in report.collect()] == [("biobank_P1.csv", 3, 2, "24/05/2022")]
