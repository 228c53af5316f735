"""Main sleep periods, label review, score thresholds, device file checks and nights from fresh scores, on worked cases."""

import datetime as dt
import math

import pytest

from somnia.operators import evaluation as ev
from somnia.operators import quality, sleep

NOON = dt.datetime(2022, 3, 1, 12)


def at(epoch, start=NOON):
    return start + dt.timedelta(seconds=30 * epoch)


def states(spark, values, start=NOON):
    rows = [("P1", at(i, start), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "subject_id string, epoch_ts timestamp_ntz, pred int")


@pytest.mark.parametrize(
    ("values", "first", "last"),
    [
        ([1, 0, 1, 1, 0, 0, 1], 2, 3),  # as good as the first four epochs, but shorter
        ([1, 0, 0, 1], 0, 0),  # equally short: the earlier one
        ([1, 1, 1, 0, 1, 1], 0, 5),
        ([0, 1, None, None, 1, 0], 1, 4),  # epochs without a score count as neither
    ],
)
def test_main_sleep_is_where_sleep_outnumbers_wake_most(spark, values, first, last):
    row = sleep.main_sleep_periods(states(spark, values)).collect()[0]
    assert (row["sleep_start"], row["sleep_end"]) == (at(first), at(last + 1))
    inside = [v for v in values[first : last + 1] if v is not None]
    assert (row["sleep_minutes"], row["wake_minutes"]) == (inside.count(1) / 2, inside.count(0) / 2)


def test_days_without_sleep_have_no_main_sleep_and_days_part_at_noon(spark):
    assert sleep.main_sleep_periods(states(spark, [0, 0])).isEmpty()
    days = sleep.main_sleep_periods(states(spark, [1, 1, 1], at(-1))).orderBy("noon_day").collect()
    assert [(r["noon_day"].day, r["sleep_minutes"]) for r in days] == [(28, 0.5), (1, 1.0)]


def test_diary_nights_count_only_if_they_overlap_the_sleep(spark):
    periods = sleep.main_sleep_periods(states(spark, [1, 1]))
    nights = lambda off, on: spark.createDataFrame([("P1", off, on)] * 2, "subject_id string, lights_off timestamp_ntz, lights_on timestamp_ntz")
    flag = lambda off, on: [r["has_diary"] for r in sleep.flag_diary(periods, nights(off, on)).collect()]
    assert flag(at(1), at(9)) == [True]
    assert flag(at(2), at(9)) == [False]
    assert flag(at(-9), at(0)) == [False]
    assert flag(at(-9000), at(9000)) == [True]


def test_score_equal_to_a_threshold_is_wake(spark):
    pairs = spark.createDataFrame([(1, 0.9), (1, 0.35), (0, 0.35), (0, 0.1)], "truth int, score double")
    report = {round(r["threshold"], 2): r for r in ev.threshold_report(pairs).collect()}
    assert sorted(report) == [round(0.05 * i, 2) for i in range(1, 20)]
    assert (report[0.3]["sensitivity"], report[0.3]["specificity"], report[0.3]["sleep_bias_pct"]) == (1.0, 0.5, 50.0)
    assert (report[0.35]["sensitivity"], report[0.35]["specificity"], report[0.35]["sleep_bias_pct"]) == (0.5, 1.0, -50.0)
    # 0.1 to 0.3 and 0.35 to 0.85 have the same macro F1; one half is the threshold closest to itself.
    assert [t for t, r in report.items() if r["is_best"]] == [0.5]


def test_thresholds_without_labelled_sleep_have_no_bias_and_no_pairs_no_rows(spark):
    pairs = spark.createDataFrame([(0, 0.2)], "truth int, score double")
    assert {r["sleep_bias_pct"] for r in ev.threshold_report(pairs).collect()} == {None}
    assert ev.threshold_report(pairs.where("score > 1")).isEmpty()


def test_device_file_audit_joins_hours_and_sees_shared_readings(spark):
    last = dt.datetime(2022, 3, 1, 12, 59, 59, 990000)
    ms = lambda n: last + dt.timedelta(milliseconds=n)
    nan = math.nan
    rows = [("a", ms(0), 0.0), ("a", ms(20), nan), ("a", ms(20), nan), ("a", ms(7_200_020), 0.0), ("b", ms(20), 0.0)]
    samples = spark.createDataFrame([("P1", f, t, 0.0, 0.0, z) for f, t, z in rows], "subject_id string, file_name string, time timestamp_ntz, x double, y double, z double")
    a, b = quality.device_file_audit(samples).orderBy("file_name").collect()
    assert (a["n_rows"], a["n_repeated"], a["n_missing"], a["n_shared"], a["longest_gap_seconds"]) == (4, 1, 1, 1, 7200.0)
    assert a["coverage_pct"] == pytest.approx(300 / (100 * 7200.02 + 1))
    assert (b["n_rows"], b["n_shared"], b["longest_gap_seconds"], b["coverage_pct"]) == (1, 1, 0.0, 100.0)
