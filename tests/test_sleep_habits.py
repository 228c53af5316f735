"""Hand-worked cases for naps, regularity, wear time, density curves and epochs of raw readings.

All rows are made up for the tests.
"""

import datetime as dt
import math
import statistics

import pytest
from somnia.operators import signal as sig
from somnia.operators import sleep
from somnia.operators.timeline import epochs_inside
from somnia.operators.windows import shuffled_folds

NOON = dt.datetime(2022, 3, 1, 12)
INTERVAL = "subject_id string, lights_off timestamp_ntz, lights_on timestamp_ntz"
EPOCH = "subject_id string, epoch_ts timestamp_ntz, pred int, aws_sleep int"
SOURCES = {"model": "pred", "aws": "aws_sleep"}


def minute(m):
    return NOON + dt.timedelta(minutes=m)


def test_overlapping_naps_count_once(spark):
    naps = spark.createDataFrame([("S", minute(0), minute(10)), ("S", minute(5), minute(20)), ("S", minute(6), minute(8)), ("T", minute(0), minute(1))], INTERVAL)
    pieces = sleep.uncovered_pieces(naps)
    epochs = spark.createDataFrame([("S", minute(m / 2), int(m < 15), None) for m in range(60)], EPOCH)
    rows = {r["subject_id"]: tuple(r)[2:] for r in sleep.nap_minutes(pieces, epochs_inside(epochs, pieces), SOURCES).collect()}
    assert rows == {"S": (3, 20.0, 7.5, None), "T": (1, 1.0, None, None)}


def test_nights_must_fit_one_period_without_its_lab_day(spark):
    day = 24 * 60
    periods = [("S", minute(0), minute(3 * day)), ("S", minute(5 * day), minute(6 * day))]
    nights = [(600, 1100), (2 * day - 100, 2 * day), (2 * day - 100, 2 * day + 1), (5 * day, 5 * day + 10), (-10, 100), (700, 650)]
    found = sleep.nights_within(
        spark.createDataFrame([("S", minute(a), minute(b)) for a, b in nights], INTERVAL),
        spark.createDataFrame(periods, "subject_id string, start_timestamp timestamp_ntz, end_timestamp timestamp_ntz"),
    )
    assert sorted((r.lights_off, r.lights_on) for r in found.collect()) == [(minute(600), minute(1100)), (minute(2 * day - 100), minute(2 * day))]


def test_regularity_counts_from_noon_and_skips_sleepless_nights(spark):
    day = 24 * 60
    nights = spark.createDataFrame([("S", minute(600), minute(602)), ("S", minute(day + 620), minute(day + 622))], INTERVAL)
    epochs = spark.createDataFrame([("S", minute(600), 0, 0), ("S", minute(600.5), 1, 0), ("S", minute(601), 1, 0), ("S", minute(day + 620), 1, None)], EPOCH)
    got = {(r["source"], r["event"]): tuple(r)[3:] for r in sleep.regularity(nights, epochs_inside(epochs, nights), SOURCES).collect()}
    assert set(got) == {("diary", "lights_off"), ("diary", "wake"), ("model", "onset"), ("model", "wake")}
    assert got["diary", "lights_off"] == pytest.approx((2, 610.0, math.sqrt(200)))
    assert got["model", "onset"] == pytest.approx((2, 610.25, statistics.stdev([600.5, 620])))
    assert got["model", "wake"] == pytest.approx((2, 611.0, statistics.stdev([601.5, 620.5])))


def test_longest_stretch_not_worn_ends_at_noon(spark):
    worn = [True, False, False, True, False, None, False, False, False]  # None: not enrolled
    rows = [("S", minute(-2 + i / 2), w, 1) for i, w in enumerate(worn) if w is not None]
    out = sleep.wear_time(spark.createDataFrame(rows, "subject_id string, epoch_ts timestamp_ntz, worn boolean, pred int")).orderBy("noon_day").collect()
    assert [tuple(r)[2:] for r in out] == [(1.0, 1.0, 1.0, 1.0), (0.0, 2.0, 1.5, 2.0)]


def readings(spark, n=50):
    """Two files of one subject that meet in the same hour, with a missing value in each."""
    start = dt.datetime(2022, 3, 1, 9, 59, 59)
    rows = [("S", f, start + dt.timedelta(milliseconds=10 * i + 500 * k), float((7 * i + k) % 11) if i != 3 else math.nan, 1.0 * i, -2.0 * i, 20.0) for k, f in enumerate("ab") for i in range(n)]
    return spark.createDataFrame(rows, "subject_id string, file_name string, time timestamp_ntz, x double, y double, z double, temperature double")


def test_epochs_are_the_same_with_and_without_a_broadcast(spark):
    samples = readings(spark, 150)
    columns = ["file_name", "time", "epoch_id", "slot"]
    with_broadcast, without = (sorted(tuple(r) for r in sig.assign_epochs(samples, 8, limit).select(*columns).collect()) for limit in (1000, 0))
    assert with_broadcast == without and len(without) == 288
    plan = sig.assign_epochs(samples, 8, 0)._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" not in plan


def test_pooling_matches_plain_arithmetic(spark):
    rows = sorted(readings(spark, 48).collect(), key=lambda r: (r["time"], r["file_name"]))
    scaled = {}
    for c in ("x", "y", "z"):
        known = [r[c] for r in rows if not math.isnan(r[c])]
        m, s = statistics.mean(known), statistics.stdev(known)
        scaled[c] = [None if math.isnan(r[c]) else round((r[c] - m) / s, 4) for r in rows]
    scaled["norm"] = [None if None in v else math.hypot(*v) for v in zip(*(scaled[c] for c in "xyz"))]
    means = sig.mean_pooled_epochs(readings(spark, 48), rows_per_epoch=16, blocks=2).orderBy("epoch_id").collect()
    peaks = sig.convert_to_epochs(readings(spark, 48), rows_per_epoch=16, blocks=2).orderBy("epoch_id").collect()
    assert len(means) == len(peaks) == 6
    for e in range(6):
        for b in range(2):
            for c, values in scaled.items():
                block = [v for v in values[16 * e + 8 * b : 16 * e + 8 * b + 8] if v is not None]
                assert means[e][c][b] == pytest.approx(statistics.mean(block), abs=1e-3)
                if c != "norm":
                    assert peaks[e][c][b] == pytest.approx(max(block), abs=1.01e-4)
    assert means[0]["temp"] == [None, None]  # constant readings have no deviation to scale by


def test_a_gap_of_days_is_filled_tick_by_tick(spark):
    first = dt.datetime(2022, 3, 1, 9, 30)
    rows = [("S", "a", first, 1.0, 1.0, 1.0, 1.0), ("S", "a", first + dt.timedelta(days=2), 2.0, 2.0, 2.0, 2.0)]
    samples = spark.createDataFrame(rows, readings(spark, 1).schema)
    out = sig.resample_uniform(samples, hz=1)
    assert out.count() == out.select("tick").distinct().count() == 2 * 86400 + 1
    assert out.where("x = 1").count() == 86401


def test_shuffled_folds_depend_on_ids_and_seed_only(spark):
    ids = [(f"S{i:03d}",) for i in range(31)]
    split = lambda rows, seed: {r["subject_id"]: r["fold"] for r in shuffled_folds(spark.createDataFrame(rows, "subject_id string"), 3, seed).collect()}
    one = split(ids, 1)
    assert one == split(ids[::-1] + ids[:5], 1) != split(ids, 2)
    assert [list(one.values()).count(k) for k in (1, 2, 3)] == [11, 10, 10]
    assert [one[i] for (i,) in ids] != sorted(one.values())
