"""Epochs at full rate, their poolings, and packed recordings."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from somnia.operators import epochs as ep
from somnia.operators import signal as sig
from somnia.plans import signal as jobs
from somnia.tables import read_table
from tests.conftest import data_dir

CHANNELS = ("x", "y", "z", "temp")
START = dt.datetime(2022, 3, 1, 22, 59, 50)


def readings(spark, warmth=lambda i: 20 + i % 7):
    """Two overlapping made-up files of one subject, 20 readings a second, with missing values."""
    rng, rows = random.Random(2), []
    for name, first, n in (("a", 0, 650), ("b", 400, 333)):
        for i in range(first, first + n):
            x = math.nan if i % 50 == 3 else rng.random()
            rows.append(("S", name, START + dt.timedelta(milliseconds=50 * i), x, rng.random(), None if i % 9 == 0 else rng.random(), float(warmth(i)), 1.0))
    return spark.createDataFrame(rows, "subject_id string, file_name string, time timestamp_ntz, x double, y double, z double, temperature double, light double")


def kept(table):
    """Readings that epochs of 100 keep, in order."""
    rows = sorted(table.collect(), key=lambda r: r["time"])
    files = [[r for r in rows if r["file_name"] == name] for name in ("a", "b")]
    whole = [r for file in files for r in file[: len(file) // 100 * 100]]
    return sorted(whole, key=lambda r: (r["time"], r["file_name"]))


def test_full_rate_epochs_hold_every_kept_reading(spark):
    table = readings(spark)
    rows = kept(table)
    got = sig.full_rate_epochs(table, rows_per_epoch=100).orderBy("epoch_id").collect()
    assert [r["epoch_id"] for r in got] == list(range(9))
    for source, name in sig.EPOCH_CHANNELS.items():
        known = [r[source] for r in rows if r[source] is not None and not math.isnan(r[source])]
        mean, sd = statistics.fmean(known), statistics.stdev(known)
        values = [v for r in got for v in r[name]]
        assert len(values) == len(rows)
        for r, v in zip(rows, values):
            missing = r[source] is None or math.isnan(r[source])
            assert v is None if missing else v == pytest.approx((r[source] - mean) / sd, abs=6e-5)


def test_poolings_of_full_rate_epochs(spark):
    folder = data_dir("sf0.01")
    full = sig.full_rate_epochs(read_table(spark, folder, "accel_samples")).cache()
    keys = ("subject_id", "epoch_id")
    want = jobs.convert_device_files(spark, folder).orderBy(*keys).collect()
    assert want and sig.pool_epochs(full, 1000).orderBy(*keys).collect() == want
    assert sig.pool_epochs(sig.pool_epochs(full, 100), 10).orderBy(*keys).collect() == want


def test_a_constant_channel_is_missing_in_every_form(spark):
    table = readings(spark, warmth=lambda i: 21.3)
    for made in (sig.convert_to_epochs(table, 100, 4), sig.mean_pooled_epochs(table, 100, 4), sig.full_rate_epochs(table, 100)):
        rows = made.collect()
        assert len(rows) == 9
        assert {v for r in rows for v in r["temp"]} == {None}
        assert any(v is not None for r in rows for v in r["x"])


def test_packed_recordings_unpack_to_the_epochs(spark):
    epochs = read_table(spark, data_dir("sf0.01"), "epoch_features")
    packed = ep.pack_sequences(epochs, 100).cache()
    assert packed.where(F.size("epoch_id") > 100).isEmpty()
    last = packed.groupBy("subject_id").agg(F.max("record").alias("record"))
    assert packed.join(last, ["subject_id", "record"], "left_anti").where(F.size("epoch_id") < 100).isEmpty()
    as_text = lambda df: {(r["subject_id"], r["epoch_ts"]): str([r[c] for c in CHANNELS]) for r in df.collect()}
    unpacked = ep.unpack_sequences(packed)
    assert unpacked.count() == ep.distinct_epochs(epochs).count()
    assert as_text(unpacked) == as_text(epochs)
    for r in packed.groupBy("subject_id").agg(F.sort_array(F.flatten(F.collect_list("epoch_id"))).alias("ids")).collect():
        assert r["ids"] == list(range(len(r["ids"])))
    assert packed.where("epoch_ts <> array_sort(epoch_ts)").isEmpty()
