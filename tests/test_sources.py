"""File-collection readers: round trips through files written in fresh folders."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from somnia.sources import files

SCHEMA = "time timestamp_ntz, x double, y double, z double, temperature double"


def _decode(path, content):
    # The test's own made-up device format: rows of (microseconds, x, y, z, temperature) as float64.
    a = np.frombuffer(content, dtype="<f8").reshape(-1, 5)
    return pa.table(
        {
            "time": pa.array(a[:, 0].astype("int64"), pa.timestamp("us")),
            "x": a[:, 1],
            "y": a[:, 2],
            "z": a[:, 3],
            "temperature": a[:, 4],
        }
    )


def test_ingest_device_files_round_trip(spark, scratch):
    t0 = int(dt.datetime(2022, 3, 1, 12, 0).timestamp() * 1_000_000)
    expected = []
    for subject, k, n in (("P0000001", 1, 250), ("P0000001", 2, 100), ("H0000002", 1, 37)):
        rows = np.array([[t0 + 10_000 * i, i, -i, 0.5, np.nan if i == 3 else 20.0] for i in range(n)], dtype="<f8")
        name = f"AX3_{subject}_{k}.cwa"
        rows.tofile(os.path.join(scratch, name))
        expected += [(subject, name, int(r[0]), r[1]) for r in rows]
    with open(os.path.join(scratch, "notes.txt"), "w") as f:
        f.write("not a recording")
    got = files.ingest_device_files(spark, scratch, _decode, SCHEMA)
    assert got.columns == ["subject_id", "file_name", "time", "x", "y", "z", "temperature"]
    micros = F.unix_micros(F.col("time").cast("timestamp"))
    rows = sorted(tuple(r) for r in got.select("subject_id", "file_name", micros, "x").collect())
    assert rows == sorted(expected)
    assert got.where(F.isnan("temperature")).count() == 3


def test_read_result_files_adds_subject(spark, scratch):
    for s, n in (("P0000001", 3), ("D0001000", 2)):
        pd.DataFrame({"epoch_ts": [f"2022-03-01 22:00:{30 * (i % 2):02d}" for i in range(n)], "pred": [1] * n}).to_csv(
            os.path.join(scratch, f"sub_{s}.csv"), index=False
        )
    df = files.read_result_files(spark, os.path.join(scratch, "sub_*.csv"), "epoch_ts string, pred int", "sub_", ".csv")
    counts = {r["subject_id"]: r["count"] for r in df.groupBy("subject_id").count().collect()}
    assert counts == {"P0000001": 3, "D0001000": 2}


def test_training_set_filters_and_maps(spark, scratch):
    spark.createDataFrame([("P1", i, float(i % 2)) for i in range(10)], "subject_id string, central_epoch_id long, label float").write.parquet(
        os.path.join(scratch, "labelled")
    )
    df = files.read_training_set(
        spark,
        os.path.join(scratch, "labelled"),
        filters=[F.col("label") == 1.0],
        maps=[lambda d: d.withColumn("w", F.lit(2.0))],
    )
    assert sorted(r["central_epoch_id"] for r in df.collect()) == [1, 3, 5, 7, 9]
    assert "w" in df.columns


def test_keep_and_drop_subjects(spark):
    rows = spark.createDataFrame([("P1", 1), ("P2", 2), ("P3", 3), ("P1", 4)], "subject_id string, v int")
    assert sorted(r["v"] for r in files.keep_subjects(rows, ["P1", "P3"]).collect()) == [1, 3, 4]
    assert sorted(r["v"] for r in files.drop_subjects(rows, ["P1", "P3"]).collect()) == [2]
