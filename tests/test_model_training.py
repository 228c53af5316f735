"""Early stopping, models that a caller brings along, nested searches and the search over inputs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from somnia.operators import stopping
from somnia.operators.inference import score_matrices
from somnia.plans import search


def invented_windows(spark, n_subjects, per_subject=60, noise=0.3):
    rng = random.Random(n_subjects)
    rows = []
    for s in range(n_subjects):
        for i in range(per_subject):
            label = int(rng.random() < 0.6)
            rows.append((f"S{s}", i, label, [label + rng.gauss(0, noise), rng.gauss(0, 1), rng.gauss(0, 1), 1.0, 0.0]))
    return spark.createDataFrame(rows, "subject_id string, central_epoch_id long, label int, matrix array<double>")


def test_training_stops_after_ten_passes_without_gain(spark, scratch):
    rows = invented_windows(spark, 4, 30, 1.5).withColumn("validation", F.pmod("central_epoch_id", F.lit(3)) == 0).cache()
    model, passes = stopping.train_until_no_gain(rows)
    assert [p[0] for p in passes] == list(range(1, len(passes) + 1))
    losses = [p[2] for p in passes]
    assert len(passes) == losses.index(min(losses)) + 1 + 10
    train = [p[1] for p in passes]
    assert train[-1] <= train[0]

    best = losses.index(min(losses))
    for validation, said in ((False, train[best]), (True, losses[best])):
        part = [r for r in rows.collect() if r["validation"] == validation]
        p = model.scores(np.array([r["matrix"] for r in part]))
        assert said == pytest.approx(-np.mean([math.log(q if r["label"] else 1 - q) for q, r in zip(p, part)]))
    stopping.save_model(spark, model, f"{scratch}/model")
    again = stopping.read_model(spark, f"{scratch}/model")
    assert all(np.array_equal(a, b) for a, b in zip(model, again))


def plain_score(matrix):
    steps = [matrix[i : i + 5] for i in range(0, len(matrix), 5)]
    weights = [(1 - abs(i - 31) / 32) / 32 for i in range(63)]
    m, t = (sum(w * s[c] for w, s in zip(weights, steps)) for c in (3, 4))
    return 1 / (1 + math.exp(3 * (m - 1) - t))


def test_any_model_and_batch_size(spark):
    rows = invented_windows(spark, 2)
    scored = lambda: {(r["subject_id"], r["central_epoch_id"]): r["score"] for r in score_matrices(rows, lambda: lambda w: w[:, 0, 0] * 2).collect()}
    whole = scored()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert scored() == whole == {(r["subject_id"], r["central_epoch_id"]): 2 * r["matrix"][0] for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
