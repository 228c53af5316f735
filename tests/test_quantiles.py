"""Approximate movement percentiles stay within one percentile rank of the exact order statistics."""

import math

import numpy as np

from somnia.plans import signal
from somnia.tables import read_table
from tests.conftest import data_dir

SF = data_dir("sf0.01")


def test_activity_quantiles_within_rank_error(spark):
    got = {r["subject_id"]: r for r in signal.approx_activity_quantiles(spark, SF).collect()}
    rows = read_table(spark, SF, "accel_samples").select("subject_id", "x", "y", "z").toPandas()
    rows = rows[~(rows.x.isna() | rows.y.isna() | rows.z.isna())]
    for subject, g in rows.groupby("subject_id"):
        m = np.sort(np.sqrt(g.x**2 + g.y**2 + g.z**2).to_numpy())
        n = len(m)
        r = got[subject]
        assert r["n"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            lo = m[max(0, math.floor((q - 0.01) * (n - 1)))]
            hi = m[min(n - 1, math.ceil((q + 0.01) * (n - 1)))]
            assert lo <= r[col] <= hi
