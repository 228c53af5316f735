"""Label-noise flips against a brute-force hash, and properties of the sequence operators."""

import datetime as dt
import struct

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from somnia.operators.windows import context_windows
from somnia.plans import evaluation
from somnia.plans.sql import reference_sql
from tests.compare import duck
from tests.conftest import data_dir

SF = data_dir("sf0.01")
EPOCH = dt.datetime(1970, 1, 1)


def _bucket(subject, ts, m):
    micros = (ts - EPOCH) // dt.timedelta(microseconds=1)
    seed = xxhash.xxh64_intdigest(subject.encode(), seed=42)
    return xxhash.xxh64_intdigest(struct.pack("<q", micros), seed=seed) % m


def _weighted_f1(truth, pred):
    total = len(truth)
    out = 0.0
    for c in (0, 1):
        tp = sum(1 for t, p in zip(truth, pred) if t == c and p == c)
        fp = sum(1 for t, p in zip(truth, pred) if t != c and p == c)
        fn = sum(1 for t, p in zip(truth, pred) if t == c and p != c)
        f1 = 2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else 0.0
        out += f1 * sum(1 for t in truth if t == c)
    return out / total if total else 0.0


def test_label_noise_matches_brute_force(spark):
    con = duck(SF)
    pairs = con.execute(
        f"SELECT subject_id, epoch_ts, psg_sleep, aws_sleep FROM ({reference_sql('psg_aws_alignment')}) WHERE aws_sleep IS NOT NULL"
    ).fetchall()
    buckets = [_bucket(s, t, 10000) for s, t, _, _ in pairs]
    got = {round(r["noise"], 2): r for r in evaluation.label_noise_sensitivity(spark, SF).collect()}
    expected = {}
    for i in range(11):
        q = round(0.05 * i, 2)
        flipped = [1 - p if b < round(q * 10000) else p for (_, _, p, _), b in zip(pairs, buckets)]
        expected[q] = (
            _weighted_f1([p for _, _, p, _ in pairs], flipped),
            _weighted_f1([a for _, _, _, a in pairs], flipped),
        )
    for q, (f_psg, f_aws) in expected.items():
        assert got[q]["f1_vs_psg"] == pytest.approx(f_psg)
        assert got[q]["f1_vs_aws"] == pytest.approx(f_aws)
    best = min(expected, key=lambda q: (abs(expected[q][0] - 0.95), q))
    assert [q for q, r in got.items() if r["is_operating_point"]] == [best]


def _runs_by_hand(values):
    ids, rid, prev = [], 0, None
    for v in values:
        if v is not None and prev is not None and v != prev:
            rid += 1
        ids.append(rid)
        prev = v
    lengths = {}
    for v, r in zip(values, ids):
        lengths[r] = lengths.get(r, 0) + (v is not None)
    return ids, [lengths[r] for r in ids]


@settings(max_examples=6, deadline=None)
@given(n=st.integers(min_value=0, max_value=60), size=st.sampled_from([3, 5, 7]), block=st.sampled_from([4, 8, 16]))
def test_context_windows_count_any_block_size(spark, n, size, block):
    rows = spark.createDataFrame([("S", i, float(i)) for i in range(n)], "k string, pos int, v double")
    w = context_windows(rows, ["k"], "pos", ["v"], size=size, block_rows=block).collect()
    half = size // 2
    assert sorted(r["central_pos"] for r in w) == list(range(half, n - half))
    assert all([s["pos"] for s in r["w"]] == list(range(r["central_pos"] - half, r["central_pos"] + half + 1)) for r in w)
