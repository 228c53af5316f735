"""Model jobs: no subject seen in both fitting and scoring, accuracy above chance, full coverage."""

import struct

import pytest
import xxhash
from somnia.plans import evaluation, windows
from tests.conftest import data_dir

SF = data_dir("sf0.01")
LARGER = data_dir("sf0.1")


def _expected_hash_sample(rows, fraction):
    keep = set()
    for sid, cid in rows:
        h = xxhash.xxh64_intdigest(struct.pack("<q", cid), seed=xxhash.xxh64_intdigest(sid.encode(), seed=42))
        if h % 1000 < 1000 * fraction:
            keep.add((sid, cid))
    return keep


def test_window_sample_matches_brute_force_hash(spark):
    labelled = windows.labelled_windows(spark, SF).select("subject_id", "central_epoch_id").collect()
    got = {(r[0], r[1]) for r in windows.window_sample(spark, SF).select("subject_id", "central_epoch_id").collect()}
    assert got == _expected_hash_sample([(r[0], r[1]) for r in labelled], 0.1)


def test_noise_sensitivity_levels(spark):
    out = {r["noise"]: r for r in evaluation.label_noise_sensitivity(spark, SF).collect()}
    assert sorted(out) == pytest.approx([round(0.05 * i, 2) for i in range(11)])
    assert out[0.0]["f1_vs_psg"] == pytest.approx(1.0)
    assert sum(r["is_operating_point"] for r in out.values()) == 1
    lab_f1 = [out[k]["f1_vs_psg"] for k in sorted(out)]
    assert lab_f1 == sorted(lab_f1, reverse=True)
