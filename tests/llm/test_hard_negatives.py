"""Hard negatives against a full ranking in plain Python."""

import math
import random

import numpy as np
import pytest

from somnia.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, n_rows int"


def by_ranking(rows, anchors):
    usable = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = (label, [math.floor(256 * float(np.float32(x))) for x in v])
    out = set()
    for a, (label, av) in usable.items():
        if not anchors(a):
            continue
        score = sorted((-sum(x * y for x, y in zip(av, v)), i) for i, (_, v) in usable.items() if i != a)
        for ps, p in [s for s in score if usable[s[1]][0] == label][:5]:
            hard = [s for s in score if usable[s[1]][0] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps][:3]
            out |= {(a, p, rank, n, -ps, -ns) for rank, (ns, n) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("block", [37, 2048])
def test_same_as_a_full_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block)
    monkeypatch.setattr(hn, "FIRST_DEPTH", 4)
    rng = random.Random(block)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in centres[i % 4]], i % 3) for i in range(300)]
    rows += [(300 + i, rows[i][1], 2) for i in range(40)]  # ties
    rows += [(400, None, 1), (401, [0.1, None], 1), (402, [0.1, float("nan")], 1), (403, [float("inf")], 0), (404, [0.2], None), (405, [0.5], 1), (406, [], 1), (None, [1.0], 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = [tuple(r) for r in hn.mine_hard_negatives(table, "vec_id % 5 = 0").collect()]
    assert len(got) == len(set(got))
    assert set(got) == by_ranking(rows, lambda i: i % 5 == 0)


def test_stops_before_the_lists_end(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = np.r_[rng.integers(0, 10, (5000, 2)), [[900, 900], [800, 950]]]
    block = hn.Block(np.arange(len(vectors)), np.zeros(len(vectors)), list(vectors))
    scored, product = [], hn._product
    monkeypatch.setattr(hn, "_product", lambda a, b: scored.append(len(b)) or product(a, b))
    (((rows, score),),) = block.best(np.array([[1, 1]]), np.zeros((1, len(vectors)), dtype=bool), [np.array([[0, 10**9]])], 2)
    assert list(rows) == [5000, 5001] and list(score) == [1800, 1750] and sum(scored) < 200


def test_empty_and_single_rows(spark):
    assert hn.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
    assert hn.mine_hard_negatives(spark.createDataFrame([(1, [0.5], 0, "", 0)], SCHEMA)).collect() == []
