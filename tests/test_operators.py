"""Hand-worked cases for the operators' edge semantics.

Inputs are small sequences built here; ``None`` is a missing value.  Epochs
are 30 s apart starting at 22:00.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from somnia.functions.labels import binary_prediction
from somnia.functions.text import clean_clock_time, text_between
from somnia.operators import evaluation as ev
from somnia.operators import signal as sig
from somnia.operators.sleep import sleep_summary
from somnia.operators.timeline import participation_grid, tag_nights, tag_nights_by_markers
from somnia.operators.windows import context_windows, subject_folds
from somnia.sources import diary, labels

T0 = dt.datetime(2022, 3, 1, 22, 0, 0)


def at(i):
    return T0 + dt.timedelta(seconds=30 * i)


def sequence(spark, values, subject="P0000001", col="state"):
    rows = [(subject, at(i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"subject_id string, epoch_ts timestamp_ntz, {col} int")


def ordered(df, col, order="epoch_ts"):
    return [r[col] for r in df.orderBy(order).collect()]


# --- nightly measures -----------------------------------------------------------------


@pytest.mark.parametrize(
    "values, expected",
    [
        ([0, 0, 1, 1, 0, None, 1, 0], (4.0, 1.5, 0.375, 1.0, 1.0)),
        ([1, 1, 1, 1], (2.0, 2.0, 1.0, 0.0, None)),
        ([0, 0], (1.0, 0.0, 0.0, None, None)),
        ([None, None], (1.0, 0.0, 0.0, None, None)),
    ],
)
def test_sleep_summary_edges(spark, values, expected):
    states = sequence(spark, values)
    r = sleep_summary(states, ["subject_id"]).collect()[0]
    assert (r["trt"], r["tst"], r["seef"], r["sol"], r["waso"]) == expected


def test_sleep_summary_adds_up_on_fully_scored_nights(spark):
    values = [0, 0, 1, 1, 0, 1, 1, 0, 0, 1]
    r = sleep_summary(sequence(spark, values), ["subject_id"]).collect()[0]
    assert r["sol"] + r["tst"] + (r["waso"] or 0) == r["trt"]


# --- runs, smoothing and bouts --------------------------------------------------------


def _smooth_by_hand(values, rules):
    """Brute force on a Python list: runs recomputed before each pass."""
    cur = list(values)
    for convert_to, min_len in rules:
        run_ids, rid, prev = [], 0, None
        for v in cur:
            if v is not None and prev is not None and v != prev:
                rid += 1
            run_ids.append(rid)
            prev = v
        lengths = {}
        for v, r in zip(cur, run_ids):
            lengths[r] = lengths.get(r, 0) + (v is not None)
        cur = [convert_to if v == 1 - convert_to and lengths[r] < min_len else v for v, r in zip(cur, run_ids)]
    return cur


# --- grid and nights ------------------------------------------------------------------


def test_grid_unites_periods_and_skips_open_ones(spark):
    p = spark.createDataFrame(
        [
            ("P0000001", at(0), at(4)),
            ("P0000001", at(3), at(6)),
            ("P0000001", at(10), None),
            ("P0000002", at(5), at(2)),
        ],
        "subject_id string, start_timestamp timestamp_ntz, end_timestamp timestamp_ntz",
    )
    g = participation_grid(p).orderBy("epoch_ts").collect()
    assert [r["epoch_ts"] for r in g] == [at(i) for i in range(7)]
    assert [r["period_start"] for r in g] == [at(0)] * 3 + [at(3)] * 4


def _nights(spark, intervals):
    return spark.createDataFrame(
        [("P0000001", at(a) if isinstance(a, int) else a, at(b)) for a, b in intervals],
        "subject_id string, lights_off timestamp_ntz, lights_on timestamp_ntz",
    )


def test_nights_interval_mode(spark):
    epochs = sequence(spark, [0] * 8).select("subject_id", "epoch_ts")
    tagged = tag_nights(epochs, _nights(spark, [(1, 3), (5, 7)]))
    assert ordered(tagged, "episode_id") == [0, 1, 1, 0, 0, 2, 2, 0]


def test_nights_marker_mode_on_grid(spark):
    epochs = sequence(spark, [0] * 8).select("subject_id", "epoch_ts")
    tagged = tag_nights_by_markers(epochs, _nights(spark, [(1, 3), (5, 7)]))
    assert ordered(tagged, "episode_id") == [0, 1, 1, 0, 0, 2, 2, 0]


def test_nights_marker_mode_loses_nights_after_an_off_grid_marker(spark):
    epochs = sequence(spark, [0] * 8).select("subject_id", "epoch_ts")
    off_grid = at(1) + dt.timedelta(seconds=10)
    tagged = tag_nights_by_markers(epochs, _nights(spark, [(off_grid, 3), (5, 7)]))
    assert ordered(tagged, "running_sum") == [0, 0, 0, -1, -1, 0, 0, -1]
    assert set(ordered(tagged, "episode_id")) == {0}


def test_overlapping_nights_give_epochs_to_the_later_one(spark):
    epochs = sequence(spark, [0] * 8).select("subject_id", "epoch_ts")
    tagged = tag_nights(epochs, _nights(spark, [(0, 5), (3, 7)]))
    assert ordered(tagged, "episode_id") == [1, 1, 1, 2, 2, 2, 2, 0]


# --- windows and folds ----------------------------------------------------------------


@pytest.mark.parametrize("n", [0, 2, 3, 5, 40])
def test_context_windows_count_and_order(spark, n):
    rows = spark.createDataFrame([("S", i, float(i)) for i in range(n)] or [("S", 0, 0.0)], "k string, pos int, v double")
    if n == 0:
        rows = rows.limit(0)
    w = context_windows(rows, ["k"], "pos", ["v"], size=3, block_rows=4)
    got = w.orderBy("central_pos").collect()
    assert [r["central_pos"] for r in got] == list(range(1, n - 1))
    for r in got:
        assert [s["pos"] for s in r["w"]] == [r["central_pos"] - 1, r["central_pos"], r["central_pos"] + 1]


def test_context_window_size_must_be_odd(spark):
    rows = spark.createDataFrame([("S", 0, 0.0)], "k string, pos int, v double")
    with pytest.raises(ValueError):
        context_windows(rows, ["k"], "pos", ["v"], size=4)


def test_subject_folds_contiguous_larger_first(spark):
    ids = [f"P{i:07d}" for i in range(1, 37) if i != 27]
    folds = subject_folds(spark.createDataFrame([(i,) for i in ids], "subject_id string"), 3).collect()
    by_fold = {}
    for r in folds:
        by_fold.setdefault(r["fold"], []).append(r["subject_id"])
    assert [len(by_fold[k]) for k in (1, 2, 3)] == [12, 12, 11]
    assert sorted(by_fold[1])[-1] < sorted(by_fold[2])[0] < sorted(by_fold[3])[0]


# --- raw signal -----------------------------------------------------------------------


def _samples(spark, files):
    rows = []
    base = dt.datetime(2022, 3, 1, 12, 0, 0)
    for name, start, n in files:
        for i in range(n):
            rows.append(("P0000001", name, base + dt.timedelta(milliseconds=10 * (start + i)), float(i), 0.0, 1.0, 20.0))
    return spark.createDataFrame(
        rows, "subject_id string, file_name string, time timestamp_ntz, x double, y double, z double, temperature double"
    )


def test_trimming_and_row_count_epochs(spark):
    s = _samples(spark, [("AX3_P0000001_1.cwa", 0, 7), ("AX3_P0000001_2.cwa", 100, 5)])
    e = sig.assign_epochs(s, rows_per_epoch=3)
    assert e.count() == 9
    assert sorted({r["epoch_id"] for r in e.collect()}) == [0, 1, 2]
    kept_second = e.where(F.col("file_name").endswith("_2.cwa")).count()
    assert kept_second == 3


def test_zscore_and_block_max_pooling(spark):
    # Made-up readings: x = -1, -2, 3, 4 with a missing fifth-like NaN-free channel layout.
    s = spark.createDataFrame(
        [("P0000001", "AX3_P0000001_1.cwa", dt.datetime(2022, 3, 1, 12, 0, 0, 10000 * i), v, 0.0, 1.0, float("nan"))
         for i, v in enumerate([-1.0, -2.0, 3.0, 4.0])],
        "subject_id string, file_name string, time timestamp_ntz, x double, y double, z double, temperature double",
    )
    out = sig.convert_to_epochs(s, rows_per_epoch=4, blocks=2).collect()[0]
    xs = [-1.0, -2.0, 3.0, 4.0]
    m = sum(xs) / 4
    sd = math.sqrt(sum((v - m) ** 2 for v in xs) / 3)
    z = [round((v - m) / sd, 4) for v in xs]
    assert out["x"] == [max(z[:2]), max(z[2:])]
    assert out["temp"] == [None, None]


def test_channel_stats_skip_nan(spark):
    s = spark.createDataFrame(
        [("P0000001", v) for v in [1.0, 2.0, 3.0, float("nan"), None]], "subject_id string, x double"
    )
    r = sig.channel_stats(s, channels=("x",)).collect()[0]
    assert (r["n"], r["mean"], r["sd"]) == (3, 2.0, 1.0)


# --- parsing --------------------------------------------------------------------------


def test_stage_parsing_and_unknown_stage(spark):
    # Made-up lab stage lines for the test.
    def lines(stages):
        data = [("LAB_P0000001_PSG_Sleep profile_V4_N1.txt", 1, "header")]
        data += [
            ("LAB_P0000001_PSG_Sleep profile_V4_N1.txt", i + 2, at(i).strftime("%d.%m.%Y %H:%M:%S") + ",000;" + st)
            for i, st in enumerate(stages)
        ]
        return spark.createDataFrame(data, "file_name string, line_no int, line string")

    good = labels.parse_psg_stages(lines(["Wake", " N2", "A", "REM"]))
    assert ordered(good, "psg_sleep") == [0, 1, 1]
    with pytest.raises(Exception, match="N4"):
        labels.parse_psg_stages(lines(["Wake", "N4"])).collect()


def test_clock_cleaning(spark):
    df = spark.createDataFrame([("~22:45:00 pm",), ("23:15",), ("n/a",), (None,), ("25:00:00",)], "t string")
    assert [r[0] for r in df.select(clean_clock_time("t")).collect()] == ["22:45:00", None, None, None, None]


def test_single_date_diary_rule(spark):
    d = dt.date(2021, 7, 20)
    rows = [("single_date", "p0000001", d, t, None, "07:00:00") for t in ("23:15:00", "00:30:00", "12:30:00")]
    df = spark.createDataFrame(
        rows,
        "sheet string, participant_no string, date_gotosleep date, gotosleep string, date_finalawake date, finalawake string",
    )
    out = diary.sleep_diary_intervals(df).orderBy("lights_off").collect()
    assert [r["lights_off"] for r in out] == [
        dt.datetime(2021, 7, 20, 23, 15),
        dt.datetime(2021, 7, 21, 0, 30),
        dt.datetime(2021, 7, 21, 12, 30),
    ]
    assert {r["lights_on"] for r in out} == {dt.datetime(2021, 7, 21, 7, 0)}
    assert {r["subject_id"] for r in out} == {"P0000001"}


def test_baseline_wall_clock_and_utc(spark):
    df = spark.createDataFrame(
        [("biobank_P0000001.csv", "2021-07-21 02:00:31.123000+0100 [Europe/London]", 1.0)],
        "file_name string, time string, sleep double",
    )
    wall = labels.parse_baseline(df, "wall").collect()[0]
    utc = labels.parse_baseline(df, "utc").collect()[0]
    assert wall["epoch_ts"] == dt.datetime(2021, 7, 21, 2, 0, 30)
    assert utc["epoch_ts_utc"] == dt.datetime(2021, 7, 21, 1, 0, 30)
    assert wall["subject_id"] == "P0000001"


def test_text_between(spark):
    df = spark.createDataFrame([("LAB_P1_PSG_x_PSG.txt",), ("LAB__PSG",), ("other",), (None,)], "f string")
    assert [r[0] for r in df.select(text_between("f", "LAB_", "_PSG")).collect()] == ["P1", None, None, None]


def test_strict_threshold(spark):
    df = spark.createDataFrame([(0.49,), (0.5,), (0.51,), (None,)], "s double")
    assert [r[0] for r in df.select(binary_prediction("s")).collect()] == [0, 0, 1, None]


# --- classification and agreement -----------------------------------------------------


def test_classification_counts_and_scores(spark):
    truth = [1, 1, 1, 1, 1, 1, 0, 0, 0, 0]
    pred = [1, 1, 1, 1, 1, 0, 0, 0, 1, 1]
    pairs = spark.createDataFrame(list(zip(truth, pred)), "truth int, pred int")
    counts = ev.confusion_counts(pairs, [])
    c = counts.collect()[0]
    assert (c["tp"], c["fn"], c["tn"], c["fp"]) == (5, 1, 2, 2)
    s = ev.summary_values(counts).collect()[0]
    assert s["f1_macro"] == pytest.approx(0.6703, abs=1e-4)
    assert s["f1_weighted"] == pytest.approx(0.6901, abs=1e-4)
    assert s["kappa"] == pytest.approx(0.3478, abs=1e-4)
    assert s["specificity"] == pytest.approx(0.5)
    assert s["npv"] == pytest.approx(0.6667, abs=1e-4)
    per = {r["class"]: r for r in ev.per_class(counts, []).collect()}
    assert per[1]["f1"] == pytest.approx(0.7692, abs=1e-4)


def test_absent_class_scores_zero_and_kappa_null(spark):
    pairs = spark.createDataFrame([(1, 1), (1, 1)], "truth int, pred int")
    s = ev.summary_values(ev.confusion_counts(pairs, [])).collect()[0]
    assert s["precision_macro"] == 0.5 and s["kappa"] is None


def test_roc_auc_counts_ties_as_half(spark):
    pairs = spark.createDataFrame(
        [("S", 1, 0.9), ("S", 1, 0.4), ("S", 0, 0.4), ("S", 0, 0.1)], "g string, y int, p double"
    )
    # Pairs (pos, neg): (0.9, 0.4) win, (0.9, 0.1) win, (0.4, 0.4) tie, (0.4, 0.1) win.
    assert {r["g"]: (r["n"], r["auc"]) for r in ev.roc_auc(pairs, "g").collect()} == {"S": (4, 3.5 / 4), None: (4, 3.5 / 4)}


def test_roc_auc_of_crowded_scores_is_exact_over_even_ranges(spark, monkeypatch):
    monkeypatch.setattr(ev, "SCORES_PER_RANGE", 20)
    rng = random.Random(4)
    rows = [(rng.choice("ab"), rng.randrange(2), rng.choice([0.0, 1.0, rng.random() ** 9])) for _ in range(400)]
    got = {r["g"]: r["auc"] for r in ev.roc_auc(spark.createDataFrame(rows, "g string, y int, p double"), "g").collect()}
    for key in ("a", "b", None):
        pos, neg = ([p for g, y, p in rows if y == want and key in (g, None)] for want in (1, 0))
        assert got[key] == pytest.approx(sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg))


def test_actigraphy_minutes_reach_epochs_of_any_phase(spark):
    from somnia.operators.timeline import epoch_phases, merge_scorer_timeline

    start = dt.datetime(2022, 3, 1, 22, 0, 10)
    part = spark.createDataFrame(
        [("P0000001", start, start + dt.timedelta(minutes=2))],
        "subject_id string, start_timestamp timestamp_ntz, end_timestamp timestamp_ntz",
    )
    grid = participation_grid(part)
    none = spark.createDataFrame([], "subject_id string, epoch_ts timestamp_ntz, file_name string, score double")
    base = spark.createDataFrame([], "subject_id string, epoch_ts timestamp_ntz, biobank_sleep int")
    psg = spark.createDataFrame([], "subject_id string, epoch_ts timestamp_ntz, psg_sleep int")
    aws = spark.createDataFrame(
        [
            ("P0000001", dt.datetime(2022, 3, 1, 22, 0, 0), 1, 1),
            ("P0000001", dt.datetime(2022, 3, 1, 22, 1, 0), 0, 0),
            ("P0000001", dt.datetime(2022, 3, 1, 22, 2, 30), 1, 1),
        ],
        "subject_id string, minute_ts timestamp_ntz, aws_sleep int, aws_interval_status int",
    )
    for phases in (None, epoch_phases(part)):
        t = merge_scorer_timeline(grid, none, base, psg, aws, phases=phases)
        got = [(r["epoch_ts"].second, r["epoch_ts"].minute, r["aws_sleep"]) for r in t.orderBy("epoch_ts").collect()]
        assert got == [(10, 0, 1), (40, 0, 1), (10, 1, 0), (40, 1, 0), (10, 2, None)]


def test_bounded_broadcast_falls_back_to_a_shuffle_join(spark):
    from somnia.operators.joins import bounded_broadcast

    big = spark.createDataFrame([(f"P{i % 5}", i) for i in range(200)], "subject_id string, v int")
    dim = spark.createDataFrame([(f"P{i}", i * 10) for i in range(5)], "subject_id string, w int")
    expected = sorted(tuple(r) for r in big.join(dim, "subject_id").collect())
    for limit in (0, 100):
        got = sorted(tuple(r) for r in big.join(bounded_broadcast(dim, max_rows=limit), "subject_id").collect())
        assert got == expected


def test_bounded_broadcast_measures_bytes(spark):
    from somnia.operators.joins import bounded_broadcast

    lists = spark.range(10).selectExpr("id", "repeat('x', 1000) text", "array(id, id) list")
    plan = lambda **limits: spark.range(10).join(bounded_broadcast(lists, **limits), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan() and "broadcast" not in plan(max_bytes=5000) and "broadcast" not in plan(max_rows=5)
