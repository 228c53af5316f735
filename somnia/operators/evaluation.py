"""Classification quality of one 0/1 sequence against another.

Every count-based metric derives from one aggregate of ``tp, fp, fn, tn``
per group, which Spark computes as a partial (map-side) plus final
aggregate.  Sleep is the positive class 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnia.operators.ordered import sequence_context
from somnia.session import materialize

# Distinct scores that one task ranks, about.
SCORES_PER_RANGE = 100_000


def confusion_counts(pairs: DataFrame, group: Sequence[str], truth: str = "truth", pred: str = "pred") -> DataFrame:
    """``tp, fp, fn, tn`` and ``n`` per group over rows where both values are known.

    A group without any such row keeps its row, with zero counts.
    """
    t, p = F.col(truth), F.col(pred)
    return pairs.groupBy(*group).agg(
        F.count_if((t == 1) & (p == 1)).alias("tp"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
        F.count_if((t == 0) & (p == 0)).alias("tn"),
        F.count_if(t.isNotNull() & p.isNotNull()).alias("n"),
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0 (undefined precision, recall, F1)."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0)).cast("double")


def class_values(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
    }


def per_class(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """One row per group and class (0, 1) with precision, recall, F1 and support."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    rows = []
    for cls, (a, b, c, support) in {0: (tn, fn, fp, tn + fp), 1: (tp, fp, fn, tp + fn)}.items():
        v = class_values(a, b, c)
        rows.append(
            F.struct(
                F.lit(cls).alias("class"),
                v["precision"].alias("precision"),
                v["recall"].alias("recall"),
                v["f1"].alias("f1"),
                support.cast("long").alias("support"),
            )
        )
    return counts.select(*group, F.explode(F.array(*rows)).alias("r")).select(*group, "r.*")


def summary_values(counts: DataFrame) -> DataFrame:
    """Macro and weighted precision, recall, F1, accuracy, kappa, specificity and NPV."""
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    c1 = class_values(tp, fp, fn)
    c0 = class_values(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    out = {}
    for m in ("precision", "recall", "f1"):
        out[f"{m}_macro"] = (c0[m] + c1[m]) / 2.0
        out[f"{m}_weighted"] = F.when(n > 0, (c0[m] * s0 + c1[m] * s1) / n).otherwise(F.lit(0.0))
    out["accuracy"] = F.when(n > 0, (tp + tn) / n)
    out["kappa"] = kappa(tp, fp, fn, tn)
    out["specificity"] = c0["recall"]
    out["npv"] = c0["precision"]
    return counts.withColumns({k: v.cast("double") for k, v in out.items()})


def kappa(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Cohen's kappa from the 2x2 counts; NULL when chance agreement is 1 or there are no pairs."""
    n = (tp + fp + fn + tn).cast("double")
    po = (tp + tn) / n
    pe = ((tp + fn) / n) * ((tp + fp) / n) + ((tn + fp) / n) * ((tn + fn) / n)
    return F.when((n > 0) & (pe != 1.0), (po - pe) / (1.0 - pe)).cast("double")


def classification_report(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per-class rows ('0', '1') plus 'accuracy', 'macro' and 'weighted' rows per group."""
    group = list(group)
    classes = per_class(counts, group).select(
        *group, F.col("class").cast("string").alias("label"), "precision", "recall", "f1", "support"
    )
    s = summary_values(counts)
    extra = s.select(
        *group,
        F.explode(
            F.array(
                F.struct(
                    F.lit("accuracy").alias("label"),
                    F.col("accuracy").alias("precision"),
                    F.col("accuracy").alias("recall"),
                    F.col("accuracy").alias("f1"),
                    F.col("n").alias("support"),
                ),
                F.struct(
                    F.lit("macro").alias("label"),
                    F.col("precision_macro").alias("precision"),
                    F.col("recall_macro").alias("recall"),
                    F.col("f1_macro").alias("f1"),
                    F.col("n").alias("support"),
                ),
                F.struct(
                    F.lit("weighted").alias("label"),
                    F.col("precision_weighted").alias("precision"),
                    F.col("recall_weighted").alias("recall"),
                    F.col("f1_weighted").alias("f1"),
                    F.col("n").alias("support"),
                ),
            )
        ).alias("r"),
    ).select(*group, "r.*")
    return classes.unionByName(extra)


def confusion_cells(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """All four (truth, predicted) cells per group, with row percentages."""
    cells = [(1, 1, "tp"), (1, 0, "fn"), (0, 1, "fp"), (0, 0, "tn")]
    out = counts.select(
        *group,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(t).alias("truth"),
                        F.lit(p).alias("predicted"),
                        F.col(c).alias("n"),
                        (F.col("tp") + F.col("fn") if t == 1 else F.col("tn") + F.col("fp")).alias("_row"),
                    )
                    for t, p, c in cells
                ]
            )
        ).alias("c"),
    ).select(*group, "c.*")
    return out.withColumn(
        "row_pct", F.when(F.col("_row") > 0, 100.0 * F.col("n") / F.col("_row")).cast("double")
    ).drop("_row")


def threshold_report(pairs: DataFrame, truth: str = "truth", score: str = "score", steps: int = 20) -> DataFrame:
    """Quality and bias of ``score > threshold`` as sleep, for the thresholds 1/steps, 2/steps, ... below 1.

    Pairs are counted once by the number of thresholds that their score
    exceeds; each threshold's counts are sums over that small table.
    ``is_best`` marks the highest macro F1, among equals the threshold closest
    to one half, then the lower one.
    """
    exceeded = F.size(F.filter(F.array(*[F.lit(i / steps) for i in range(1, steps)]), lambda t: F.col(score) > t))
    levels = pairs.groupBy(exceeded.alias("exceeded")).agg(F.count_if(F.col(truth) == 1).alias("asleep"), F.count_if(F.col(truth) == 0).alias("awake"))
    each = levels.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(steps - 1))))
    over = F.col("exceeded") >= F.col("i")
    total = lambda on, c: F.sum(F.when(on, F.col(c)).otherwise(0))
    counts = each.groupBy("i").agg(
        total(over, "asleep").alias("tp"), total(over, "awake").alias("fp"),
        total(~over, "asleep").alias("fn"), total(~over, "awake").alias("tn"),
        F.sum(F.col("asleep") + F.col("awake")).alias("n"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    rank = F.struct("f1_macro", -F.abs(2 * F.col("i") - steps), -F.col("i"))
    return summary_values(counts).select(
        (F.col("i") / steps).alias("threshold"),
        "n",
        "f1_macro",
        class_values(tp, fp, fn)["recall"].alias("sensitivity"),
        "specificity",
        F.when(tp + fn > 0, 100.0 * (fp - fn) / (tp + fn)).alias("sleep_bias_pct"),
        (F.col("i") == F.max_by("i", rank).over(Window.partitionBy())).alias("is_best"),  # one row for each threshold
    )


def roc_auc(pairs: DataFrame, key: str, label: str = "y", score: str = "p") -> DataFrame:
    """Exact area under the ROC curve per ``key`` and, with a NULL key, over all pairs (ties count one half).

    Positives and negatives are counted once per key and distinct score, and
    the counts over all pairs follow from those.  A running sum of negatives
    in score order gives, for each score, the negatives ranked below it.  It
    runs over ranges cut at quantiles of the distinct scores, so scores that
    crowd near 0 and 1 spread evenly over tasks.
    """
    levels = materialize(
        pairs.groupBy(key, score).agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    )
    ranges = levels.count() // SCORES_PER_RANGE + 1
    cuts = levels.agg(F.percentile_approx(score, [i / ranges for i in range(1, ranges)] or [1.0], 100 * ranges)).first()[0] or []
    each = F.explode(F.array(F.struct(F.lit(False).alias("all"), F.col(key).alias("key")), F.struct(F.lit(True).alias("all"), F.lit(None).alias("key"))))
    both = levels.select(each.alias("g"), score, "pos", "neg").select(F.col("g.all").alias("_all"), F.coalesce("g.key", F.lit("")).alias("_key"), score, "pos", "neg")
    both = both.groupBy("_all", "_key", score).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    both = both.withColumn("_range", F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col(score))))
    ranked = sequence_context(both, ["_all", "_key"], [score], "_range", running={"neg": "neg_upto"})
    sums = ranked.groupBy("_all", "_key").agg(
        F.sum(F.col("pos") * (F.col("neg_upto") - 0.5 * F.col("neg"))).alias("_u"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n")
    )
    return sums.select(
        F.when(~F.col("_all"), F.col("_key")).alias(key),
        (F.col("_p") + F.col("_n")).alias("n"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n"))).cast("double").alias("auc"),
    )


def log_loss_terms(y: Column, p: Column, eps: float = 1e-7) -> Column:
    pc = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return -(y * F.log(pc) + (1 - y) * F.log(1 - pc))


def unsigned_mod(h: Column, m: int) -> Column:
    """(h read as an unsigned 64-bit integer) mod m."""
    two64 = F.lit(str(2**64)).cast("decimal(20,0)")
    u = F.when(h < 0, h.cast("decimal(20,0)") + two64).otherwise(h.cast("decimal(20,0)"))
    return (u % F.lit(m)).cast("long")


def hash_bucket(cols: Sequence[str], m: int) -> Column:
    """Reproducible bucket in [0, m) from xxhash64 (seed 42) of the given columns."""
    return unsigned_mod(F.xxhash64(*[F.col(c) for c in cols]), m)
