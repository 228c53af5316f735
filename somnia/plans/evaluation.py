"""Jobs scoring the model and the external scorers against lab labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somnia.functions.labels import binary_prediction
from somnia.functions.time import floor_to_minute, second_of_day
from somnia.operators import evaluation as ev
from somnia.operators.sleep import stack_sources
from somnia.plans import inputs
from somnia.sources.diary import subject_from_participant
from somnia.sources.predictions import current_predictions, is_cv_file
from somnia.tables import read_table

SCORERS = {"model": "pred", "biobank": "biobank_sleep", "aws": "aws_sleep"}
OVERNIGHT_FROM_S = 18 * 3600
OVERNIGHT_TO_S = 12 * 3600
NOISE_LEVELS = [round(0.05 * i, 2) for i in range(11)]
NOISE_TARGET_F1 = 0.95


def _model_pairs(spark: SparkSession, folder: str) -> DataFrame:
    tl = inputs.timeline(spark, folder)
    return tl.select("subject_id", "epoch_ts", F.col("psg_sleep").alias("truth"), F.col("pred")).where(
        F.col("truth").isNotNull() & F.col("pred").isNotNull()
    )


def _scorer_pairs(timeline: DataFrame) -> DataFrame:
    long = stack_sources(timeline.withColumnRenamed("psg_sleep", "truth"), SCORERS, keep=["truth"])
    return long.select("source", "subject_id", "epoch_ts", "truth", F.col("state").alias("pred"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """2x2 counts of model predictions against lab labels with row percentages; empty cells kept."""
    counts = ev.confusion_counts(_model_pairs(spark, folder), [])
    return ev.confusion_cells(counts, []).select("truth", "predicted", "n", "row_pct")


def overnight_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of each scorer against lab labels inside 18:00-12:00, all four cells."""
    tl = inputs.timeline(spark, folder)
    sod = second_of_day("epoch_ts")
    night = tl.where((sod >= OVERNIGHT_FROM_S) | (sod <= OVERNIGHT_TO_S))
    counts = ev.confusion_counts(_scorer_pairs(night), ["source"])
    return ev.confusion_cells(counts, ["source"]).select("source", "truth", "predicted", "n")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1, support plus accuracy, macro and weighted rows per scorer."""
    counts = ev.confusion_counts(_scorer_pairs(inputs.timeline(spark, folder)), ["source"])
    return ev.classification_report(counts, ["source"])


def scorer_epoch_agreement_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement with lab labels per scorer and clock hour, with the share of missed and of false sleep."""
    pairs = _scorer_pairs(inputs.timeline(spark, folder)).withColumn("hour", F.hour("epoch_ts"))
    counts = ev.confusion_counts(pairs, ["source", "hour"]).where("n > 0")
    pct = lambda count: 100.0 * count / F.col("n")
    return counts.select(
        "source",
        "hour",
        F.col("n").alias("n_epochs"),
        pct(F.col("tp") + F.col("tn")).alias("agree_pct"),
        pct(F.col("fn")).alias("missed_sleep_pct"),
        pct(F.col("fp")).alias("false_sleep_pct"),
    )


def model_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Macro F1 and kappa of the model and the third-party baseline on the same night epochs, per subject and overall.

    Only epochs that both scored, that have a lab label and whose model score
    is out-of-fold count, so the model never trained on them.
    """
    tl = inputs.night_timeline(spark, folder, exclude_lab_day=False)
    both = tl.where("episode_id > 0 and psg_sleep is not null and pred is not null and biobank_sleep is not null and is_cv_prediction")
    truth, cells = F.col("psg_sleep"), {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts = [
        F.count_if((truth == t) & (F.col(column) == p)).alias(f"{who}_{cell}")
        for who, column in (("model", "pred"), ("baseline", "biobank_sleep"))
        for cell, (t, p) in cells.items()
    ]
    rows = both.rollup("subject_id").agg(F.count(F.lit(1)).alias("n_epochs"), *counts)

    def quality(who: str) -> tuple[F.Column, F.Column]:
        tp, fp, fn, tn = (F.col(f"{who}_{cell}") for cell in cells)
        f1 = (ev.class_values(tp, fp, fn)["f1"] + ev.class_values(tn, fn, fp)["f1"]) / 2.0
        return f1, ev.kappa(tp, fp, fn, tn)

    (model_f1, model_kappa), (baseline_f1, baseline_kappa) = quality("model"), quality("baseline")
    return rows.select(
        "subject_id",
        "n_epochs",
        model_f1.alias("model_f1"),
        baseline_f1.alias("baseline_f1"),
        (model_f1 - baseline_f1).alias("f1_gain"),
        model_kappa.alias("model_kappa"),
        baseline_kappa.alias("baseline_kappa"),
    )


def positive_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sleep among lab labels and among model predictions, per subject and overall."""
    return (
        _model_pairs(spark, folder)
        .rollup("subject_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("truth").alias("label_rate"),
            F.avg("pred").alias("predicted_rate"),
        )
    )


def cohen_kappa_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Cohen's kappa of model predictions against lab labels, per subject and overall."""
    pairs = _model_pairs(spark, folder)
    counts = pairs.rollup("subject_id").agg(
        F.count_if((F.col("truth") == 1) & (F.col("pred") == 1)).alias("tp"),
        F.count_if((F.col("truth") == 0) & (F.col("pred") == 1)).alias("fp"),
        F.count_if((F.col("truth") == 1) & (F.col("pred") == 0)).alias("fn"),
        F.count_if((F.col("truth") == 0) & (F.col("pred") == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    )
    return counts.select("subject_id", "n", ev.kappa(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("kappa"))


def _scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    preds = current_predictions(inputs.predictions(spark, folder))
    return preds.join(inputs.psg_labels(spark, folder), ["subject_id", "epoch_ts"]).select(
        "subject_id", "epoch_ts", F.col("psg_sleep").alias("y"), F.col("score").alias("p")
    )


def roc_auc_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of model scores against lab labels, per subject and overall (subject NULL)."""
    return ev.roc_auc(_scored_pairs(spark, folder), "subject_id")


def prediction_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean binary cross-entropy of model scores against lab labels, per subject and overall."""
    pairs = _scored_pairs(spark, folder)
    return pairs.rollup("subject_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(ev.log_loss_terms(F.col("y"), F.col("p"))).alias("log_loss")
    )


def psg_aws_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each lab epoch paired with the actigraphy minute containing it (inner join)."""
    psg = inputs.psg_labels(spark, folder).withColumn("minute_ts", floor_to_minute("epoch_ts"))
    return psg.join(inputs.aws_labels(spark, folder), ["subject_id", "minute_ts"]).select(
        "subject_id", "epoch_ts", "psg_sleep", "aws_sleep", "aws_interval_status"
    )


def baseline_minute_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per actigraphy minute, the baseline score of the epoch starting exactly on it."""
    base = inputs.baseline_wall(spark, folder).withColumnRenamed("epoch_ts", "minute_ts")
    return inputs.aws_labels(spark, folder).join(base, ["subject_id", "minute_ts"], "left").select(
        "subject_id", "minute_ts", "aws_sleep", "biobank_sleep"
    )


def label_disagreement_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects ranked by how often actigraphy disagrees with (or lacks) the lab label."""
    psg = inputs.psg_labels(spark, folder).withColumn("minute_ts", floor_to_minute("epoch_ts"))
    aws = inputs.aws_labels(spark, folder).select("subject_id", "minute_ts", "aws_sleep")
    rows = psg.join(aws, ["subject_id", "minute_ts"], "left")
    differs = F.coalesce(F.col("aws_sleep") != F.col("psg_sleep"), F.lit(True))
    per = rows.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n"), (100.0 * F.avg(differs.cast("int"))).alias("disagree_pct")
    )
    # One row per subject: a global ordering of this small table is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("disagree_pct"), F.asc("subject_id")))
    return per.withColumn("rank", rank.cast("int"))


def label_prediction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled subject: lab epochs, those without a model prediction, and their percentage."""
    preds = current_predictions(inputs.predictions(spark, folder)).select(
        "subject_id", "epoch_ts", F.lit(True).alias("_has")
    )
    rows = inputs.psg_labels(spark, folder).join(preds, ["subject_id", "epoch_ts"], "left")
    return rows.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_labels"), F.count_if(F.col("_has").isNull()).alias("n_unmatched")
    ).withColumn("unmatched_pct", 100.0 * F.col("n_unmatched") / F.col("n_labels"))


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Model quality on held-out subjects: macro scores, kappa, specificity and coverage.

    Held-out subjects are the lab-labelled subjects with no row in any
    out-of-fold file; a held-out subject without any prediction counts fully
    as unmatched.
    """
    preds = inputs.predictions(spark, folder)
    in_cv = preds.where(is_cv_file()).select("subject_id").distinct()
    labels = inputs.psg_labels(spark, folder).join(in_cv, "subject_id", "left_anti")
    held = labels.select("subject_id").distinct()
    ordinary = current_predictions(preds.where(~is_cv_file()).join(held, "subject_id", "left_semi"))
    rows = labels.join(ordinary.select("subject_id", "epoch_ts", "pred"), ["subject_id", "epoch_ts"], "left")
    counts = rows.agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count_if(F.col("pred").isNull()).alias("n_unmatched"),
        F.count_if((F.col("psg_sleep") == 1) & (F.col("pred") == 1)).alias("tp"),
        F.count_if((F.col("psg_sleep") == 0) & (F.col("pred") == 1)).alias("fp"),
        F.count_if((F.col("psg_sleep") == 1) & (F.col("pred") == 0)).alias("fn"),
        F.count_if((F.col("psg_sleep") == 0) & (F.col("pred") == 0)).alias("tn"),
    ).withColumn("n", F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))
    s = ev.summary_values(counts)
    def pct(c: str) -> F.Column:
        return F.bround(F.col(c) * 100.0, 2)

    return s.select(
        "n_labels",
        F.when(F.col("n_labels") > 0, 100.0 * F.col("n_unmatched") / F.col("n_labels")).cast("double").alias("unmatched_pct"),
        pct("f1_macro").alias("f1_macro"),
        pct("recall_macro").alias("recall_macro"),
        pct("precision_macro").alias("precision_macro"),
        pct("kappa").alias("kappa"),
        pct("specificity").alias("specificity"),
        pct("npv").alias("npv"),
    )


def subgroup_bias_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-subject model quality against lab labels inside diary nights, averaged by sex."""
    tl = inputs.night_timeline(spark, folder, exclude_lab_day=False)
    pairs = tl.where((F.col("episode_id") > 0) & F.col("pred").isNotNull() & F.col("psg_sleep").isNotNull())
    counts = ev.confusion_counts(pairs.withColumnRenamed("psg_sleep", "truth"), ["subject_id"])
    s = ev.summary_values(counts)
    metrics = ["precision_macro", "recall_macro", "f1_macro", "kappa", "specificity"]
    demo = read_table(spark, folder, "demographics").select(
        subject_from_participant("participant_no").alias("subject_id"),
        F.upper(F.trim("sex")).alias("sex"),
    )
    per = s.join(demo, "subject_id", "left").withColumn(
        "sex", F.when(F.coalesce(F.col("sex"), F.lit("")) == "", F.lit("unknown")).otherwise(F.col("sex"))
    )
    long = per.unpivot(["subject_id", "sex"], metrics, "metric", "value")
    return long.groupBy("sex", "metric").agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n_subjects")
    )


def _psg_vs_aws(spark: SparkSession, folder: str) -> DataFrame:
    """Lab epochs with a known actigraphy state of their minute."""
    return psg_aws_alignment(spark, folder).where(F.col("aws_sleep").isNotNull())


def label_ceiling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lab scored against actigraphy (A) and baseline against lab (B), per class, with the F1 gap."""
    a = _psg_vs_aws(spark, folder).select(F.col("aws_sleep").alias("truth"), F.col("psg_sleep").alias("pred"))
    b = (
        inputs.psg_labels(spark, folder)
        .join(inputs.baseline_wall(spark, folder), ["subject_id", "epoch_ts"])
        .where(F.col("biobank_sleep").isNotNull())
        .select(F.col("psg_sleep").alias("truth"), F.col("biobank_sleep").alias("pred"))
    )
    pa = ev.per_class(ev.confusion_counts(a, []), [])
    pb = ev.per_class(ev.confusion_counts(b, []), [])
    pa = pa.select("class", *[F.col(c).alias(f"{c}_a") for c in ("precision", "recall", "f1", "support")])
    pb = pb.select("class", *[F.col(c).alias(f"{c}_b") for c in ("precision", "recall", "f1", "support")])
    return pa.join(pb, "class", "full").withColumn("f1_gap", F.col("f1_b") - F.col("f1_a"))


def label_noise_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted F1 of noisily flipped lab labels against lab and actigraphy truth, per noise level.

    Each epoch's flip is decided by a reproducible hash bucket, so every level
    is evaluated in one pass of conditional counts (no replication of rows).
    """
    pairs = _psg_vs_aws(spark, folder).withColumn("_b", ev.hash_bucket(["subject_id", "epoch_ts"], 10000))
    aggs = []
    for i, q in enumerate(NOISE_LEVELS):
        flipped = F.col("_b") < F.lit(int(round(q * 10000)))
        fp_ = F.when(flipped, 1 - F.col("psg_sleep")).otherwise(F.col("psg_sleep"))
        for tname in ("psg_sleep", "aws_sleep"):
            t = F.col(tname)
            key = f"{i}_{tname}"
            aggs += [
                F.count_if((t == 1) & (fp_ == 1)).alias(f"tp_{key}"),
                F.count_if((t == 0) & (fp_ == 1)).alias(f"fp_{key}"),
                F.count_if((t == 1) & (fp_ == 0)).alias(f"fn_{key}"),
                F.count_if((t == 0) & (fp_ == 0)).alias(f"tn_{key}"),
            ]
    counts = pairs.agg(*aggs)

    def weighted_f1(key: str) -> F.Column:
        tp, fp, fn, tn = (F.col(f"{c}_{key}") for c in ("tp", "fp", "fn", "tn"))
        f1_1 = F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(0.0)
        f1_0 = F.when(2 * tn + fn + fp > 0, 2 * tn / (2 * tn + fn + fp)).otherwise(0.0)
        n = tp + fp + fn + tn
        return F.when(n > 0, ((tp + fn) * f1_1 + (tn + fp) * f1_0) / n).otherwise(0.0)

    rows = F.array(
        *[
            F.struct(
                F.lit(q).cast("double").alias("noise"),
                weighted_f1(f"{i}_psg_sleep").cast("double").alias("f1_vs_psg"),
                weighted_f1(f"{i}_aws_sleep").cast("double").alias("f1_vs_aws"),
            )
            for i, q in enumerate(NOISE_LEVELS)
        ]
    )
    levels = counts.select(F.explode(rows).alias("r")).select("r.*")
    # Eleven rows: ranking them in one window is trivial.
    closest = F.row_number().over(Window.orderBy(F.abs(F.col("f1_vs_psg") - NOISE_TARGET_F1), F.col("noise")))
    return levels.select("noise", "f1_vs_psg", "f1_vs_aws", (closest == 1).alias("is_operating_point"))


def score_threshold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which score should count as sleep: quality and bias of out-of-fold predictions against lab labels at each threshold."""
    unseen = current_predictions(inputs.predictions(spark, folder)).where("is_cv").select("subject_id", "epoch_ts", "score")
    pairs = unseen.join(inputs.psg_labels(spark, folder), ["subject_id", "epoch_ts"])
    return ev.threshold_report(pairs, truth="psg_sleep")
