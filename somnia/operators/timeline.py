"""The dense 30 s timeline: enrolment grid, scorer merge and diary nights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnia.functions.labels import DEFAULT_THRESHOLD
from somnia.functions.time import floor_seconds, floor_to_minute, from_micros, noon_date, to_micros
from somnia.operators.joins import bounded_broadcast
from somnia.operators.ordered import day_bucket, sequence_context, spread_if_large
from somnia.sources.predictions import current_predictions

EPOCH_SECONDS = 30
LAB_DAY_HOURS = 24
HOUR_SECONDS = 3600


def valid_periods(participation: DataFrame) -> DataFrame:
    """Enrolment periods that give epochs: end known and not before the start."""
    return participation.where(
        F.col("end_timestamp").isNotNull() & (F.col("start_timestamp") <= F.col("end_timestamp"))
    )


def participation_grid(participation: DataFrame, epoch_seconds: int = EPOCH_SECONDS) -> DataFrame:
    """Every ``start + k * epoch`` up to ``end`` inclusive of each enrolment period.

    Periods with a NULL end or ``start > end`` give no epochs.  A subject's
    periods are united: an epoch covered by several periods belongs to the
    one with the latest start.  ``day`` counts noon-to-noon days from the
    subject's first epoch and ``lab_day`` marks the last 24 h of the period.
    The grid is generated where the period row lives (no shuffle) and then
    de-duplicated on the well-spread key (subject, epoch), by which a large
    one is dealt to more tasks.
    """
    periods = valid_periods(participation)
    ticks = periods.select(
        "subject_id",
        F.col("start_timestamp").alias("period_start"),
        F.col("end_timestamp").alias("period_end"),
        F.explode(
            F.sequence(
                "start_timestamp",
                "end_timestamp",
                F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(epoch_seconds)),
            )
        ).alias("epoch_ts"),
    )
    spans = (to_micros("end_timestamp") - to_micros("start_timestamp")) / (epoch_seconds * 1_000_000) + 1
    n_ticks = periods.agg(F.sum(F.floor(spans))).first()[0] or 0
    grid = spread_if_large(ticks, n_ticks, "subject_id", "epoch_ts").groupBy("subject_id", "epoch_ts").agg(
        F.max(F.struct("period_start", "period_end")).alias("p")
    )
    # Every period's first tick is its start, so the subject's first noon-day
    # comes from the period table (one row per period) rather than the grid.
    first_day = periods.groupBy("subject_id").agg(F.min(noon_date("start_timestamp")).alias("_first_day"))
    return grid.join(bounded_broadcast(first_day), "subject_id").select(
        "subject_id",
        "epoch_ts",
        F.col("p.period_start").alias("period_start"),
        F.col("p.period_end").alias("period_end"),
        F.datediff(noon_date("epoch_ts"), F.col("_first_day")).alias("day"),
        (F.col("epoch_ts") >= F.timestamp_add("HOUR", F.lit(-LAB_DAY_HOURS), F.col("p.period_end"))).alias(
            "lab_day"
        ),
    )


def epoch_phases(participation: DataFrame, epoch_seconds: int = EPOCH_SECONDS) -> DataFrame:
    """Distinct (subject, phase) of the enrolment grids: each period's start modulo the epoch length.

    Every grid epoch of a period shares its period's phase.
    """
    return participation.select(
        "subject_id", F.pmod(to_micros("start_timestamp"), F.lit(epoch_seconds * 1_000_000)).alias("_phase")
    ).distinct()


def minutes_to_epochs(minutes: DataFrame, phases: DataFrame, epoch_seconds: int = EPOCH_SECONDS) -> DataFrame:
    """Minute-keyed rows re-keyed by the grid epochs that fall in each minute.

    An epoch with phase p lies in minute m exactly when it is m + p or
    m + p + 30 s, so each minute row becomes two epoch rows per phase of its
    subject.  Rows whose minute is not on a whole minute cannot contain an
    epoch's floor and are left out.
    """
    step = epoch_seconds * 1_000_000
    m = to_micros("minute_ts")
    on_minute = minutes.where(F.pmod(m, F.lit(60 * 1_000_000)) == 0)
    return on_minute.join(bounded_broadcast(phases), "subject_id").select(
        "subject_id",
        F.explode(F.array(m + F.col("_phase"), m + F.col("_phase") + F.lit(step))).alias("_us"),
        *[c for c in minutes.columns if c not in ("subject_id", "minute_ts")],
    ).withColumn("epoch_ts", from_micros("_us")).drop("_us")


def merge_scorer_timeline(
    grid: DataFrame,
    predictions: DataFrame,
    baseline: DataFrame,
    psg: DataFrame,
    aws: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    phases: DataFrame | None = None,
) -> DataFrame:
    """Left-join every scorer onto the grid.

    ``predictions`` are raw model rows (reduced to one current score per
    epoch, out-of-fold winning); ``baseline`` and ``psg`` are keyed by
    (subject, epoch_ts); ``aws`` by (subject, minute_ts) and matched on the
    epoch floored to the minute.  The actigraphy minutes are re-keyed by the
    epochs they contain (see :func:`minutes_to_epochs`, with ``phases`` from
    :func:`epoch_phases`, or taken from the grid when not given), so all four
    joins are on (subject, epoch) and share one partitioning of the grid.
    """
    model = current_predictions(predictions, threshold).select(
        "subject_id", "epoch_ts", "pred", F.col("is_cv").alias("is_cv_prediction")
    )
    if phases is None:
        phases = grid.select(
            "subject_id", F.pmod(to_micros("epoch_ts"), F.lit(EPOCH_SECONDS * 1_000_000)).alias("_phase")
        ).distinct()
    aws_epochs = minutes_to_epochs(aws.select("subject_id", "minute_ts", "aws_sleep", "aws_interval_status"), phases)
    out = (
        grid.withColumn("epoch_ts_minutes", floor_to_minute("epoch_ts"))
        .join(model, ["subject_id", "epoch_ts"], "left")
        .join(baseline.select("subject_id", "epoch_ts", "biobank_sleep"), ["subject_id", "epoch_ts"], "left")
        .join(psg.select("subject_id", "epoch_ts", "psg_sleep"), ["subject_id", "epoch_ts"], "left")
        .join(aws_epochs, ["subject_id", "epoch_ts"], "left")
    )
    return out.withColumn("is_cv_prediction", F.coalesce("is_cv_prediction", F.lit(False)))


TIMELINE_COLUMNS = [
    "subject_id",
    "epoch_ts",
    "epoch_ts_minutes",
    "pred",
    "is_cv_prediction",
    "biobank_sleep",
    "psg_sleep",
    "aws_sleep",
    "aws_interval_status",
]

# Scorer name -> timeline column holding its 0/1 state.
SOURCE_COLUMNS = {"model": "pred", "biobank": "biobank_sleep", "psg": "psg_sleep", "aws": "aws_sleep"}


def hours_of(intervals: DataFrame) -> DataFrame:
    """Each interval once for every clock hour it touches (``_hour``); those that don't move forward vanish."""
    last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("lights_on"))
    hours = F.sequence(floor_seconds("lights_off", HOUR_SECONDS), floor_seconds(last, HOUR_SECONDS), F.make_dt_interval(F.lit(0), F.lit(1)))
    return intervals.where(F.col("lights_on") > F.col("lights_off")).withColumn("_hour", F.explode(hours))


def epochs_inside(epochs: DataFrame, intervals: DataFrame) -> DataFrame:
    """Every pair of an epoch and an interval of its subject with ``lights_off <= epoch_ts < lights_on``.

    Intervals are joined by subject and clock hour, and broadcast under a
    checked size, so epochs usually stay where they are.
    """
    e = epochs.withColumn("_hour", floor_seconds("epoch_ts", HOUR_SECONDS))
    inside = e.join(bounded_broadcast(hours_of(intervals)), ["subject_id", "_hour"])
    return inside.where((F.col("lights_off") <= F.col("epoch_ts")) & (F.col("epoch_ts") < F.col("lights_on"))).drop("_hour")


def tag_nights(epochs: DataFrame, nights: DataFrame) -> DataFrame:
    """Tag each epoch with the diary night it falls in (interval mode).

    An epoch is in a night when ``lights_off <= epoch_ts < lights_on``; in
    several, the latest lights-off wins.  Nights holding at least one of the
    given epochs are numbered per subject from 1 in lights-off order; epochs
    outside every night get ``episode_id`` 0.  Adds ``episode_id``,
    ``lights_off`` and ``night_lights_on``.

    Each night is expanded to the clock hours it touches, and that table
    (one row per night and hour, checked for size) is broadcast into a left
    join on (subject, hour) with the interval test as the join condition, so
    the epochs are not shuffled for the range join.  One grouping by
    (subject, epoch) picks the latest night; when the epochs come from the
    participation grid they are already partitioned that way.  The night
    numbers, one row per night, are broadcast back.  ``epochs`` must be
    unique on (subject_id, epoch_ts).
    """
    n = hours_of(nights).select(
        F.col("subject_id").alias("_n_subject"),
        F.col("_hour").alias("_n_hour"),
        F.col("lights_off").alias("_n_off"),
        F.col("lights_on").alias("_n_on"),
    )
    n = bounded_broadcast(n)
    e = epochs.withColumn("_hour", floor_seconds("epoch_ts", HOUR_SECONDS))
    inside = (
        (e["subject_id"] == n["_n_subject"])
        & (e["_hour"] == n["_n_hour"])
        & (n["_n_off"] <= e["epoch_ts"])
        & (e["epoch_ts"] < n["_n_on"])
    )
    others = [c for c in epochs.columns if c not in ("subject_id", "epoch_ts")]
    best = (
        e.join(n, inside, "left")
        .groupBy("subject_id", "epoch_ts")
        .agg(*[F.any_value(c).alias(c) for c in others], F.max(F.struct("_n_off", "_n_on")).alias("_night"))
        .select(
            "subject_id",
            "epoch_ts",
            *others,
            F.col("_night._n_off").alias("lights_off"),
            F.col("_night._n_on").alias("night_lights_on"),
        )
    )
    numbered = (
        best.where(F.col("lights_off").isNotNull())
        .select("subject_id", "lights_off")
        .distinct()
        .withColumn("episode_id", F.dense_rank().over(Window.partitionBy("subject_id").orderBy("lights_off")).cast("int"))
    )
    return best.join(bounded_broadcast(numbered), ["subject_id", "lights_off"], "left").withColumn(
        "episode_id", F.coalesce("episode_id", F.lit(0))
    )


def tag_nights_by_markers(epochs: DataFrame, nights: DataFrame) -> DataFrame:
    """Tag epochs with nights from a running sum of lights-off (+1) and lights-on (-1) markers.

    This is the marker method: a marker only counts when it equals a grid
    time exactly, and a missed or off-grid marker shifts the running sum for
    every later night.  An epoch is inside when the sum is 1, and its
    ``episode_id`` is the number of lights-off markers seen so far.
    """
    offs = nights.select("subject_id", F.col("lights_off").alias("epoch_ts")).distinct().withColumn("_off", F.lit(1))
    ons = nights.select("subject_id", F.col("lights_on").alias("epoch_ts")).distinct().withColumn("_on", F.lit(1))
    marked = (
        epochs.select("subject_id", "epoch_ts")
        .join(offs, ["subject_id", "epoch_ts"], "left")
        .join(ons, ["subject_id", "epoch_ts"], "left")
        .select(
            "subject_id",
            "epoch_ts",
            (F.coalesce("_off", F.lit(0)) - F.coalesce("_on", F.lit(0))).alias("_marker"),
            F.coalesce("_off", F.lit(0)).alias("_is_off"),
            day_bucket("epoch_ts").alias("_day"),
        )
    )
    seq = sequence_context(
        marked,
        ["subject_id"],
        ["epoch_ts"],
        "_day",
        running={"_marker": "running_sum", "_is_off": "offs_so_far"},
    )
    return seq.select(
        "subject_id",
        "epoch_ts",
        F.col("running_sum").cast("int").alias("running_sum"),
        F.when(F.col("running_sum") == 1, F.col("offs_so_far")).otherwise(F.lit(0)).cast("int").alias("episode_id"),
    )


def exclude_lab_day(timeline: DataFrame) -> DataFrame:
    """Keep epochs with ``period_start <= epoch_ts < period_end - 24 h`` of their period."""
    return timeline.where(
        (F.col("period_start") <= F.col("epoch_ts"))
        & (F.col("epoch_ts") < F.timestamp_add("HOUR", F.lit(-LAB_DAY_HOURS), F.col("period_end")))
    )
