"""Nightly sleep measures per scorer, subject and diary night."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnia.functions.time import from_micros, noon_date, to_micros
from somnia.operators.timeline import EPOCH_SECONDS, LAB_DAY_HOURS, SOURCE_COLUMNS

MINUTES_PER_EPOCH = 0.5
METRICS = ["tst", "seef", "sol", "waso"]


def stack_sources(timeline: DataFrame, sources: dict[str, str] | None = None, keep=()) -> DataFrame:
    """Long form of the timeline: one row per epoch and scorer with its ``state``."""
    sources = sources or SOURCE_COLUMNS
    ids = ["subject_id", "epoch_ts", *keep]
    return timeline.unpivot(ids, list(sources.values()), "column", "state").select(
        *ids,
        F.expr(
            "CASE column "
            + " ".join(f"WHEN '{c}' THEN '{s}'" for s, c in sources.items())
            + " END"
        ).alias("source"),
        F.col("state").cast("int").alias("state"),
    )


def sleep_summary(
    states: DataFrame,
    group: list[str],
    minutes_per_epoch: float = MINUTES_PER_EPOCH,
    zero_waso: bool = False,
) -> DataFrame:
    """Total recording time, sleep time, efficiency, onset latency and wake after onset.

    ``states`` has ``epoch_ts`` and a nullable 0/1 ``state``; ``group`` names
    one night (for example source, subject, episode).  Unscored epochs count
    in TRT only.  SOL is NULL without sleep; WASO counts wake epochs after the
    first sleep epoch and is NULL when there are none (or ``zero_waso`` gives
    0 instead).  The onset is a window over the night partition and the
    totals a grouped aggregate on the same keys, so one shuffle serves both.
    """
    m = float(minutes_per_epoch)
    night = Window.partitionBy(*group)
    with_onset = states.withColumn("_onset", F.min(F.when(F.col("state") == 1, F.col("epoch_ts"))).over(night))
    agg = with_onset.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("state"), F.lit(0)).alias("_sleep"),
        F.min("epoch_ts").alias("_first"),
        F.first("_onset").alias("_onset"),
        F.count_if((F.col("state") == 0) & (F.col("epoch_ts") > F.col("_onset"))).alias("_waso_n"),
    )
    waso = F.col("_waso_n") * m
    if not zero_waso:
        waso = F.when((F.col("_waso_n") > 0) & F.col("_onset").isNotNull(), waso)
    else:
        waso = F.when(F.col("_onset").isNotNull(), waso)
    return agg.select(
        *group,
        (F.col("_n") * m).cast("double").alias("trt"),
        (F.col("_sleep") * m).cast("double").alias("tst"),
        (F.col("_sleep") / F.col("_n")).cast("double").alias("seef"),
        (F.timestamp_diff("SECOND", F.col("_first"), F.col("_onset")) / 60.0).cast("double").alias("sol"),
        waso.cast("double").alias("waso"),
    )


def nights_within(nights: DataFrame, periods: DataFrame) -> DataFrame:
    """Nights that lie in one enrolment period of their subject, without the period's lab day.

    A night fits some period exactly when the latest end among the periods
    that start by lights-off comes late enough, so a running maximum over both
    tables in time order decides it without pairing nights with periods.
    """
    starts = periods.select("subject_id", F.col("start_timestamp").alias("_at"), F.lit(0).alias("_kind"), F.col("end_timestamp").alias("_end"))
    moving = nights.where(F.col("lights_off") < F.col("lights_on"))
    both = moving.select("subject_id", F.col("lights_off").alias("_at"), F.lit(1).alias("_kind"), "lights_off", "lights_on").unionByName(starts, allowMissingColumns=True)
    until = F.max("_end").over(Window.partitionBy("subject_id").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0))
    fits = F.col("lights_on") <= F.timestamp_add("HOUR", F.lit(-LAB_DAY_HOURS), F.col("_until"))
    return both.withColumn("_until", until).where((F.col("_kind") == 1) & fits).select("subject_id", "lights_off", "lights_on")


def regularity(nights: DataFrame, epochs: DataFrame, sources: dict[str, str]) -> DataFrame:
    """Mean and sample deviation of event times over nights: (subject_id, source, event, n_nights, mean_minutes, sd_minutes).

    ``epochs`` are the epochs of each night with a 0/1 column per source.  The
    diary's events are lights_off and wake, a scorer's are the onset of its
    first sleep epoch and the end of its last; a night in which it saw no
    sleep doesn't count for it.
    """
    night = ["subject_id", "lights_off", "lights_on"]
    asleep = {s: F.when(F.col(c) == 1, F.col("epoch_ts")) for s, c in sources.items()}
    found = epochs.groupBy(*night).agg(*[F.min(t).alias(f"{s}_onset") for s, t in asleep.items()], *[F.max(t).alias(f"{s}_last") for s, t in asleep.items()])

    def event(source, name, at):
        return F.struct(F.lit(source).alias("source"), F.lit(name).alias("event"), at.alias("at"))

    diary = nights.select(*night, F.explode(F.array(event("diary", "lights_off", F.col("lights_off")), event("diary", "wake", F.col("lights_on")))).alias("e"))
    end = lambda s: F.timestamp_add("SECOND", F.lit(EPOCH_SECONDS), F.col(f"{s}_last"))
    scored = [e for s in sources for e in (event(s, "onset", F.col(f"{s}_onset")), event(s, "wake", end(s)))]
    events = diary.unionByName(found.select(*night, F.explode(F.array(*scored)).alias("e"))).where(F.col("e.at").isNotNull())
    noon = F.timestamp_add("HOUR", F.lit(12), noon_date("lights_off").cast("timestamp_ntz"))
    minutes = (to_micros(F.col("e.at")) - to_micros(noon)) / 60e6
    return events.groupBy("subject_id", "e.source", "e.event").agg(
        F.count(F.lit(1)).alias("n_nights"), F.avg(minutes).alias("mean_minutes"), F.stddev_samp(minutes).alias("sd_minutes")
    )


def uncovered_pieces(naps: DataFrame) -> DataFrame:
    """Each nap without the time that earlier naps of its day cover: (subject_id, day, lights_off, lights_on).

    Every nap keeps its row; one that is covered whole comes back with equal ends.  The day is that of the nap's lights-off.
    """
    dated = naps.withColumn("day", F.to_date("lights_off"))
    earlier = Window.partitionBy("subject_id", "day").orderBy("lights_off", "lights_on").rowsBetween(Window.unboundedPreceding, -1)
    start = F.least(F.greatest("lights_off", F.max("lights_on").over(earlier)), "lights_on")
    return dated.select("subject_id", "day", start.alias("lights_off"), "lights_on")


def nap_minutes(pieces: DataFrame, epochs: DataFrame, sources: dict[str, str]) -> DataFrame:
    """Naps per subject and day, the minutes they cover, and the sleep each source found in them.

    A source's minutes are NULL where it scored none of the epochs.
    """
    day = ["subject_id", "day"]
    length = (to_micros("lights_on") - to_micros("lights_off")) / 60e6
    naps = pieces.groupBy(*day).agg(F.count(F.lit(1)).alias("n_naps"), F.sum(length).alias("nap_minutes"))
    slept = [F.when(F.count(c) > 0, F.count_if(F.col(c) == 1) * MINUTES_PER_EPOCH).alias(f"{s}_minutes") for s, c in sources.items()]
    return naps.join(epochs.groupBy(*day).agg(*slept), day, "left")


def wear_time(epochs: DataFrame) -> DataFrame:
    """Minutes worn, not worn, longest stretch not worn and model sleep while not worn, per subject and noon-to-noon day.

    Epochs 30 s apart form a stretch; a day holds few enough of them to number in one window.
    """
    step = EPOCH_SECONDS * 1_000_000
    us = to_micros("epoch_ts")
    part = ["subject_id", "noon_day", "_phase", "worn"]
    e = epochs.select("subject_id", noon_date("epoch_ts").alias("noon_day"), F.pmod(us, F.lit(step)).alias("_phase"), F.floor(us / step).alias("_tick"), "worn", "pred")
    stretch = F.col("_tick") - F.row_number().over(Window.partitionBy(*part).orderBy("_tick"))
    runs = e.withColumn("_stretch", stretch).groupBy(*part, "_stretch").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("pred") == 1).alias("slept"))
    off = lambda c: F.when(~F.col("worn"), F.col(c)).otherwise(0)
    return runs.groupBy("subject_id", "noon_day").agg(
        (F.sum(F.when(F.col("worn"), F.col("n")).otherwise(0)) * MINUTES_PER_EPOCH).alias("wear_minutes"),
        (F.sum(off("n")) * MINUTES_PER_EPOCH).alias("nonwear_minutes"),
        (F.max(off("n")) * MINUTES_PER_EPOCH).alias("longest_nonwear_minutes"),
        (F.sum(off("slept")) * MINUTES_PER_EPOCH).alias("false_sleep_minutes"),
    )


def main_sleep_periods(states: DataFrame) -> DataFrame:
    """Main sleep of each noon-to-noon day: the stretch of epochs in which sleep (``pred`` 1) outnumbers wake (0) by the most.

    Ties go to the stretch that is shortest in time, then to the earliest;
    epochs without a state count as neither.  Taking each epoch as the end,
    the best start comes after the lowest balance of sleep and wake so far, so
    a running minimum over the day's epochs finds it without comparing
    stretches.  Days without a sleep epoch give no row.
    """
    day = ["subject_id", "noon_day"]
    so_far = Window.partitionBy(*day).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.when(F.col("pred") == 1, 1).otherwise(-1)
    epochs = states.where(F.col("pred").isNotNull()).select("subject_id", noon_date("epoch_ts").alias("noon_day"), to_micros("epoch_ts").alias("at"), step.alias("step"))
    counted = epochs.withColumns({"balance": F.sum("step").over(so_far), "row": F.count(F.lit(1)).over(so_far)})
    start = F.struct((F.col("balance") - F.col("step")).alias("balance"), (-F.col("at")).alias("minus_at"), (F.col("row") - 1).alias("row"))
    ends = counted.withColumn("start", F.min(start).over(so_far))
    stretch = F.struct(
        (F.col("start.balance") - F.col("balance")).alias("minus_surplus"),
        (F.col("at") + F.col("start.minus_at")).alias("length"),
        "at",
        (F.col("row") - F.col("start.row")).alias("n"),
    )
    best = ends.groupBy(*day).agg(F.min(stretch).alias("s")).where("s.minus_surplus < 0")
    return best.select(
        *day,
        from_micros(F.col("s.at") - F.col("s.length")).alias("sleep_start"),
        F.timestamp_add("SECOND", F.lit(EPOCH_SECONDS), from_micros(F.col("s.at"))).alias("sleep_end"),
        ((F.col("s.n") - F.col("s.minus_surplus")) / 2 * MINUTES_PER_EPOCH).alias("sleep_minutes"),
        ((F.col("s.n") + F.col("s.minus_surplus")) / 2 * MINUTES_PER_EPOCH).alias("wake_minutes"),
    )


def flag_diary(periods: DataFrame, nights: DataFrame) -> DataFrame:
    """Add ``has_diary``: whether a diary night of the subject overlaps the sleep period.

    Nights meet only the periods of noon-to-noon days that they touch.
    """
    first = noon_date(F.timestamp_add("SECOND", F.lit(-EPOCH_SECONDS), F.col("lights_off")))  # a day's last epoch may end after noon
    last = noon_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("lights_on")))
    touched = nights.where("lights_off < lights_on").select("subject_id", "lights_off", "lights_on", F.explode(F.sequence(first, last)).alias("noon_day"))
    overlaps = (F.col("lights_off") < F.col("sleep_end")) & (F.col("lights_on") > F.col("sleep_start"))
    met = periods.join(touched, ["subject_id", "noon_day"], "left")
    return met.groupBy(*periods.columns).agg(F.coalesce(F.bool_or(overlaps), F.lit(False)).alias("has_diary"))
