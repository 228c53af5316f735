"""Raw accelerometer signal operators: epoching, normalisation, pooling and resampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnia.functions.time import floor_seconds, from_micros, to_micros
from somnia.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from somnia.operators.ordered import reading_bucket, spread, tasks_for
from somnia.session import materialize

SAMPLE_HZ = 100
EPOCH_SECONDS = 30
ROWS_PER_EPOCH = SAMPLE_HZ * EPOCH_SECONDS  # 3000 readings per epoch
POOL_BLOCKS = 3  # pooled values per epoch and channel
CHANNELS = ("x", "y", "z", "temperature")
EPOCH_CHANNELS = {"x": "x", "y": "y", "z": "z", "temperature": "temp"}


def nan_to_null(c: str) -> Column:
    """NaN readings count as missing: NaN becomes NULL (Spark would otherwise rank NaN above all values)."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def bucket_offsets(samples: DataFrame, rows_per_epoch: int = ROWS_PER_EPOCH) -> DataFrame:
    """Where each ten minutes of a subject begin in row-count epoching: (subject_id, _hb, _s_off, _files).

    Built from one count per (subject, file, ten minutes), a table far smaller
    than the readings.  ``_s_off`` is the number of the subject's kept readings
    in earlier parts.  ``_files`` maps each file with readings in the part to
    its readings in earlier parts (``before``) and the number it keeps in all
    (``keep``): its first ``rows - rows mod rows_per_epoch`` readings by time.
    """
    fh = samples.groupBy("subject_id", "file_name", reading_bucket("time").alias("_hb")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    by_file = Window.partitionBy("subject_id", "file_name")
    before = F.sum("_n").over(by_file.orderBy("_hb")) - F.col("_n")
    rows = F.sum("_n").over(by_file)
    fh = fh.withColumns({"before": before, "keep": rows - F.pmod(rows, F.lit(rows_per_epoch))})
    kept_here = F.least(F.col("_n"), F.greatest(F.col("keep") - F.col("before"), F.lit(0)))
    sh = fh.groupBy("subject_id", "_hb").agg(
        F.sum(kept_here).alias("_kept"),
        F.map_from_entries(F.collect_list(F.struct("file_name", F.struct("before", "keep")))).alias("_files"),
    )
    s_off = F.sum("_kept").over(Window.partitionBy("subject_id").orderBy("_hb")) - F.col("_kept")
    return sh.select("subject_id", "_hb", s_off.alias("_s_off"), "_files")


def assign_epochs(
    samples: DataFrame, rows_per_epoch: int = ROWS_PER_EPOCH, broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Row-count epoching: trim each file, pool a subject's kept readings in time order, cut every n.

    Each file drops its last ``rows mod rows_per_epoch`` readings by time; the
    kept readings of a subject are numbered in (time, file name) order and
    ``epoch_id = position div n``.  Adds ``epoch_id`` and ``slot`` (position
    inside the epoch).

    The readings are shuffled once, by subject and ten minutes, to as many
    tasks as their number needs: positions within such a part of a file or
    subject are window row numbers in that partitioning, and what earlier
    parts hold comes from the small table of :func:`bucket_offsets`.  It has
    the same keys, so the readings stay where they are whether it is broadcast
    (up to ``broadcast_rows``) or shuffled to them.  No task ever orders a
    whole file or subject.
    """
    offsets = bounded_broadcast(bucket_offsets(samples, rows_per_epoch), broadcast_rows)
    s = spread(samples.withColumn("_hb", reading_bucket("time")), "subject_id", "_hb").join(offsets, ["subject_id", "_hb"])
    s = s.withColumn("_file", F.col("_files")[F.col("file_name")]).drop("_files")
    in_file = Window.partitionBy("subject_id", "_hb", "file_name").orderBy("time")
    s = s.withColumn("_frn", F.row_number().over(in_file))
    kept = s.where(F.col("_file.before") + F.col("_frn") <= F.col("_file.keep")).drop("_file")
    in_subject = Window.partitionBy("subject_id", "_hb").orderBy("time", "file_name")
    pos = F.col("_s_off") + F.row_number().over(in_subject) - 1
    return kept.withColumn("_pos", pos).withColumns(
        {
            "epoch_id": F.floor(F.col("_pos") / rows_per_epoch).cast("long"),
            "slot": F.pmod(F.col("_pos"), F.lit(rows_per_epoch)).cast("int"),
        }
    ).drop("_hb", "_frn", "_s_off", "_pos")


def epoch_assignment_summary(samples: DataFrame, rows_per_epoch: int = ROWS_PER_EPOCH) -> DataFrame:
    """Per subject and epoch: first and last reading time, readings, contributing files, NaN readings."""
    e = assign_epochs(samples, rows_per_epoch)
    nan_xyz = F.isnan("x") | F.isnan("y") | F.isnan("z")
    return e.groupBy("subject_id", "epoch_id").agg(
        F.min("time").alias("first_ts"),
        F.max("time").alias("last_ts"),
        F.count(F.lit(1)).alias("n_samples"),
        F.countDistinct("file_name").alias("n_files"),
        F.count_if(F.coalesce(nan_xyz, F.lit(False))).alias("n_nan"),
    )


def channel_stats(samples: DataFrame, channels=CHANNELS) -> DataFrame:
    """Per subject and channel: non-missing count, mean and sample deviation (NaN and NULL skipped)."""
    clean = samples.select("subject_id", *[nan_to_null(c).alias(c) for c in channels])
    long = clean.unpivot(["subject_id"], list(channels), "channel", "v")
    return long.groupBy("subject_id", "channel").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd")
    )


def _blocked_readings(samples: DataFrame, rows_per_epoch: int, blocks: int) -> DataFrame:
    """Kept readings with their epoch and ``block``, its place among the epoch's equal parts."""
    if rows_per_epoch % blocks:
        raise ValueError("the pooling block count must divide the epoch length")
    columns = ["subject_id", "file_name", "time", *[nan_to_null(c).alias(c) for c in CHANNELS]]
    e = assign_epochs(samples.select(*columns), rows_per_epoch)
    return e.withColumn("block", F.floor(F.col("slot") / (rows_per_epoch // blocks)).cast("int"))


def _zscore(value: Column, c: str, decimals: int) -> Column:
    return F.bround(F.try_divide(value - F.col(f"_m_{c}"), F.col(f"_s_{c}")), decimals)


def _per_block(c: str, blocks: int, pool) -> Column:
    return F.array(*[pool(F.when(F.col("block") == b, F.col(c))) for b in range(blocks)])


def _combined_stats(parts: DataFrame) -> DataFrame:
    """Each subject's mean (``_m_``) and sample deviation (``_s_``) of every channel from those of its parts.

    A part has the count (``_n_``), mean (``_a_``), variance (``_v_``), lowest
    (``_l_``) and highest value (``_h_``) of its readings.  A channel that never
    changes has deviation 0, whatever rounding leaves of its variance.
    """
    n = {c: F.col(f"_n_{c}") for c in CHANNELS}
    means = parts.groupBy("subject_id").agg(
        *[F.try_divide(F.sum(n[c] * F.col(f"_a_{c}")), F.sum(n[c])).alias(f"_m_{c}") for c in CHANNELS]
    )
    spread = lambda c: F.sum(n[c] * (F.col(f"_v_{c}") + F.pow(F.col(f"_a_{c}") - F.col(f"_m_{c}"), 2)))
    deviation = lambda c: F.when(F.min(f"_l_{c}") == F.max(f"_h_{c}"), 0.0).otherwise(F.sqrt(F.try_divide(spread(c), F.sum(n[c]) - 1)))
    return (
        parts.join(bounded_broadcast(means), "subject_id")
        .groupBy("subject_id")
        .agg(*[F.first(f"_m_{c}").alias(f"_m_{c}") for c in CHANNELS], *[deviation(c).alias(f"_s_{c}") for c in CHANNELS])
    )


def kept_reading_stats(samples: DataFrame, rows_per_epoch: int = ROWS_PER_EPOCH) -> DataFrame:
    """Each subject's mean and deviation of every channel over the readings that epoching keeps.

    One aggregate by file and ten minutes covers all parts that are kept as a
    whole.  Only the part in which a file's last epoch ends is read again, to
    leave out the readings after it, so no reading is shuffled for the rest.
    """
    part = ["subject_id", "file_name", "_hb"]
    readings = samples.select("subject_id", "file_name", "time", reading_bucket("time").alias("_hb"), *[nan_to_null(c).alias(c) for c in CHANNELS])
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in CHANNELS:
        aggs += [F.count(c).alias(f"_n_{c}"), F.avg(c).alias(f"_a_{c}"), F.var_pop(c).alias(f"_v_{c}"), F.min(c).alias(f"_l_{c}"), F.max(c).alias(f"_h_{c}")]
    by_file = Window.partitionBy("subject_id", "file_name")
    rows = F.sum("_n").over(by_file)
    room = rows - F.pmod(rows, F.lit(rows_per_epoch)) - (F.sum("_n").over(by_file.orderBy("_hb")) - F.col("_n"))
    parts = materialize(readings.groupBy(*part).agg(*aggs).withColumn("_room", room))
    last = bounded_broadcast(parts.where("_room > 0 and _room < _n").select(*part, "_room"))
    place = F.row_number().over(Window.partitionBy(*part).orderBy("time"))
    ends = readings.join(last, part).repartition(tasks_for(samples), *part).withColumn("_place", place).where("_place <= _room").groupBy(*part).agg(*aggs)
    return _combined_stats(parts.where("_room >= _n").drop("_room").unionByName(ends))


def convert_to_epochs(
    samples: DataFrame,
    rows_per_epoch: int = ROWS_PER_EPOCH,
    blocks: int = POOL_BLOCKS,
    decimals: int = 4,
) -> DataFrame:
    """Normalised, max-pooled epochs per subject.

    Readings are trimmed per file and epoched by row count; each channel is
    z-scored per subject over the kept, non-missing readings (rounded
    half-even to ``decimals``); each epoch is split into ``blocks`` equal
    blocks in time order and pooled by the block maximum (NULL for a block
    with no value).  ``epoch_ts`` is the earliest reading floored to 30 s.

    A rounded z-score never falls as the reading rises, so the block maxima
    are taken first and normalised afterwards.  One pass over the readings
    gives each epoch its maxima with the count, mean and variance of its
    values; a subject's own mean and deviation follow from those.
    """
    aggs = [F.min("time").alias("_first")]
    for c in CHANNELS:
        aggs += [_per_block(c, blocks, F.max).alias(c), F.min(c).alias(f"_l_{c}"), F.max(c).alias(f"_h_{c}")]
        aggs += [F.count(c).alias(f"_n_{c}"), F.avg(c).alias(f"_a_{c}"), F.var_pop(c).alias(f"_v_{c}")]
    epochs = materialize(_blocked_readings(samples, rows_per_epoch, blocks).groupBy("subject_id", "epoch_id").agg(*aggs))
    stats = _combined_stats(epochs)
    return epochs.join(bounded_broadcast(stats), "subject_id").select(
        "subject_id",
        "epoch_id",
        floor_seconds("_first", EPOCH_SECONDS).alias("epoch_ts"),
        *[F.array(*[_zscore(F.col(c)[b], c, decimals) for b in range(blocks)]).alias(out) for c, out in EPOCH_CHANNELS.items()],
    )


def mean_pooled_epochs(
    samples: DataFrame,
    rows_per_epoch: int = ROWS_PER_EPOCH,
    blocks: int = POOL_BLOCKS,
    decimals: int = 4,
) -> DataFrame:
    """Normalised epochs per subject, pooled by block means, with the vector norm.

    Epochs and normalised readings are those of :func:`convert_to_epochs`.
    ``norm`` is taken of each reading's normalised x, y and z before
    averaging, and is missing where one of them is.  Means skip missing
    values and are NULL for a block without any.
    """
    stats = bounded_broadcast(kept_reading_stats(samples, rows_per_epoch))
    z = _blocked_readings(samples, rows_per_epoch, blocks).join(stats, "subject_id").withColumns({c: _zscore(F.col(c), c, decimals) for c in CHANNELS})
    z = z.withColumn("norm", F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z")))
    pooled = {"x": "x", "y": "y", "z": "z", "norm": "norm", "temperature": "temp"}
    return z.groupBy("subject_id", "epoch_id").agg(
        floor_seconds(F.min("time"), EPOCH_SECONDS).alias("epoch_ts"),
        *[_per_block(c, blocks, F.avg).alias(out) for c, out in pooled.items()],
    )


def full_rate_epochs(samples: DataFrame, rows_per_epoch: int = ROWS_PER_EPOCH, decimals: int = 4) -> DataFrame:
    """Normalised epochs per subject with every reading, as arrays in time order.

    Epochs and normalised readings are those of :func:`convert_to_epochs`
    before pooling.  A missing reading is NULL and keeps its place, so the same
    place of all four arrays is the same reading.  :func:`pool_epochs` turns
    the result into any pooling.
    """
    columns = ["subject_id", "file_name", "time", *[nan_to_null(c).alias(c) for c in CHANNELS]]
    e = assign_epochs(samples.select(*columns), rows_per_epoch).repartition(tasks_for(samples), "subject_id", "epoch_id")
    readings = F.array_sort(F.collect_list(F.struct("slot", *CHANNELS))).alias("r")
    epochs = e.groupBy("subject_id", "epoch_id").agg(floor_seconds(F.min("time"), EPOCH_SECONDS).alias("epoch_ts"), readings)
    stats = bounded_broadcast(kept_reading_stats(samples, rows_per_epoch))
    return epochs.join(stats, "subject_id").select(
        "subject_id",
        "epoch_id",
        "epoch_ts",
        *[F.transform(F.col("r")[c], _normalised(c, decimals)).alias(out) for c, out in EPOCH_CHANNELS.items()],
    )


def _normalised(c: str, decimals: int):
    return lambda v: _zscore(v, c, decimals)


def pool_epochs(epochs: DataFrame, size: int) -> DataFrame:
    """Epochs with each run of ``size`` array elements replaced by its maximum, missing ones skipped.

    Pooling by 100 and then by 10 equals pooling by 1,000.
    """
    starts = lambda c: F.sequence(F.lit(1), F.size(c), F.lit(size))
    return epochs.withColumns({c: F.transform(starts(c), _run_maximum(c, size)) for c in EPOCH_CHANNELS.values()})


def _run_maximum(c: str, size: int):
    return lambda start: F.array_max(F.slice(c, start, size))


def resample_uniform(samples: DataFrame, hz: int = SAMPLE_HZ) -> DataFrame:
    """Put each file's readings on a uniform clock, nearest reading per tick (ties to the earlier).

    Ticks are multiples of the period from the first reading rounded up to the
    last rounded down.  Each reading emits the ticks between itself and the
    next reading of its file, choosing the nearer of the two; the next
    reading comes from a bucketed lead, so files of any length stay parallel.
    """
    period = 1_000_000 // hz
    values = ["time", "x", "y", "z", "temperature"]
    readings = samples.select("subject_id", "file_name", *values, reading_bucket("time").alias("_hb"))
    # One shuffle by file and ten minutes serves the de-duplication and the next reading within such a part.
    # That of a part's last reading comes from each part's first, found before any shuffle.
    part = ["subject_id", "file_name", "_hb"]
    firsts = readings.groupBy(*part).agg(*[F.min_by(c, "time").alias(c) for c in values])
    later = firsts.select(*part, F.lead(F.struct(*values)).over(Window.partitionBy("subject_id", "file_name").orderBy("_hb")).alias("_later"))
    in_part = Window.partitionBy(*part).orderBy("time")
    once = spread(readings, "file_name", "_hb").dropDuplicates([*part, "time"]).withColumn("_next", F.lead(F.struct(*values)).over(in_part))
    following = F.coalesce("_next", "_later")
    seq = once.join(bounded_broadcast(later), part).withColumns({f"next_{c}": following[c] for c in values}).drop("_next", "_later")
    t = to_micros("time")
    tn = to_micros("next_time")
    first_tick = F.ceil(t / period) * period
    last_tick = F.when(F.col("next_time").isNull(), F.floor(t / period) * period).otherwise(
        F.ceil(tn / period) * period - period
    )
    # Ticks are made an hour at a time, so a gap of weeks never becomes one array.
    hour = period * 3600 * hz
    hours = F.when(first_tick <= last_tick, F.sequence(first_tick.cast("long"), last_tick.cast("long"), F.lit(hour).cast("long")))
    spans = seq.withColumn("_last", last_tick.cast("long")).withColumn("_from", F.explode(hours))
    until = F.least(F.col("_last"), F.col("_from") + F.lit(hour - period))
    ticks = spans.withColumn("_tick", F.explode(F.sequence(F.col("_from"), until, F.lit(period).cast("long"))))
    use_next = F.col("next_time").isNotNull() & ((F.col("_tick") - t) > (tn - F.col("_tick")))
    return ticks.select(
        "subject_id",
        "file_name",
        from_micros("_tick").alias("tick"),
        *[F.when(use_next, F.col(f"next_{c}")).otherwise(F.col(c)).alias(c) for c in ("x", "y", "z", "temperature")],
    )


def movement_magnitude(samples: DataFrame) -> DataFrame:
    """Vector magnitude of readings whose x, y and z are all valid (not NaN, not NULL)."""
    valid = ~(F.isnan("x") | F.isnan("y") | F.isnan("z"))
    return samples.where(valid).select(
        "subject_id", F.sqrt(F.col("x") ** 2 + F.col("y") ** 2 + F.col("z") ** 2).alias("m")
    )


def activity_quantiles(samples: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of movement magnitude per subject.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), so a subject with billions of readings costs fixed memory.
    """
    q = movement_magnitude(samples).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("m", [0.05, 0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select("subject_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p05", "p50", "p95"))])
