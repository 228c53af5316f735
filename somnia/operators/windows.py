"""Context windows of consecutive epochs, their feature matrices and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnia.functions.time import floor_seconds
from somnia.operators.epochs import ARRAY_COLUMNS, distinct_epochs
from somnia.operators.evaluation import hash_bucket
from somnia.operators.ordered import day_bucket, sequence_context
from somnia.session import materialize

WINDOW_SIZE = 21
BLOCK_ROWS = 4096
LABELLED, UNLABELLED = "labelled", "unlabelled"
FEATURE_CHANNELS = ("x", "y", "z", "norm", "temp")


def labelled_epochs(epochs: DataFrame, labels: DataFrame) -> DataFrame:
    """Epochs (repeats once) with the lab label of their floored time and a labelled/unlabelled split.

    Positions number each subject's epochs per split in time order from 0.
    They are worked out on the epochs' times alone, which are kept; the arrays
    join them by the key that repeats are dropped by, so they are shuffled once.
    """
    times = epochs.select("subject_id", "epoch_ts").distinct().withColumn("epoch_floor", floor_seconds("epoch_ts", 30))
    lab = labels.select("subject_id", F.col("epoch_ts").alias("epoch_floor"), F.col("psg_sleep").cast("float").alias("label"))
    split = F.when(F.col("label").isNotNull(), F.lit(LABELLED)).otherwise(F.lit(UNLABELLED))
    j = materialize(times.join(lab, ["subject_id", "epoch_floor"], "left").withColumn("split", split).withColumn("_day", day_bucket("epoch_ts")))
    numbered = sequence_context(j, ["subject_id", "split"], ["epoch_ts"], "_day", position="epoch_pos").drop("_day")
    return distinct_epochs(epochs).join(numbered, ["subject_id", "epoch_ts"])


def context_windows(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    values: Sequence[str],
    size: int = WINDOW_SIZE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Every run of ``size`` consecutive positions, tagged by its centre.

    Positions are cut into blocks; each row is also copied into the
    neighbouring block when it lies within half a window of the edge (a
    halo), so a window over ``(keys, block)`` sees every neighbour and one
    long sequence is spread over many tasks.  Returns ``keys``, the centre
    position as ``central_pos``, and ``w``: the ordered list of
    ``struct(position, values...)``.  Sequences shorter than ``size`` give none.
    """
    if size % 2 != 1:
        raise ValueError("window size must be odd")
    half = size // 2
    keys = list(keys)
    blk = F.floor(F.col(position) / block_rows)
    r = F.pmod(F.col(position), F.lit(block_rows))
    targets = F.array_compact(
        F.array(
            F.struct(blk.alias("b"), F.lit(True).alias("native")),
            F.when((r < half) & (blk > 0), F.struct((blk - 1).alias("b"), F.lit(False).alias("native"))),
            F.when(r >= block_rows - half, F.struct((blk + 1).alias("b"), F.lit(False).alias("native"))),
        )
    )
    copied = rows.select(*keys, position, *values, F.explode(targets).alias("_t")).select(
        *keys, position, *values, F.col("_t.b").alias("_block"), F.col("_t.native").alias("_native")
    )
    w = Window.partitionBy(*keys, "_block").orderBy(position).rowsBetween(-half, half)
    framed = copied.withColumn("w", F.collect_list(F.struct(position, *values)).over(w))
    return framed.where(F.col("_native") & (F.size("w") == size)).select(
        *keys, F.col(position).alias("central_pos"), "w"
    )


def training_windows(epochs: DataFrame, labels: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Windows of each subject and split with the centre's time and label and the epochs' arrays."""
    e = labelled_epochs(epochs, labels)
    vals = ["epoch_floor", "label", *ARRAY_COLUMNS]
    win = context_windows(e, ["subject_id", "split"], "epoch_pos", vals, size)
    half = size // 2
    centre = F.col("w")[half]
    return win.select(
        "subject_id",
        "split",
        F.col("central_pos").cast("long").alias("central_epoch_id"),
        centre["epoch_floor"].alias("central_epoch_ts"),
        centre["label"].cast("float").alias("label"),
        F.transform("w", lambda s: s["epoch_pos"]).alias("epoch_id"),
        F.transform("w", lambda s: s["epoch_floor"]).alias("epoch_ts"),
        *[F.transform("w", _field(c)).alias(c) for c in ARRAY_COLUMNS],
    )


def _field(name: str):
    """A one-argument lambda extracting a struct field (``transform`` reads two arguments as an index)."""
    return lambda s: s[name]


def feature_matrix(windows: DataFrame, fill_missing: bool = False) -> Column:
    """Time-major flattened features: per time step x, y, z, norm, temp (21 epochs x 3 steps x 5).

    With ``fill_missing`` NULL and NaN elements become 0 (model input);
    otherwise NaN propagates into the norm.
    """
    steps = F.arrays_zip(*[F.flatten(c).alias(c) for c in ARRAY_COLUMNS])

    def clean(v):
        return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0)) if fill_missing else v

    def step(s):
        x, y, z, t = (clean(s[c]) for c in ARRAY_COLUMNS)
        return F.array(x, y, z, F.sqrt(x * x + y * y + z * z), t)

    return F.flatten(F.transform(steps, step))


def subject_ranks(subjects: DataFrame) -> DataFrame:
    """1-based rank of each distinct subject in string order.

    The input has one row per subject, so the global ordering runs on a
    table whose size is the number of subjects, not the number of epochs.
    """
    return subjects.select("subject_id").distinct().withColumn(
        "subject_rank", F.row_number().over(Window.orderBy("subject_id"))
    )


def subject_folds(subjects: DataFrame, k: int = 3) -> DataFrame:
    """Whole subjects in ``k`` contiguous folds of sorted ids; sizes differ by at most one, larger first."""
    return subjects.select("subject_id").distinct().withColumn(
        "fold", F.ntile(k).over(Window.orderBy("subject_id")).cast("int")
    )


def shuffled_folds(subjects: DataFrame, k: int = 3, seed: int = 12345) -> DataFrame:
    """Whole subjects in ``k`` folds after a shuffle by a hash of seed and id; sizes differ by at most one, larger first.

    The order depends on nothing but the ids and the seed.
    """
    drawn = Window.orderBy(F.xxhash64(F.lit(seed), "subject_id"), "subject_id")
    return subjects.select("subject_id").distinct().withColumn("fold", F.ntile(k).over(drawn).cast("int"))


def every_nth_subject(subjects: DataFrame, n: int = 5) -> DataFrame:
    """The n-th, 2n-th, ... subject in sorted order (the default held-out set)."""
    return subject_ranks(subjects).where(F.pmod(F.col("subject_rank"), F.lit(n)) == 0).select("subject_id")


def hash_sample(df: DataFrame, cols: Sequence[str], fraction: float, buckets: int = 1000) -> DataFrame:
    """Reproducible sample: keep rows whose xxhash64 bucket (seed 42, unsigned) is below fraction * buckets."""
    return df.where(hash_bucket(cols, buckets) < F.lit(fraction * buckets))
