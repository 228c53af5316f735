"""Ordered-sequence primitives that stay parallel when one subject is huge.

A plain ``Window.partitionBy('subject_id').orderBy(ts)`` sends a whole
subject to one task; a long-term subject holding a third of all rows would
then run alone.  These helpers split each sequence into order-consistent
buckets (for example the day of the timestamp), run the window inside
``(keys, bucket)``, and stitch the buckets together with a small per-bucket
summary table (one row per key and bucket) whose window is cheap.

Requirement: ordering rows by ``bucket`` then ``order`` must equal ordering by
``order`` alone, i.e. the bucket is a monotone function of the order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnia.functions.time import floor_seconds

# Rows that one task puts in order, about.
ROWS_PER_TASK = 500_000


def _cols(cs):
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def sequence_context(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    *,
    position: str | None = None,
    previous: dict[str, str] | None = None,
    following: dict[str, str] | None = None,
    running: dict[str, str] | None = None,
) -> DataFrame:
    """Add sequence columns computed in time order within ``keys``.

    position   -- name of a 0-based row position column within ``keys``.
    previous   -- ``{source_col: out_col}``: value of the previous row (lag 1).
    following  -- ``{source_col: out_col}``: value of the next row (lead 1).
    running    -- ``{source_col: out_col}``: inclusive running sum (NULL as 0).

    ``order`` must make rows unique within ``keys`` for lag/lead to be defined;
    positions of tied rows are assigned in an arbitrary but consistent order.
    """
    previous = previous or {}
    following = following or {}
    running = running or {}
    keys = list(keys)
    part = keys + [bucket]
    order_cols = _cols(order)
    w = Window.partitionBy(*part).orderBy(*order_cols)
    ord_key = F.struct(*order_cols)

    out = df.withColumn("__qrn", F.row_number().over(w))
    for c in previous:
        out = out.withColumn(f"__qlag_{c}", F.lag(c).over(w))
    for c in following:
        out = out.withColumn(f"__qlead_{c}", F.lead(c).over(w))
    for c in running:
        out = out.withColumn(
            f"__qcum_{c}",
            F.sum(F.coalesce(F.col(c), F.lit(0))).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )

    summary_aggs = [F.count(F.lit(1)).alias("__qn")]
    summary_aggs += [F.max_by(F.col(c), ord_key).alias(f"__qlast_{c}") for c in previous]
    summary_aggs += [F.min_by(F.col(c), ord_key).alias(f"__qfirst_{c}") for c in following]
    summary_aggs += [F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"__qtot_{c}") for c in running]
    summary = df.groupBy(*part).agg(*summary_aggs)

    wb = Window.partitionBy(*keys).orderBy(bucket)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    fields = [*part, "__qn"]
    if position:
        fields.append(F.coalesce(F.sum("__qn").over(before), F.lit(0)).alias("__qoffset"))
    fields += [F.lag(f"__qlast_{c}").over(wb).alias(f"__qprev_{c}") for c in previous]
    fields += [F.lead(f"__qfirst_{c}").over(wb).alias(f"__qnext_{c}") for c in following]
    fields += [
        F.coalesce(F.sum(f"__qtot_{c}").over(before), F.lit(0)).alias(f"__qcumoff_{c}") for c in running
    ]
    summary = summary.select(*fields)

    joined = out.join(summary, part)
    adds: dict[str, Column] = {}
    if position:
        adds[position] = (F.col("__qrn") - 1 + F.col("__qoffset")).cast("long")
    for c, name in previous.items():
        adds[name] = F.when(F.col("__qrn") == 1, F.col(f"__qprev_{c}")).otherwise(F.col(f"__qlag_{c}"))
    for c, name in following.items():
        adds[name] = F.when(F.col("__qrn") == F.col("__qn"), F.col(f"__qnext_{c}")).otherwise(
            F.col(f"__qlead_{c}")
        )
    for c, name in running.items():
        adds[name] = F.col(f"__qcum_{c}") + F.col(f"__qcumoff_{c}")
    joined = joined.withColumns(adds)
    return joined.drop(*[c for c in joined.columns if c.startswith("__q")])


def day_bucket(ts: str) -> Column:
    """Order-consistent bucket for epoch timelines: the calendar date."""
    return F.to_date(F.col(ts))


def hour_bucket(ts: str) -> Column:
    """Order-consistent bucket for epoch timelines within a day: the clock hour."""
    return floor_seconds(ts, 3600)


def reading_bucket(ts: str) -> Column:
    """Order-consistent bucket for 100 Hz readings: ten minutes, up to 60,000 readings of a file."""
    return floor_seconds(ts, 600)


def tasks_for(df: DataFrame) -> int:
    """How many tasks the rows of ``df`` need, so that each puts about ``ROWS_PER_TASK`` in order.

    A fixed number of shuffle partitions gives each task more rows as a table
    grows, and sorting them takes ever more memory.  The rows are counted, so
    ``df`` should be cheap to read.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows shuffled by ``keys`` to as many tasks as their number needs; see :func:`tasks_for`."""
    return df.repartition(tasks_for(df), *keys)


def spread_if_large(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, known to have so many ``rows``, shuffled by ``keys`` if the session's shuffle partitions would get too many each."""
    tasks = math.ceil(rows / ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def segment_ids(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    value: str,
    starts,
    name: str = "segment_id",
) -> DataFrame:
    """Number segments of a sequence: ``name`` grows by one at every row where
    ``starts(current, previous)`` is true (``previous`` is NULL on the first row).

    One window pass inside ``(keys, bucket)`` computes local starts; a summary
    table of one row per bucket carries each bucket's first and last value so
    the start at a bucket boundary and the count of starts in earlier buckets
    are added without ever ordering a whole key in one task.
    """
    keys = list(keys)
    part = keys + [bucket]
    order_cols = _cols(order)
    w = Window.partitionBy(*part).orderBy(*order_cols)
    ord_key = F.struct(*order_cols)
    v = F.col(value)

    local = df.withColumn("__qrn", F.row_number().over(w)).withColumn("__qlag", F.lag(value).over(w))
    flag = F.when(F.col("__qrn") > 1, F.coalesce(starts(v, F.col("__qlag")), F.lit(False))).otherwise(F.lit(False))
    local = local.withColumn("__qflag", flag.cast("long")).withColumn(
        "__qcum", F.sum("__qflag").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    summary = local.groupBy(*part).agg(
        F.min_by(v, ord_key).alias("__qfirst_v"),
        F.max_by(v, ord_key).alias("__qlast_v"),
        F.sum("__qflag").alias("__qinternal"),
    )
    wb = Window.partitionBy(*keys).orderBy(bucket)
    summary = summary.withColumn("__qprev_last", F.lag("__qlast_v").over(wb)).withColumn(
        "__qboundary", F.coalesce(starts(F.col("__qfirst_v"), F.col("__qprev_last")), F.lit(False)).cast("long")
    )
    summary = summary.select(
        *part,
        "__qboundary",
        F.coalesce(
            F.sum(F.col("__qinternal") + F.col("__qboundary")).over(
                wb.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__qoffset"),
    )
    out = local.join(summary, part).withColumn(
        name, F.col("__qoffset") + F.col("__qboundary") + F.col("__qcum")
    )
    return out.drop(*[c for c in out.columns if c.startswith("__q")])


def value_changes(cur, prev):
    """W-style change rule: both states known and different (a NULL never starts a run)."""
    return cur.isNotNull() & prev.isNotNull() & (cur != prev)


def flag_starts(cur, prev):
    """Start of a run of true flags: the current row is true and the previous is not."""
    return F.coalesce(cur, F.lit(False)) & ~F.coalesce(prev, F.lit(False))
