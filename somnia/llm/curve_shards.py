"""Shards along a Hilbert curve, so that each file covers a small box of several metadata columns.

A reader that filters on any of the columns then skips most files by their
minimum and maximum, which a sort by one column gives for that column only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somnia.llm.tables import read_corpus, running_offsets, whole_text
from somnia.session import materialize


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points with ``axes.shape[1]`` coordinates of ``bits`` bits each.

    Points that follow each other on the curve are neighbours in space.  From
    the highest bit down, each step reflects or swaps axes as the curve turns
    into the next smaller cube; a Gray code then gives the order of the cubes.
    """
    x = axes.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[n - 1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


NUMBERS = {"tinyint", "smallint", "int", "bigint", "float", "double", "decimal"}


def _text_cuts(texts: DataFrame, steps: int) -> list[str]:
    """Values of the column ``value`` at which its sorted rows reach each of ``steps`` equal parts.

    Whole values are counted and sorted, so long common beginnings don't matter.
    """
    counts = texts.where("value is not null").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    in_order = materialize(counts.repartitionByRange("value").sortWithinPartitions("value").withColumn("at", F.monotonically_increasing_id()))
    total = in_order.agg(F.sum("n")).first()[0] or 0
    within = F.sum("n").over(Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = running_offsets(in_order.withColumn("part", F.shiftright("at", 33)), "part", "n").withColumn("upto", F.col("before") + within)
    part = lambda rows: F.floor(rows * steps / max(total, 1))
    return [r.value for r in reached.where((part(F.col("upto")) > part(F.col("upto") - F.col("n"))) & (F.col("upto") < total)).select("value").collect()]


def _quantised(docs: DataFrame, columns: tuple[str, ...], bits: int) -> list[Column]:
    """Each column in up to ``2**bits`` steps of equally many rows; missing values are in the first.

    Columns other than numbers are taken in the order of their text form, which for dates and times is their own.
    """
    steps = 1 << bits
    kinds = dict(docs.dtypes)
    numeric = [c for c in columns if kinds[c].split("(")[0] in NUMBERS]
    shares = [i / steps for i in range(1, steps)]
    found = docs.select([F.percentile_approx(F.col(c).cast("double"), shares, 100 * steps) for c in numeric]).first() if numeric else []
    cuts = dict(zip(numeric, found, strict=True))
    value = {c: F.col(c).cast("double" if c in cuts else "string") for c in columns}
    for c in columns:
        if c not in cuts:
            cuts[c] = _text_cuts(docs.select(value[c].alias("value")), steps)
    return [sum((F.when(value[c] > cut, 1).otherwise(0) for cut in sorted(set(cuts[c] or []))), F.lit(0)) for c in columns]


def along_curve(docs: DataFrame, dimensions: tuple[str, ...], shards: int, bits: int = 5) -> DataFrame:
    """Put every row into one of ``shards`` runs of the curve: (doc_id, size, text_crc32, curve, shard, slot).

    Runs hold equally many rows, or one more.  ``slot`` counts a shard's rows
    from 0 in curve order; rows at the same place follow by doc_id, then by
    text.  ``size`` is the text's bytes in UTF-8 plus 1.  A missing text counts
    as empty, a missing doc_id comes first, repeated rows each keep a slot.
    Only these few numbers are sorted, not the texts.
    """
    return _placed(docs, dimensions, shards, bits)


def _placed(docs: DataFrame, dimensions: tuple[str, ...], shards: int, bits: int, carried: tuple[Column, ...] = ()) -> DataFrame:
    """The columns of ``along_curve``, then those ``carried`` along from each row."""
    place = F.pandas_udf(lambda *axes: pd.Series(hilbert_index(np.stack([a.to_numpy() for a in axes], axis=1), bits)), "long")
    rows = docs.select(
        "doc_id",
        (F.octet_length(whole_text()) + 1).cast("long").alias("size"),
        F.crc32(whole_text()).alias("text_crc32"),
        place(*_quantised(docs, dimensions, bits)).alias("curve"),
        *carried,
    )
    order = ["curve", "doc_id", "text_crc32", "size"]
    ranged = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    placed = running_offsets(ranged.withColumn("part", F.shiftright("at", 33)).withColumn("one", F.lit(1)), "part", "one")
    position = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    small, longer = divmod(ranged.count(), shards)
    edge = longer * (small + 1)
    shard = F.when(position < edge, F.floor(position / (small + 1))).otherwise(longer + F.floor((position - edge) / max(small, 1)))
    first = F.col("shard") * small + F.least(F.col("shard"), F.lit(longer))
    return (
        placed.withColumn("shard", shard.cast("int"))
        .select("doc_id", "size", "text_crc32", "curve", "shard", (position - first).cast("long").alias("slot"), *rows.columns[4:])
    )


def write_shards(docs: DataFrame, path: str, dimensions: tuple[str, ...], shards: int, bits: int = 5) -> None:
    """Write every row in one folder for each shard, sorted along the curve; a column named shard is replaced.

    Whole rows are sorted and kept in the checkpoint folder meanwhile, so those without doc_id or with a repeated one have their own slots.
    """
    row = F.struct(*[c for c in docs.columns if c != "shard"]).alias("row")
    placed = _placed(docs, dimensions, shards, bits, (row,)).select("shard", "slot", "row")
    placed.repartition(shards, "shard").sortWithinPartitions("shard", "slot").select("row.*", "shard").write.partitionBy("shard").parquet(path)


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards of equal row counts, by language, source and length."""
    placed = along_curve(read_corpus(spark, folder), ("lang", "source", "n_chars"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")
