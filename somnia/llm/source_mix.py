"""Mix sources to target weights by repeating each document a random number of times.

How often a document appears follows a Poisson distribution whose mean is the
repetition rate its source needs.  The draw is the inverse of the distribution
at a hash of the document, so a rerun gives the same mixture, and a document's
own count doesn't depend on any other document.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.llm.tables import read_corpus, whole_text
from somnia.operators.joins import bounded_broadcast
from somnia.session import materialize

#: Rows of a source that share a join key where sources are too many to broadcast.
SALTS = 64


def poisson_steps(rate: float) -> list[float]:
    """P(count <= 0), P(count <= 1), ... up to the limits of a double: a draw u gives as many copies as steps at or below it."""
    steps, log_p, total, n = [], -rate, 0.0, 0
    while n <= rate or math.exp(log_p) > 1e-17:
        total += math.exp(log_p)
        steps.append(min(total, 1.0))
        n += 1
        log_p += math.log(rate / n) if rate > 0 else -math.inf
    return steps


def repetition_rates(docs: DataFrame, source: str = "source", weights: dict | None = None, flatten: float = 0.5, size: float = 1.0) -> DataFrame:
    """Mean number of copies for each source: (source, share, rate), from the bytes of all texts.

    weights: target share of the mixture for each source, by value (None for a
    missing source); sources that aren't named get none.  Without weights the
    targets are the sources' own shares to the power ``flatten``, which lifts
    small sources.  size: bytes of the mixture as a multiple of the input.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.octet_length(whole_text())).alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow(F.col("bytes").cast("double"), F.lit(flatten)))
    else:
        rows = [(None if k is None else str(k), float(v)) for k, v in weights.items()]
        named = docs.sparkSession.createDataFrame(rows, "named string, weight double")
        sizes = sizes.join(F.broadcast(named), F.col("source").cast("string").eqNullSafe(F.col("named")), "left").na.fill(0.0, ["weight"]).drop("named")
    sizes = materialize(sizes)
    total = sizes.agg(F.sum("bytes").cast("double"), F.sum(F.when(F.col("bytes") > 0, F.col("weight")))).first()
    share = F.col("weight") / F.lit(total[1] or 1.0)
    return sizes.select("source", share.alias("share"), F.when(F.col("bytes") > 0, share * F.lit(size * (total[0] or 0.0)) / F.col("bytes")).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, source: str = "source", seed: int = 17, **targets) -> DataFrame:
    """The mixture in random order: the columns of ``docs``, each row as often as its draw says.

    Other options are those of ``repetition_rates``.  Rows without a source are
    a source of their own, and a source without any text gets no copies.  The
    draw depends on doc_id and text, so repeated rows are drawn alike.
    """
    rates = repetition_rates(docs, source, **targets)
    steps = F.udf(poisson_steps, "array<double>")
    table = rates.select(F.col("source").alias("mix_source"), steps("rate").alias("mix_steps"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("mix_salt"))
    unit = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) * F.lit(2.0**-53)
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    rows = docs.select(F.struct(*docs.columns).alias("row"), unit.alias("unit"), salt.alias("salt"))  # so that no name can clash
    joined = rows.join(bounded_broadcast(table), F.col("row")[source].eqNullSafe(F.col("mix_source")) & (F.col("salt") == F.col("mix_salt")))
    count = F.size(F.filter("mix_steps", lambda step: step <= F.col("unit")))
    copies = joined.select("row", F.explode(F.when(count > 0, F.sequence(F.lit(1), count))).alias("copy"))
    order = copies.withColumn("order", F.xxhash64("row.doc_id", "copy", F.lit(seed + 1)))
    return order.repartition("order").sortWithinPartitions("order").select("row.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that small sources count for more, in as many bytes as before."""
    return mix_sources(read_corpus(spark, folder))
