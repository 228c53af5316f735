"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnia.session import materialize


#: Links are few beside the rows they come from, so they are kept in this many times fewer partitions.
SHRINK = 16


def compact(links: DataFrame) -> DataFrame:
    """Few partitions for a table that is much smaller than the corpus."""
    return links.coalesce(max(8, int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")) // SHRINK))


def _has_chains(stars: DataFrame) -> bool:
    """Whether some vertex hangs on two others, or hangs on one and has others hanging on it."""
    ends = stars.select(F.col("a").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(stars.select(F.col("b").alias("v"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return not ends.groupBy("v").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of undirected edges (a, b) as rows (member, component), named by their smallest member.

    Alternates two steps until nothing is left to do: every vertex hands its
    larger neighbours, then its smaller ones, to the smallest vertex it knows.
    What remains is one star for each component.  Vertices without edges don't
    appear.
    """
    stars = compact(materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()))
    while _has_chains(stars):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = compact(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = compact(materialize(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct()))
    members = stars.select(F.col("a").alias("member"), F.col("b").alias("component"))
    return members.unionByName(stars.select(F.col("b").alias("member"), F.col("b").alias("component")).distinct())
