"""Spans of patterns in whole texts, with column functions only.

Positions count code points and ends are exclusive.  Patterns follow Java's
rules; where a repetition can't help a match by giving characters back, it is
written possessively (``++``), which keeps long texts without a match linear.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnia.llm.tables import whole_text

#: Characters before a match that are kept to judge it by.
CONTEXT = 40
DOCUMENT = ["doc_id", "text_key"]


class Pattern(NamedTuple):
    """``hint`` is a cheaper pattern that every text with a match has; ``group`` is kept as ``inner``."""

    regex: str
    hint: str
    group: int = 0


def _found(kind: str, pattern: Pattern) -> Column:
    """All matches of a text as an array, each with the length of the text since the one before."""
    all_of = lambda group: F.regexp_extract_all(whole_text(), F.lit(pattern.regex), F.lit(group))
    gaps = F.transform(F.split(whole_text(), pattern.regex, -1), lambda gap: F.struct(F.length(gap).alias("n"), F.right(gap, F.lit(CONTEXT)).alias("tail")))
    rows = F.filter(F.arrays_zip(gaps.alias("gap"), all_of(0).alias("match"), all_of(pattern.group).alias("inner")), lambda x: x["match"].isNotNull())
    named = F.transform(
        rows,
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("at"), x["gap"]["n"].alias("gap"), x["gap"]["tail"].alias("before"), x["match"].alias("match"), x["inner"].alias("inner")
        ),
    )
    return F.when(whole_text().rlike(pattern.hint), named)


def find_spans(docs: DataFrame, patterns: dict[str, Pattern]) -> DataFrame:
    """Leftmost matches of each kind that don't overlap: (doc_id, text_key, kind, start, end, match, inner, before).

    A document is its doc_id with a hash of its text, so rows that repeat both have their spans here once.
    """
    none = "array<struct<kind:string,at:int,gap:int,before:string,match:string,inner:string>>"
    found = docs.select(
        "doc_id",
        F.xxhash64(whole_text()).alias("text_key"),
        F.flatten(F.array_compact(F.array(*(_found(k, p).cast(none) for k, p in patterns.items())))).alias("found"),
    )
    rows = found.where(F.size("found") > 0).dropDuplicates(DOCUMENT).select(*DOCUMENT, F.explode("found").alias("f")).select(*DOCUMENT, "f.*")
    until = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy(*DOCUMENT, "kind").orderBy("at"))
    return rows.withColumn("end", until).select(*DOCUMENT, "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match", "inner", "before")


def apart_from(spans: DataFrame, firm: Column) -> Column:
    """Whether a span shares no character with a firm span of its document."""
    order = Window.partitionBy(*DOCUMENT).orderBy("start")
    reached = F.max(F.when(firm, F.col("end"))).over(order.rangeBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(firm, F.col("start"))).over(order.rangeBetween(0, Window.unboundedFollowing))
    return (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))


def span_report(docs: DataFrame, spans: DataFrame, kinds: list[str]) -> DataFrame:
    """One row for each document: (doc_id, n_<kind> ..., base_sha256, spans).

    spans: rows of a document with kind, start, end and ``base``.  Counts and
    the checksum are of base spans; ``spans`` lists all as kind:start:end.
    Both lists are in order of start, then of ``kinds``.
    """
    rank = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    one = F.struct("start", F.when(rank > 0, rank).otherwise(len(kinds) + 1).alias("rank"), "kind", "end", "base")
    text = lambda rows: F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in kinds]
    found = spans.groupBy(*DOCUMENT).agg(*counts, F.sort_array(F.collect_list(one)).alias("all"))
    found = found.select(*[F.col(c).alias(f"found_{c}") for c in DOCUMENT], *[f"n_{k}" for k in kinds], text(F.filter("all", lambda s: s["base"])).alias("base"), text("all").alias("spans"))
    keys = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_key"))
    joined = keys.join(found, F.col("doc_id").eqNullSafe(F.col("found_doc_id")) & (F.col("text_key") == F.col("found_text_key")), "left")
    return joined.select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0).cast("long")).alias(f"n_{k}") for k in kinds],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
