"""Groups of nearly equal documents, by weighted signatures and banded joining.

A document is the bag of its five-word shingles.  Its signature comes from
hashed darts (``somnia.llm.darts``); documents that agree in all coordinates of
a band meet in a bucket, and every link is then checked on the full bags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somnia.llm.components import compact, connected_components
from somnia.llm.darts import signatures
from somnia.llm.tables import by_key, document_key, only, read_corpus, without, without_keys
from somnia.llm.words import chunks, mix, shingles, split_words
from somnia.session import materialize

#: Rounds in which each bucket is compared with its most central document only.
CENTRAL_ROUNDS = 2


def _bags(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text and how often it has them: (document, shingle, count)."""
    doc, _, key = shingles(split_words(texts), width)
    order = np.lexsort((key, doc))
    doc, key = doc[order], key[order]
    new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])][: len(key)])
    return doc[new], key[new], np.diff(np.r_[new, len(key)])


def _sketches(width: int, bands: int, rows: int):
    """For each document its size, a hash of its whole bag and the bucket of each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, texts in chunks(batch.column(1)):
                doc, key, count = _bags(texts, width)
                drawn = signatures(key, count.astype(np.float64), doc, len(texts), bands * rows)
                bucket = np.zeros((len(texts), bands), dtype=np.uint64)
                for r in range(rows):
                    bucket = mix(bucket + drawn[:, r * bands : (r + 1) * bands] + np.arange(bands, dtype=np.uint64))
                bag = np.zeros(len(texts), dtype=np.uint64)
                np.add.at(bag, doc, mix(key + count.astype(np.uint64)))
                size = np.bincount(doc, count, len(texts)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(first, len(texts)),
                        pa.array(size),
                        pa.array(bag.view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * bands, bucket.view(np.int64).ravel()),
                    ],
                    names=["doc_id", "size", "bag", "buckets"],
                )

    return run


def _units(width: int):
    """Each document's bag as one list of hashes, with the n-th copy of a shingle as an element of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, texts in chunks(batch.column(1)):
                doc, key, count = _bags(texts, width)
                copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                unit = mix(np.repeat(key, count) + copy.astype(np.uint64)).view(np.int64)
                ends = np.cumsum(np.bincount(doc, count, len(texts))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(texts)), pa.ListArray.from_arrays(np.r_[np.int32(0), ends], unit)], names=["doc_id", "units"]
                )

    return run


def _bags_of(named: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The bags of the documents in ``named``: (doc_id, units)."""
    return materialize(only(docs, named).dropDuplicates(["doc_id"]).mapInArrow(_units(width), "doc_id long, units array<long>"))


def _rare_units(named: DataFrame, docs: DataFrame, similarity: float, width: int) -> DataFrame:
    """For each document so many of its rarest shingles that any two similar ones share one: (doc_id, bucket, rank).

    Similar documents share at least ``similarity`` of either bag.  With both
    bags in the same order, the shared part can't lie wholly behind the first
    ``size - similarity * size + 1`` shingles.  Rare ones come first, so
    documents that only have a common passage in common don't meet.
    """
    each = _bags_of(named, docs, width).select("doc_id", F.size("units").alias("size"), F.explode("units").alias("bucket"))
    often = each.groupBy("bucket").agg(F.count("*").alias("often"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("often", "bucket"))
    first = F.col("size") - F.ceil(F.col("size") * similarity - 1e-6) + 1
    return each.join(often, "bucket").withColumn("rank", rank).where((F.col("rank") <= first) & (F.col("often") > 1)).select("doc_id", "bucket", "rank")


def _links(pairs: DataFrame, docs: DataFrame, similarity: float, width: int) -> DataFrame:
    """The pairs (a, b) whose bags are similar enough, checked on whole texts."""
    units = _bags_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs, width)
    side = lambda name: units.select(F.col("doc_id").alias(name), F.col("units").alias(f"{name}_units"))
    shared = F.size(F.array_intersect("a_units", "b_units"))
    total = F.size("a_units") + F.size("b_units") - shared
    return pairs.join(side("a"), "a").join(side("b"), "b").where(shared >= similarity * total).select("a", "b")


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, width: int = 5, bands: int = 30, rows: int = 5) -> DataFrame:
    """One row for each doc_id: (doc_id, group_id, group_size, kept); group_id is the smallest doc_id of the group, which is kept.

    Documents are linked if the weighted Jaccard similarity of their bags of
    ``width``-word shingles is at least ``similarity``; a group is everything
    that links connect.  With 30 bands of 5 coordinates a pair at 0.8 misses
    every bucket once in 150,000 times.

    Bags that are equal count as one document until the end.  A bucket is first
    compared with its most central document, which joins most of a large group
    at a cost of one comparison for each member.  After a few such rounds, the
    documents of buckets that are still apart are dealt anew by their rarest
    shingles, of which similar ones always share one.  There, those outside a
    shingle's largest component are compared with all others for which the
    shingle comes early enough in both, so no link between them is left out.
    A copy too far from its group's centre has that many rare shingles of its
    own before the common ones, and so meets hardly any other.

    Letter case and punctuation don't count.  A document without words (or
    without text) is a group of its own.  Rows that repeat a doc_id are one
    document, with the text of one of them; rows without doc_id are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(texts.mapInArrow(_sketches(width, bands, rows), "doc_id long, size long, bag long, buckets array<long>"))
    slim = sketches.select("doc_id", "size", F.when(F.col("size") > 0, F.col("bag")).otherwise(F.xxhash64("doc_id")).alias("bag")).dropDuplicates(["doc_id"])
    first = slim.groupBy("bag", "size").agg(F.min("doc_id").alias("doc_id"))
    members = (
        sketches.where("size > 0")
        .join(first.select("doc_id"), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "size", F.explode("buckets").alias("bucket"))
    )
    crowds = members.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    members = materialize(members.join(crowds, "bucket"))
    central = members.groupBy("doc_id").agg(F.sum("crowd").alias("central"))
    open_rows = materialize(members.drop("crowd").join(central, "doc_id").withColumn("component", F.col("doc_id")))

    alike = "least(size, other_size) >= {0} * greatest(size, other_size) and component <> other_component".format(similarity)
    # The first shingle that two similar documents share leaves room for all others that they have to share.
    early = f"least(size - rank, other_size - other_rank) + 1 >= ceil((size + other_size) * {similarity / (1 + similarity)} - 1e-6)"
    pair = [F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")]
    other = [F.col("doc_id").alias("other"), F.col("size").alias("other_size"), F.col("component").alias("other_component")]
    links = docs.sparkSession.createDataFrame([], "a long, b long")
    groups = docs.sparkSession.createDataFrame([], "member long, component long")
    for round_no in range(CENTRAL_ROUNDS + 1):
        if open_rows.isEmpty():
            break
        if round_no < CENTRAL_ROUNDS:
            centre = open_rows.groupBy("bucket").agg(F.max(F.struct("central", "doc_id", "size", "component")).alias("c"))
            centre = centre.select("bucket", F.col("c.doc_id").alias("other"), F.col("c.size").alias("other_size"), F.col("c.component").alias("other_component"))
            found = open_rows.join(centre, "bucket").where(alike)
            open_rows = open_rows.join(centre.select("bucket", F.col("other").alias("doc_id")), ["bucket", "doc_id"], "left_anti")
        else:
            open_docs = materialize(open_rows.select("doc_id", "size", "component").distinct())
            open_rows = materialize(open_docs.join(_rare_units(open_docs, texts, similarity, width), "doc_id"))
            sizes = open_rows.groupBy("bucket", "component").agg(F.count("*").alias("n"))
            largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top")).select("bucket", F.col("top.component").alias("top"))
            apart = open_rows.join(largest, "bucket").where("component <> top")
            found = apart.join(open_rows.select("bucket", F.col("rank").alias("other_rank"), *other), "bucket").where(f"{alike} and (other_component = top or doc_id < other) and {early}")
        pairs = compact(materialize(found.select(*pair).distinct()))
        links = compact(materialize(links.unionByName(_links(pairs, texts, similarity, width))))
        groups = connected_components(links)
        if round_no < CENTRAL_ROUNDS:
            now = groups.select(F.col("member").alias("doc_id"), F.col("component").alias("now"))
            open_rows = open_rows.join(now, "doc_id", "left").withColumn("component", F.coalesce("now", "component")).drop("now")
            mixed = open_rows.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
            open_rows = compact(materialize(open_rows.join(mixed.select("bucket"), "bucket", "left_semi")))

    named = first.join(groups.withColumnRenamed("member", "doc_id"), "doc_id", "left").select("bag", "size", F.coalesce("component", "doc_id").alias("group_id"))
    out = slim.join(named, ["bag", "size"]).select("doc_id", "group_id")
    sizes = out.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return out.join(sizes, "group_id").select("doc_id", "group_id", "group_size", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents with one left of each group of near duplicates, that with the lowest doc_id.

    Options are those of ``near_duplicate_groups``.  Where a doc_id is missing
    or repeated, a document is its doc_id with its text: different texts are
    compared like any others, and of equal rows one stays.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return without(docs, near_duplicate_groups(docs, **options).where("not kept"))
    groups = near_duplicate_groups(by_key(docs), **options).where("group_size > 1").select(F.col("doc_id").alias("document_key"), "group_id")
    members = materialize(groups.join(docs.select(document_key().alias("document_key"), "doc_id").distinct(), "document_key"))
    first = members.groupBy("group_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document_key")).alias("first"))
    dropped = without(members, first.select("first.document_key"), "document_key")
    return without_keys(docs, dropped.select(F.col("document_key").alias("doc_id"))).dropDuplicates(["doc_id", "text"])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_corpus(spark, folder))
