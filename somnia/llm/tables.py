"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.operators.joins import bounded_broadcast


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, or an empty one where it is missing."""
    return F.coalesce(F.col(column), F.lit(""))


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose key isn't in ``dropped``; rows without a key stay.

    Keys are broadcast below a checked number, so texts aren't shuffled; above it both sides are.
    """
    return docs.join(bounded_broadcast(dropped.select(key).distinct()), key, "left_anti").select(*docs.columns)


def document_key() -> Column:
    """A number for a row's doc_id and text together, so that ids which are missing or given twice still tell documents apart."""
    return F.xxhash64("doc_id", "text")


def by_key(docs: DataFrame) -> DataFrame:
    """All texts with their ``document_key`` in place of doc_id: (doc_id, text)."""
    return docs.select(document_key().alias("doc_id"), "text")


def without_keys(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose ``document_key`` isn't a doc_id of ``dropped``, which was made from ``by_key``."""
    keyed = docs.select(F.struct(*docs.columns).alias("row"), document_key().alias("document_key"))  # so that no name can clash
    return without(keyed, dropped.select(F.col("doc_id").alias("document_key")), "document_key").select("row.*")


def only(docs: DataFrame, wanted: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose key is in ``wanted``, by the same kind of join as ``without``."""
    return docs.join(bounded_broadcast(wanted.select(key).distinct()), key, "left_semi").select(*docs.columns)


def running_offsets(rows: DataFrame, part: str, amount: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``amount`` over all rows of earlier parts.

    Only one sum for each part comes to the driver.  For rows that know the partition they were sorted into.
    """
    before, starts = 0, []
    for p, n in sorted((r[0], r[1]) for r in rows.groupBy(part).agg(F.sum(amount)).collect()):
        starts.append((p, before))
        before += n
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(starts, f"{part} long, before long")), part)
