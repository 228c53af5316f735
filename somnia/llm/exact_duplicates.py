"""Exact duplicates found by exchanging compressed fingerprints instead of texts.

Each partition sorts the fingerprints of its own texts, cuts them by owner and
sends each owner one Golomb-coded list.  The owner answers with a bitmap: which
of them another partition has as well.  Only texts behind a set bit, and those
that repeat within a partition, are shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.llm.tables import only, read_corpus, whole_text
from somnia.session import materialize

#: Fingerprints that one owner gets, more or less.
PER_OWNER = 1_000_000
#: Bits of a fingerprint within its owner's range: one false suspect in some thousand texts.
BITS = 32


def golomb_encode(values: np.ndarray, shift: int) -> bytes:
    """Sorted whole numbers as gaps: first ``gap >> shift`` of each in unary, then all gaps' ``shift`` low bits."""
    gaps = np.diff(values, prepend=0)
    stop = np.cumsum((gaps >> shift) + 1) - 1
    unary = np.ones(int(stop[-1]) + 1 if len(stop) else 0, dtype=np.uint8)
    unary[stop] = 0
    low = (gaps[:, None] >> np.arange(shift)) & 1
    return np.packbits(unary).tobytes() + np.packbits(low.astype(np.uint8)).tobytes()


def golomb_decode(code: bytes, count: int, shift: int) -> np.ndarray:
    """The ``count`` numbers back from their code."""
    if not count:
        return np.zeros(0, dtype=np.int64)
    bits = np.unpackbits(np.frombuffer(code, dtype=np.uint8))
    stop = np.flatnonzero(bits == 0)[:count]
    start = (int(stop[-1]) // 8 + 1) * 8
    low = bits[start : start + count * shift].reshape(count, shift).astype(np.int64) @ (1 << np.arange(shift, dtype=np.int64))
    return np.cumsum((np.diff(stop, prepend=-1) - 1 << shift) + low)


def _shift(count: int) -> int:
    """The number of low bits that makes the code shortest for ``count`` numbers spread over an owner's range."""
    return max(0, int(np.log2(max(1.0, 0.69 * (1 << BITS) / max(count, 1)))))


def _send(owners: int):
    """Each partition's fingerprints as one coded list for each owner; ``repeats`` has a bit for those it holds more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            ids, finger = batch.column(0), batch.column(1).to_numpy().view(np.uint64)
            owner = (finger >> np.uint64(32)) % np.uint64(owners)
            low = (finger & np.uint64((1 << BITS) - 1)).astype(np.int64)
            order = np.lexsort((low, owner))
            ids, owner, low = ids.take(pa.array(order)), owner[order], low[order]
            edges = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1], True]) if len(owner) else np.zeros(1, int)
            rows = []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                values, count = np.unique(low[a:b], return_counts=True)
                rows.append((f"{sender}:{number}", int(owner[a]), len(values), golomb_encode(values, _shift(len(values))), count.tolist(), ids[a:b].to_pylist()))
            yield pa.RecordBatch.from_pylist([dict(zip(_SENT.names, r, strict=True)) for r in rows], schema=_SENT)

    return run


_SENT = pa.schema([("sender", pa.string()), ("owner", pa.int64()), ("n", pa.int64()), ("code", pa.binary()), ("repeats", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64()))])


def _answer(lists: pd.DataFrame) -> pd.DataFrame:
    """An owner's answer to each sender: a bitmap of the fingerprints that more than one list has."""
    decoded = [golomb_decode(c, n, _shift(n)) for c, n in zip(lists["code"], lists["n"], strict=True)]
    values, count = np.unique(np.concatenate(decoded), return_counts=True)
    shared = values[count > 1]
    marks = [np.packbits(np.isin(d, shared)).tobytes() for d in decoded]
    return pd.DataFrame({"sender": lists["sender"], "owner": lists["owner"], "marks": marks})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents whose fingerprint was marked by the owner or repeats at the sender."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            marked = np.unpackbits(np.frombuffer(row["marks"], dtype=np.uint8))[: row["n"]] == 1
            repeats = np.array(row["repeats"])
            found.append(np.array(row["ids"], dtype=np.int64)[np.repeat(marked | (repeats > 1), repeats)])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))], names=["doc_id"])


def suspected_duplicates(fingers: DataFrame) -> DataFrame:
    """The doc_id of every row of (doc_id, finger) whose finger some other row may share; no real duplicate is missing."""
    owners = max(1, fingers.count() // PER_OWNER)
    sent = materialize(fingers.mapInArrow(_send(owners), "sender string, owner long, n long, code binary, repeats array<long>, ids array<long>"))
    answers = sent.select("sender", "owner", "n", "code").groupBy("owner").applyInPandas(_answer, "sender string, owner long, marks binary")
    return sent.drop("code").join(answers, ["sender", "owner"]).select("n", "repeats", "ids", "marks").mapInArrow(_suspects, "doc_id long")


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row for each document: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal if all their bytes are; a missing text counts as empty.
    The row with the largest doc_id of a group stays.  Rows that repeat a
    doc_id count one by one, and all of them have ``kept`` if that id stays;
    rows without doc_id are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    digests = materialize(texts.select("doc_id", F.xxhash64("text").alias("finger"), F.sha2("text", 256).alias("text_sha256")))
    suspects = materialize(suspected_duplicates(digests.select("doc_id", "finger")))
    # Grouping by the text itself compares its bytes, and copies meet in each partition before the shuffle.
    verified = only(texts, suspects).groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = verified.where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    keep = F.coalesce("keep_id", "doc_id")
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), (keep == F.col("doc_id")).alias("kept"), "text_sha256"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_duplicate_groups(read_corpus(spark, folder))
