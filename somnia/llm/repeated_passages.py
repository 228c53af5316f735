"""Remove passages that stand in more than one place of a corpus.

A byte goes if it lies in a string of LENGTH bytes that also starts elsewhere.
Comparing the suffixes at every byte of a large corpus is out of reach, so they
are first dealt into small groups.  Of the short strings (grams) in each
LENGTH-byte string, the one with the lowest hash is its anchor.  Equal strings
have equal anchors at the same place, and neighbouring strings mostly share
one, so a text is a series of runs, one for each anchor.

Where all runs around a gram are equal, they repeat as a whole.  Only where
they differ, at the edges of repeated passages, are the strings inside sorted
and compared (``somnia.llm.suffixes``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somnia.llm.suffixes import PrefixHashes, repeated
from somnia.llm.tables import read_corpus, whole_text
from somnia.llm.words import chunks, mix
from somnia.operators.joins import bounded_broadcast
from somnia.session import materialize

LENGTH = 200
GRAM = 50
#: Runs that are sorted together, more or less.
PER_GROUP = 4_000
#: Different runs around one gram from which on their strings are counted by hash over many tasks.
CROWD = 20_000

_PLACE_BITS = np.uint64(28)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchored_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring LENGTH-byte strings with the same anchor.

    Returns for each run its text, the first string's start in it, the number
    of strings, the place of the anchor after the first start, the anchor's
    hash and the hash of all bytes of the run.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    size = np.array([len(t) for t in texts], dtype=np.int64)
    count = np.maximum(size - LENGTH + 1, 0)
    if not count.any():
        return tuple(np.zeros(0, dtype=t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    hashes = PrefixHashes(data)
    gram = mix(hashes.of(np.arange(len(data) - GRAM + 1), GRAM))
    place = np.uint64((1 << int(_PLACE_BITS)) - 1)
    lowest = _sliding_minimum((gram & ~place) | np.arange(len(gram), dtype=np.uint64), LENGTH - GRAM + 1)
    text = np.repeat(np.arange(len(texts)), count)
    begin = np.cumsum(size) - size
    start = np.arange(len(text)) + np.repeat(begin - np.cumsum(count) + count, count)
    anchor = (lowest[start] & place).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    strings = np.diff(np.r_[first, len(text)])
    start, anchor, text = start[first], anchor[first], text[first]
    whole = mix(hashes.of(start, strings + LENGTH - 1) + (anchor - start).astype(np.uint64) * np.uint64(1 << 32) + strings.astype(np.uint64))
    return text, start - begin[text], strings, anchor - start, gram[anchor], whole


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for first, texts in chunks(batch.column(1)):
            text, start, strings, anchor, gram, whole = anchored_runs([t.encode("utf-8", "replace") for t in texts])
            columns = [ids.take(pa.array(text + first)), pa.array(start.astype(np.int32)), pa.array(strings.astype(np.int16)), pa.array(anchor.astype(np.int16))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64))], names=["row", "start", "strings", "anchor", "gram", "whole"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs named in ``wanted``, for each text."""
    for batch in batches:
        out = []
        for row, text, wanted in zip(*(batch.column(k) for k in range(3)), strict=True):
            raw = text.as_py().encode("utf-8", "replace")
            for run in wanted.as_py():
                out.append(run | {"row": row.as_py(), "bytes": raw[run["start"] : run["start"] + run["strings"] + LENGTH - 1]})
        yield pa.RecordBatch.from_pylist(out, schema=_CUT)


_CUT = pa.schema([("gram", pa.int64()), ("start", pa.int32()), ("strings", pa.int16()), ("anchor", pa.int16()), ("crowd", pa.int64()), ("row", pa.int64()), ("bytes", pa.binary())])


def _stretches(row: np.ndarray, start: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marked strings as stretches (row, first start, last start); neighbours of one run follow each other."""
    row, start = row[marked], start[marked]
    if not len(row):
        return row, start, start
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)])
    last = np.r_[new[1:], len(row)] - 1
    return row[new], start[new], start[last]


def _spread(runs: pd.DataFrame) -> tuple[PrefixHashes, np.ndarray, np.ndarray, np.ndarray]:
    """All strings of some runs: hashes of the joined bytes, each string's run, its place in the run and in the bytes."""
    strings = runs["strings"].to_numpy(np.int64)
    begin = np.cumsum(strings + LENGTH - 1) - strings - LENGTH + 1
    run = np.repeat(np.arange(len(runs)), strings)
    within = np.arange(len(run)) - np.repeat(np.cumsum(strings) - strings, strings)
    return PrefixHashes(np.frombuffer(b"".join(runs["bytes"]), dtype=np.uint8)), run, within, begin[run] + within


def _compare(runs: pd.DataFrame) -> pd.DataFrame:
    """Sort the strings of all runs of some grams and report those that are there twice."""
    hashes, run, within, at = _spread(runs)
    gram = np.unique(runs["gram"], return_inverse=True)[1]
    group = gram[run] * LENGTH + runs["anchor"].to_numpy(np.int64)[run] - within
    row, first, last = _stretches(runs["row"].to_numpy()[run], runs["start"].to_numpy(np.int64)[run] + within, repeated(hashes, at, group, LENGTH))
    return pd.DataFrame({"row": row, "first": first, "last": last})


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of each run by two hashes."""
    for batch in batches:
        runs = batch.to_pandas()
        for part in np.array_split(np.arange(len(runs)), len(runs) // PER_GROUP + 1):
            some = runs.iloc[part]
            if len(some):
                hashes, run, within, at = _spread(some)
                one = hashes.of(at, LENGTH)
                two = hashes.of(at + LENGTH // 2, LENGTH // 2)
                start = some["start"].to_numpy(np.int64)[run] + within
                yield pa.RecordBatch.from_arrays([pa.array(some["row"].to_numpy()[run]), pa.array(start), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))], names=["row", "first", "one", "two"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated strings."""
    for batch in batches:
        out = []
        for doc_id, text, stretches in zip(*(batch.column(k) for k in range(3)), strict=True):
            raw = text.as_py().encode("utf-8", "replace")
            kept, at, removed, spans = [], 0, 0, 0
            for s in sorted(stretches.as_py() or [], key=lambda s: s["first"]):
                begin, end = max(s["first"], at), s["last"] + LENGTH
                if end <= at:
                    continue
                spans += begin > at or not spans
                kept.append(raw[at:begin])
                removed += end - begin
                at = end
            kept.append(raw[at:])
            rest = b"".join(kept)
            out.append({"doc_id": doc_id.as_py(), "n_bytes": len(raw), "n_removed": removed, "n_spans": int(spans), "kept_sha256": hashlib.sha256(rest).hexdigest(), "kept": rest})
        yield pa.RecordBatch.from_pylist(out, schema=_REMOVED)


_REMOVED = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """Where texts (row, text) hold LENGTH-byte strings that start elsewhere too: (row, first, last), the first and last start of a stretch of them."""
    runs = materialize(texts.mapInArrow(_runs, "row long, start int, strings short, anchor short, gram long, whole long"))
    grams = runs.groupBy("gram").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")).where("n > 1").drop("n")
    shared = materialize(runs.join(grams, "gram"))
    as_stretch = [F.col("start").cast("long").alias("first"), (F.col("start") + F.col("strings") - 1).cast("long").alias("last")]

    one = F.min(F.struct("row", "start", "strings", "anchor")).alias("one")
    kinds = shared.where("mixed").groupBy("gram", "whole").agg(F.count("*").alias("n"), one)
    kinds = materialize(kinds)
    crowds = kinds.groupBy("gram").agg(F.count("*").alias("crowd"))
    lone = kinds.where("n = 1").select("gram", "whole", F.lit(True).alias("lone"))
    full = shared.join(lone, ["gram", "whole"], "left_anti").select("row", *as_stretch)

    wanted = kinds.join(crowds, "gram").select("one.row", F.struct("gram", "one.start", "one.strings", "one.anchor", "crowd").alias("run"))
    wanted = wanted.groupBy("row").agg(F.collect_list("run").alias("wanted"))
    cut = materialize(texts.join(bounded_broadcast(wanted), "row").select("row", "text", "wanted").mapInArrow(_cut, "gram long, start int, strings short, anchor short, crowd long, row long, bytes binary"))
    groups = max(1, cut.count() // PER_GROUP)
    few = cut.where(F.col("crowd") <= CROWD).withColumn("group", F.pmod(F.xxhash64("gram"), F.lit(groups)))
    sorted_ones = few.groupBy("group").applyInPandas(_compare, "row long, first long, last long")
    many = cut.where(F.col("crowd") > CROWD).mapInArrow(_strings, "row long, first long, one long, two long")
    twice = many.groupBy("one", "two").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    counted = many.join(twice, ["one", "two"]).select("row", "first", F.col("first").alias("last"))
    return full.unionByName(sorted_ones).unionByName(counted)


def _merged(stretches: DataFrame) -> DataFrame:
    """Stretches whose strings leave no byte between them, as one."""
    in_order = Window.partitionBy("row").orderBy("first", "last")
    earlier = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(earlier.isNull() | (F.col("first") > earlier + LENGTH), F.col("first"))
    marked = stretches.withColumn("begins", begins).withColumn("begin", F.last("begins", ignorenulls=True).over(in_order))
    return marked.groupBy("row", "begin").agg(F.max("last").alias("last")).withColumnRenamed("begin", "first")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the bytes that lie in a string of 200 bytes found elsewhere too, in another document or its own.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept): sizes in
    bytes of UTF-8, the number of stretches removed, and what is left, which
    may be cut within a character.  All copies of a passage go.  A missing text
    counts as empty.  Rows that repeat are copies of each other and come back as
    often as they are there; rows without doc_id are treated like any other.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    unique = texts.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty()
    texts = texts.withColumn("row", F.col("doc_id") if unique else F.xxhash64("doc_id", "text"))
    found = repeated_stretches(texts.select("row", "text"))
    per_row = _merged(found).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("stretches"))
    joined = texts.join(bounded_broadcast(per_row), "row", "left").select("doc_id", "text", "stretches")
    return joined.mapInArrow(_removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages, as sizes and a checksum."""
    return remove_repeated_passages(read_corpus(spark, folder)).drop("kept")
