"""Benchmark passages in a corpus, found by greedy string tiling.

Documents that share a run of words with a benchmark item are tiled: the
longest run of words that both have and that isn't covered yet becomes a tile,
again and again.  The share of the item under tiles shows a leak even where its
sentences were moved around.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.llm.tables import by_key, read_corpus, whole_text, without_keys
from somnia.llm.words import BASE, INVERSE, chunks, powers, shingles, split_words

#: Bytes of benchmark text that are held against the whole corpus at once.
BLOCK_BYTES = 8 << 20


def _windows(prefix: np.ndarray, taken: np.ndarray, back: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and rolling hashes of all windows without a taken word."""
    start = np.arange(len(prefix) - length)
    start = start[taken[length:] == taken[:-length]] if length else start
    return start, (prefix[start + length] - prefix[start]) * back[start]


def tiles(item: np.ndarray, text: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two arrays of word hashes: (start in item, start in text, length), longest first."""
    sides, out = (item, text), []
    back = powers(INVERSE, max(map(len, sides)) + 1)
    step = powers(BASE, len(back))
    prefix = [np.r_[np.uint64(0), np.cumsum(s * step[: len(s)], dtype=np.uint64)] for s in sides]
    used = [np.zeros(len(s), dtype=bool) for s in sides]

    def common(length: int) -> tuple[int, int] | None:
        taken = [np.r_[0, np.cumsum(u)] for u in used]
        (at, left), (there, right) = (_windows(p, t, back, length) for p, t in zip(prefix, taken, strict=True))
        _, i, j = np.intersect1d(left, right, return_indices=True)
        for a, b in zip(at[i], there[j], strict=True):
            if np.array_equal(item[a : a + length], text[b : b + length]):
                return int(a), int(b)
        return None

    longest = min(map(len, sides))
    while longest >= shortest:
        low, high, best = shortest, longest, None  # a common run holds common runs of every shorter length
        while low <= high:
            middle = (low + high) // 2
            if found := common(middle):
                best, low = (*found, middle), middle + 1
            else:
                high = middle - 1
        if best is None:
            break
        a, b, longest = best
        used[0][a : a + longest] = True
        used[1][b : b + longest] = True
        out.append(best)
    return out


def _near_seeds(doc: np.ndarray, seeds: np.ndarray, width: int) -> np.ndarray:
    """The words under a document's seeds, with a word that occurs nowhere else in each gap."""
    under = np.unique((seeds[:, None] + np.arange(width)).ravel())
    gap = np.flatnonzero(np.diff(under) > 1) + 1
    return np.insert(doc[under], gap, np.arange(len(gap), dtype=np.uint64))


def _find(items: pd.DataFrame, coverage: float, width: int):
    """Search documents for the items of one block."""
    words = split_words(items["text"].tolist())
    owner, _, seed = shingles(words, width)
    bounds = np.searchsorted(words.doc, np.arange(len(items) + 1))
    long_enough = np.diff(bounds) >= width
    owner, seed = owner[long_enough[owner]], seed[long_enough[owner]]
    order = np.argsort(seed, kind="stable")
    owner, seed = owner[order], seed[order]
    hint = np.zeros(1 << 20, dtype=bool)
    hint[seed >> np.uint64(44)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column(0), []
            for first, texts in chunks(batch.column(1)):
                found = split_words(texts)
                doc, at, key = shingles(found, width)
                likely = np.flatnonzero(hint[key >> np.uint64(44)])
                low, high = np.searchsorted(seed, key[likely], "left"), np.searchsorted(seed, key[likely], "right")
                hit = np.repeat(likely, high - low)
                item = owner[np.repeat(low, high - low) + np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)]
                order = np.lexsort((hit, item, doc[hit]))
                hit, item = hit[order], item[order]
                edges = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (doc[hit[1:]] != doc[hit[:-1]]), True]) if len(hit) else []
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    wanted = words.key[bounds[item[a]] : bounds[item[a] + 1]]
                    laid = tiles(wanted, _near_seeds(found.key, at[hit[a:b]], width), width)
                    share = sum(n for *_, n in laid) / len(wanted)
                    if share >= coverage:
                        out.append((ids[first + int(doc[hit[a]])].as_py(), items["item_id"].iloc[item[a]], share, len(laid)))
            columns = list(zip(*out, strict=True)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int32()), strict=True)], names=["doc_id", "item_id", "coverage", "tiles"])

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, width: int = 5) -> DataFrame:
    """Documents that hold at least ``coverage`` of an item's words in runs of ``width`` words or more: (doc_id, item_id, coverage, tiles).

    The benchmark is a set of queries: it is read in blocks of bounded size,
    each of which is held against every document in one pass without a
    shuffle.  Letter case and punctuation don't count.  Items with fewer than
    ``width`` words, or without text, match nothing; neither do documents
    without text.  Rows without doc_id are left out, repeated rows are reported
    as often as they are there, repeated items likewise.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), whole_text().alias("text"))
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        leaks = texts.mapInArrow(_find(part, coverage, width), "doc_id long, item_id long, coverage double, tiles int")
        found = leaks if found is None else found.unionByName(leaks)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, each judged by its own text; options are those of ``benchmark_leaks``."""
    return without_keys(docs, benchmark_leaks(by_key(docs), benchmark, **options))


def leaked_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark table."""
    return benchmark_leaks(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))
