"""Hard negatives of embedding vectors, by Fagin's threshold algorithm.

For an anchor and one of its positives, hard negatives are the best-scoring
vectors of another label whose scores lie within a window below the
positive's.  Rows are cut into blocks, and each block keeps one sorted list of
its rows for each dimension.  An anchor reads the lists from the end that its
sign favours, scores each new row in full, and stops once no unread row can
reach what it has found.  Blocks return their best rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnia.operators.joins import bounded_broadcast
from somnia.session import materialize

#: Rows, and anchors, that one task compares at once, about.
BLOCK_ROWS = 2048

#: Entries of each sorted list that are read before the first check of the threshold; doubled after each.
FIRST_DEPTH = 64

POSITIVE, NEGATIVE = 5, 3

_LEAST = np.iinfo(np.int64).min


class Block:
    """Integer vectors with their rows sorted by each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: list):
        self.ids, self.labels, self.vectors = ids, labels, _matrix(vectors)
        self.order = np.argsort(self.vectors, axis=0, kind="stable")

    def best(self, anchors: np.ndarray, barred: np.ndarray, windows: list[np.ndarray], count: int) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """For each anchor and each of its windows (lowest and highest score) the ``count`` best rows and their scores, ties by id.

        barred: by anchor and row, what may not be returned.

        All anchors read the lists together, each from the end that suits its
        sign; a row that any of them reads is scored for all that haven't
        stopped.  An anchor stops once the best score that an unread row could
        have is below the last one found in each window.
        """
        n, width = self.vectors.shape
        anchors = np.pad(anchors, ((0, 0), (0, max(0, width - anchors.shape[1]))))[:, :width]
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        score = np.full((len(anchors), n), _LEAST)
        read = np.zeros(n, dtype=bool)
        out: list = [None] * len(anchors)
        active, done, depth = np.arange(len(anchors)), 0, min(n, FIRST_DEPTH)
        top = np.array([w[:, 1].max() for w in windows])
        while len(active):
            new = np.zeros(n, dtype=bool)
            new[self.order[n - depth : n - done][:, (up[active] > 0).any(axis=0)].ravel()] = True
            new[self.order[done:depth][:, (down[active] < 0).any(axis=0)].ravel()] = True
            new = np.flatnonzero(~read if depth == n else new & ~read)
            score[np.ix_(active, new)] = np.where(barred[np.ix_(active, new)], _LEAST, _product(anchors[active], self.vectors[new]))
            read[new] = True
            finished = read.all()
            ends = np.take_along_axis(self.vectors, self.order[[n - depth, depth - 1]], axis=0)
            unread = up[active] @ ends[0] + down[active] @ ends[1]
            going = np.ones(len(active), dtype=bool)
            # No window can be closed while an unread row could beat everything found so far.
            hopeful = finished | (unread < np.minimum(top[active], score[active].max(axis=1, initial=_LEAST)))
            for i in np.flatnonzero(hopeful):
                a = active[i]
                found = [self._top(score[a], low, high, count) for low, high in windows[a]]
                if finished or all(unread[i] < (values[-1] if len(values) == count else low) for (_, values), (low, _) in zip(found, windows[a], strict=True)):
                    out[a], going[i] = found, False
            active, done, depth = active[going], depth, min(n, 2 * depth)
        return out

    def _top(self, score: np.ndarray, low: int, high: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero((score >= low) & (score <= high) & (score > _LEAST))
        if len(rows) > 4 * count:
            rows = rows[score[rows] >= np.partition(score[rows], -count)[-count]]
        rows = rows[np.lexsort((self.ids[rows], -score[rows]))][:count]
        return rows, score[rows]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows; in floating point, which is faster, where every sum is exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if most < 2.0**53 else a @ b.T


def _matrix(vectors: list) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = np.array([len(v) for v in vectors])
    out = np.zeros((len(vectors), sizes.max(initial=0)), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.concatenate([np.asarray(v, dtype=np.int64) for v in vectors]) if len(vectors) else 0
    return out


def _meet(rows: DataFrame, asked: DataFrame, on: str, search: Callable, schema: str) -> DataFrame:
    """Run ``search`` on every block of ``rows`` with every block of ``asked`` of the same ``on``.

    Both sides are dealt into blocks of about BLOCK_ROWS by a hash of vec_id,
    and repeated once for each block of the other side, so that no task sees
    more than a block of each.
    """
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_ROWS).cast("int")
    sizes = rows.groupBy(on).agg(F.count("*").alias("n_rows")).join(asked.groupBy(on).agg(F.count("*").alias("n_asked")), on)
    sizes = bounded_broadcast(sizes.select(on, blocks("n_rows").alias("row_blocks"), blocks("n_asked").alias("asked_blocks")))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = rows.join(sizes, on).withColumn("row_block", part("row_blocks")).withColumn("asked_block", every("asked_blocks"))
    fresh = asked.select(*[F.col(c).alias(c) for c in asked.columns])  # both sides come from one table, and a cogroup needs columns of their own
    right = fresh.join(sizes, on).withColumn("asked_block", part("asked_blocks")).withColumn("row_block", every("row_blocks"))
    key = [on, "row_block", "asked_block"]
    pairs = left.select(*key, *[c for c in rows.columns if c != on]).groupBy(*key).cogroup(right.groupBy(*key))
    return pairs.applyInArrow(search, schema)


def _block_of(table: pa.Table) -> Block:
    return Block(table["vec_id"].to_numpy(), table["label"].to_numpy(), table["vector"].to_pylist())


def _nearest(count: int):
    """The ``count`` best rows of a block for each anchor, whatever their score."""
    any_score = np.array([[_LEAST, np.iinfo(np.int64).max]])

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and asked.num_rows:
            block, ids = _block_of(rows), asked["vec_id"].to_numpy()
            best = block.best(_matrix(asked["vector"].to_pylist()), block.ids == ids[:, None], [any_score] * len(ids), count)
            out = [(anchor, i, s) for anchor, ((found, score),) in zip(ids, best, strict=True) for i, s in zip(block.ids[found], score, strict=True)]
        return _table(out, "anchor_id", "positive_id", "positive_score")

    return search


def _within(count: int, low: int, high: int):
    """The ``count`` best rows of another label for each anchor and positive, from low to high percent of its score."""

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and asked.num_rows:
            block, positives = _block_of(rows), asked["positives"].to_pylist()
            windows = [np.array([[-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100] for p in ps]) for ps in positives]
            best = block.best(_matrix(asked["vector"].to_pylist()), block.labels == asked["label"].to_numpy()[:, None], windows, count)
            for anchor, ps, each in zip(asked["vec_id"].to_pylist(), positives, best, strict=True):
                for p, (found, score) in zip(ps, each, strict=True):
                    out += ((anchor, p["positive_id"], p["positive_score"], i, s) for i, s in zip(block.ids[found], score, strict=True))
        return _table(out, "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")

    return search


def _table(rows: list[tuple], *names: str) -> pa.Table:
    return pa.table(list(zip(*rows, strict=True)) or [[]] * len(names), schema=pa.schema([(c, pa.int64()) for c in names]))


def _first(rows: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
    """The best ``count`` rows of each key over all blocks, with their rank."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: str = "true",
    positives: int = POSITIVE,
    negatives: int = NEGATIVE,
    low: int = 50,
    high: int = 95,
    steps: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor and positive: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    vectors: vec_id, embedding and label.  anchors: an SQL condition on vec_id.
    Components are rounded down to multiples of 1/``steps``, and a score is the
    integer inner product with the anchor.  An anchor's positives are its
    ``positives`` best other rows of the same label.  Negatives have another
    label and score between ``low`` and ``high`` percent of the positive.
    Higher scores come first, and of equal ones the smaller vec_id.

    Rows without vec_id, label or vector, or with a component that is missing
    or not finite, take no part.  Of rows that share a vec_id, that with the
    smallest label and vector counts.  Shorter vectors count as if they ended
    in zeros.  Labels are whole numbers.
    """
    usable = F.expr("vec_id is not null and label is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("long"))
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("v"))
    rows = materialize(rows.groupBy("vec_id").agg(F.min("v").alias("v")).select("vec_id", "v.label", "v.vector"))
    asked = rows.where(anchors)

    near = _meet(rows, asked, "label", _nearest(positives), "anchor_id long, positive_id long, positive_score long")
    best = _first(near, ["anchor_id"], "positive", positives).where("positive_score >= 0")  # below 0 the window is empty
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    windows = materialize(asked.join(best, "vec_id"))

    all_rows = F.lit(0).alias("everyone")
    fields = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _meet(rows.select("*", all_rows), windows.select("*", all_rows), "everyone", _within(negatives, low, high), fields)
    return _first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
