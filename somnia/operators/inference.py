"""Scoring of feature matrices with a model that the caller brings along."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from somnia.operators.windows import FEATURE_CHANNELS

#: Turns matrices (window, time step, channel) into one score for each window.
Scorer = Callable[[np.ndarray], np.ndarray]

_loaded: dict[str, Scorer] = {}


def score_matrices(rows: DataFrame, load: Callable[[], Scorer], matrix: str = "matrix") -> DataFrame:
    """``rows`` with ``score`` in place of the flattened feature matrices in column ``matrix``.

    ``load`` runs once in each Python worker and returns the scorer, so a
    large model is read there and never sent with the tasks.  The scorer gets
    an array of shape (windows, time steps, 5) with x, y, z, norm and
    temperature, and returns a number for each window.
    """
    keep = [c for c in rows.columns if c != matrix]
    token = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if token not in _loaded:
            _loaded.clear()
            _loaded[token] = load()
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False)
            scores = _loaded[token](values.reshape(batch.num_rows, -1, len(FEATURE_CHANNELS)))
            columns = [*batch.columns[:-1], pa.array(np.asarray(scores, dtype=np.float64))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "score"])

    kept = rows.select(*keep)
    schema = kept.schema.add("score", "double")
    return rows.select(*keep, matrix).mapInArrow(run, schema)


def centre_weighted_scorer() -> Scorer:
    """A scorer without training: little movement around the window's centre, and warmth, speak for sleep."""

    def score(windows: np.ndarray) -> np.ndarray:
        steps = windows.shape[1]
        half = (steps + 1) / 2
        weight = (1 - np.abs(np.arange(steps) - (steps - 1) / 2) / half) / half
        norm, temp = ((windows[:, :, c] * weight).sum(axis=1) for c in (3, 4))
        return 1 / (1 + np.exp(3 * (norm - 1) - temp))

    return score
