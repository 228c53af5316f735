"""A sleep/wake classifier that is trained pass by pass and stops when unseen windows no longer gain.

The classifier is a logistic regression on standardised features.  A pass
reads all training windows once and moves the coefficients by the gradient,
scaled with a fixed bound of the curvature, so the training loss never rises
and no step length has to be searched.  Windows stay on the executors; the
driver sees one gradient for each partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.operators.inference import Scorer

PATIENCE = 10
MOST_PASSES = 1000
CLIP = 1e-7


class LinearModel(NamedTuple):
    """Coefficients of standardised features; the last one is the constant."""

    mean: np.ndarray
    scale: np.ndarray
    coefficients: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        x = (features.reshape(len(features), -1) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.coefficients[:-1] + self.coefficients[-1], -500, 500)))


def _over_partitions(rows: DataFrame, work, names: tuple[str, ...]) -> DataFrame:
    """One row of numbers for each partition: ``work(features, label, validation)`` summed over its batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                features = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                label, validation = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
                part = work(features, label.astype(np.float64), validation.astype(bool))
                total = part if total is None else [a + b for a, b in zip(total, part, strict=True)]
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([np.ravel(t)], type=pa.list_(pa.float64())) for t in total], names=list(names))

    columns = rows.select("matrix", "label", "validation")
    return columns.mapInArrow(run, ", ".join(f"{n} array<double>" for n in names))


def _summed(parts: DataFrame) -> list[np.ndarray]:
    return [np.sum([np.asarray(v) for v in column], axis=0) for column in zip(*parts.collect(), strict=True)]


def _scaling(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean and deviation of the training windows' features, and the weight of either class (0.5 / its share)."""

    def work(x, y, validation):
        x, y = x[~validation], y[~validation]
        return [x.sum(axis=0), (x * x).sum(axis=0), np.array([(y == 0).sum(), (y == 1).sum()], dtype=np.float64)]

    total, squares, classes = _summed(_over_partitions(rows, work, ("total", "squares", "classes")))
    n = max(classes.sum(), 1)
    spread = np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0))
    return total / n, np.where(spread > 1e-9, spread, 1), 0.5 * n / np.maximum(classes, 1)


def _curvature(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """An upper bound of the loss's second derivative at any coefficients; its size depends on the features only."""

    def work(x, y, validation):
        x = np.c_[(x[~validation] - mean) / scale, np.ones((~validation).sum())]
        return [(x * weight[y[~validation].astype(int), None]).T @ x / 4]

    cells = _over_partitions(rows, work, ("bound",)).select(F.posexplode("bound")).groupBy("pos").agg(F.sum("col").alias("v"))
    found = np.array([r["v"] for r in cells.orderBy("pos").collect()])
    return found.reshape(len(mean) + 1, -1)


def train_until_no_gain(rows: DataFrame, patience: int = PATIENCE, most: int = MOST_PASSES) -> tuple[LinearModel, list[tuple[int, float, float]]]:
    """The classifier of the pass with the lowest validation loss, and every pass with its training and validation loss.

    rows: ``matrix`` (features), ``label`` (0 or 1) and ``validation`` (not fitted).  Losses
    are unweighted mean cross-entropies; the fit weights both classes alike.
    Training ends after ``patience`` passes in a row without a new lowest
    validation loss.  Without validation windows, the training loss counts.
    """
    mean, scale, weight = _scaling(rows)
    bound = _curvature(rows, mean, scale, weight)
    inverse = np.linalg.inv(bound + 1e-3 * np.trace(bound) / len(bound) * np.eye(len(bound)))
    coefficients = np.zeros(len(bound))
    passes, best = [], None
    for number in range(most + 1):
        model = LinearModel(mean, scale, coefficients)

        def work(x, y, validation, model=model):
            p = model.scores(x)
            clipped = np.clip(p, CLIP, 1 - CLIP)
            loss = -np.where(y == 1, np.log(clipped), np.log(1 - clipped))
            pull = ((p - y) * weight[y.astype(int)])[~validation]
            gradient = np.r_[pull @ ((x[~validation] - model.mean) / model.scale), pull.sum()]
            return [gradient, np.array([loss[~validation].sum(), (~validation).sum(), loss[validation].sum(), validation.sum()])]

        gradient, (loss, n, unseen_loss, unseen) = _summed(_over_partitions(rows, work, ("gradient", "losses")))
        if number:
            passes.append((number, float(loss / n), float(unseen_loss / unseen if unseen else loss / n)))
            if best is None or passes[-1][2] < passes[best - 1][2]:
                best, kept = number, model
            if number - best == patience:
                break
        coefficients = coefficients - inverse @ gradient
    return kept, passes


def save_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    row = tuple([float(v) for v in part] for part in model)
    spark.createDataFrame([row], "mean array<double>, scale array<double>, coefficients array<double>").coalesce(1).write.parquet(path)


def read_model(spark: SparkSession, path: str) -> LinearModel:
    return LinearModel(*(np.asarray(part) for part in spark.read.parquet(path).select(*LinearModel._fields).first()))


def as_scorer(model: LinearModel) -> Scorer:
    return model.scores
