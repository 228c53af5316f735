"""Weighted min-wise signatures by throwing hashed darts.

Every element owns a strip of the plane, as wide as its weight and endless
upwards.  Darts fall on it at random, one for each unit of area on average,
and where they fall depends only on a hash of the element, so all documents
see the same darts.  Each dart belongs to one of ``size`` coordinates; a
document's signature holds the lowest dart of each coordinate within its own
strips.  Two documents agree in a coordinate with a probability equal to their
weighted Jaccard similarity.  Only darts below a height at which every
coordinate is likely to have one are thrown, so a long document costs one
hash for each element and ``size * log(size)`` darts.
"""

from __future__ import annotations

import numpy as np

from somnia.llm.words import mix

_STEP = np.uint64(0xD1342543DE82EF95)
_UNIT = 2.0**-53


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * _UNIT


def _throw(element, weight, doc, height, size, best, signature) -> None:
    """Throw all darts below each document's height and keep the lowest of each coordinate."""
    cells = np.ceil(weight).astype(np.int64)
    owner = np.repeat(np.arange(len(element)), cells)
    column = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    state = mix(element[owner] + column.astype(np.uint64) * _STEP)
    doc, room = doc[owner], weight[owner] - column
    rank = np.zeros(len(owner))
    found = []
    while len(state):
        state = mix(state + _STEP)
        rank = rank - np.log(_uniform(state))
        below = rank < height[doc]
        state, rank, doc, room = state[below], rank[below], doc[below], room[below]
        dart = mix(state ^ _STEP)
        inside = _uniform(mix(dart)) <= room
        slot = doc * size + (dart % np.uint64(size)).astype(np.int64)
        found.append((slot[inside], rank[inside], dart[inside]))
    slot, rank, dart = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    np.minimum.at(best, slot, rank)
    lowest = rank == best[slot]
    signature[slot[lowest]] = dart[lowest]


def signatures(element: np.ndarray, weight: np.ndarray, doc: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """One row of ``size`` dart hashes for each document; a document without elements has zeros.

    element: 64-bit hashes, at most once for each document.  weight: above 0.
    """
    best = np.full(n_docs * size, np.inf)
    signature = np.zeros(n_docs * size, dtype=np.uint64)
    total = np.bincount(doc, weight, n_docs)
    height = np.divide(size * (np.log(size) + 2), total, out=np.zeros(n_docs), where=total > 0)
    open_docs = total > 0
    while open_docs.any():
        part = open_docs[doc]
        _throw(element[part], weight[part], doc[part], height, size, best, signature)
        open_docs &= np.isinf(best.reshape(n_docs, size)).any(axis=1)
        height = height * 2
    return signature.reshape(n_docs, size)
