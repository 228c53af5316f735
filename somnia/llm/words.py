"""Words and word shingles of whole texts, as numpy arrays over many documents at once.

A word is a run of ASCII letters and digits and of any non-ASCII characters,
in lower case; spaces and ASCII punctuation separate words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer document is a chunk of its own.
CHUNK_BYTES = 1 << 19

_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True

#: An odd number has an inverse modulo 2**64, which turns prefix sums into hashes of any span.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """``doc[i]`` is the position of word ``i``'s document in the chunk; start and end are bytes of ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    key: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Cut a column of texts into runs of about CHUNK_BYTES: (position of the first text, texts); a missing one is empty."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(size) - size) // CHUNK_BYTES
    edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else []
    for first, end in zip(edges[:-1], edges[1:], strict=True):
        yield int(first), [t or "" for t in texts.slice(first, end - first).to_pylist()]


def split_words(texts: list[str]) -> Words:
    """All words of the texts, in order, each with a 64-bit hash of its bytes."""
    raw = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", dtype=np.uint8)
    is_word = _IS_WORD[data]
    edges = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    begins = np.cumsum([1, *(len(r) + 1 for r in raw)])
    doc = np.searchsorted(begins, start, side="right") - 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    back = powers(INVERSE, len(data))
    return Words(data, start, end, doc, mix((sums[end] - sums[start]) * back[start]))


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of one document: (document, first word, hash).

    A document of fewer words has one shingle, all of its words; one without words has none.
    """
    n = len(words.key)
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    first = np.flatnonzero(np.r_[True, words.doc[1:] != words.doc[:-1]])
    length = np.diff(np.r_[first, n])
    left = np.repeat(first + length, length) - np.arange(n)
    at = np.flatnonzero((left >= width) | (np.arange(n) == np.repeat(first, length)))
    key = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        there = left[at] > k
        key[there] = mix(key[there] * BASE + words.key[at[there] + k])
    return words.doc[at], at, key
