"""Languages of texts, word by word, with a linear-chain conditional random field.

Each word is scored for each language by its first and last letters, the
letter triples inside and the word itself; learned transitions say how likely
the language changes from one word to the next.  Forward-backward then gives
every word a probability for each language, and a text the language that holds
most of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.llm.tables import by_key, read_corpus, without_keys
from somnia.llm.words import Words, chunks, mix, split_words

#: Labelled documents of each language that the model learns from, at most.
SAMPLE = 150
#: Words of a piece; the pieces of a longer text are computed side by side and then linked.
PIECE = 128
#: Words of each made-up text that the model learns from.
LESSON = 2_000
#: Features are hashed into this many rows of weights.
ROWS = 1 << 16
UNKNOWN = "und"

_ASCII_LETTER = re.compile("[A-Za-z]")


class Model(NamedTuple):
    """``weights[feature, language]`` and ``moves[from, to]``, both as logarithms."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features: whole-word ones (word, kind), and letter triples as a flat list with the end of each word's part."""
    data, start, end = words.data.astype(np.uint32), words.start, words.end
    triple = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]).astype(np.uint64)
    place = lambda key, kind: (mix(key + np.uint64(kind << 32)) % np.uint64(ROWS)).astype(np.int64)
    first, last = place(triple[start - 1], 1), place(triple[end - 2], 2)  # with the space before or after the word
    ending = place(triple[np.maximum(end - 3, start - 1)], 3)
    whole = np.stack([place(words.key, 4), first, last, ending], axis=1)
    inside = np.maximum(end - start - 2, 0)
    until = np.cumsum(inside)
    at = np.arange(until[-1] if len(until) else 0) + np.repeat(start - until + inside, inside)
    return whole, place(triple[at], 5), until


def _emissions(words: Words, weights: np.ndarray) -> np.ndarray:
    whole, triples, until = _features(words)
    score = weights[whole[:, 0]] + weights[whole[:, 1]] + weights[whole[:, 2]] + weights[whole[:, 3]]
    sums = np.zeros((len(triples) + 1, weights.shape[1]))
    np.cumsum(weights[triples], axis=0, out=sums[1:])
    return score + sums[until] - sums[np.r_[0, until[:-1]]] if len(until) else score


def _pieces(doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of up to PIECE words of one text, longest first: start, length, number within the text, and the next piece (-1 after the last)."""
    first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if len(doc) else np.zeros(0, int)
    length = np.diff(np.r_[first, len(doc)])
    parts = -(-length // PIECE)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(first, parts) + number * PIECE
    size = np.minimum(np.repeat(length, parts) - number * PIECE, PIECE)
    order = np.argsort(-size, kind="stable")
    place = np.append(np.argsort(order), -1)
    follows = np.where(number + 1 < np.repeat(parts, parts), np.arange(1, len(start) + 1), -1)
    return start[order], size[order], number[order], place[follows[order]]


def _entries(fit: np.ndarray, step: np.ndarray, start: np.ndarray, size: np.ndarray, number: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words before each piece say about its first word, and those behind it about its last.

    A piece acts on both as one matrix, the product of its words' steps.  These
    are multiplied for all pieces at once; only the pieces of a text, not its
    words, then follow one another.
    """
    k = fit.shape[1]
    ahead, behind = np.ones((len(start), k)), np.ones((len(start), k))
    linked = np.flatnonzero((number > 0) | (after >= 0))
    if not len(linked):
        return ahead, behind
    place = np.zeros(len(start), int)
    place[linked] = np.arange(len(linked))
    whole = np.where((number[linked] > 0)[:, None, None], step, np.eye(k)) * fit[start[linked]][:, None, :]
    for t in range(1, int(size[linked[0]])):
        active = np.searchsorted(-size[linked], -t, side="left")
        longer = (whole[:active] @ step) * fit[start[linked[:active]] + t][:, None, :]
        whole[:active] = longer / longer.sum(axis=(1, 2), keepdims=True)
    in_turn = linked[np.argsort(number[linked], kind="stable")]
    turns = [now[after[now] >= 0] for now in np.split(in_turn, np.flatnonzero(np.diff(number[in_turn])) + 1)]
    for now in turns:
        last = np.einsum("pi,pij->pj", ahead[now], whole[place[now]])
        ahead[after[now]] = last / last.sum(axis=1, keepdims=True)
    for now in reversed(turns):
        to = after[now]
        first = np.einsum("pij,pj->pi", whole[place[to]], behind[to])
        behind[now] = first / first.sum(axis=1, keepdims=True)
    return np.where((number > 0)[:, None], ahead @ step, 1.0), behind


def forward_backward(score: np.ndarray, moves: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities, and the expected number of moves between languages, over whole texts."""
    start, size, number, after = _pieces(doc)
    fit = np.exp(score - score.max(axis=1, keepdims=True))
    step = np.exp(moves)
    entry, behind = _entries(fit, step, start, size, number, after)
    ahead, back = np.zeros_like(fit), np.ones_like(fit)
    back[start + size - 1] = behind
    longest = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(longest), side="left")  # pieces that have a word at each step
    for t in range(longest):
        at = start[: active[t]] + t
        now = fit[at] * (ahead[at - 1] @ step if t else entry)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    moved = np.zeros_like(moves)
    for t in range(longest - 1, -1, -1):
        at = start[: active[t]] + t if t else start[number > 0]
        to = fit[at] * back[at]
        before = to @ step.T
        back[at - 1] = before / before.sum(axis=1, keepdims=True)
        weight = (ahead[at - 1] * before).sum(axis=1, keepdims=True)
        moved += (ahead[at - 1] / weight).T @ to * step
    found = ahead * back
    return found / found.sum(axis=1, keepdims=True), moved


def fit_model(texts: list[str], labels: list[str], passes: int = 20, seed: int = 5) -> Model:
    """Learn from texts of one language each, dealt into made-up texts that change language every 20 words or so."""
    languages = sorted(set(labels))
    words = split_words(texts)
    truth = np.searchsorted(languages, labels)[words.doc] if len(texts) else np.zeros(0, int)
    whole, triples, until = _features(words)
    owner = np.repeat(np.arange(len(truth)), np.diff(np.r_[0, until]))
    feature, row = np.r_[whole.ravel(), triples], np.r_[np.repeat(np.arange(len(truth)), whole.shape[1]), owner]
    rng = np.random.default_rng(seed)
    run = np.cumsum(np.r_[0, (words.doc[1:] != words.doc[:-1]) | (rng.random(max(len(truth) - 1, 0)) < 1 / 20)])[: len(truth)]
    order = np.argsort(rng.random(run[-1] + 1 if len(run) else 0)[run], kind="stable")
    place, lesson = np.argsort(order), np.arange(len(order)) // LESSON
    wanted = np.eye(len(languages))[truth]
    inside = np.flatnonzero(lesson[1:] == lesson[:-1])
    moves_seen = wanted[order[inside]].T @ wanted[order[inside + 1]]
    weights, moves = np.zeros((ROWS, len(languages))), np.zeros((len(languages),) * 2)
    seen = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    for _ in range(passes if len(languages) > 1 else 0):
        score = _emissions(words, weights)
        found, moved = forward_backward(score[order], moves, lesson)
        miss = wanted - found[place]
        slope = [np.stack([np.bincount(feature, miss[row, k], ROWS) for k in range(len(languages))], axis=1) - 0.1 * weights, moves_seen - moved - 0.1 * moves]
        for value, total, g in zip((weights, moves), seen, slope, strict=True):
            total += g * g
            value += 0.5 * g / np.sqrt(total)
    return Model(languages, weights.astype(np.float32), moves)


def _has_letter(text: str) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text))


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, moves = model.value
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                words = split_words(texts)
                share = np.zeros((len(texts), len(languages)))
                if len(words.doc) and languages:
                    found, _ = forward_backward(_emissions(words, weights), moves, words.doc)
                    for k in range(len(languages)):
                        share[:, k] = np.bincount(words.doc, found[:, k], len(texts))
                    share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-9)
                known = np.array([_has_letter(t) for t in texts]) & bool(languages)
                best = share.argmax(axis=1) if languages else np.zeros(len(texts), int)
                names = [languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                score = np.where(known, share.max(axis=1, initial=0.0), 0.0).clip(0, 1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(names, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return run


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit a model on up to ``sample`` labelled documents of each language, none of them held out.

    The sample is drawn by a hash of doc_id, or of the text where that is missing; only it comes to the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    drawn = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    draw = F.pmod(drawn, F.lit(1 << 30)) / (1 << 30)
    likely = labelled.join(F.broadcast(counts), "lang").where(draw * F.col("n") < 2 * sample)
    picked = likely.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct(drawn.alias("h"), "text"))).alias("found"))
    rows = picked.select("lang", F.explode(F.slice("found", 1, sample)).alias("one")).select("lang", "one.text").orderBy("lang", "text").collect()
    return fit_model([r.text for r in rows], [r.lang for r in rows])


def predict_language(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """The main language of each whole text: (doc_id, lang_pred, score), score being its share of the text's words.

    Without a model, one is trained on the ``lang`` column of the same
    documents.  A text that is missing or has no letter is ``und`` with score 0,
    and so is every text if there is nothing to learn from.  One row comes back
    for each row, repeated or without doc_id too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model or train(docs)))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_predict(shared), "doc_id long, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents without those that have no letters or in which no language holds ``least`` of the words.

    Each text is judged by itself, whatever its doc_id.  If there is nothing to
    learn from, every text with a letter stays.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return without_keys(docs, predict_language(by_key(docs), model).where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether the model was kept from learning from it."""
    return predict_language(read_corpus(spark, folder)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
