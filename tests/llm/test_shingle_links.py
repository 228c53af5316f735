"""Links by shingle similarity against comparing all pairs in plain Python."""

import random
import re

import pytest

from somnia.llm import shingle_links as sl

SCHEMA = "doc_id long, text string, size long, shingle string, component string"


def by_all_pairs(rows, percent, width):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(i, len(s), find(i)) for i, s in sets.items()}


def near_copies(rng, base, n, most):
    """Copies with up to ``most`` words replaced, dropped or doubled."""
    for _ in range(n):
        words = base.split()
        for _ in range(rng.randrange(most + 1)):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([[f"n{rng.randrange(30)}"], [], [words[at]] * 2])
        yield " ".join(words)


@pytest.mark.parametrize("percent", [90, 70])
def test_same_as_all_pairs(spark, percent):
    rng = random.Random(percent)
    text = lambda n, pool=500: " ".join(f"w{rng.randrange(pool)}" for _ in range(n))
    passage = text(20)
    texts = [f"{passage} {text(rng.randrange(5, 150))}" for _ in range(60)]
    for size in (4, 12, 40, 41, 90, 300):
        texts += near_copies(rng, text(size), 45, size // 10)
    texts += [text(3, pool=3) for _ in range(40)] + ["a b", "A B", "a  b c", None, "", " \t", "é É", "É é", "é x", text(20_000)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)
    got = [tuple(r) for r in sl.shingle_components(table, percent).collect()]
    assert len(got) == len(rows)
    assert set(got) == by_all_pairs(rows, percent, 3)


def test_missing_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "one two three four"), (1, "one two three"), (1, "one two three four five"), (2, "one two three four five")]
    table = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)
    assert {tuple(r) for r in sl.shingle_components(table).collect()} == {(1, 3, 1), (2, 3, 1)}
    assert sl.shingle_components(table.limit(0)).collect() == []
