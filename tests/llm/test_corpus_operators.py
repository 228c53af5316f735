"""Corpus operators on small tables, against plain recomputation in Python."""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from somnia.llm import curve_shards, exact_duplicates, language, leaks, near_duplicates, personal_data, repeated_passages, secrets, source_mix
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, finger string, row string, gram string"

#: Every operator with its result's key; each has to take any of the odd tables below.
OPERATORS = {
    "near_duplicates": near_duplicates.near_duplicate_groups,
    "drop_near_duplicates": near_duplicates.drop_near_duplicates,
    "exact_duplicates": exact_duplicates.exact_duplicate_groups,
    "passages": repeated_passages.remove_repeated_passages,
    "shards": lambda docs: curve_shards.along_curve(docs, ("lang", "source", "n_chars"), 8),
    "mix": source_mix.mix_sources,
    "language": language.predict_language,
    "known_languages": language.keep_known_languages,
    "personal_data": personal_data.find_personal_data,
    "secrets": secrets.find_secrets,
    "leaks": lambda docs: leaks.benchmark_leaks(docs, docs.selectExpr("doc_id item_id", "text")),
    "drop_leaks": lambda docs: leaks.drop_leaks(docs, docs.where("doc_id = 1").selectExpr("doc_id item_id", "text")),
}


def words(rng, n, pool=2000):
    return " ".join(f"w{rng.randrange(pool)}" for _ in range(n))


def table(spark, rows):
    """rows: (doc_id, text, lang, source); the other columns only clash with names that operators use themselves."""
    return spark.createDataFrame([(i, t, lang, src, len(t or ""), 7, "x", "y", "z") for i, t, lang, src in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(3)
    long_text = words(rng, 30_000)
    rows = [(1, long_text, "en", "a"), (2, long_text, "en", "a"), (3, None, None, None), (4, "", "en", "b"), (5, "  \n", None, "b")]
    rows += [(6, "12 34", "en", "b"), (7, "ein Wort", "de", "c"), (7, "ein Wort", "de", "c"), (None, "no id", "en", "a"), (None, None, None, None)]
    rows += [(8, "a" * 5000, "de", None), (9, "\x1c ́ ퟿ é", "fr", "c")]
    return table(spark, rows).cache()


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_takes_odd_and_empty_tables(spark, odd, name):
    result = OPERATORS[name](odd)
    assert result.count() >= 0 and result.collect() is not None
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(25):
        base = words(rng, rng.randrange(60, 200)).split()
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    bags = []
    for text in texts:
        w = re.findall(r"\w+", text.replace(".", " "))
        bags.append(Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4)))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sum((bags[a] & bags[b]).values()) >= 0.8 * sum((bags[a] | bags[b]).values()):
                x, y = group[a], group[b]
                group = [min(x, y) if g in (x, y) else g for g in group]
    found = near_duplicates.near_duplicate_groups(table(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(group))
    assert {r.doc_id for r in found if r.kept} == set(group)


def test_documents_with_a_common_passage_meet_by_what_is_rare(spark):
    rng = random.Random(8)
    passage = words(rng, 60)
    texts = [f"{passage} {words(rng, 60, 10**9)}" for _ in range(40)]
    docs = table(spark, [(i, t, "en", "a") for i, t in enumerate([*texts, *(f"{t} more" for t in texts[:5])])])
    rare = near_duplicates._rare_units(docs.select("doc_id"), docs, 0.8, 5)
    met = rare.alias("a").join(rare.alias("b"), "bucket").where("a.doc_id < b.doc_id").select("a.doc_id", "b.doc_id").distinct()
    assert sorted(map(tuple, met.collect())) == [(i, 40 + i) for i in range(5)]


def test_one_row_of_a_repeated_document_stays(odd):
    kept = [r.doc_id for r in near_duplicates.drop_near_duplicates(odd).collect()]
    assert sorted(x for x in kept if x is not None) == [1, 3, 4, 5, 6, 7, 8, 9]
    assert kept.count(None) == 2


def test_exact_duplicates(odd):
    rows = [(r.doc_id, r.text or "") for r in odd.collect() if r.doc_id is not None]
    groups = {t: [i for i, u in rows if u == t] for _, t in rows}
    wanted = sorted((i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    assert sorted(map(tuple, exact_duplicates.exact_duplicate_groups(odd).collect())) == wanted


@pytest.mark.parametrize("count", [0, 1, 7, 5000])
def test_golomb_codes_come_back(count):
    values = np.sort(np.random.default_rng(count).integers(0, 1 << 32, count))
    shift = exact_duplicates._shift(count)
    code = exact_duplicates.golomb_encode(values, shift)
    assert (exact_duplicates.golomb_decode(code, count, shift) == values).all()
    assert len(code) < 4 * count + 16


def passages_by_brute_force(texts):
    raw = [t.encode() for t in texts]
    seen = Counter(b[k : k + 200] for b in raw for k in range(len(b) - 199))
    out = []
    for b in raw:
        gone = np.zeros(len(b) + 1, dtype=int)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = 1
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out.append((len(b), int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 3])
def test_repeated_passages_against_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rng = random.Random(5)
    passage = words(rng, 90)
    texts = [words(rng, 40) + passage[rng.randrange(60) : 450 - rng.randrange(60)] + words(rng, 40) for _ in range(12)]
    texts += [passage[:199] + "é", passage[:200] + "é", "abc" * 150, "é" * 300, "x" * 200, "x" * 199, "", words(rng, 3) + "\n" + ("line " * 50 + "\n") * 3]
    found = repeated_passages.remove_repeated_passages(table(spark, [(i, t, None, None) for i, t in enumerate(texts)])).drop("kept").orderBy("doc_id")
    assert [tuple(r)[1:] for r in found.collect()] == passages_by_brute_force(texts)


def test_curve_visits_neighbours():
    axes = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    place = curve_shards.hilbert_index(axes, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(axes[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(spark, odd, scratch):
    rows = curve_shards.along_curve(odd, ("lang", "source", "n_chars"), 5).collect()
    shards = [sorted(r.slot for r in rows if r.shard == s) for s in range(5)]
    assert [len(s) for s in shards] == [3, 3, 2, 2, 2]
    assert all(s == list(range(len(s))) for s in shards)
    curve_shards.write_shards(odd, f"{scratch}/shards", ("lang", "n_chars"), 4)
    assert spark.read.parquet(f"{scratch}/shards").where("doc_id is not null").select("doc_id").distinct().count() == 9


def test_shards_part_texts_and_dates_by_their_whole_values(spark):
    sites = [f"https://www.example.org/{name}" for name in "abcdefgh"]
    docs = table(spark, [(i, "text", f"2024-{1 + i // 8 % 8:02}-01", sites[i % 8]) for i in range(128)]).withColumn("day", F.to_date("lang"))
    placed = curve_shards.along_curve(docs, ("source",), 8).join(docs.select("doc_id", "source", "day"), "doc_id")
    assert placed.select("shard", "source").distinct().count() == 8
    assert curve_shards.along_curve(docs, ("day",), 8).join(docs.select("doc_id", "day"), "doc_id").select("shard", "day").distinct().count() == 8
    both = curve_shards.along_curve(docs, ("source", "day"), 64).groupBy("curve").count().collect()
    assert [r["count"] for r in both] == [2] * 64


def test_rows_follow_the_curve_through_all_shards(spark):
    rng = random.Random(9)
    docs = table(spark, [(i, words(rng, 3), rng.choice(["de", "en", None]), f"s{rng.randrange(5)}") for i in range(200)])
    rows = sorted(curve_shards.along_curve(docs, ("lang", "source"), 7).collect(), key=lambda r: (r.shard, r.slot))
    assert [(r.curve, r.doc_id) for r in rows] == sorted((r.curve, r.doc_id) for r in rows)
    values = {r.doc_id: (r.lang, r.source) for r in docs.collect()}
    level = lambda k: {v: i for i, v in enumerate(sorted({x[k] for x in values.values() if x[k] is not None}))}
    langs, sources = level(0), level(1)
    points = np.array([(langs.get(values[r.doc_id][0], 0), sources[values[r.doc_id][1]]) for r in rows])
    assert [r.curve for r in rows] == curve_shards.hilbert_index(points, 5).tolist()


def test_written_shards_hold_every_row(spark, odd, scratch):
    docs = odd.unionByName(table(spark, [(7, "another text", "en", "a"), (None, "no id", "en", "a")]))
    curve_shards.write_shards(docs, f"{scratch}/shards", ("lang", "n_chars"), 4)
    written = spark.read.parquet(f"{scratch}/shards")
    assert Counter(map(tuple, written.select(*docs.columns).collect())) == Counter(map(tuple, docs.collect()))
    assert sorted(r["count"] for r in written.groupBy("shard").count().collect()) == [3, 3, 4, 4]


def test_mixture_reaches_its_targets(spark):
    docs = table(spark, [(i, "word " * 20, "en", "big" if i % 10 else "small") for i in range(20_000)])
    mixed = source_mix.mix_sources(docs, weights={"big": 0.5, "small": 0.5})
    assert mixed.columns == docs.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts["small"] == pytest.approx(10_000, rel=0.05)
    per_doc = Counter(r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect())
    assert per_doc[5] / 2000 == pytest.approx(0.1755, abs=0.03)  # Poisson with mean 5
    order = [r.doc_id for r in mixed.limit(2000).collect()]
    assert np.corrcoef(order, range(len(order)))[0, 1] < 0.1


def test_tiles_find_moved_passages(spark):
    rng = random.Random(8)
    item = words(rng, 40).split()
    moved = " ".join(item[20:] + ["between"] + item[:20])
    docs = {1: words(rng, 50) + " " + moved + " " + words(rng, 9), 2: " ".join(item[:25]), 3: words(rng, 400), 4: " ".join(item[::-1]), 5: " ".join(item).upper() + "!"}
    found = leaks.benchmark_leaks(table(spark, [(i, t, None, None) for i, t in docs.items()]), spark.createDataFrame([(9, " ".join(item)), (8, "too short"), (7, None)], "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 9, 1.0, 2), (5, 9, 1.0, 1)]


def test_languages_of_unseen_documents(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet")
    found = language.predict_language(docs).join(docs.select("doc_id", "lang"), "doc_id").where(language.held_out()).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found) > 100


def test_words_of_a_text_that_changes_language(spark):
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet")
    model = language.train(docs)
    pick = lambda lang: docs.where((docs.lang == lang) & language.held_out() & (docs.n_chars > 1000)).orderBy("doc_id").first().text.split()[:60]
    german, english = " ".join(pick("de")), " ".join(pick("en"))
    switch = len(language.split_words([german]).key)
    parts = language.split_words([f"{german} {english}"])
    found, _ = language.forward_backward(language._emissions(parts, model.weights), model.moves, parts.doc)
    names = np.array(model.languages)[found.argmax(axis=1)]
    assert (names[:switch] == "de").mean() > 0.9 and (names[switch:] == "en").mean() > 0.9


@pytest.mark.parametrize("piece", [1, 2, 3, 128])
def test_word_probabilities_equal_those_of_all_paths(monkeypatch, piece):
    monkeypatch.setattr(language, "PIECE", piece)
    rng, sizes = np.random.default_rng(piece), [5, 1, 7, 3]
    doc, moves = np.repeat(np.arange(len(sizes)), sizes), rng.normal(size=(3, 3))
    score = 2 * rng.normal(size=(len(doc), 3))
    found, moved = language.forward_backward(score, moves, doc)
    expected, expected_moves = np.zeros_like(found), np.zeros_like(moves)
    for text in range(len(sizes)):
        at = np.flatnonzero(doc == text)
        paths = np.array(list(itertools.product(range(3), repeat=len(at))))
        weight = np.exp(score[at, paths].sum(axis=1) + moves[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        weight /= weight.sum()
        for k in range(3):
            expected[at, k] = weight @ (paths == k)
        np.add.at(expected_moves, (paths[:, :-1], paths[:, 1:]), weight[:, None])
    np.testing.assert_allclose(found, expected, atol=1e-9)
    np.testing.assert_allclose(moved, expected_moves, atol=1e-9)


def test_texts_stay_when_no_language_can_be_learned(spark):
    texts = {1: "a clean text", 2: "ein sauberer Text", 3: "12 34", 4: None, 5: "", 6: "чистый текст"}
    kept = language.keep_known_languages(table(spark, [(i, t, None, "a") for i, t in texts.items()]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 6]


def test_filters_judge_each_text_whatever_its_id(spark):
    rng = random.Random(4)
    clean, item = [words(rng, 60) for _ in range(4)], words(rng, 40)
    near = f"{clean[0]} more"
    rows = [(1, clean[0]), (1, clean[1]), (None, clean[2]), (None, clean[3]), (2, near), (None, near), (1, item), (None, item), (1, "12 34"), (None, "12 34")]
    docs = table(spark, [(i, t, "en", "a") for i, t in rows])
    found = lambda kept: sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    rest = lambda *dropped: sorted((r for r in rows if r[1] not in dropped), key=str)
    assert found(language.keep_known_languages(docs)) == rest("12 34")
    assert found(leaks.drop_leaks(docs, spark.createDataFrame([(9, item)], "item_id long, text string"))) == rest(item)
    once = near_duplicates.drop_near_duplicates(docs.where("text <> '12 34'"))
    assert found(once) == sorted([*rows[:4], (1, item)], key=str)


def test_callers_columns_keep_their_values(spark):
    rng = random.Random(6)
    names = ["mix_salt", "mix_steps", "mix_copy", "mix_order", "document_key", "row", "order", "unit", "salt", "copy"]
    docs = table(spark, [(i % 9, words(rng, 30), "en", "a") for i in range(20)]).select("doc_id", "text", "source", "lang", *[F.lit(7).alias(n) for n in names])
    item = spark.createDataFrame([(1, words(rng, 30))], "item_id long, text string")
    for kept in (source_mix.mix_sources(docs), leaks.drop_leaks(docs, item), language.keep_known_languages(docs), near_duplicates.drop_near_duplicates(docs)):
        assert kept.columns == docs.columns
        rows = kept.select(*names).distinct().collect()
        assert [tuple(r) for r in rows] == [(7,) * len(names)]


def digest(found):
    kinds = list(found)
    order = sorted((a, kinds.index(k), b) for k, spans in found.items() for a, b in spans)
    return [len(found[k]) for k in kinds], ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in order)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal_by_rule(text):
    number = lambda m: re.sub(r"\D", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(number(m)) <= 19 and luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(number(m)) <= 15),
    }
    return digest({k: [m.span() for m in re.finditer(p, text) if keep(m)] for k, (p, keep) in rules.items()})


def secrets_by_rule(text):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {"assign": (assign, lambda m: len(m[2]) >= 6), "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    return digest({k: [m.span() for m in re.finditer(p, text) if keep(m)] for k, (p, keep) in rules.items()})


def strange_texts(pieces):
    rng = random.Random(21)
    return ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25))) for _ in range(400)]


#: Addresses, numbers and credentials in these lists are made up for the tests.
PERSONAL = ["a@b.co", "x.y+z@mail-1.example.com", "@", ".", "_", " ", "-", "1.2.3.4", "300.1.1.1", "0001.2.3.255", "4111 1111-1111 1111", "4111111111111112", "+1 (555) 010-9999", "+", "(", ")", "7", "é", "😀", "\n"]
CREDENTIALS = ["token", "Password", "api_key", "APIKEY", "=", ":", " ", '"', "'", "abc", "secret=", "AKIA", "ABCDEF0123456789", "0123456789abcdef", "xyz", "/", ".", "é", "😀", "\n", "q9Zk3LmX7tRb2VwY8sPd4NfH"]


@pytest.mark.parametrize(("find", "rule", "pieces"), [(personal_data.find_personal_data, personal_by_rule, PERSONAL), (secrets.find_secrets, secrets_by_rule, CREDENTIALS)])
def test_spans_against_plain_patterns(spark, find, rule, pieces):
    texts = strange_texts(pieces)
    for r in find(table(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect():
        counts, listed = rule(texts[r.doc_id])
        assert list(r)[1:-2] == counts, texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[r.doc_id]
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_entropy_finds_random_strings_only(spark):
    texts = {
        1: "key q9Zk3LmX7tRb2VwY8sPd4NfH end",
        2: "sha256: q9Zk3LmX7tRb2VwY8sPd4NfH end",
        3: "an-ordinary-file-name-from-2021 and internationalisation",
        4: "00000000000000000000000000000001",
        5: "q9Zk3LmX7tRb2VwY8sPd4NfHexample",
    }
    found = {r.doc_id: r.spans for r in secrets.find_secrets(table(spark, [(i, t, None, None) for i, t in texts.items()])).collect()}
    assert found == {1: "entropy:4:28", 2: "", 3: "", 4: "hex:0:32", 5: ""}


def test_entropy_of_letters_only(spark):
    key = "qWzKxLmXtRbVwYsPdNfHgJcTuEoAiBvQ"  # made up for the test
    texts = {
        1: f"key {key} end",
        2: f"KEY={key}",
        3: "Donaudampfschifffahrtsgesellschaft Kraftfahrzeughaftpflichtversicherung",
        4: "the-quick-brown-fox/jumps_over-the-lazy-dog",
        5: "org/UncaughtExceptionHandlerFactory",
    }
    found = {r.doc_id: r.spans for r in secrets.find_secrets(table(spark, [(i, t, None, None) for i, t in texts.items()])).collect()}
    assert found == {1: "entropy:4:36", 2: "entropy:0:36", 3: "", 4: "", 5: ""}


def test_sliding_entropy_matches_its_definition(spark):
    strings = ["abcdefghijklmnopqrstuvwxyz0123", "aaaaaaaaaaaaaaaaaaaaaaaaab1", "q9Zk3LmX7tRb2VwY8sPd4NfHq9q9q9q9q9"]

    def peak(s):
        windows = [Counter(s[k : k + 20]) for k in range(len(s) - 19)]
        return max(-sum(n / 20 * np.log2(n / 20) for n in w.values()) for w in windows)

    found = spark.createDataFrame([(s,) for s in strings], "match string").selectExpr(secrets.peak_entropy("match")).collect()
    assert [r[0] for r in found] == pytest.approx([peak(s) for s in strings])


def test_labelers_that_agree_count_for_more():
    agree = [((1, 1, 1, 0), 40), ((-1, -1, -1, 0), 40)]
    noise = [((1, 1, 1, -1), 20), ((-1, -1, -1, 1), 20), ((1, 1, 1, 1), 20), ((-1, -1, -1, -1), 20)]
    _, weights = personal_data.reliabilities(agree + noise)
    assert weights[0][1] > 2 > 0.5 > abs(weights[3][1])


def test_checksum_of_text(spark, odd):
    for r in curve_shards.along_curve(odd, ("lang",), 2).join(odd.select("doc_id", "text").distinct(), "doc_id").collect():
        raw = (r.text or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
