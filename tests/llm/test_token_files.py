"""Token files: the same ids as the tokenizer gives, whole and one by one."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from somnia.llm import token_files

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = ["Hello, world! It's 2 o'clock...", None, "", "a\x1cb c d", "don't;'s!,'re", "é é ,́ ́x", "ΑΣ ΑΣ. ½Ⅷ, ３.", "<|endoftext|>. x", "word " * 3000]


def expected(texts):
    encode = Tokenizer.from_file(PATH).encode
    return [np.array([*encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4") for t in texts]


def test_index_matches_the_tokenizer(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(5)
    found = [tuple(r) for r in token_files.encode_corpus(docs, PATH).orderBy("doc_id").collect()]
    ids = expected(TEXTS)
    start = np.cumsum([0, *map(len, ids)])
    assert found == [(i, start[i], len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)]


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "b"), (2, "a"), (2, "a")], "doc_id long, text string")
    assert [r.doc_id for r in token_files.encode_corpus(docs, PATH).orderBy("start").collect()] == [None, 2, 2]
    assert token_files.encode_corpus(docs.limit(0), PATH).collect() == []


def test_pipeline_keeps_the_order_of_the_mixture(spark, scratch):
    ids = [5, 1, 4, 1, 5, 2, 1]
    spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/mixed")
    index = corpus_pipeline.tokens(spark, spark.read.parquet(f"{scratch}/mixed"), scratch)
    assert [r.doc_id for r in index.orderBy("start").collect()] == ids


def test_words_are_encoded_as_in_their_text():
    rng = random.Random(2)
    pieces = ["a", "The", "é", "é", "'", "s", ".", ",", "!", " ", "\n", "9", "½", "　", "-", "ß", "İ", "Σ"]
    texts = ["".join(rng.choice(pieces) for _ in range(30)) for _ in range(500)]
    encoder = token_files.WordEncoder(PATH)
    for text, ids in zip(texts, expected(texts), strict=True):
        assert encoder.text(text) == ids[:-1].tobytes(), text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_other_tokenizers_encode_whole_texts(name):
    path = os.path.join(os.path.dirname(PATH), name)
    encoder, text = token_files.WordEncoder(path), "Two  words and\n more, isn't it?"
    assert encoder.by_word == name.startswith("word")
    assert encoder.text(text) == np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_reads_only_wanted_documents_and_notices_damage(scratch):
    path = f"{scratch}/files/one.tokens.zst"
    plain = {k: np.arange(k * 100, dtype="<u4").tobytes() for k in range(5)}
    assert token_files.write_file(path, plain.items()) == (5, 1000)
    assert [(k, ids.tobytes()) for k, ids in token_files.read_file(path, {1, 3})] == [(1, plain[1]), (3, plain[3])]
    whole = bytearray(open(path, "rb").read())
    whole[-60] ^= 1  # a bit of the last checksums
    with open(path, "wb") as out:
        out.write(whole)
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.read_file(path))
