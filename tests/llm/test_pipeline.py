"""The whole pipeline on a small made-up corpus with planted documents."""

import random

import corpus_pipeline


def text(rng, letters, n=60):
    pool = ["".join(rng.choice(letters) for _ in range(rng.randrange(3, 8))) for _ in range(400)]
    return " ".join(rng.choice(pool) for _ in range(n))


def test_each_stage_drops_its_own_and_keeps_clean_documents(spark, scratch):
    rng = random.Random(9)
    rows = [(i, text(rng, "aeioust" if i % 2 else "kmnprxz"), ("one", "two")[i % 2], "big" if i % 3 else "small") for i in range(90)]
    item = text(rng, "aeioust", 40)
    rows += [(100, "12 34 56", "one", "big"), (101, None, None, "big")]
    rows += [(102, rows[0][1] + " more", "one", "big"), (103, rows[0][1], "one", "small")]
    rows += [(104, f"{text(rng, 'aeioust', 8)} {item} {text(rng, 'aeioust', 8)}", "two", "big")]
    table = [(i, t, lang, source, len(t or "")) for i, t, lang, source in rows]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "token_files" or docs.columns == columns
    clean = set(range(90))
    assert left["language"] == clean | {102, 103, 104}
    assert left["near_duplicates"] == clean | {104}
    assert left["benchmark_leaks"] == clean
    assert left["source_mix"] == left["token_files"] <= clean and len(left["source_mix"]) > 30

    index = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in index.select("doc_id").collect()} == left["token_files"]
