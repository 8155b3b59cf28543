"""The whole pipeline and each stage on small invented documents."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder):
    """Made-up documents: clean ones, toxic ones, near copies, a shared passage and odd rows."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijk", k=6)) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, copied = text(80), text(400)
    rows = [(i, text(150)) for i in range(120)] + [(i, f"{text(50)} grumbo {text(50)}") for i in range(200, 240)]
    rows += [(300, copied), (301, copied), (302, copied + " end"), (400, f"{text(120)} {passage} {text(9)}"), (401, f"{text(99)} {passage}")]
    rows += [(500, None), (501, ""), (502, "x " * 30_000), (503, "twice"), (503, "twice"), (None, "nameless words")]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i in [*range(120), *range(200, 240)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs, passage


def test_stages_keep_clean_documents_and_catch_the_rest(spark, scratch):
    docs, passage = write_tables(spark, scratch)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    rows = docs.collect()
    ids = [r.doc_id for r in rows]
    assert sorted(i for i in ids if i is not None) == [*range(120), 300, 400, 401, 500, 502, 503] and ids.count(None) == 1
    texts = {r.doc_id: r.text for r in rows}
    assert passage not in texts[400] and passage not in texts[401] and len(texts[400]) > 700
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(ids)


def test_passages_of_51_short_words_are_cut_and_of_50_stay(spark):
    """Made-up texts; white space between the words of a passage may differ."""
    rng = random.Random(3)
    words = lambda n: ["".join(rng.choices("abcdefghijk", k=3)) for _ in range(n)]
    long, short = words(51), words(50)
    texts = [[*words(90), *long, *words(30)], [*words(7), *long], [*short, *words(60)], [*words(80), *short, *words(5)]]
    rows = [(i, ("\n" if i % 2 else " ").join(t), "en", None, 0) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert [got[i].text.split() for i in range(4)] == [texts[0][:90] + texts[0][141:], texts[1][:7], texts[2], texts[3]]
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
