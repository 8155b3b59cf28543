"""Marginals against a sum over all taggings, and accuracy on documents the model has not seen."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import toxicity
from shoplens.llm.toxicity import ToxicityModel, tokens, toxicity_scores


def test_tokens_are_words_with_their_places():
    found = tokens(pa.array(["Ab c,dé", None, "", "ab", " x"]))
    assert found.starts.tolist() == [0, 3, 5, 8, 11] and found.ends.tolist() == [2, 4, 8, 10, 12]
    assert found.bounds.tolist() == [0, 3, 3, 3, 4, 5] and found.names[0] == found.names[3] != found.names[1]


@pytest.mark.parametrize("text", ["bad", "ok ok bad ok worse bad ok ok", "ok worse", "bad ok ok ok ok"])
def test_marginals_equal_a_sum_over_all_taggings(text):
    names = tokens(pa.array(["bad worse"])).names
    order = np.argsort(names)
    moves = np.array([[0, -1.5], [-0.7, 0.4]])
    model = ToxicityModel(names[order], np.array([2.0, 1.0])[order], -1.2, moves, np.zeros(3))
    words = text.split()
    weight = [{"bad": 2.0, "worse": 1.0}.get(w, -1.2) for w in words]
    mass = np.zeros(len(words) + 1)
    for tags in product((0, 1), repeat=len(words)):
        chance = np.exp(sum(w * t for w, t in zip(weight, tags)) + sum(moves[a, b] for a, b in zip((0, *tags), tags)))
        mass += chance * np.array([*tags, 1])
    _, known, marginals = model.marginals(tokens(pa.array(["ok", text, None])))
    want = [mass[i] / mass[-1] for i, w in enumerate(words) if w != "ok"]
    np.testing.assert_allclose(marginals, want, rtol=1e-9)


def corpus():
    """Invented documents: toxic ones hold one of three made-up insults, clean ones none."""
    rng = random.Random(7)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    rows, labels = [], []
    for i in range(600):
        text, toxic = rng.choices(words, k=rng.randrange(1, 200)), int(rng.random() < 0.3)
        if toxic:
            text.insert(rng.randrange(len(text) + 1), rng.choice(["Grumbo,", "zlat!", "(frikk)"]))
        rows.append((i, " ".join(text), toxic))
        labels.append((i, toxic))
    return rows, labels


def test_held_out_documents_and_spans(spark):
    rows, labels = corpus()
    odd = [(9001, None, 0), (9002, "", 0), (None, "plain", 0), (9003, "zlat " * 20_000, 1), (9003, "zlat " * 20_000, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score long")
    marks = spark.createDataFrame(labels + [(None, 1), (9001, None)], "doc_id long, toxic int")
    got = toxicity_scores(docs, marks).collect()
    truth, texts = dict(labels), {i: t for i, t, _ in rows}
    unseen = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(unseen) > 80 and all(r.predicted == truth[r.doc_id] for r in unseen)
    for r in unseen:
        assert all(texts[r.doc_id].encode()[s.start : s.end].lower() in (b"grumbo", b"zlat", b"frikk") for s in r.spans)
    assert {r.doc_id: r.predicted for r in got if r.doc_id not in truth} == {9001: 0, 9002: 0, None: 0, 9003: 1}
    assert len(got) == 605


def test_texts_that_begin_and_end_alike_all_count_and_near_copies_count_once(spark):
    """Made-up letters share their first and last words; one toxic letter comes in many near copies."""
    rows, labels = corpus()
    rows = [(i, f"Dear reader {t} kind regards") for i, t, _ in rows]
    rng = random.Random(8)
    letter = [f"only{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    for i in range(1000, 1060):
        copy = list(letter)
        copy[rng.randrange(200)] = "changed"
        rows.append((i, " ".join([str(i), *copy, "grumbo", str(i)])))
        labels.append((i, 1))
    rows.append((2000, " ".join(letter[:100])))
    got = {r.doc_id: r for r in toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    unseen = [i for i, _ in labels if got[i].held_out]
    assert all(got[i].predicted == dict(labels)[i] for i in unseen) and got[2000].predicted == 0


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [0 <= r.score <= 1 for r in toxicity_scores(docs, none).collect()] == [True]
    assert toxicity_scores(docs.limit(0), none).collect() == []


def test_sample_holds_one_text_for_each_id_and_few_bytes(spark, monkeypatch):
    """Made-up labelled texts: one is larger than the sample may be, one is stored often."""
    rows = [(1, "x" * 5000), (2, "short"), (3, None), *[(4, "again")] * 50]
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: seen.append((texts.to_pylist(), toxic.tolist())))
    labels = spark.createDataFrame([(i, i % 2) for i in (1, 2, 3, 4)], "doc_id long, toxic int")
    toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string"), labels, sample_bytes=1000)
    assert seen == [(["short", "", "again"], [0, 1, 0])]
