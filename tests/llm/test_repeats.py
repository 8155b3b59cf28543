"""Removed bytes against a direct count of every string of the given length."""

import hashlib
import random
from collections import Counter

import pytest

from shoplens.llm.repeats import cut_repeats, difference_cover, repeat_digest, without_repeats

LENGTH = 70


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        result.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return result


def corpus():
    """Invented texts: shared passages of every length around the limit, copies, runs and self-repeats."""
    rng = random.Random(2)
    letters = "abcdefghij éñ€"
    words = lambda n: "".join(rng.choices(letters, k=n))
    texts = [None, "", "short", words(300), "z" * 200, "z" * 75, "ab" * 90]
    for size in (68, 69, 70, 71, 90, 130, 400):
        passage = "".join(rng.choices("klmnop", k=size))
        texts += [words(rng.randrange(90)) + passage + words(rng.randrange(90)) for _ in range(rng.choice([2, 5]))]
    texts += [texts[3]] * 3 + [words(200) + texts[3][50:180] + words(10)]
    inner = words(100)
    texts += [inner + words(33) + inner]
    return texts


@pytest.mark.parametrize("order", [2, 5, 7])
def test_differences_are_all_covered(order):
    period, residues = difference_cover(order)
    assert {(a - b) % period for a in residues for b in residues} == set(range(period))


@pytest.mark.parametrize("order", [3, 7])
def test_cut_bytes_equal_a_direct_count(spark, order):
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in cut_repeats(docs, LENGTH, order).collect()}
    for i, (size, removed, spans, digest) in enumerate(expected(texts, LENGTH)):
        if i in rows:
            row = rows[i]
            assert (row.n_bytes, sum(s.end - s.start for s in row.spans), len(row.spans)) == (size, removed, spans)
            assert hashlib.sha256(row.kept).hexdigest() == digest
        else:
            assert removed == 0


def test_digest_has_every_row(spark):
    rng = random.Random(4)
    shared = "".join(rng.choices("abcdefgh ", k=450))
    texts = [None, "", shared, "start " + shared, shared[:399], "x" * 401, "x" * 400 + "é", shared + shared]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, refs string")
    found = repeat_digest(docs).collect()
    got = {r.doc_id: tuple(r)[1:5] for r in found}
    assert [got[i] for i in range(len(texts))] == expected(texts, 400)
    assert all(hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256 for r in found)


def test_repeated_rows_and_no_rows(spark):
    row = (3, "".join(random.Random(1).choices("abcdef", k=500)))
    docs = spark.createDataFrame([row, row], "doc_id long, text string")
    assert [tuple(r)[1:4] for r in repeat_digest(docs).collect()] == [(500, 500, 1)] * 2
    assert repeat_digest(docs.limit(0)).collect() == []


def test_long_texts_without_an_id_or_with_a_shared_one(spark):
    """Made-up texts around one passage; the ids are missing or stand for different texts."""
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    shared = letters(450)
    rows = [(None, letters(90) + shared), (None, letters(500)), (1, shared + letters(80)), (1, letters(600)), (None, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = expected([t for _, t in rows], 400)
    assert sorted(tuple(r)[1:5] for r in repeat_digest(docs).collect()) == sorted(want) and sum(w[1] > 0 for w in want) == 2
    kept = {(i, hashlib.sha256(t.encode()).hexdigest()) for i, t in without_repeats(docs).collect()}
    assert kept == {(i, w[3]) for (i, _), w in zip(rows, want)}


def test_cut_words_equal_a_direct_count(spark):
    """Each letter of the made-up texts becomes a word, so words are cut where bytes would be."""
    texts = [t.replace(" ", "_") for t in corpus() if t and t.isascii()] + [t.replace(" ", "_").encode("ascii", "ignore").decode() for t in corpus() if t]
    docs = spark.createDataFrame([(i, "  ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = dict(without_repeats(docs, LENGTH, 5, words=True).collect())
    want = expected(texts, LENGTH)
    assert [hashlib.sha256("".join(got[i].split()).encode()).hexdigest() for i in range(len(texts))] == [w[3] for w in want]
