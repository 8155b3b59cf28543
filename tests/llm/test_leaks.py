"""Benchmark passages against a search for every window in every document."""

import random
import re

import pytest

from shoplens.llm import leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(documents, benchmark, window=10):
    """Word numbers hit and items found, per document."""
    found = []
    for text in documents:
        own, hit, items = words(text), set(), set()
        for item, passage in benchmark:
            wanted = words(passage)
            size = min(window, len(wanted))
            for at in range(len(wanted) - size + 1) if size else ():
                for start in range(len(own) - size + 1):
                    if own[start : start + size] == wanted[at : at + size]:
                        hit.update(range(start, start + size))
                        items.add(str(item))
        found.append((len(own), sorted(hit), sorted(items)))
    return found


def corpus():
    """Invented texts over a small vocabulary, many holding whole or cut passages of the benchmark."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "ÀB", "x9"]
    benchmark = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 10, 11, 30])))) for i in range(40)]
    benchmark += [(7, benchmark[0][1].upper()), (8, "w1 w2 w3 w4 w5 w6 w7 w8 w9 " * 3), (9, None), (10, " .,! "), (11, "Solitary")]
    documents = [None, "", "...", "w1 w2 w3 w4 w5 w6 w7 w8 w9 " * 40, "solitary\nSOLITARY solitar"]
    for _ in range(80):
        text = rng.choices(vocabulary, k=rng.choice([2, 20, 150]))
        passage = words(rng.choice(benchmark)[1])
        cut = passage[: rng.choice([9, 10, 25])] if rng.random() < 0.5 else passage
        at = rng.randrange(len(text))
        documents.append(rng.choice([" ", ", ", "\n"]).join(text[:at] + cut + text[at:]))
    return documents + documents[:20], benchmark


@pytest.mark.parametrize("block_bytes", [4_000_000, 1000])
def test_equals_a_search_for_every_window(spark, block_bytes):
    documents, benchmark = corpus()
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(documents)], "doc_id long, text string, item_ids string").repartition(3)
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    got = sorted(leaks.benchmark_passages(docs, items, block_bytes=block_bytes).collect())
    want = plain(documents, benchmark)
    for row, (n_words, hit, named) in zip(got, want, strict=True):
        assert [w for s in row.spans for w in range(s.first_word, s.last_word + 1)] == hit
        assert (row.n_words, row.item_ids) == (n_words, named)
    assert sum(len(hit) > 0 for _, hit, _ in want) > 30


def test_words_that_share_a_name_are_told_apart(spark, monkeypatch):
    """Even if every word had the same name, only equal words would count."""
    monkeypatch.setattr(leaks.SuffixNames, "__call__", lambda self, starts, length: self.sums[starts] * 0)
    benchmark = leaks.Words.of(leaks.pa.array(["one two three"]))
    text = leaks.Words.of(leaks.pa.array(["one two three six one two"]))
    assert text.same(leaks.np.array([0, 3, 1]), benchmark, leaks.np.array([0, 0, 0]), 3).tolist() == [True, False, False]


def test_a_text_longer_than_a_slice_and_empty_tables(spark):
    passage = " ".join(f"Passage{i}" for i in range(12))
    long = "filler word " * 200_000 + passage + " more words" * 10
    docs = spark.createDataFrame([(None, long), (3, "short")], "doc_id long, text string")
    items = spark.createDataFrame([("q1", passage), (None, "short")], "item_id string, text string")
    short, found = sorted(leaks.benchmark_passages(docs, items).collect(), key=lambda r: r.n_words)
    assert (found.doc_id, found.n_words, found.item_ids) == (None, 400_032, ["q1"])
    assert [tuple(s) for s in found.spans] == [(400_000, 400_011)]
    assert (short.spans, short.item_ids) == ([(0, 0)], [])
    assert leaks.benchmark_passages(docs.limit(0), items).collect() == []
    assert [r.spans for r in leaks.benchmark_passages(docs, items.limit(0)).collect()] == [[], []]
