"""Distances between sources against exact arithmetic on all terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shoplens.llm.divergence import source_divergence, word_counts

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(rows, least, top):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        uses[lang, source].update(terms(text))
        documents[lang].update(set(terms(text)))
    result = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (own, s), c in uses.items() if own == lang}
        groups[None] = sum(groups.values(), Counter())
        shares = {}
        for source, count in groups.items():
            total = sum(count[t] for t in kept)
            shares[source] = {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}
        whole = shares.pop(None)
        for source, own in shares.items():
            pairs = [(-sum(abs(own[t] - p[t]) for t in kept), other) for other, p in shares.items() if other != source]
            single = [(whole[t] - own[t], t) for t in kept if groups[source][t] and own[t] > whole[t]]
            result += [(lang, source, "pair", item, -v, i + 1) for i, (v, item) in enumerate(sorted(pairs))]
            result += [(lang, source, "term", item, -v, i + 1) for i, (v, item) in enumerate(sorted(single)[:top])]
    return sorted(result)


def corpus():
    """Invented texts whose sources favour different words; some have no lang, source or text."""
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "abcdefgh" for b in ("x", "é", "QU", "z", "ñ")]
    rows = [(None, "en", "silent"), ("123 456 !", "en", "digits"), ("rare words", "xx", "a"), (None, "xx", "b"), (None, None, None)]
    for i in range(300):
        source = rng.choice("pqrs")
        favoured = vocabulary["pqrs".index(source) * 9 :][:12]
        text = rng.choice([" ", "7", "\n"]).join(rng.choices(vocabulary, k=10) + rng.choices(favoured, k=rng.choice([0, 30])))
        rows.append((text, rng.choice(["en", "en", "de", None]), source if i % 9 else None))
    return rows


@pytest.mark.parametrize("held_words,part_cells", [(200_000, 400_000), (20, 30)])
def test_equals_exact_arithmetic_on_all_terms(spark, held_words, part_cells):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(3)
    got = source_divergence(docs, 20, 7, held_words, part_cells).collect()
    want = plain(rows, 20, 7)
    assert sorted(map(tuple, got)) == want
    assert {part for _, _, part, *_ in want} == {"pair", "term"}


def test_long_texts_and_no_rows(spark):
    text = "Straße42naïve A\tb " * 100_000
    assert word_counts(text) == {w.encode(): 100_000 for w in ("straße", "naïve", "a", "b")}
    docs = spark.createDataFrame([("a", "en", "s")], "text string, lang string, source string")
    assert source_divergence(docs.limit(0)).collect() == source_divergence(docs).collect() == []
