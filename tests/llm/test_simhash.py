"""Fingerprints by definition, and components against a comparison of all pairs."""

import random

import pytest
import xxhash

from shoplens.llm.simhash import fingerprint, fingerprint_links, near_duplicate_components, one_of_each_group
from tests.test_graph import roots


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "a b c", "Ünï CAFÉ x b\x0bc d e", "x y " * 400, "a\x1cb c d e f"])
def test_fingerprint_follows_its_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


def corpus():
    """Invented texts: near copies with one word changed, exact copies, blanks and short ones."""
    rng = random.Random(11)
    rows, words = [], [f"w{i}" for i in range(500)]
    for group in range(12):
        base = rng.choices(words, k=300)
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            copy[rng.randrange(300)] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", "  ", "hello", "hello", "Hello"]
    return [(1000 - i, text, "kept out") for i, text in enumerate(rows)]


@pytest.mark.parametrize("block_limit", [20_000, 3])
def test_components_equal_those_over_all_pairs(spark, block_limit):
    rows = corpus()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    want = roots([(a, b) for a in prints for b in prints if a <= b and (prints[a] ^ prints[b]).bit_count() <= 4])
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = near_duplicate_components(docs, block_limit=block_limit).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert len(set(want.values())) < len(rows) - 20


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(5, "same text here now"), (5, "same text here now"), (None, "same text here now"), (9, "other words entirely different")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_components(docs).collect())
    assert got == [(0, 5), (5, 5), (5, 5), (9, 9)]
    assert near_duplicate_components(docs.limit(0)).collect() == []


@pytest.mark.parametrize("max_bits", [2, 3, 4])
@pytest.mark.parametrize("block_limit", [20_000, 1])
def test_links_keep_to_the_distance(spark, max_bits, block_limit):
    rng = random.Random(max_bits)
    values = {0, 0b1111, 0b111 << 40}
    for _ in range(60):
        base = rng.getrandbits(63)
        values |= {base, *(base ^ sum(1 << b for b in rng.sample(range(63), n)) for n in (2, 3, 4, 5))}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r.a, r.b) for r in fingerprint_links(prints, max_bits, block_limit).collect()]
    want = roots([(a, b) for a in values for b in values if (a ^ b).bit_count() <= max_bits])
    assert roots(links + [(v, v) for v in values]) == want


def test_one_row_of_each_group_stays(spark):
    """Different texts under one id all stay; copies go, with or without an id."""
    text = lambda n: " ".join(f"{n}word{i}" for i in range(90))
    rows = [(1, text(1), "a"), (1, text(2), "b"), (None, text(3), "c"), (None, text(3), "d"), (9, text(1), "e"), (None, text(2), "f"), (7, None, "g"), (8, "", "h")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, row_id string"))
    assert kept.columns == ["doc_id", "text", "row_id"]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(0, text(3)), (1, text(1)), (1, text(2))]
    assert [r.row_id for r in kept.collect() if not r.text] == ["g"]
