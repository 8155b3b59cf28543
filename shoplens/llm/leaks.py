"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark item is looked for in windows of ten words.  A window is the set of its
shingles, and a document that holds the window holds all of them.  So one shingle, the
rarest in the documents, is enough to find every candidate: the necessary prefix of a
window under full containment.  Windows with a shingle that no document has are dropped.

Documents are read twice: to count the benchmark's shingles, and to look up prefixes.  Where
a prefix stands fixes where its window would begin; that place has to lie within the text
(bounds on position and length), and then the words are compared byte by byte.

Documents are never shuffled.  The benchmark goes to the tasks in blocks of bounded size, one
after the other, so its own size isn't limited either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.repeats import SuffixNames
from shoplens.llm.texts import SLICE_BYTES, byte_array, in_small_batches, slices, whole_word_pieces
from shoplens.llm.toxicity import Tokens, all_tokens
from shoplens.session import written_table

SPANS = "array<struct<first_word: long, last_word: long>>"
FOUND = f"doc_id long, text string, n_words long, spans {SPANS}, item_ids array<string>"
_SPAN = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64())]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of many texts in a row, and between which word numbers each text lies."""

    data: np.ndarray
    found: Tokens
    bounds: np.ndarray
    names: SuffixNames  # of runs of words, by first word and number of words

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z."""
        first = np.arange(len(texts) + 1)
        data, ends = byte_array(texts)
        if np.diff(ends).max(initial=0) > SLICE_BYTES:
            parts = [list(whole_word_pieces((t or "").encode())) for t in texts.to_pylist()]
            first = np.cumsum([0, *map(len, parts)])
            texts = pa.array([p for part in parts for p in part], pa.large_binary())
        found = all_tokens(texts)
        return cls(data, found, found.bounds[first], SuffixNames(found.names))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``size`` words start that lie within one text, and the names of these runs."""
        room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.found.names))
        starts = np.flatnonzero(room >= size)
        return starts, self.names(starts, size)

    def same(self, starts: np.ndarray, other: Words, other_starts: np.ndarray, size: int) -> np.ndarray:
        """Whether ``size`` words from here equal those over there, byte by byte."""
        result = np.ones(len(starts), bool)
        for low in range(0, len(starts), 1 << 14):
            some = slice(low, low + (1 << 14))
            here = (starts[some, None] + np.arange(size)).ravel()
            there = (other_starts[some, None] + np.arange(size)).ravel()
            length = self.found.ends[here] - self.found.starts[here]
            differ = length != other.found.ends[there] - other.found.starts[there]
            length = np.where(differ, 0, length)
            within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            a = self.data[np.repeat(self.found.starts[here], length) + within]
            b = other.data[np.repeat(other.found.starts[there], length) + within]
            word = np.repeat(np.arange(len(here)), length)
            differ[word[_LOWER[a] != _LOWER[b]]] = True
            result[some] = ~differ.reshape(-1, size).any(1)
        return result


class Keys:
    """Sorted names to look up; a table of bits rules out most others before the search proper."""

    def __init__(self, names: np.ndarray):
        self.names, self.bits = names, np.zeros(1 << 22, bool)
        self.bits[self._low(names)] = True

    def _low(self, names: np.ndarray) -> np.ndarray:
        return names & np.uint64(len(self.bits) - 1)

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``names`` are keys, and at which place among them."""
        maybe = np.flatnonzero(self.bits[self._low(names)])
        at = np.searchsorted(self.names, names[maybe])
        real = self.names[np.minimum(at, len(self.names) - 1)] == names[maybe] if len(maybe) else maybe > 0
        return maybe[real], at[real]


@dataclass
class Windows:
    """All different windows of one size, sorted by name, with their items and shingles."""

    size: int
    shingle: int
    names: np.ndarray
    starts: np.ndarray
    items: np.ndarray  # of all windows in a row
    item_bounds: np.ndarray
    shingles: np.ndarray
    prefixes: np.ndarray  # per shingle, a bit for every place in a window at which it is the prefix

    def choose_prefixes(self, counts: np.ndarray, words: Words) -> None:
        """Make each window's rarest shingle its prefix; ``counts`` tells how often documents have each shingle."""
        rank = np.empty(len(counts), np.int64)
        rank[np.lexsort([self.shingles, counts])] = np.arange(len(counts))
        places = self.size - self.shingle + 1
        inside = np.column_stack([np.searchsorted(self.shingles, words.names(self.starts + p, self.shingle)) for p in range(places)])
        inside = inside[(counts[inside] > 0).all(1)]
        rarest = rank[inside].argmin(1)
        self.prefixes = np.zeros(len(counts), np.int64)
        np.bitwise_or.at(self.prefixes, inside[np.arange(len(inside)), rarest], 1 << rarest)


class Search:
    """Finds windows of one size in texts by their prefixes."""

    def __init__(self, windows: Windows, benchmark: Words):
        self.windows, self.benchmark = windows, benchmark
        used = np.flatnonzero(windows.prefixes)
        self.prefixes, self.masks = Keys(windows.shingles[used]), windows.prefixes[used]
        self.names = Keys(windows.names)

    def occurrences(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words and window numbers of all windows that the texts hold."""
        size, shingle = self.windows.size, self.windows.shingle
        starts, names = text.shingles(shingle)
        where, which = self.prefixes.find(names)
        where, masks = starts[where], self.masks[which]
        document = np.searchsorted(text.bounds, where, "right") - 1
        found = []
        for place in range(size - shingle + 1):
            begin = where - place
            fits = (masks >> place & 1 > 0) & (begin >= text.bounds[document]) & (begin + size <= text.bounds[document + 1])
            begin = begin[fits]
            hit, window = self.names.find(text.names(begin, size))
            begin = begin[hit]
            equal = text.same(begin, self.benchmark, self.windows.starts[window], size)
            found.append((begin[equal], window[equal]))
        begin, window = (np.concatenate(c) for c in zip(*found))
        return begin, window


def benchmark_windows(words: Words, items: np.ndarray, window_words: int, shingle_words: int) -> list[Windows]:
    """Windows of ``window_words`` words, and whole texts of fewer words, by size; ``items`` numbers the texts."""
    counts, text = np.diff(words.bounds), np.repeat(np.arange(len(items)), np.diff(words.bounds))
    result = []
    for size in np.unique(np.minimum(counts[counts > 0], window_words)).tolist():
        starts, _ = words.shingles(size)
        starts = starts[(counts[text[starts]] == size) | (size == window_words)]
        order = np.lexsort([items[text[starts]], words.names(starts, size)])
        starts, names, owner = starts[order], words.names(starts[order], size), items[text[starts[order]]]
        fresh = np.append(True, names[1:] != names[:-1])
        kept = fresh | np.append(True, owner[1:] != owner[:-1])
        shingle = min(size, shingle_words)
        first = starts[fresh]
        shingles = np.unique(np.concatenate([words.names(first + p, shingle) for p in range(size - shingle + 1)]))
        bounds = np.append(np.flatnonzero(fresh[kept]), kept.sum())
        result.append(Windows(size, shingle, names[fresh], first, owner[kept], bounds, shingles, np.zeros(len(shingles), np.int64)))
    return result


def _counting(shingles: list[tuple[int, np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count how often a task's documents have each shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = [(size, Keys(names), np.zeros(len(names), np.int64)) for size, names in shingles]
        for batch in slices(batches):
            words = Words.of(batch["text"])
            for size, names, count in keys:
                np.add.at(count, names.find(words.shingles(size)[1])[1], 1)
        for kind, (_, _, count) in enumerate(keys):
            seen = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), kind)), pa.array(seen), pa.array(count[seen])], ["kind", "shingle", "n"])

    return run


def _covered(first: np.ndarray, last: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The word ranges together, as one list of disjoint spans per text."""
    change = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + 1, -1)
    hit = np.cumsum(change)[:-1] > 0
    edge = np.zeros(len(hit) + 1, bool)
    edge[bounds] = True
    begin = np.flatnonzero(hit & (edge[:-1] | ~np.append(False, hit)[:-1]))
    end = np.flatnonzero(hit & (edge[1:] | ~np.append(hit, False)[1:]))
    at = np.searchsorted(begin, bounds)
    own = np.repeat(bounds[:-1], np.diff(at))
    spans = pa.StructArray.from_arrays([pa.array(begin - own), pa.array(end - own)], fields=list(_SPAN.value_type))
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), spans).cast(_SPAN)


def _searching(windows: list[Windows], benchmark: Words, ids: list[str | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the spans and items of one block of the benchmark to those that the rows already have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Search(w, benchmark) for w in windows]
        for batch in slices(batches):
            words = Words.of(batch["text"])
            before = batch["spans"].flatten()
            own = words.bounds[pc.list_parent_indices(batch["spans"]).to_numpy()]
            first = [before.field("first_word").to_numpy() + own]
            last = [before.field("last_word").to_numpy() + own]
            items: list[set[str]] = [set(i) for i in batch["item_ids"].to_pylist()]
            for kind, search in zip(windows, searches):
                begin, window = search.occurrences(words)
                first.append(begin)
                last.append(begin + kind.size - 1)
                text = np.searchsorted(words.bounds, begin, "right") - 1
                for t, w in np.unique(np.column_stack([text, window]), axis=0).tolist():
                    items[t].update(ids[i] for i in kind.items[kind.item_bounds[w] : kind.item_bounds[w + 1]])
            spans = _covered(np.concatenate(first), np.concatenate(last), words.bounds)
            named = pa.array([sorted(i - {None}) for i in items], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], pa.array(np.diff(words.bounds)), spans, named], ["doc_id", "text", "n_words", "spans", "item_ids"])

    return run


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10, shingle_words: int = 5, block_bytes: int = 4_000_000
) -> DataFrame:
    """``doc_id, n_words, spans, item_ids``: what each document shares with the benchmark.

    ``spans`` are runs of words, counted from 0, that occurrences of windows cover; ``item_ids`` are
    the items whose windows occur, as strings in ascending order.  A window is ``window_words``
    consecutive words of an item, or all words of a shorter one.  NULL and empty texts have no
    words.  Repeated documents each get a row; an item without an id marks words but isn't named.
    ``block_bytes`` is about how much benchmark text a task holds at a time.
    """
    spark = documents.sparkSession
    questions = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text <> ''").distinct()
    total = questions.agg(F.sum(F.octet_length("text")).cast("long")).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    found = in_small_batches(documents).select(
        F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("item_ids"),
    )
    for block in range(blocks):
        part = questions.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids = pc.unique(part["item_id"])
        words = Words.of(part["text"].combine_chunks())
        windows = benchmark_windows(words, pc.index_in(part["item_id"], ids).to_numpy(), window_words, shingle_words)
        counts = [np.zeros(len(w.shingles), np.int64) for w in windows]
        seen = documents.select("text").mapInArrow(_counting([(w.shingle, w.shingles) for w in windows]), "kind long, shingle long, n long")
        for kind, shingle, n in zip(*(c.to_numpy() for c in seen.groupBy("kind", "shingle").agg(F.sum("n").alias("n")).toArrow().columns)):
            counts[kind][shingle] = n
        for kind, count in zip(windows, counts):
            kind.choose_prefixes(count, words)
        if block:
            found = written_table(spark, found, "benchmark-passages")
        found = found.mapInArrow(_searching(windows, words, ids.to_pylist()), FOUND)
    return found.drop("text")
