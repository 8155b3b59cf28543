"""Cut passages that occur more than once in a corpus.

A byte goes when some string of ``length`` bytes around it also starts anywhere
else, in another text or in the same one.  A full suffix array would answer this,
but at corpus scale its suffixes weigh many times the text.  The search therefore
works on a *difference cover*: a set of residues modulo a period such that any two
positions have a common small shift that lands both in the set.  Whenever two
strings of ``length`` bytes are equal, their suffixes are equal at such a shared
cover position, so sorting the cover suffixes alone misses no repeat.

Suffixes are sorted one bucket at a time.  A suffix is ordered by the name of its
first bytes, a 64-bit hash that is equal for equal strings; its leading bits pick
the bucket.  Three sorts follow each other, each on far fewer suffixes:

1. cover suffixes, by the bytes that any repeat containing them must share;
2. those found repeated, by a prefix that is one period longer than ``length``:
   where it repeats, every start within the period repeats;
3. the remaining starts near the ends of repeats, by exactly ``length`` bytes.  Starts
   settled in the second sort take part as witnesses, as their equals may not be settled.

Texts that occur whole more than once are settled first, and one of each takes part in
the search.  Within a slice of texts, equal suffixes are matched on the spot and only one of
them is sent on, so a passage shared by a third of all texts stays small in its
bucket.  Names depend on 64-bit hashes with a fixed random table; unequal strings
share a name with a probability of about 2**-50.

A passage can also be measured in words.  The search is the same, with the names of words in
the place of bytes, so white space between words does not matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import byte_array, in_small_batches, slices
from shoplens.session import written_table

BUCKET_BYTES = 4 << 20
REFS = "row_id long, at int, run int"
REF = np.dtype([("doc", "<i8"), ("at", "<i4"), ("run", "<i4")])


def difference_cover(order: int) -> tuple[int, np.ndarray]:
    """A perfect difference cover for a prime ``order``: its period and residues.

    Singer's construction: among the powers of a generator of the field with
    ``order**3`` elements, those in a fixed plane through zero.
    """
    period = order * order + order + 1
    for a, b, c in product(range(order), range(order), range(1, order)):
        power, residues = (1, 0, 0), []
        for i in range(period):
            if power[2] == 0:
                residues.append(i)
            low, mid, high = power
            power = ((high * c) % order, (low + high * b) % order, (mid + high * a) % order)
        if len(residues) == order + 1 and len({(x - y) % period for x in residues for y in residues}) == period:
            return period, np.array(residues)
    raise ValueError(f"no difference cover found for order {order}; it must be prime")


class SuffixNames:
    """Names of strings of bytes, or of words' names, inside one array: equal strings have equal names wherever they start."""

    _table = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    _base = 0x9E3779B97F4A7C15
    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        kind = type(self)
        if len(kind._powers) <= len(data):
            size = max(len(data) + 1, 1 << 20)
            for name, base in (("_powers", self._base), ("_inverse", pow(self._base, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(kind, name, np.cumprod(steps))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = self._table[data] if data.dtype == np.uint8 else data  # names of words are hashes already
        np.cumsum(values * self._powers[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, length: int) -> np.ndarray:
        names = (self.sums[starts + length] - self.sums[starts]) * self._inverse[starts]
        names ^= names >> np.uint64(32)
        names *= np.uint64(0xD6E8FEB86659FD93)
        return names ^ (names >> np.uint64(32))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words, runs of anything but ASCII white space, start and end in the texts that ``bounds`` part."""
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | edge)), np.flatnonzero(inside[:-1] & (~inside[1:] | edge))


def _units(texts: pa.Array, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, or the names of their words, and where each text begins."""
    data, bounds = byte_array(texts)
    if not words:
        return data, bounds
    starts, ends = word_places(data, bounds)
    return SuffixNames(data)(starts, ends - starts), np.searchsorted(starts, bounds)


def _planes(values: np.ndarray) -> bytes:
    """The values' bytes, all lowest ones first: the high bytes then hardly take room once compressed."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _sorted_repeats(texts: DataFrame, pick: Callable, length: int, run: int, buckets: int, words: bool) -> DataFrame:
    """References ``row_id, at, run`` to the picked suffixes whose first ``length`` bytes or words occur again.

    ``pick(batch, bounds)`` gives the suffix starts in a slice of texts, which of them are mere
    witnesses, and references already known to repeat.  Each slice sends one row to each bucket.
    """
    shift = np.uint64(64 - int(buckets).bit_length() + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in slices(batches):
            data, bounds = _units(batch["text"], words)
            starts, witness, known = pick(batch, bounds)
            names = SuffixNames(data)(starts, length)
            order = np.argsort(names, kind="stable")
            names, starts, witness = names[order], starts[order], witness[order]
            first = np.concatenate([[True], names[1:] != names[:-1]])[: len(names)]
            again = ~first
            again[:-1] |= ~first[1:]
            silent = again | witness
            again &= ~witness
            docs = np.searchsorted(bounds, starts, "right") - 1
            ids = batch["row_id"].to_numpy()
            refs = np.zeros(int(again.sum()), REF)
            refs["doc"], refs["at"], refs["run"] = ids[docs[again]], (starts - bounds[docs])[again], run
            local = np.concatenate([known, refs])
            doc, at = np.where(silent, 0, ids[docs])[first], np.where(silent, -1, starts - bounds[docs])[first].astype(np.int32)
            names = names[first]
            cuts = np.searchsorted(names >> shift, np.arange(buckets + 1, dtype=np.uint64))
            turn += 1
            home = (turn * 7919 + int(ids[0])) % buckets  # local finds need no sorting; any bucket can pass them on
            parts = [[], [], [], [], []]
            for b in np.union1d(np.flatnonzero(np.diff(cuts)), [home] if len(local) else []).astype(int).tolist():
                i, j = cuts[b], cuts[b + 1]
                for part, value in zip(parts, (b, names[i:j].tobytes(), _planes(doc[i:j]), _planes(at[i:j]), local.tobytes() if b == home else b"")):
                    part.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(parts[0], pa.int32()), *[pa.array(p, pa.binary()) for p in parts[1:]]], ["bucket", "names", "doc", "at", "known"])

    def sort(table: pa.Table) -> pa.Table:
        names = np.frombuffer(b"".join(table["names"].to_pylist()), "<u8")
        known = np.frombuffer(b"".join(table["known"].to_pylist()), REF)
        doc = np.concatenate([_from_planes(x, "<i8") for x in table["doc"].to_pylist()])
        at = np.concatenate([_from_planes(x, "<i4") for x in table["at"].to_pylist()])
        order = np.argsort(names)
        same = names[order[1:]] == names[order[:-1]]
        again = np.zeros(len(names), bool)
        again[order[1:]] |= same
        again[order[:-1]] |= same
        again &= at >= 0
        return pa.table({
            "row_id": np.concatenate([doc[again], known["doc"]]),
            "at": np.concatenate([at[again], known["at"]]),
            "run": np.concatenate([np.full(int(again.sum()), run, np.int32), known["run"]]),
        })

    sent = texts.mapInArrow(send, "bucket int, names binary, doc binary, at binary, known binary")
    return sent.groupBy("bucket").applyInArrow(sort, REFS)


def _by_text(refs: DataFrame) -> DataFrame:
    return refs.groupBy("row_id").agg(F.collect_list(F.struct("at", "run")).alias("refs"))


def _refs(batch: pa.RecordBatch, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, start in the slice and run of every reference that the rows carry."""
    column = batch["refs"]
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten()
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, flat.field("at").to_numpy().astype(np.int64) + bounds[rows], flat.field("run").to_numpy().astype(np.int64)


def _marked(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(stops, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def _numbered(documents: DataFrame) -> DataFrame:
    """``documents`` as a written table with a number of its own, ``row_id``, for every row.

    Ids may be missing or shared, so only this number tells rows apart.  It is stored because
    Spark may number the rows differently whenever it reads them again.
    """
    return written_table(documents.sparkSession, documents.select(F.monotonically_increasing_id().alias("row_id"), *documents.columns), "repeat-rows")


def _copied_texts(texts: DataFrame) -> DataFrame:
    """``row_id, first, n_bytes`` of texts that occur more than once, ``first`` being the smallest row of each."""
    marked = texts.select("row_id", F.md5("text").alias("digest"), F.octet_length("text").cast("long").alias("n_bytes"))
    groups = marked.groupBy("digest").agg(F.min("row_id").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    groups = written_table(texts.sparkSession, groups, "repeat-copy-groups")  # a join with a stored table can split a hot digest
    return marked.join(groups, "digest").select("row_id", "first", "n_bytes")


def _long_enough(length: int, words: bool) -> Column:
    """Whether ``text`` has at least ``length`` bytes or words."""
    space = r"[\t-\r ]"
    return F.col("text").rlike(rf"\A{space}*+(?:[^\t-\r ]++{space}++){{{length - 1}}}[^\t-\r ]") if words else F.octet_length("text") >= length


def repeated_starts(texts: DataFrame, length: int = 400, order: int = 7, words: bool = False) -> tuple[DataFrame, DataFrame]:
    """Texts with possible repeats, and per text the starts of all strings that occur again.

    ``texts`` is ``row_id, text`` with a number of its own for every row.  The first result has the
    same columns; the second is ``row_id, refs`` with runs of starts.
    ``order`` sets the difference cover's period, ``order**2 + order + 1``, which must be below ``length``.
    """
    spark = texts.sparkSession
    period, residues = difference_cover(order)
    if period >= length:
        raise ValueError("the period of the difference cover must be below the length of a repeat")
    common = length - period + 1
    covered = np.isin(np.arange(period), residues)
    texts = in_small_batches(texts).where(_long_enough(length, words))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = 1 << max(4, (total // BUCKET_BYTES).bit_length())
    none = np.zeros(0, REF)

    def all_of(starts):
        return starts, np.zeros(len(starts), bool), none

    def cover(batch, bounds):
        sizes = np.diff(bounds)
        places = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
        fits = places + common <= np.repeat(sizes, sizes)
        return all_of(np.flatnonzero(covered[places % period] & fits))

    found = written_table(spark, _by_text(_sorted_repeats(texts, cover, common, 1, buckets, words)), "repeat-cover")
    held = written_table(spark, texts.join(found, "row_id"), "repeat-texts")

    def longer(batch, bounds):
        rows, starts, _ = _refs(batch, bounds)
        return all_of(np.unique(starts[starts + period - 1 + length <= bounds[rows + 1]]))

    sure = written_table(spark, _sorted_repeats(held, longer, period - 1 + length, period, buckets, words), "repeat-runs")

    def unsure(batch, bounds):
        rows, starts, _ = _refs(batch, bounds)
        first, last = np.maximum(starts - period + 1, bounds[rows]), np.minimum(starts, bounds[rows + 1] - length)
        some = first <= last
        maybe = _marked(bounds[-1], first[some], last[some] + 1)
        sure = batch["sure"]
        counts = sure.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(counts)), counts)
        at = sure.flatten().field("at").to_numpy()
        settled = _marked(bounds[-1], at + bounds[rows], at + bounds[rows] + period)
        known = np.zeros(len(at), REF)
        known["doc"], known["at"], known["run"] = batch["row_id"].to_numpy()[rows], at, period
        starts = np.flatnonzero(maybe | settled)
        return starts, settled[starts], known

    both = held.join(_by_text(sure).withColumnRenamed("refs", "sure"), "row_id", "left")
    starts = written_table(spark, _by_text(_sorted_repeats(both, unsure, length, 1, buckets, words)), "repeat-starts")
    return held.select("row_id", "text"), starts


CUT = "row_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def _cut_rows(texts: DataFrame, length: int, order: int, words: bool = False) -> DataFrame:
    """``row_id, n_bytes, spans, kept`` for the rows of ``texts(row_id, text)`` that hold a repeated passage."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = byte_array(batch["text"])
            if words:
                first, last = word_places(data, bounds)
                _, starts, runs = _refs(batch, np.searchsorted(first, bounds))
                gone = _marked(len(data), first[starts], last[starts + runs - 2 + length])
            else:
                _, starts, runs = _refs(batch, bounds)
                gone = _marked(len(data), starts, starts + runs - 1 + length)
            rows = []
            for row, low, high in zip(batch["row_id"].to_pylist(), bounds[:-1], bounds[1:]):
                own = gone[low:high]
                turns = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
                spans = [{"start": a, "end": b} for a, b in turns.tolist()]
                rows.append({"row_id": row, "n_bytes": len(own), "spans": spans, "kept": data[low:high][~own].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, CUT_ARROW)

    def cut_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"row_id": row, "n_bytes": size, "spans": [{"start": 0, "end": size}], "kept": b""} for row, size in zip(*(batch[c].to_pylist() for c in ("row_id", "n_bytes")))]
            yield pa.RecordBatch.from_pylist(rows, CUT_ARROW)

    long_texts = in_small_batches(texts).select("row_id", "text").where(_long_enough(length, words))
    copies = written_table(texts.sparkSession, _copied_texts(long_texts), "repeat-copies")
    held, starts = repeated_starts(long_texts.join(copies.where("row_id <> first"), "row_id", "left_anti"), length, order, words)
    partly = held.join(starts, "row_id").join(copies, "row_id", "left_anti").mapInArrow(cut, CUT)
    return partly.union(copies.mapInArrow(cut_whole, CUT))


def cut_repeats(documents: DataFrame, length: int = 400, order: int = 7) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for the rows that hold a repeated passage; others have no row.

    ``spans`` are the maximal removed runs of bytes, ``kept`` the remaining bytes in order.
    Every row is a text of its own, whether its ``doc_id`` is shared or missing, so a row stored
    twice repeats itself.  NULL and short texts repeat nothing.  Other columns are ignored.
    """
    rows = _numbered(documents.select(F.col("doc_id").cast("long"), "text"))
    return rows.select("row_id", "doc_id").join(_cut_rows(rows, length, order), "row_id").drop("row_id")


CUT_ARROW = pa.schema([
    ("row_id", pa.int64()), ("n_bytes", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary()),
])


def without_repeats(documents: DataFrame, length: int = 400, order: int = 7, words: bool = False) -> DataFrame:
    """``documents`` with repeated passages taken out of ``text``; every row and other column stays.

    A passage has at least ``length`` bytes or, with ``words``, that many words.  Where one ends inside a character, the rest of that character goes with it.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [kept.decode("utf-8", "ignore") for kept in batch["kept"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["row_id"], pa.array(texts, pa.string())], ["row_id", "cut_text"])

    rows = _numbered(documents.select(F.struct("*").alias("document")))
    cut = _cut_rows(rows.select("row_id", "document.text"), length, order, words).where("size(spans) > 0").mapInArrow(decode, "row_id long, cut_text string")
    joined = rows.join(written_table(documents.sparkSession, cut, "repeat-cut"), "row_id", "left")
    return joined.select(*[F.coalesce("cut_text", "document.text").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns])


def repeat_digest(documents: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, text`` for every row of ``documents``.

    ``text`` is what remains; a character that a cut goes through shows as U+FFFD.
    """
    rows = _numbered(documents.select(F.col("doc_id").cast("long"), "text"))
    text = F.coalesce("text", F.lit(""))
    whole = rows.select("row_id", "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text.cast("binary"), 256).alias("whole"), text.alias("text"))
    cut = _cut_rows(rows, length, order=7).select(
        "row_id",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("rest"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )
    cut = written_table(documents.sparkSession, cut, "repeat-digest")
    none = F.lit(0).cast("long")
    return whole.join(cut, "row_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("rest", "whole").alias("kept_sha256"), F.coalesce("kept_text", "text").alias("text"),
    )
