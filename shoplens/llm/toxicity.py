"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents, so token labels come first: in a labelled document
that is toxic, the words that toxic documents use far more often than others are the
offending tokens; every other token is clean.  A two-state chain is then trained on
these token sequences: each known word has a weight, all others share one, and state
changes have their own.  Forward-backward gives every token's marginal probability of
being toxic.  Marginals add up to a document's score through a logistic curve fitted
on the labels, and likely tokens become spans.

Most words have no weight of their own.  A run of them multiplies the same 2x2 matrix
again and again, whose power is known in closed form, so inference steps from one known
word to the next and is exact however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.repeats import SuffixNames
from shoplens.llm.texts import byte_array, in_small_batches, slices
from shoplens.session import written_table

# Bytes that make up words: ASCII letters and digits, and all of a non-ASCII letter.
_WORD = np.zeros(256, bool)
_WORD[list(range(48, 58)) + list(range(65, 91)) + list(range(97, 123)) + list(range(128, 256))] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

SCORED = "doc_id long, score double, spans array<struct<start: int, end: int, probability: double>>"


@dataclass
class Tokens:
    """Words of a run of texts: their names, byte ranges, and where each text's words begin."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray


def all_tokens(texts: pa.Array) -> Tokens:
    """The tokens of many texts, taken slice by slice to keep per-byte arrays small."""
    parts = [tokens(batch["text"]) for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])])] or [tokens(texts)]
    words = np.cumsum([0, *(len(p.names) for p in parts)])
    size = np.cumsum([0, *(p.texts[-1] for p in parts)])
    join = lambda arrays: np.concatenate(list(arrays))
    return Tokens(
        join(p.names for p in parts), join(p.starts + s for p, s in zip(parts, size)), join(p.ends + s for p, s in zip(parts, size)),
        np.append(join(p.bounds[:-1] + w for p, w in zip(parts, words)), words[-1]), np.append(join(p.texts[:-1] + s for p, s in zip(parts, size)), size[-1]),
    )


def tokens(texts: pa.Array) -> Tokens:
    data, bounds = byte_array(texts)
    inside = _WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]])[: len(data)]
    after = np.concatenate([inside[1:], [False]])[-len(data) :] if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = SuffixNames(_LOWER[data])
    return Tokens(sums(starts, ends - starts), starts, ends, np.searchsorted(starts, bounds), bounds)


def _chain(gaps: np.ndarray, emit: np.ndarray, tail: np.ndarray, trans: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """Toxic marginals of known words, one row per text.

    ``gaps[i, k]`` plain words stand before the k-th known word of text i, whose potentials are
    ``emit[i, k]``; ``tail`` plain words follow the last.  Padding has potentials of 1 and gap -1.
    """
    step = trans * plain  # one plain word: move, then emit
    values, left = np.linalg.eig(step)
    inverse = np.linalg.inv(left)
    scale = np.abs(values).max()

    def power(count: np.ndarray) -> np.ndarray:
        return np.einsum("ij,...j,jk->...ik", left, (values / scale) ** count[..., None], inverse)

    texts, known = gaps.shape
    forward = np.zeros((known + 1, texts, 2))
    forward[0] = [1, 0]  # a text begins as if a clean word stood before it
    moves = power(np.maximum(gaps, 0))
    for k in range(known):
        state = np.einsum("ni,nij->nj", forward[k], moves[:, k]) @ trans * emit[:, k]
        state = np.where(gaps[:, k, None] >= 0, state, forward[k])
        forward[k + 1] = state / state.sum(1, keepdims=True)
    back = np.einsum("nij->ni", power(tail))
    result = np.zeros((texts, known))
    for k in range(known - 1, -1, -1):
        both = forward[k + 1] * back
        result[:, k] = both[:, 1] / both.sum(1)
        earlier = np.einsum("nij,nj->ni", moves[:, k], (back * emit[:, k]) @ trans.T)
        back = np.where(gaps[:, k, None] >= 0, earlier / earlier.sum(1, keepdims=True), back)
    return result


@dataclass
class ToxicityModel:
    """Sorted names of known words with their toxic log-potentials, and the chain's shared weights."""

    words: np.ndarray
    weights: np.ndarray
    plain: float
    moves: np.ndarray
    curve: np.ndarray

    def marginals(self, found: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts' row numbers, token positions and toxic marginals of all known words."""
        at = np.minimum(np.searchsorted(self.words, found.names), max(len(self.words) - 1, 0))
        known = np.flatnonzero(self.words[at] == found.names) if len(self.words) else np.zeros(0, int)
        rows = np.searchsorted(found.bounds, known, "right") - 1
        counts = np.bincount(rows, minlength=len(found.bounds) - 1)
        result = np.zeros(len(known))
        first = np.cumsum(counts) - counts
        # Texts with a like number of known words go together, so that padding stays small.
        size = np.ceil(np.log2(np.maximum(counts, 1))).astype(int)
        for group in np.unique(size[counts > 0]):
            texts = np.flatnonzero((size == group) & (counts > 0))
            column = np.arange(counts[texts].max())
            real = column < counts[texts, None]
            index = np.where(real, first[texts, None] + column, 0)
            places = known[index]
            earlier = np.concatenate([found.bounds[texts, None] - 1, places[:, :-1]], axis=1)
            gaps = np.where(real, places - earlier - 1, -1)
            emit = np.ones((*real.shape, 2))
            emit[..., 1] = np.where(real, np.exp(self.weights[at[places]]), 1)
            tail = found.bounds[texts + 1] - known[first[texts] + counts[texts] - 1] - 1
            result[index[real]] = _chain(gaps, emit, tail, np.exp(self.moves), np.array([1, np.exp(self.plain)]))[real]
        return rows, known, result

    def scores(self, rows: np.ndarray, marginals: np.ndarray, texts: int) -> np.ndarray:
        return 1 / (1 + np.exp(-_text_inputs(rows, marginals, texts) @ self.curve))


def _text_inputs(rows: np.ndarray, marginals: np.ndarray, texts: int) -> np.ndarray:
    """What a text's score depends on: the chance of any toxic token, how many to expect, and 1."""
    none = np.exp(np.bincount(rows, np.log1p(-np.minimum(marginals, 1 - 1e-12)), minlength=texts))
    return np.column_stack([1 - none, np.log1p(np.bincount(rows, marginals, minlength=texts)), np.ones(texts)])


def _sequences(found: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Token positions in rows of ``width`` that never cross a text; the second array tells padding."""
    sizes = np.diff(found.bounds)
    parts = -(-sizes // width)
    row = np.repeat(np.arange(len(sizes)), parts)
    start = found.bounds[row] + (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * width
    places = start[:, None] + np.arange(width)
    real = places < found.bounds[row + 1][:, None]
    return np.where(real, places, 0), real


def _train_chain(word: np.ndarray, toxic: np.ndarray, real: np.ndarray, words: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights (the last for plain words) and state changes that make the token labels likeliest.

    ``word`` numbers each token's weight.  Gradient steps compare observed counts with the
    expected ones of forward-backward.
    """
    weights, moves = np.zeros(words + 1), np.zeros((2, 2))
    rows, width = word.shape
    pairs = real[:, 1:]
    seen = np.bincount(word[real], toxic[real], minlength=words + 1)
    total = np.bincount(word[real], minlength=words + 1)
    seen_moves = np.array([[((toxic[:, :-1] == a) & (toxic[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    seen_moves[0] += np.bincount(toxic[:, 0], minlength=2)
    for _ in range(rounds):
        emit = np.ones((rows, width, 2))
        emit[..., 1] = np.where(real, np.exp(weights[word]), 1)
        trans = np.exp(moves)
        forward, back = np.ones((width, rows, 2)), np.ones((width, rows, 2))
        for t in range(width):
            state = (forward[t - 1] @ trans if t else trans[0]) * emit[:, t]
            forward[t] = state / state.sum(1, keepdims=True)
        for t in range(width - 2, -1, -1):
            state = (back[t + 1] * emit[:, t + 1]) @ trans.T
            state = np.where(real[:, t + 1, None], state, 1)
            back[t] = state / state.sum(1, keepdims=True)
        both = forward * back
        toxic_now = (both[..., 1] / both.sum(2)).T
        expected = np.bincount(word[real], toxic_now[real], minlength=words + 1)
        joint = forward[:-1, :, :, None] * trans * (emit.transpose(1, 0, 2)[1:] * back[1:])[:, :, None, :]
        joint /= joint.sum((2, 3), keepdims=True)
        expected_moves = (joint * pairs.T[:, :, None, None]).sum((0, 1))
        expected_moves[0] += [rows - toxic_now[:, 0].sum(), toxic_now[:, 0].sum()]
        weights += np.clip(4 * (seen - expected) / (np.minimum(seen, total - seen) + 0.05 * total + 2), -1, 1)
        weights = np.clip(weights, -12, 12)
        moves += np.clip((seen_moves - expected_moves) / (seen_moves + 0.05 * seen_moves.sum() + 2), -1, 1)
        moves -= moves[0, 0]
    return weights, moves


def _without_copies(found: Tokens, samples: int = 64) -> np.ndarray:
    """Which texts are no copy or near copy of an earlier one that is kept.

    Near copies have half of all their shingles of four words in common.  The share is estimated
    by how many of ``samples`` hash functions have their minimum at the same shingle.
    """
    sizes = np.diff(found.bounds)
    width = np.minimum(sizes, 4)
    count = np.where(sizes > 0, sizes - width + 1, 0)
    first = np.cumsum(count) - count
    text = np.repeat(np.arange(len(sizes)), count)
    shingles = SuffixNames(found.names)(found.bounds[text] + np.arange(len(text)) - first[text], width[text])
    filled = np.flatnonzero(count)
    sketches = np.zeros((len(sizes), samples), np.uint32)
    for k, (flip, factor) in enumerate(np.random.default_rng(4).integers(1, 1 << 63, (samples, 2), dtype=np.uint64)):
        if len(filled):
            sketches[filled, k] = np.minimum.reduceat((((shingles ^ flip) * (factor | np.uint64(1))) >> np.uint64(32)).astype(np.uint32), first[filled])
    kept, single = np.zeros_like(sketches), np.zeros(len(sizes), bool)
    for i, sketch in enumerate(sketches):
        seen = kept[: single[:i].sum()]
        if not len(seen) or 2 * (seen == sketch).sum(1).max() < samples:
            kept[len(seen)] = sketch
            single[i] = True
    return single


def train(
    texts: pa.Array, toxic: np.ndarray, min_texts: int = 5, rounds: int = 60, width: int = 32, plain_sequences: int = 5000
) -> ToxicityModel:
    """Fit the model on labelled texts.

    A word is offending when at least ``min_texts`` different toxic texts use it and it is over
    20 times likelier there than elsewhere.  ``width`` cuts training sequences to words around each other.
    All sequences with an offending word are trained on, and of the others an even selection of
    ``plain_sequences`` to twice as many, or all if there are fewer.
    """
    found = all_tokens(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    names, number = np.unique(found.names, return_inverse=True)
    single = _without_copies(found)  # copies of one text say no more than one of them
    pairs = np.unique(np.column_stack([number, text_of])[single[text_of]], axis=0) if len(number) else np.zeros((0, 2), int)
    used = np.bincount(pairs[:, 0], minlength=len(names))
    bad = np.bincount(pairs[:, 0], toxic[pairs[:, 1]], minlength=len(names))
    bad_texts, all_texts = toxic[single].sum(), single.sum()
    ratio = (bad + 0.5) / (bad_texts + 1) * (all_texts - bad_texts + 1) / (used - bad + 0.5)
    chosen = np.flatnonzero((bad >= min_texts) & (ratio > 20))
    weight_of = np.full(len(names), len(chosen))
    weight_of[chosen] = np.arange(len(chosen))
    word = weight_of[number]
    label = (word < len(chosen)) & (toxic[text_of] == 1)
    curve = np.array([0, 0, np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))])
    if not len(chosen):
        return ToxicityModel(names[:0], np.zeros(0), 0.0, np.zeros((2, 2)), curve)
    places, real = _sequences(found, width)
    useful = (real & (word[places] < len(chosen))).any(1)
    useful[:: max(1, len(useful) // plain_sequences)] = True
    places, real = places[useful], real[useful]
    weights, moves = _train_chain(np.where(real, word[places], len(chosen)), label[places] & real, real, len(chosen), rounds)
    model = ToxicityModel(names[chosen], weights[:-1], weights[-1], moves, curve)
    rows, _, marginals = model.marginals(found)
    inputs = _text_inputs(rows, marginals, len(texts))
    pull = np.diag([0.02, 0.02, 0])
    for _ in range(40):  # Newton steps with a light pull towards small weights
        guess = 1 / (1 + np.exp(-inputs @ model.curve))
        slopes = inputs.T @ (guess - toxic) + pull @ model.curve
        bend = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + pull + 1e-6 * np.eye(3)
        model.curve = model.curve - np.clip(np.linalg.solve(bend, slopes), -2, 2)
    return model


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = 6_000, sample_bytes: int = 64 << 20) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other labels and NULLs are left out.  Only
    the text is an input.  The sample bounds what reaches the driver at any corpus size: one text
    for each id, and none that would take all texts together over ``sample_bytes``.
    """
    spark = documents.sparkSession
    usable = labels.select("doc_id", F.col("toxic").cast("int")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    rows = written_table(spark, rows.groupBy("doc_id").agg(F.min(F.struct("text", "toxic")).alias("example")), "toxicity-sample")
    left, fits = sample_bytes, []
    for doc_id, size in rows.select("doc_id", F.octet_length("example.text")).orderBy(F.xxhash64("doc_id"), "doc_id").collect():
        if size <= left:
            left -= size
            fits.append(doc_id)
    chosen = F.broadcast(spark.createDataFrame(pa.table({"doc_id": pa.array(fits, pa.int64())})))
    table = rows.join(chosen, "doc_id").select("doc_id", "example.*").toArrow().sort_by("doc_id")
    return train(table["text"].combine_chunks(), table["toxic"].to_numpy().astype(np.int64))


def score(documents: DataFrame, model: ToxicityModel, span_probability: float = 0.5) -> DataFrame:
    """``doc_id, score, spans`` for every row: ``spans`` are byte ranges of likely toxic tokens.

    NULL and empty texts get the score of a text without toxic tokens.  Rows are scored one by
    one, so repeats and missing ids do no harm; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = tokens(batch["text"])
            rows, known, marginals = model.marginals(found)
            likely = marginals >= span_probability
            home, at = rows[likely], known[likely]
            spans = pa.StructArray.from_arrays([
                pa.array(found.starts[at] - found.texts[home], pa.int32()), pa.array(found.ends[at] - found.texts[home], pa.int32()), pa.array(marginals[likely]),
            ], ["start", "end", "probability"])
            bounds = np.searchsorted(home, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(model.scores(rows, marginals, batch.num_rows)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
            ], ["doc_id", "score", "spans"])

    return in_small_batches(documents).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCORED)


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that score below ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, _, marginals = model.marginals(tokens(batch["text"]))
            yield batch.filter(pa.array(model.scores(rows, marginals, batch.num_rows) < threshold))

    return in_small_batches(documents).mapInArrow(run, documents.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted, spans``, learned from labels that are not held out."""
    model = fit(documents, labels.where(~held_out()))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
