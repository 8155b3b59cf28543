"""Encode and decode with a SentencePiece model, run by the ``tokenizers`` library.

The model file is a protobuf with pieces, scores and the normaliser's settings.  From
these the same tokenizer is rebuilt: spaces become the marker ``\\u2581``, one is put in
front, unknown characters fall back to byte pieces, and pieces are found either by
unigram scores or by merges in score order.  Batches are encoded by all of the
library's threads.  Parity with the SentencePiece library itself is verified text by text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from shoplens.llm.texts import in_small_batches, slices
from shoplens.llm.wordtokens import WordMemo

MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, DEFINED, BYTE = 1, 2, 3, 4, 6


def read_model(path: str) -> sentencepiece_model_pb2.ModelProto:
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


def _merges(pieces: list) -> list[tuple[str, str]]:
    """All splits of each piece into two others, best resulting piece first, as BPE merges them."""
    score = {p.piece: p.score for p in pieces if p.type in (NORMAL, DEFINED)}
    splits = [(-score[w], w[:i], w[i:]) for w in score for i in range(1, len(w)) if w[:i] in score and w[i:] in score]
    return [(a, b) for _, a, b in sorted(splits, key=lambda s: s[0])]


def rebuild(path: str) -> Tokenizer:
    """The ``tokenizers`` equivalent of a SentencePiece model file (unigram or BPE)."""
    model = read_model(path)
    pieces, rules = list(model.pieces), model.normalizer_spec
    unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
    fallback = any(p.type == BYTE for p in pieces)
    if model.trainer_spec.model_type == model.trainer_spec.UNIGRAM:
        tokenizer = Tokenizer(models.Unigram([(p.piece, p.score) for p in pieces], unk_id=unknown, byte_fallback=fallback))
    else:
        vocabulary = {p.piece: i for i, p in enumerate(pieces)}
        tokenizer = Tokenizer(models.BPE(vocabulary, _merges(pieces), unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback))
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ +| +$"), "")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARKER))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    if not any(MARKER in p.piece.lstrip(MARKER) for p in pieces):
        # No piece reaches over the start of a word, so words can be encoded (and cached) one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}*[^{MARKER}]+|{MARKER}+"), "isolated")
    tokenizer.add_tokens([AddedToken(p.piece, normalized=False) for p in pieces if p.type == DEFINED])
    ending = [decoders.Strip(" ", left=1, right=0)] if rules.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *ending])
    return tokenizer


class PieceEncoder(WordMemo):
    """Encodes and decodes texts with a rebuilt SentencePiece model.

    A word's pieces begin with the marker, so the ids of many words in a row fall apart into
    words again.  Texts with doubled, leading or trailing spaces are encoded whole.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = rebuild(path)
        model = read_model(path)
        self.reference = SentencePieceProcessor(model_file=path)
        by_word = self.tokenizer.pre_tokenizer is not None and model.normalizer_spec.add_dummy_prefix and not model.normalizer_spec.precompiled_charsmap
        defined = [re.escape(p.piece) for p in model.pieces if p.type == DEFINED]
        self.whole_pattern = "|".join(["  ", "^ ", " $", MARKER, "^$", *defined]) if by_word else ""
        self.opens = np.array([p.piece.startswith(MARKER) for p in model.pieces])
        plain = [chr(int(p.piece[1:-1], 16)) if p.type == BYTE else p.piece.replace(MARKER, " ") for p in model.pieces]
        self.texts = pa.array(plain, pa.large_string())
        self.alone = np.array([p.type == NORMAL or p.type == BYTE and int(p.piece[1:-1], 16) < 128 for p in model.pieces])
        self.prefixed = model.normalizer_spec.add_dummy_prefix

    def encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batches = [" ".join(words[at : at + 250]) for at in range(0, len(words), 250)]
        encoded = self.tokenizer.encode_batch_fast(batches, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in encoded])
        return ids, np.append(np.flatnonzero(self.opens[ids]), len(ids))

    def split(self, texts: pa.Array) -> pa.Array:
        words = pc.split_pattern(texts, " ")
        # A text to be encoded whole came in empty: it has no words here.
        sizes = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, np.diff(words.offsets.to_numpy()))
        kept = words.flatten().filter(pc.not_equal(words.flatten(), ""))
        return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)])), kept) if len(texts) else words

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of runs of ids; those with byte pieces of longer characters go through the library."""
        _, places, data = self.texts.take(pa.array(ids)).buffers()
        # The pieces lie in a row already: a text only needs to know where its first one begins.
        places = np.frombuffer(places, np.int64)[bounds] if len(ids) else np.zeros(len(bounds), np.int64)
        texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(places), data or pa.py_buffer(b""))
        if self.prefixed:
            texts = pc.replace_substring_regex(texts, r"^ ", "")
        rows = np.unique(np.searchsorted(bounds, np.flatnonzero(~self.alone[ids]), "right") - 1)
        if not len(rows):
            return texts
        spelled = self.tokenizer.decode_batch([ids[bounds[i] : bounds[i + 1]].tolist() for i in rows], skip_special_tokens=False)
        mask = np.zeros(len(texts), bool)
        mask[rows] = True
        return pc.replace_with_mask(texts, pa.array(mask), pa.array(spelled, pa.large_string()))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, kept for all tasks of a Python worker."""
    return PieceEncoder(path)


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, input_ids, decoded, same_ids``: ids of whole texts, the text they decode to, and
    whether the SentencePiece library gives the same ids.

    A NULL text counts as empty and has no ids.  Rows are encoded one by one, so repeats and
    missing ids do no harm; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in slices(batches):
            ids, bounds = encoder.encode(batch["text"])
            texts = pc.fill_null(batch["text"], "")
            same = [encoder.reference.encode(t.as_py()) == ids[a:b].tolist() for t, a, b in zip(texts, bounds, bounds[1:])]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], lists, encoder.decode(ids, bounds).cast(pa.string()), pa.array(same, pa.bool_())],
                ["doc_id", "input_ids", "decoded", "same_ids"],
            )

    return in_small_batches(documents).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, input_ids array<int>, decoded string, same_ids boolean"
    )
