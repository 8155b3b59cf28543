"""The rebuilt tokenizer against the SentencePiece library, and exact round trips."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from shoplens.llm.pieces import PieceEncoder, encode_pieces, rebuild

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Invented texts with odd spacing, control pieces spelled out, and characters beyond the vocabulary.
ODD = [
    "", " ", "a", "  two  spaces ", "\n\tx\n", "<s>x</s><0x0A><unk>", "a\x00b", "你好 😀 ́ é", "\r\n", "İ ΣΣ 1234 5", " " * 20 + "x" + " " * 7,
    "é" * 30, "plain words only", "line one\nline two", "word " * 3000,
]


def test_encoding_and_decoding_match_the_library():
    encoder, library = PieceEncoder(PATH), SentencePieceProcessor(model_file=PATH)
    ids, bounds = encoder.encode(pa.array(ODD + ["▁a ▁b"]))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == library.encode(ODD + ["▁a ▁b"])
    assert encoder.decode(ids, bounds).to_pylist() == [*ODD, " a  b"]


def test_real_documents_round_trip(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = encode_pieces(docs, PATH).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(rows) == pq.ParquetFile(os.path.join(sf001, "documents.parquet")).metadata.num_rows
    assert all(r.same_ids and r.decoded == (r.text or "") for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, [1]), (None, "a b", [2]), (2, "a b", None), (2, "a b", None)], "doc_id long, text string, input_ids array<int>")
    rows = encode_pieces(docs, PATH).collect()
    assert [r.decoded for r in rows] == ["", "a b", "a b", "a b"] and rows[0].input_ids == [] and all(r.same_ids for r in rows)
    assert encode_pieces(docs.limit(0), PATH).collect() == []


@pytest.mark.parametrize("prefix", [True, False])
def test_unigram_model_with_byte_fallback(tmp_path, prefix):
    """A small hand-made unigram model: the best-scoring split wins, other characters become bytes."""
    model = sentencepiece_model_pb2.ModelProto()
    kinds = [("<unk>", 0, 2), *[(f"<0x{b:02X}>", 0, 6) for b in range(256)], ("▁", -3, 1), ("a", -4, 1), ("b", -4, 1), ("ab", -5, 1), ("▁ab", -6, 1), ("ba", -2, 1)]
    for piece, score, kind in kinds:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = model.trainer_spec.UNIGRAM, True
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = prefix, False
    path = str(tmp_path / "small.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    texts = ["abab", "ab aba", "baé", "a  b"]
    ours = [e.ids for e in rebuild(path).encode_batch(texts, add_special_tokens=False)]
    assert ours == SentencePieceProcessor(model_file=path).encode(texts)
