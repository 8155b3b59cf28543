"""Encoding, token files and packing against plain encoding of whole texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shoplens.llm.packing import best_fit_plan, pack_documents
from shoplens.llm.token_files import read_tokens, token_digest, write_tokens
from shoplens.llm.wordtokens import WordEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Invented texts with odd spacing, marks, scripts and spelled-out special tokens.
ODD = [
    None, "", " ", "Hello, world!  it's DON'T 'sound' a,b;c", "x y z\ttab\r\nline", "é J̌ café İstanbul ΣΣ",
    "a<|endoftext|>b <|startoftext|>", "\x01 one \x01,two", "12345 3rd 'll 're''s \"quoted.\"", "你好, \U0001f600!!—dash", "same same same, same." * 50,
]


def whole(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_give_the_ids_of_whole_texts():
    encoder = WordEncoder(PATH)
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(ODD, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == whole(ODD)


def test_real_documents_encode_alike(sf001):
    texts = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["text"])["text"].combine_chunks()
    encoder = WordEncoder(PATH)
    for part in (texts, texts.slice(300, 200)):
        ids, bounds = encoder.encode(part)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == whole(part.to_pylist())


def test_token_files_hold_all_ids_in_order(spark, scratch):
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in reversed(list(enumerate(ODD)))], "doc_id long, text string, part string").repartition(4)
    write_tokens(docs, f"{scratch}/tokens", PATH, page_rows=2)
    rows = sorted(read_tokens(spark, f"{scratch}/tokens").collect())
    want = [ids + [2] for ids in whole(ODD)]
    assert [(r.doc_id, r.input_ids) for r in rows] == [(i * 3, ids) for i, ids in enumerate(want)]
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]
    sums = {r.doc_id: r.ids_crc32 for r in token_digest(read_tokens(spark, f"{scratch}/tokens")).collect()}
    assert sums == {i * 3: crc(ids) for i, ids in enumerate(want)}
    files = [f for f in os.listdir(f"{scratch}/tokens") if f.endswith(".parquet")]
    column = {c.path_in_schema: c for f in files for g in [pq.ParquetFile(f"{scratch}/tokens/{f}").metadata.row_group(0)] for c in map(g.column, range(5))}
    assert "RLE_DICTIONARY" in column["input_ids.list.element"].encodings and "DELTA_BINARY_PACKED" in column["doc_id"].encodings
    assert all(c.has_offset_index and c.has_column_index for c in column.values())


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_tokens(docs, f"{scratch}/none", PATH)
    assert read_tokens(spark, f"{scratch}/none").collect() == []
    assert pack_documents(docs, PATH).collect() == []


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_once_without_gaps(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 97])
    histogram = {n: rng.choice([1, 3, 50, 1000]) for n in rng.sample(range(1, capacity + 1), rng.randrange(1, capacity))}
    filled, ranks = defaultdict(list), defaultdict(list)
    for length, low, high, sequence, each, offset in best_fit_plan(histogram, capacity):
        for i in range(high - low + 1):
            ranks[length].append(low + i)
            filled[sequence + i // each].append((offset + i % each * length, length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in histogram.items()}
    for spots in filled.values():
        spots.sort()
        assert [s for s, _ in spots] == [sum(n for _, n in spots[:i]) for i in range(len(spots))]
        assert sum(n for _, n in spots) <= capacity
    total = sum(n * c for n, c in histogram.items())
    assert len(filled) <= 11 / 9 * max(-(-total // capacity), sum(c for n, c in histogram.items() if 2 * n > capacity)) + 1


def test_packed_pieces_rebuild_the_documents(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD * 3)], "doc_id long, text string, length int").repartition(3)
    rows = pack_documents(docs, PATH, capacity=16, keep_ids=True).collect()
    built, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(built[r.doc_id]) and r.length == len(r.input_ids) and r.ids_crc32 == crc(r.input_ids)
        built[r.doc_id] += r.input_ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert dict(built) == {i: ids + [1] for i, ids in enumerate(whole(ODD * 3))}
    for spots in map(sorted, sequences.values()):
        assert [s for s, _ in spots] == [sum(n for _, n in spots[:i]) for i in range(len(spots))] and sum(n for _, n in spots) <= 16
