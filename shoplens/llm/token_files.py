"""Token ids in Parquet, laid out for selective reads.

Each row is one document: its id, where its tokens start in the whole stream, their
number, and the ids as a list.  Rows are in ascending document order across files.
The ids are dictionary-encoded, as they come from a small vocabulary; the rising
numbers are delta-encoded.  Row groups and pages have a set size, and the page
indexes that Parquet writes beside them let a reader fetch a few documents' ids, or
the numbers alone, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import in_small_batches, slices
from shoplens.llm.wordtokens import SLICE_BYTES, with_end, word_encoder

STORED = "part int, doc_id long, local_start long, n_tokens int, input_ids array<int>"


def write_tokens(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, row_group_bytes: int = 32 << 20, page_rows: int = 2_000
) -> None:
    """Encode whole texts, end each with ``end_id`` and write them to the new folder ``path``.

    A NULL text is empty and has the end id alone.  Rows without a ``doc_id`` come first,
    and repeated rows are written as often as they occur.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = word_encoder(tokenizer_path), 0
        for batch in slices(batches, SLICE_BYTES):
            ids, bounds = with_end(*encoder.encode(batch["text"]), end_id)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
            sizes = pa.array(np.diff(bounds), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["part"], batch["doc_id"], pa.array(bounds[:-1] + total), sizes, lists], ["part", "doc_id", "local_start", "n_tokens", "input_ids"])
            total += int(bounds[-1])

    ordered = in_small_batches(documents).select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, STORED)
    options = {
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": page_rows,
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#input_ids.list.element": "true",
        "parquet.enable.dictionary#part": "true",
        "compression": "zstd",
    }
    encoded.write.options(**options).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, input_ids`` of a folder written by :func:`write_tokens`.

    ``start`` counts the tokens of all documents before.  Only columns that are used are read.
    """
    stored = spark.read.schema(STORED).parquet(path)
    ends = stored.groupBy("part").agg(F.max(F.col("local_start") + F.col("n_tokens")).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = ends.select("part", F.coalesce(before, F.lit(0)).alias("first"))
    return stored.join(F.broadcast(firsts), "part").select(
        "doc_id", (F.col("first") + F.col("local_start")).alias("start"), F.col("n_tokens").cast("long"), "input_ids"
    )


def token_digest(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the checksum covers the ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["input_ids"]
            data, bounds = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
