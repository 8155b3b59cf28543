"""Pack documents into training sequences of a fixed number of tokens, best fit first.

Packing documents one by one cannot be spread over machines, but the plan depends
only on how many pieces there are of each length.  So best fit runs over that
histogram, whose size is bounded by the sequence length, and yields blocks: "the next
n pieces of length l go to these sequences at this offset".  Every piece then takes
its place by joining the blocks on its length and its rank among pieces of that
length.  Ranks are counted per task and shifted by the counts of earlier tasks, so a
length that very many documents share is never gathered in one place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import in_small_batches, slices
from shoplens.llm.wordtokens import SLICE_BYTES, with_end, word_encoder
from shoplens.session import written_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long, input_ids array<int>"
PLAN = "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, first_offset long"


def best_fit_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Blocks of equal pieces and their places, longest pieces first, each into the fullest sequence that fits.

    A block is ``(length, first_rank, last_rank, first_sequence, per_sequence, first_offset)``:
    ranks are inclusive, and each sequence takes ``per_sequence`` pieces in a row.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs of sequences (first, count)
    free: list[int] = []
    sequences, blocks = 0, []

    def leave(space: int, first: int, count: int) -> None:
        if space and count:
            if not room[space]:
                insort(free, space)
            room[space].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                space = free[at]
                first, count = room[space].pop()
                if not room[space]:
                    free.pop(at)
            else:
                space, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            each = space // length
            full = min(count, left // each)
            if full:
                blocks.append((length, rank, rank + full * each - 1, first, each, capacity - space))
                leave(space - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < count and left:
                blocks.append((length, rank, rank + left - 1, first + full, left, capacity - space))
                leave(space - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(space, first + full, count - full)
    return blocks


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    ``part`` and ``place`` number the pieces of equal length within a task.  A NULL text is
    empty and has the end id alone.  ``input_ids`` stays NULL unless ``keep_ids``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = word_encoder(tokenizer_path), Counter()
        for batch in slices(batches, SLICE_BYTES):
            ids, bounds = with_end(*encoder.encode(batch["text"]), end_id)
            sizes = np.diff(bounds)
            counts = -(-sizes // capacity)
            rows = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(sizes[rows] - start, capacity)
            begin = bounds[rows] + start
            sums = [zlib.crc32(ids[a : a + n].astype("<u4").tobytes()) for a, n in zip(begin.tolist(), length.tolist())]
            places = []
            for n in length.tolist():
                places.append(seen[n])
                seen[n] += 1
            lists = pa.ListArray.from_arrays(pa.array(np.append(begin, bounds[-1]), pa.int32()), pa.array(ids.view(np.int32))) if keep_ids else pa.nulls(len(rows), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64()),
                batch["part"].take(pa.array(rows)), pa.array(places, pa.int64()), lists,
            ], PIECE_NAMES)
        encoder.shrink()

    numbered = in_small_batches(documents).select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("part"))
    return numbered.mapInArrow(run, PIECES)


PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place", "input_ids"]


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written pieces with ``length``, ``part`` and ``place``.

    ``length`` is between 1 and ``capacity``; every sequence is filled from 0 without gaps.
    """
    spark = pieces.sparkSession
    counts = written_table(spark, pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces")), "packing-counts")
    histogram = {r.length: r.pieces for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = spark.createDataFrame(best_fit_plan(histogram, capacity), PLAN)
    earlier = F.sum("pieces").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select("part", "length", F.coalesce(earlier, F.lit(0)).alias("shift"))
    ranked = pieces.join(shifts, ["part", "length"]).withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift")
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "of")), F.expr("length = of AND rank BETWEEN first_rank AND last_rank"))
    number = F.col("rank") - F.col("first_rank")
    return placed.withColumns({
        "sequence_id": F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        "offset": F.col("first_offset") + number % F.col("per_sequence") * F.col("length"),
    }).drop("rank", "of", "first_rank", "last_rank", "first_sequence", "per_sequence", "first_offset")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of every row.

    With ``keep_ids`` the ids come along as ``input_ids``.  Repeated rows are packed as often
    as they occur; other columns are ignored.
    """
    pieces = token_pieces(documents, tokenizer_path, capacity, end_id, keep_ids)
    packed = pack(written_table(documents.sparkSession, pieces, "packing-pieces"), capacity)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return packed.select(*names, *["input_ids"] * keep_ids)
