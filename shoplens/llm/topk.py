"""Exact top-k by inner product with Fagin's threshold algorithm.

Per dimension, a block's vectors are listed in order of that component.  A query walks all
lists at once, from the end that its sign favours, and scores every vector it meets.  No
vector it has not met can score above the sum of the components now under its hands, so
the walk stops once the k-th best score beats that bound.

Candidates and queries lie in blocks.  Each block of queries meets each block of
candidates once, spread over the cells of a grid, and only the k best of each meeting
travel on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.vectors import packed, same_width, unpacked, usable

SCALE = 1024


def threshold_search(lists: tuple[np.ndarray, np.ndarray, np.ndarray], query: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of all vectors that may be among the k best, ties at the end included.

    ``lists`` holds the vectors, and per dimension their order and sorted components.
    ``skip`` is a row that takes no part.
    """
    vectors, order, values = lists
    count = len(vectors)
    up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    met = np.zeros(count, bool)
    if skip >= 0:
        met[skip] = True
    rows, scores = np.zeros(0, np.int64), np.zeros(0, query.dtype)
    depth, step = 0, 2 * k
    while depth < count:
        stop = min(depth + step, count)
        fresh = np.zeros(count, bool)
        fresh[order[count - stop : count - depth, up]] = True
        fresh[order[depth:stop, down]] = True
        if stop == count:
            fresh[:] = True
        new = np.flatnonzero(fresh & ~met)
        met |= fresh
        rows, scores = np.concatenate([rows, new]), np.concatenate([scores, vectors[new] @ query])
        if len(scores) > k:
            best = np.partition(scores, -k)[-k]
            rows, scores = rows[scores >= best], scores[scores >= best]
            bound = values[count - stop, up] @ query[up] + values[stop - 1, down] @ query[down]
            if best > bound:
                break
        depth, step = stop, 2 * step
    return rows, scores


def top_inner_products(embeddings: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 8192, query_rows: int = 512) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest scores of each query, ties to the smaller ``vec_id``.

    Components x count as ``floor(1024 * x)``; scores are whole numbers, exact below 2**63.  A row
    is no candidate for a query with its own id.  Vectors that are NULL, or hold a NULL or
    non-finite component, take no part; shorter vectors count as filled up with zeros.  A query
    with fewer candidates gets them all.  A ``vec_id`` that is stored twice competes twice.
    """
    cells = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def single(vectors):
        return np.arange(len(vectors)), np.zeros(len(vectors), np.int64)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, vectors = unpacked(batch["ids"][i], batch["matrix"][i])
                query_ids, wanted = unpacked(batch["query_ids"][i], batch["query_matrix"][i])
                vectors, wanted = (np.floor(SCALE * m) for m in same_width(vectors, wanted))
                if np.abs(vectors).max() * np.abs(wanted).max() * vectors.shape[1] >= 2**52:
                    vectors, wanted = vectors.astype(np.int64), wanted.astype(np.int64)
                by_id = np.argsort(ids, kind="stable")  # ties at the end of a list go to smaller ids
                ids, vectors = ids[by_id], vectors[by_id]
                order = np.argsort(vectors, axis=0)
                lists = vectors, order, np.take_along_axis(vectors, order, 0)
                found = []
                for own, query in zip(query_ids, wanted):
                    first, last = np.searchsorted(ids, [own, own + 1])
                    rows, scores = threshold_search(lists, query, k + max(0, last - first - 1), first if first < last else -1)
                    others = ids[rows] != own
                    rows, scores = rows[others], scores[others]
                    best = np.lexsort([ids[rows], -scores])[:k]
                    found.append((np.full(len(best), own), ids[rows[best]], scores[best].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    blocks = packed(usable(embeddings), single, block_rows).withColumn("cell", F.pmod(F.xxhash64("ids"), F.lit(cells)).cast("int"))
    asked = packed(usable(queries), single, query_rows).select(
        F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"), F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix")
    )
    scored = blocks.drop("key").join(asked, "cell").drop("cell").mapInArrow(meet, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
