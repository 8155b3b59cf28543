"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is grown on a bounded sample; every vector of the table then goes down to a
leaf.  A query looks at the leaves in best-bin-first order: a priority queue holds the
branches seen so far, and the most similar one is opened next.  How many leaves to visit
is calibrated: for some queries the true neighbours are found by brute force, and visits
widen until the wanted share of them would be met.

Vectors stay in packed blocks per leaf and input batch, so a leaf that holds a large part
of all vectors is spread over many rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.vectors import matrix, packed, same_width, unpacked, usable
from shoplens.session import written_table

FOUND = "query_id long, vec_id long, score double"


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


@dataclass
class Tree:
    """Nodes in a row: centres, the range of each node's children, and leaf numbers (-1 inside)."""

    centres: np.ndarray
    children: list[range]
    leaf: np.ndarray

    def _fitted(self, vectors: np.ndarray) -> np.ndarray:
        width = self.centres.shape[1]
        return _unit(np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))[:, :width])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector goes down to."""
        vectors, node = self._fitted(vectors), np.zeros(len(vectors), np.int64)
        while True:
            inner = np.flatnonzero(self.leaf[node] < 0)
            if not len(inner):
                return self.leaf[node]
            for parent in np.unique(node[inner]):
                rows = inner[node[inner] == parent]
                below = self.children[parent]
                node[rows] = below.start + (vectors[rows] @ self.centres[below.start : below.stop].T).argmax(1)

    def visits(self, vectors: np.ndarray, limit: int, sizes: np.ndarray, least: int) -> list[list[int]]:
        """Leaves in best-bin-first order: ``limit`` of them, or more until they hold ``least`` vectors."""
        result = []
        for vector in self._fitted(vectors):
            queue, order, held = [(0.0, 0)], [], 0
            while queue and (len(order) < limit or held < least):
                node = heappop(queue)[1]
                if self.leaf[node] >= 0:
                    order.append(int(self.leaf[node]))
                    held += int(sizes[self.leaf[node]])
                below = self.children[node]
                for child, near in zip(below, (self.centres[below.start : below.stop] @ vector).tolist()):
                    heappush(queue, (-near, child))
            result.append(order)
        return result


def grow(sample: np.ndarray, leaf_sample: float, branches: int = 8, rounds: int = 12, seed: int = 1) -> Tree:
    """Split by k-means on cosine until a node holds at most ``leaf_sample`` of the sample."""
    rng = np.random.default_rng(seed)
    sample = _unit(sample)
    centres, children, leaf, members = [sample.mean(0) if len(sample) else np.zeros(max(sample.shape[1], 1))], [range(0)], [-1], [np.arange(len(sample))]
    node = leaves = 0
    while node < len(centres):
        own = sample[members[node]]
        distinct = np.unique(own, axis=0) if len(own) > leaf_sample else own[:0]
        if len(distinct) < 2 * branches:
            leaf[node], leaves = leaves, leaves + 1
        else:
            middle = distinct[rng.choice(len(distinct), branches, replace=False)]
            for _ in range(rounds):
                nearest = (own @ middle.T).argmax(1)
                sums = np.zeros_like(middle)
                np.add.at(sums, nearest, own)
                middle = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _unit(sums), middle)
            nearest = (own @ middle.T).argmax(1)
            children[node] = range(len(centres), len(centres) + branches)
            for b in range(branches):
                centres.append(middle[b])
                children.append(range(0))
                leaf.append(-1)
                members.append(members[node][nearest == b])
        members[node] = None
        node += 1
    return Tree(np.array(centres), children, np.array(leaf))


def _best(query_ids: np.ndarray, wanted: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest of each query: query ids, vector ids and cosines, ties to smaller ids.

    A fast product preselects; the score itself is summed vector by vector, so that equal
    vectors score the same wherever they lie.
    """
    wanted, vectors = same_width(wanted, vectors)
    lengths, own_lengths = np.sqrt((vectors * vectors).sum(1)), np.sqrt((wanted * wanted).sum(1))
    near = (wanted / own_lengths[:, None]) @ (vectors / lengths[:, None]).T
    near[query_ids[:, None] == ids] = -np.inf
    last = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(wanted), -2.0)
    row, column = np.nonzero(near >= np.maximum(last, -2.0)[:, None] - 1e-12)
    score = np.concatenate([np.zeros(0), *(
        (wanted[row[i : i + 65536]] * vectors[column[i : i + 65536]]).sum(1) for i in range(0, len(row), 65536)
    )]) / (own_lengths[row] * lengths[column])
    return _first(query_ids[row], ids[column], score, k)


def _first(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort([vec, -score, query])
    query = query[order]
    start = np.searchsorted(query, query)
    kept = order[np.arange(len(query)) - start < k]
    return query[np.arange(len(query)) - start < k], vec[kept], score[kept]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97, leaf_rows: int = 256,
    sample_rows: int = 20_000, calibration_rows: int = 200,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest vectors found for each query by cosine.

    Ties go to the smaller ``vec_id``; a row is no candidate for a query with its own id.  Vectors
    that are NULL, all zero, or hold a NULL or non-finite component take no part; shorter ones
    count as filled up with zeros.  ``sample_rows`` bounds what the tree is grown on and
    ``calibration_rows`` the brute-force queries that set the number of leaf visits.
    """
    spark = embeddings.sparkSession
    rows, queries = usable(embeddings, allow_zero=False), usable(queries, allow_zero=False)
    mix = F.xxhash64("vec_id")
    total = rows.count()
    # Only about twice the sample is sorted, so no task gets its full size from every partition.
    share = int(min(1.0, 2 * sample_rows / max(total, 1)) * (1 << 40)) + 1
    sample = rows.where(F.pmod(mix, F.lit(1 << 40)) < share).orderBy(mix, "vec_id").limit(sample_rows).toArrow()
    tree = grow(matrix(sample["embedding"].combine_chunks()), leaf_rows * min(1.0, sample_rows / max(total, 1)))
    leaves = int(tree.leaf.max()) + 1

    def to_leaf(vectors):
        return np.arange(len(vectors)), tree.leaves(vectors)

    index = written_table(spark, packed(rows, to_leaf, 4096), "neighbour-index")
    sizes = np.zeros(leaves, np.int64)
    for leaf, held in index.groupBy("key").agg(F.sum(F.octet_length("ids") / 8).cast("long")).collect():
        sizes[leaf] = held

    tests = queries.orderBy(mix, "vec_id").limit(calibration_rows).toArrow()
    test_ids, test_vectors = tests["vec_id"].to_numpy(), matrix(tests["embedding"].combine_chunks())

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                query, _, score = _best(test_ids, test_vectors.astype(np.float64), *unpacked(batch["ids"][i], batch["matrix"][i]), k)
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(np.full(len(query), batch["key"][i].as_py())), pa.array(score)], ["query_id", "vec_id", "score"])

    visits = leaves
    if len(test_ids):
        order = dict(zip(test_ids.tolist(), tree.visits(test_vectors, leaves, sizes, 0)))
        true = _ranked(index.mapInArrow(compare_all, FOUND), k).collect()  # here vec_id is the leaf
        met = np.sort([order[r.query_id].index(r.vec_id) + 1 for r in true])
        visits = int(met[int(np.ceil(recall * len(met))) - 1]) if len(met) else leaves

    def to_visits(vectors):
        order = tree.visits(vectors, visits, sizes, k + 1)
        return np.repeat(np.arange(len(order)), [len(o) for o in order]), np.array([leaf for o in order for leaf in o], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_best(*unpacked(batch["query_ids"][i], batch["query_matrix"][i]), *unpacked(batch["ids"][i], batch["matrix"][i]), k) for i in range(batch.num_rows)]
            if found:
                best = _first(*(np.concatenate(c) for c in zip(*found)), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["query_id", "vec_id", "score"])

    asked = packed(queries, to_visits, 1024).select("key", F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))
    return _ranked(index.join(asked, "key").drop("key").mapInArrow(search, FOUND), k)
