"""Clusters around centroids, each vector's nearest one found by Orchard's search.

For every centroid, all others are listed by their distance from it.  A search stands at
some centroid and walks down its list; on meeting a closer centroid it jumps to that one's
list.  A centroid more than twice as far from the current one as the vector is can't be
closer, nor can any after it on the list, so there the search ends.  All vectors of a batch
take their steps together.

Each round reads the vectors anew and sends on sums per centroid alone.  All arithmetic is on
whole numbers, so results don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import written_table

LIMIT = 1 << 26  # squared distances over up to 128 components then fit into 64 bits, four times over
LARGEST = (1 << 63) - 1


def whole_numbers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of ``floor(scale * x)``."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.clip(np.floor(flat * float(scale)), -LIMIT, LIMIT).astype(np.int64)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


class Orchard:
    """Centroids with their neighbour lists."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = np.zeros((len(centroids), len(centroids)), np.int64)
        for row, centroid in zip(apart, centroids):
            row[:] = _squared(centroid, centroids)
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, 1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, ties to the smaller, and the squared distance."""
        count = len(vectors)
        at, best = np.zeros(count, np.int64), _squared(vectors, self.centroids[0])
        visited = np.zeros((count, len(self.centroids)), bool)
        visited[:, 0] = True
        place = np.zeros(count, np.int64)
        walking = np.arange(count)
        while len(walking):
            walking = walking[place[walking] < len(self.centroids)]
            walking = walking[self.apart[at[walking], place[walking]] <= 4 * best[walking]]
            other = self.order[at[walking], place[walking]]
            place[walking] += 1
            new = ~visited[walking, other]
            met, other = walking[new], other[new]
            visited[met, other] = True
            distance = _squared(vectors[met], self.centroids[other])
            closer = (distance < best[met]) | ((distance == best[met]) & (other < at[met]))
            met = met[closer]
            at[met], best[met], place[met] = other[closer], distance[closer], 0
        return at, best


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: str = "2"
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    Vectors with exactly ``width`` components, none NULL or non-finite, take part; a component x
    counts as ``floor(scale * x)``, within ±2**26.  The first centroids are the vectors whose
    ``seed:vec_id`` has the smallest SHA-256, fewer if there are fewer vectors.  Each round moves
    them to the floored means of their vectors; one without vectors stays.  Distances are
    squared, and their sums end at the largest 64-bit number.  Repeated rows all take part; a row without an id is never a first centroid unless
    there are too few others.
    """
    spark = embeddings.sparkSession
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where((F.size("embedding") == width) & whole)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "embedding").limit(clusters).toArrow()
    centroids = whole_numbers(first["embedding"].combine_chunks(), width, scale)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, total, count = Orchard(centroids), np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = whole_numbers(batch["embedding"], width, scale)
            at, _ = search.nearest(vectors)
            order = np.argsort(at)
            present, start = np.unique(at[order], return_index=True)
            total[present] += np.add.reduceat(vectors[order], start)
            count += np.bincount(at, minlength=len(count))
        cluster, component = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(component), pa.array(total.ravel()), pa.array(count[cluster])], ["cluster", "component", "total", "count"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Orchard(centroids)
        for batch in batches:
            at, distance = search.nearest(whole_numbers(batch["embedding"], width, scale))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(at, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    for _ in range(rounds if len(centroids) else 0):
        parts = rows.select("embedding").mapInArrow(sums, "cluster long, component long, total long, count long")
        exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "count")]
        moved = centroids.copy()
        for r in parts.groupBy("cluster", "component").agg(*exact).where("count > 0").collect():
            moved[r.cluster, r.component] = int(r["total"]) // int(r["count"])
        centroids = moved

    assigned = written_table(spark, rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    held = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    everything = sum(int(r.inertia) for r in held)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(r.cluster, min(int(r.inertia), LARGEST), min(everything, LARGEST), digest[r.cluster]) for r in held]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
