"""Vectors in packed blocks: one row holds the ids and the matrix of many vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "key long, ids binary, matrix binary"


def usable(embeddings: DataFrame, allow_zero: bool = True) -> DataFrame:
    """``vec_id, embedding`` of rows with an id and a vector of finite numbers (and, if asked, not all zero)."""
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return rows if allow_zero else rows.where(F.exists("embedding", lambda x: x != 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float32)
    if len(sizes) and (sizes == sizes[0]).all():
        return flat.reshape(len(sizes), -1)
    rows = np.zeros((len(sizes), sizes.max(initial=0)), np.float32)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = flat
    return rows


def packed(rows: DataFrame, keys: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], block_rows: int) -> DataFrame:
    """``key, ids, matrix`` blocks of at most ``block_rows`` vectors with the same key.

    ``keys(vectors)`` gives row numbers and keys; a row may have several keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch["vec_id"].to_numpy(), matrix(batch["embedding"])
            row, key = keys(vectors)
            order = np.argsort(key, kind="stable")
            row, key = row[order], key[order]
            cuts = np.flatnonzero(np.diff(key, prepend=-1)).tolist()
            found = []
            for low, high in zip(cuts, [*cuts[1:], len(key)]):
                for at in range(low, high, block_rows):
                    some = row[at : min(at + block_rows, high)]
                    found.append((int(key[low]), ids[some].tobytes(), vectors[some].tobytes()))
            if found:
                key, ids, vectors = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(ids, pa.binary()), pa.array(vectors, pa.binary())], ["key", "ids", "matrix"])

    return rows.mapInArrow(run, BLOCK)


def unpacked(ids: pa.Scalar, vectors: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids.as_py(), np.int64)
    return ids, np.frombuffer(vectors.as_py(), np.float32).reshape(len(ids), -1).astype(np.float64)


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m for m in (a, b))
