"""Helpers that turn Arrow batches of texts into flat arrays of bytes."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
BATCH_BYTES = 3_500_000


def in_small_batches(documents: DataFrame) -> DataFrame:
    """``documents``, once their session hands rows to Python in batches of ``BATCH_BYTES``.

    Texts differ in length by orders of magnitude, so a batch of a set number of rows can take
    any amount of memory, in the executor and in its Python workers.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return documents


def release_memory() -> None:
    """Hand freed memory back to the system, as Python workers live on between tasks and stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into runs of rows holding about ``size`` bytes of text.

    This bounds the memory that per-byte arrays take; a single longer text is a run of its own.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            release_memory()
            start = stop


def byte_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (with the end of the last).

    A NULL text counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def whole_word_pieces(text: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """``text`` in pieces of about ``size`` bytes that end at a space, so that no word is cut."""
    start = 0
    while len(text) - start > size:
        stop = text.find(b" ", start + size) + 1
        if not stop:
            break
        yield text[start:stop]
        start = stop
    yield text[start:]
