"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has one bit per majority vote over the hashes of its word
shingles, so texts that share most shingles differ in few bits.  Fingerprints
within ``max_bits`` of each other are linked, and links chain into components.

Finding the links (pigeonhole): the 64 bits are cut into ``max_bits + 2`` blocks.
Two fingerprints that differ in at most ``max_bits`` bits agree on at least two
whole blocks, so joining on every pair of blocks misses no link.  Candidates are
then compared bit by bit.  A few thousand fingerprints may share a pair of blocks;
they are compared inside one task, which emits a spanning set of links and never
all pairs.  If more share it than ``block_limit``, comparing them all would grow
with the square of their number.  Those meet at midpoints instead: two fingerprints
at distance 4 are both within 2 bits of some third value, so each one is listed
under all values within half the distance, and members of a list are linked.  At
an odd distance one of the two is a bit further from it than the other.
Both ways are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm.texts import in_small_batches, slices
from shoplens.operators.graph import linked_components, splittable
from shoplens.session import written_table

HASH_SEED = 42


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """Majority-vote fingerprint of a text; 0 for a text without words.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(len(words) - words_per_shingle + 1, 1)
    last = ends[min(words_per_shingle, len(words)) - 1 :]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in zip(starts[:count].tolist(), last.tolist())), np.uint64, count
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """Every row of ``documents`` with a ``fingerprint``, a signed 64-bit integer, in place of its ``text``."""
    schema = StructType([f for f in documents.schema if f.name != "text"]).add("fingerprint", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(t, words_per_shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield batch.drop_columns(["text"]).append_column("fingerprint", pa.array(bits.view(np.int64)))

    return in_small_batches(documents).mapInArrow(run, schema)


def _spanning_links(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Link every value of ``left``/``right`` (indexes into ``values``) to the lowest of its component."""
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(values)))
    return np.column_stack([values[moved], values[root[moved]]])


def _close_pairs(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows with equal key (rows sorted by key) whose values differ in few bits."""
    left, right = [], []
    alive, step = np.arange(len(keys)), 1
    while True:
        alive = alive[alive + step < len(keys)]
        alive = alive[keys[alive] == keys[alive + step]]
        if not len(alive):
            break
        near = alive[np.bitwise_count(values[alive] ^ values[alive + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
        step += 1
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _compare_runs(max_bits: int):
    """Links among rows that share a key, for a partition sorted by key."""

    def emit(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        unique, where = np.unique(values, return_inverse=True)
        left, right = _close_pairs(keys, values, max_bits)
        links = _spanning_links(unique, where[left], where[right]).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            values = np.concatenate([values, batch["fingerprint"].to_numpy().view(np.uint64)])
            whole = int(np.argmax(keys == keys[-1])) if len(keys) else 0
            if whole:  # the last key may go on in the next batch
                yield emit(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield emit(keys, values)

    return run


def _midpoint_links(heavy: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints that share a value within half of ``max_bits``.

    At an odd distance a list also holds members one bit further off; these are linked to
    the nearer ones only.
    """
    masks = [0]
    for bits in range(1, (max_bits + 1) // 2 + 1):
        masks += [sum(1 << b for b in chosen) for chosen in combinations(range(64), bits)]
    flips = np.array(masks, np.uint64).view(np.int64)
    inner = np.bitwise_count(flips.view(np.uint64)) <= max_bits // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_values = batch["fingerprint"].to_numpy()
            for at in range(0, len(all_values), 256):
                values = all_values[at : at + 256]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((values[:, None] ^ flips).ravel()), pa.array(np.repeat(values, len(flips))), pa.array(np.tile(inner, len(values)))],
                    ["midpoint", "fingerprint", "inner"],
                )

    listed = heavy.select("fingerprint").mapInArrow(run, "midpoint long, fingerprint long, inner boolean")
    lowest = listed.groupBy("midpoint").agg(F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("b"), F.count(F.lit(1)).alias("held"))
    near = listed.drop("inner").join(lowest.where("held > 1").drop("held"), "midpoint").where("fingerprint <> b")
    return near.select(F.col("fingerprint").alias("a"), "b").distinct()


def fingerprint_links(prints: DataFrame, max_bits: int = 4, block_limit: int = 20_000) -> DataFrame:
    """``a, b`` links that connect all distinct fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds distinct ``fingerprint`` values.  The links span the components;
    a close pair that is connected through others need not appear itself.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    signed = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)])
    keyed = prints.select(F.explode(keys).alias("key"), "fingerprint")
    heavy_keys = written_table(
        prints.sparkSession, keyed.groupBy("key").count().where(F.col("count") > block_limit).select("key"), "simhash-heavy"
    )
    light = keyed.join(heavy_keys, "key", "left_anti").repartition("key").sortWithinPartitions("key")
    links = light.mapInArrow(_compare_runs(max_bits), "a long, b long")
    if heavy_keys.isEmpty():
        return links
    heavy = keyed.join(heavy_keys, "key", "left_semi").select("fingerprint").distinct()
    return links.union(_midpoint_links(heavy, max_bits))


def near_duplicate_components(
    documents: DataFrame, words_per_shingle: int = 4, max_bits: int = 4, block_limit: int = 20_000
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents(doc_id, text)``.

    The component id is the smallest ``doc_id`` that can be reached over links, itself
    included.  Empty, blank and NULL texts have fingerprint 0 and are linked like any
    other.  Repeated rows are kept; a row without a ``doc_id`` joins its fingerprint's
    component.  Other columns are ignored.
    """
    return _with_components(fingerprints(documents.select(F.col("doc_id").cast("long"), "text"), words_per_shingle), max_bits, block_limit)


def _with_components(prints: DataFrame, max_bits: int, block_limit: int = 20_000) -> DataFrame:
    """``doc_id, fingerprint`` and the smallest ``doc_id`` of the component; ids can have any type with an order."""
    spark = prints.sparkSession
    prints = written_table(spark, prints, "simhash")
    first = written_table(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "simhash-distinct")
    links = fingerprint_links(first.select("fingerprint"), max_bits, block_limit)
    linked = linked_components(links).withColumnRenamed("node", "fingerprint")
    grouped = first.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    members = grouped.join(splittable(lowest), "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``documents`` without near duplicates: of each component the row with the smallest ``doc_id`` stays.

    Rows are told apart by a number of their own.  So different texts that share an id all stay,
    and of copies without an id, or under the same one, one stays.
    """
    spark = documents.sparkSession
    rows = documents.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("document"))
    rows = written_table(spark, rows, "simhash-rows")  # stored, as Spark may number rows differently when it reads them again
    doc_id = F.col("document.doc_id")
    place = F.struct(doc_id.isNull().alias("nameless"), doc_id.alias("doc_id"), "row_id").alias("doc_id")
    groups = _with_components(fingerprints(rows.select(place, "document.text"), words_per_shingle), max_bits)
    spare = written_table(spark, groups.where("doc_id <> component_id").select("doc_id.row_id"), "simhash-spare")
    return rows.join(spare, "row_id", "left_anti").select("document.*")
