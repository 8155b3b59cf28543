"""How sources differ in their use of words, language by language.

A document is split into words by one translate table, which lowers letters and blanks
everything that parts words.  A counter per document gives word frequencies; tasks add them
up by source before anything is shuffled, so the hottest source sends one row per word and task.

The distance of two sources is a sum over all words that their language keeps.  The
vocabulary is split into parts, so that a task holds a small table of sources by words; it
sends on one number per pair of sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import in_small_batches, release_memory, whole_word_pieces
from shoplens.session import written_table

SCALE = 1_000_000_000
PRIOR = 5
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def word_counts(text: str | None) -> Counter[bytes]:
    """Words, runs of ASCII letters and non-ASCII characters with A-Z lowered, and how often they occur."""
    counts: Counter[bytes] = Counter()
    for piece in whole_word_pieces((text or "").encode().translate(_TABLE)):
        counts.update(piece.split())
    return counts


def _term_rows(held_words: int):
    """Occurrences and documents per language, source and word, sent on whenever so many words are held."""

    def rows(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in groups.items():
            for low in range(0, len(uses), 1 << 16):
                words = list(uses)[low : low + (1 << 16)]
                columns = [pa.array([lang] * len(words)), pa.array([source] * len(words)), pa.array(words, pa.binary()).cast(pa.string())]
                columns += [pa.array([c[w] for w in words], pa.int64()) for c in (uses, documents)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "uses", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        held = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                uses, documents = groups[lang, source]
                held -= len(uses)
                found = word_counts(text)
                uses.update(found)
                documents.update(found.keys())
                held += len(uses)
                if held > held_words:
                    yield from rows(groups)
                    groups.clear()
                    held = 0
                    release_memory()
        yield from rows(groups)

    return run


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in ``total`` occurrences of ``terms`` terms, in billionths, exactly."""
    above = (count + PRIOR).cast("decimal(38,0)") * SCALE
    return 1 + F.call_function("div", above, (total + PRIOR * terms).cast("decimal(38,0)")).cast("long")


def _distances(group: pa.Table) -> pa.Table:
    """What the terms of one part of a vocabulary add to the distance of each pair of sources.

    Rows without a term give each source's share of a term that it never uses.
    """
    absent, used = group.filter(pc.field("term").is_null()).sort_by("source"), group.filter(pc.field("term").is_valid())
    sources = absent["source"].combine_chunks()
    terms = used["term"].combine_chunks().dictionary_encode()
    table = np.repeat(absent["share"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    table[pc.index_in(used["source"], sources).to_numpy(), terms.indices.to_numpy()] = used["share"].to_numpy()
    first, second = np.triu_indices(len(sources), 1)
    value = np.concatenate([np.zeros(0, np.int64), *(np.abs(table[i + 1 :] - table[i]).sum(1) for i in range(len(sources)))])
    lang = pa.array([group["lang"][0].as_py()] * len(value), pa.string())
    return pa.table([lang, sources.take(pa.array(first)), sources.take(pa.array(second)), pa.array(value)], ["lang", "source", "item", "value"])


def source_divergence(
    documents: DataFrame, min_documents: int = 30, top_terms: int = 50, held_words: int = 200_000, part_cells: int = 50_000
) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    A language keeps the terms that at least ``min_documents`` of its documents have.  In part
    ``pair``, ``item`` is another source of the language and ``value`` the sum over all kept terms of
    the difference between both sources' shares.  In part ``term``, ``item`` is a term that the source
    uses more than its language does, and ``value`` by how much; the ``top_terms`` highest are
    given.  Shares are in billionths.  NULL in ``lang``, ``source`` or ``text`` counts as empty text.
    Repeated documents count as often as they occur; a source without terms has pairs only.
    """
    spark = documents.sparkSession
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    rows = in_small_batches(documents).select(*text)
    counted = rows.mapInArrow(_term_rows(held_words), "lang string, source string, term string, uses long, documents long")
    counted = written_table(spark, counted.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents")), "source-terms")

    kept = counted.groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents"))
    kept = kept.where(F.col("documents") >= min_documents).drop("documents")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_uses").alias("lang_total"))
    terms = written_table(spark, counted.drop("documents").join(kept, ["lang", "term"]), "kept-terms")
    totals = terms.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    zero = F.lit(0).cast("long")
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = written_table(spark, groups.na.fill(0).withColumn("absent", F.when(F.col("terms") > 0, share(zero, F.col("total"), F.col("terms"))).otherwise(zero)), "sources")

    shares = terms.join(groups, ["lang", "source"]).withColumn("share", share(F.col("uses"), F.col("total"), F.col("terms")))
    parts = (groups.agg(F.sum("terms")).first()[0] or 0) // part_cells + 1
    part = F.pmod(F.xxhash64("term"), F.lit(parts)).alias("part")
    everywhere = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"), F.explode(F.sequence(zero, F.lit(parts - 1).cast("long"))).alias("part"))
    apart = shares.select("lang", "source", "term", "share", part).unionByName(everywhere).groupBy("lang", "part").applyInArrow(_distances, "lang string, source string, item string, value long")
    apart = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("pair")
    pairs = apart.select("lang", both, "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")

    above = F.col("share") - share(F.col("lang_uses"), F.col("lang_total"), F.col("terms"))
    own = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(own)
