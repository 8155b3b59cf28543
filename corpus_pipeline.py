"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and writes what it keeps, so a
stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import toxicity
from shoplens.llm.packing import pack_documents
from shoplens.llm.queries import table, tokenizer_file
from shoplens.llm.repeats import without_repeats
from shoplens.llm.simhash import one_of_each_group
from shoplens.session import written_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model trained on the labels finds toxic."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels").where(~toxicity.held_out()))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of over 50 words that occur again out of the texts; ``n_chars`` follows."""
    return without_repeats(docs, length=51, order=5, words=True).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir`` and return the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written_table(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
