"""Jobs over the text tables in ``folder``, each running one operator on its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import chat, clusters, divergence, leaks, neighbours, packing, pieces, repeats, simhash, token_files, topk, toxicity, urls
from shoplens.session import fresh_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue rendered once from each participant's seat."""
    return chat.rotate_perspectives(table(spark, folder, "conversations"))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to Parquet and report what the files hold."""
    path = fresh_work_dir(spark, "token-files")
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.token_digest(token_files.read_tokens(spark, path))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all documents, with proof that they decode to the text and match the original library."""
    documents = table(spark, folder, "documents")
    return pieces.encode_pieces(documents, tokenizer_file("piece_bpe_32k.model"))


def exact_top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return topk.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    found = simhash.near_duplicate_components(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending spans of every document."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again."""
    return repeats.repeat_digest(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and of which items."""
    found = leaks.benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans",
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source lie from those of the other sources and of its language."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster among 40 and its distance from the centroid."""
    return clusters.cluster_vectors(table(spark, folder, "embeddings"))
