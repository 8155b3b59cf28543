"""Maintaining a current-orders table: one row per orderNumber, latest arrival wins.

Every batch of arrivals is stored in a folder of its own, named by its source and its number
there, so a batch costs what it holds and storing it again replaces only itself.  Every version
of the table lists the batches it has taken in, and folding merges all others into a new
version: sources may come and go, and a stream may start anew.  A version counts once Spark has
marked it complete and is never changed afterwards, so a job that dies half-way leaves the table
as it was, and the next fold starts over.  "Latest ingestedAt wins" gives the same table whether
the feed arrives in one pass or in many batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.dedup import latest_per_key
from shoplens.operators.orders import order_versions
from shoplens.schemas import ORDERS
from shoplens.sources.storage import finished_folders


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the finished ``n=<number>`` folders below ``folder``, in order."""
    return sorted(int(name.rpartition("n=")[2]) for name in finished_folders(spark, folder, "n=*"))


def store_arrivals(arrivals: DataFrame, table_path: str, batch: int, source: str = "merge") -> None:
    """Store feed rows (eight order columns) as a source's batch; the same number replaces itself."""
    arrivals.select(*ORDERS.fieldNames()).write.mode("overwrite").parquet(f"{table_path}/arrivals/source={source}/n={batch}")


def _store_next(arrivals: DataFrame, table_path: str) -> None:
    stored = _versions(arrivals.sparkSession, f"{table_path}/arrivals/source=merge")
    store_arrivals(arrivals, table_path, max([-1, *stored]) + 1)


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of the table; no rows if there is none yet."""
    versions = _versions(spark, f"{table_path}/current")
    if not versions:
        return spark.createDataFrame([], ORDERS)
    return spark.read.schema(ORDERS).parquet(f"{table_path}/current/n={versions[-1]}")


def read_arrivals(spark: SparkSession, table_path: str) -> DataFrame:
    """All feed rows stored so far; a row that came in two batches is there twice."""
    stored = finished_folders(spark, f"{table_path}/arrivals", "source=*/n=*")
    if not stored:
        return spark.createDataFrame([], ORDERS)
    return spark.read.schema(ORDERS).parquet(*[f"{table_path}/arrivals/{name}" for name in stored])


def fold_arrivals(spark: SparkSession, table_path: str) -> DataFrame:
    """Merge all batches that the table hasn't taken in yet into a new version of it, and return it.

    Older versions stay for their readers.
    """
    version = max([-1, *_versions(spark, f"{table_path}/current")])
    taken = {r.value for r in spark.read.text(f"{table_path}/taken/n={version}").collect()} if version >= 0 else set()
    batches = [name for name in finished_folders(spark, f"{table_path}/arrivals", "source=*/n=*") if name not in taken]
    if batches:
        new = spark.read.schema(ORDERS).parquet(*[f"{table_path}/arrivals/{name}" for name in batches])
        merged = latest_per_key(read_current_table(spark, table_path).unionByName(new), "orderNumber", "ingestedAt")
        names = spark.createDataFrame([(name,) for name in sorted({*taken, *batches})], "value string")
        names.coalesce(1).write.mode("overwrite").text(f"{table_path}/taken/n={version + 1}")
        merged.write.mode("overwrite").parquet(f"{table_path}/current/n={version + 1}")  # complete last, so it counts last
    return read_current_table(spark, table_path)


def merge_into_current(spark: SparkSession, table_path: str, arrivals: DataFrame) -> DataFrame:
    """Store one more batch of feed rows, fold it in and return the table."""
    _store_next(arrivals, table_path)
    return fold_arrivals(spark, table_path)


def merge_into_history(spark: SparkSession, table_path: str, arrivals: DataFrame) -> DataFrame:
    """Store one more batch of feed rows and return the new version history of all orders.

    Late rows can split a period or reopen it, so the history is derived from all stored
    arrivals: batches give the same table in any order.
    """
    _store_next(arrivals, table_path)
    history = order_versions(read_arrivals(spark, table_path))
    version = max([-1, *_versions(spark, f"{table_path}/history")]) + 1
    history.write.mode("overwrite").parquet(f"{table_path}/history/n={version}")
    return spark.read.schema(history.schema).parquet(f"{table_path}/history/n={version}")
