"""Keeping current orders, and summaries of them, up to date from the order feed as a stream.

The feed arrives as Parquet files in a folder.  Each micro-batch only stores its arrivals;
they are folded into the current-orders table once a run, or every so many batches while a
stream runs on.  Summaries are taken from that table.

Restarts.  Stream progress lives in the checkpoint folder; after a failure the last batch may
run again.  It then replaces its own arrivals, and a fold that was cut short is done again from
the last complete version: no row is lost or counted twice however often the stream stops.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.dates import MICROS_PER_DAY, micros_since_day_start, order_month
from shoplens.functions.money import from_cents, sum_cents
from shoplens.operators.exposure import credit_exposure_periods
from shoplens.operators.upsert import fold_arrivals, read_arrivals, store_arrivals
from shoplens.schemas import ORDERS
from shoplens.sources.storage import first_line


def on_time(feed: DataFrame, within_days: int = 31) -> DataFrame:
    """Rows with an order date that reached the feed before orderDate + ``within_days`` (00:00 UTC)."""
    delay = micros_since_day_start(F.col("ingestedAt"), F.col("orderDate"))
    return feed.where(F.col("orderDate").isNotNull() & (delay < F.lit(within_days * MICROS_PER_DAY)))


def start_current_orders_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    row_filter: Callable[[DataFrame], DataFrame] | None = None,
    files_per_batch: int = 1,
    fold_every: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that stores arrivals for the current-orders table in ``table_dir``.

    ``available_now`` processes what has arrived and stops (a scheduled catch-up run, after which
    the caller folds); otherwise the query keeps running on new files.
    """
    feed = spark.readStream.schema(ORDERS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    if row_filter is not None:
        feed = row_filter(feed)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # The checkpoint names the stream: one that starts anew counts its batches from 0 again.
        stream = json.loads(first_line(batch.sparkSession, f"{checkpoint_dir}/metadata"))["id"]
        store_arrivals(batch, table_dir, batch_id, stream)
        if batch_id % fold_every == fold_every - 1:
            fold_arrivals(batch.sparkSession, table_dir)

    writer = feed.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def order_ingest(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1,
    row_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Catch the current-orders table up with the feed files; return the table."""
    table = f"{work_dir}/tables"
    run_to_completion(start_current_orders_stream(
        spark, source_dir, table, f"{work_dir}/checkpoint", row_filter=row_filter, files_per_batch=files_per_batch))
    return fold_arrivals(spark, table)


def orders_by_month(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Orders per month number (years pooled), after catching up with the feed files."""
    current = order_ingest(spark, source_dir, work_dir, files_per_batch)
    months = current.groupBy(order_month(F.col("orderDate")).cast("int").alias("orderMonth"))
    return months.agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("orderMonth").asc_nulls_last())


def daily_revenue(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1, within_days: int = 31) -> DataFrame:
    """Daily count and revenue of current orders among on-time rows, after catching up with the feed files."""
    current = order_ingest(spark, source_dir, work_dir, files_per_batch, lambda feed: on_time(feed, within_days))
    days = current.groupBy("orderDate").agg(F.count(F.lit(1)).alias("order_count"), sum_cents("totalAmount").alias("_cents"))
    return days.select("orderDate", "order_count", from_cents("_cents").alias("revenue")).orderBy("orderDate")


def credit_exposure_alerts(spark: SparkSession, source_dir: str, customers: DataFrame, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Periods in which customers' open orders were above their credit limit, after catching up with the feed files.

    They follow from all rows stored so far, so a restart neither loses nor repeats one.
    """
    table = f"{work_dir}/tables"
    run_to_completion(start_current_orders_stream(spark, source_dir, table, f"{work_dir}/checkpoint", files_per_batch=files_per_batch))
    return credit_exposure_periods(read_arrivals(spark, table), customers)
