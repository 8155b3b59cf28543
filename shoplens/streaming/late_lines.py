"""Orders that still have no lines some days after they arrived, from the order and line feeds as streams.

One stream reads both feeds.  Every batch stores the few columns that matter here of what came, and
then judges the orders whose deadline both feeds have passed with it: later rows can't change those,
and no other batch judges them, so each order is reported once.

Lines may arrive any time before their order, and newer versions any time after it, so all that came
is kept.  It lies in files that are joined when orders are due, not in the memory of the stream's
tasks.  ``ahead_days`` tells how long before its order a line counts, for shops that number orders anew.

A batch that runs again after a failure replaces what it stored and reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.schemas import ORDER_LINES, ORDERS
from shoplens.sources.storage import finished_folders
from shoplens.streaming.orders import run_to_completion

REPORT = "orderNumber long, first_seen timestamp, customerNumber long, totalAmount double"
_SEEN = f"{REPORT}, line_seen timestamp"


def _stored(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """What all batches, or those with a number below ``before``, have stored in ``folder``."""
    stored = [name for name in finished_folders(spark, folder, "n=*") if before is None or int(name[2:]) < before]
    if not stored:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{name}" for name in stored])


def _passed(seen: DataFrame) -> Column:
    """The time that both feeds have reached, null if one of them is empty."""
    orders, lines = seen.agg(F.unix_micros(F.max("first_seen")), F.unix_micros(F.max("line_seen"))).first()
    return F.timestamp_micros(F.lit(None if orders is None or lines is None else min(orders, lines)).cast("long"))


def _without_lines(seen: DataFrame, due: DataFrame, days: int, ahead_days: int | None) -> DataFrame:
    """First versions of orders among the ``due`` rows that have no line in time in ``seen``."""
    first = F.min("first_seen").over(Window.partitionBy("orderNumber"))
    in_time = F.col("line_seen") <= F.col("first") + F.expr(f"INTERVAL {int(days) * 24} HOURS")
    if ahead_days is not None:
        in_time &= F.col("line_seen") >= F.col("first") - F.expr(f"INTERVAL {int(ahead_days) * 24} HOURS")
    rows = seen.join(due.select("orderNumber"), "orderNumber", "left_semi").withColumn("first", first)
    orders = rows.groupBy("orderNumber").agg(
        F.min("first_seen").alias("first_seen"), F.min_by("customerNumber", "first_seen").alias("customerNumber"),
        F.min_by("totalAmount", "first_seen").alias("totalAmount"), F.count_if(in_time).alias("lines"),
    )
    return orders.where("lines = 0").drop("lines")


def start_late_lines_stream(
    spark: SparkSession, orders_dir: str, lines_dir: str, work_dir: str, days: int = 7, ahead_days: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that stores new reports below ``work_dir``; both feeds are folders of Parquet files.

    ``days`` stays the same for a ``work_dir``.
    """
    orders = spark.readStream.schema(ORDERS).parquet(orders_dir)
    orders = orders.select("orderNumber", F.col("ingestedAt").alias("first_seen"), "customerNumber", "totalAmount")
    lines = spark.readStream.schema(ORDER_LINES).parquet(lines_dir).select("orderNumber", F.col("ingestedAt").alias("line_seen"))

    def report(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{work_dir}/seen/n={number}")
        seen = _stored(session, f"{work_dir}/seen", _SEEN, number + 1)
        before, now = _passed(_stored(session, f"{work_dir}/seen", _SEEN, number)), _passed(seen)
        deadline = F.col("first_seen") + F.expr(f"INTERVAL {int(days) * 24} HOURS")
        newly_due = (deadline < now) & (before.isNull() | (deadline >= before))
        new = _without_lines(seen, seen.where(newly_due), days, ahead_days).where(newly_due)
        new.write.mode("overwrite").parquet(f"{work_dir}/reports/n={number}")

    writer = orders.unionByName(lines, allowMissingColumns=True).writeStream.foreachBatch(report).option("checkpointLocation", f"{work_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def late_order_lines(spark: SparkSession, orders_dir: str, lines_dir: str, work_dir: str, days: int = 7) -> DataFrame:
    """Catch up with both feeds and return all reports so far: ``orderNumber, first_seen, customerNumber, totalAmount``."""
    run_to_completion(start_late_lines_stream(spark, orders_dir, lines_dir, work_dir, days))
    return _stored(spark, f"{work_dir}/reports", REPORT)
