"""One spelling for values that differ only in case or stray white space."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = {"customers": ("customerSegment", "country"), "products": ("productCategory",), "shop_orders": ("status", "paymentMethod")}


def clean_values(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = CATEGORICAL) -> DataFrame:
    """``table_name, column_name, raw_value, clean_value, row_count`` of every distinct value in ``columns``.

    Outer white space goes and inner runs become one space.  Of the spellings that are then equal in
    upper case, the one on most rows stands for all, ties going to the smaller text.
    """
    counts = reduce(DataFrame.unionByName, [
        tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "row_count")
        for table, names in columns.items() for column in names
    ])
    # From here on there is one row per distinct value.
    spelling = F.regexp_replace(F.regexp_replace("raw_value", r"[ \t\r\n]+", " "), "^ | $", "")
    counts = counts.withColumn("spelling", spelling).withColumn("_key", F.upper("spelling"))
    rows = F.sum("row_count").over(Window.partitionBy("table_name", "column_name", "spelling"))
    same = Window.partitionBy("table_name", "column_name", "_key")
    best = F.min(F.struct((-F.col("_rows")).alias("rows"), "spelling")).over(same)["spelling"]
    return counts.withColumn("_rows", rows).select("table_name", "column_name", "raw_value", best.alias("clean_value"), "row_count")


def with_clean_values(table: DataFrame, name: str, values: DataFrame, columns: Mapping[str, Sequence[str]] = CATEGORICAL) -> DataFrame:
    """``table`` with the clean value of every column that :func:`clean_values` covers; all rows stay."""
    result = table
    for column in columns[name]:
        own = values.where((F.col("table_name") == name) & (F.col("column_name") == column)).select(F.col("raw_value").alias(column), "clean_value")
        result = result.join(own, column, "left").drop(column).withColumnRenamed("clean_value", column)
    return result.select(*table.columns)
