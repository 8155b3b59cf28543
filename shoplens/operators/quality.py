"""Data-quality profiles: row counts, NULLs, surplus keys and dangling references."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import spread


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` per table as stored (an empty table gives 0)."""
    return _union_all(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, null_count`` for every column, from one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns]
    return counts.select(F.lit(table_name).alias("table_name"), F.explode(F.array(*pairs)).alias("_p")).select(
        "table_name", "_p.column_name", "_p.null_count"
    )


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union_all([null_counts(df, name) for name, df in tables.items()])


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, row_count, null_count, distinct_count, text_length`` of every column of written tables.

    ``text_length`` is the number of characters in a text column, NULL for others.  Equal values of
    a column are counted together first, so that a very common one is never gathered.  A row makes as
    many values as it has columns, so tasks get a bounded number of rows.
    """
    parts = []
    for name, df in tables.items():
        texts = [f.name for f in df.schema if f.dataType.typeName() == "string"]
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]))
        counts = spread(df).select(values.alias("_v")).groupBy("_v.column_name", "_v.value").agg(F.count(F.lit(1)).alias("rows"))
        found = counts.groupBy("column_name").agg(
            F.sum("rows").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("null_count"),
            F.count("value").alias("distinct_count"), F.sum(F.length("value") * F.col("rows")).alias("characters"),
        )
        columns = df.sparkSession.createDataFrame([(c, c in texts) for c in df.columns], "column_name string, is_text boolean")
        parts.append(columns.join(found, "column_name", "left").na.fill(0).select(
            F.lit(name).alias("table_name"), "column_name", "row_count", "null_count", "distinct_count",
            F.when(F.col("is_text"), F.col("characters")).alias("text_length"),
        ))
    return _union_all(parts)


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows, distinct keys (NULL counting as one value) and surplus rows of one table.

    Keys are reduced per key first (map-side combine), then counted, so the
    distinct count is exact at any size.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(F.sum("_rows").alias("total_rows"), F.count(F.lit(1)).alias("distinct_keys")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.col("distinct_keys").cast("long").alias("distinct_keys"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_keys")).cast("long").alias("duplicates"),
    )


def duplicate_key_check(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    return duplicate_keys(customers, "customerNumber", "customers").unionByName(
        duplicate_keys(shop_orders, "orderNumber", "shop_orders")
    )


def _dangling(rows: DataFrame, key: str, targets: DataFrame, check_name: str) -> DataFrame:
    """Rows whose non-NULL ``key`` matches no target key: row count and distinct key count.

    Rows are first reduced to one row per key with its multiplicity, then
    anti-joined, so a hot key crosses the shuffle once per task.
    """
    per_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    orphans = per_key.join(targets.select(key).distinct(), key, "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("key_count"),
    ).select(F.lit(check_name).alias("check_name"), "row_count", "key_count")


def _null_refs(rows: DataFrame, key: str, check_name: str) -> DataFrame:
    return rows.agg(F.count_if(F.col(key).isNull()).alias("row_count")).select(
        F.lit(check_name).alias("check_name"), "row_count", F.lit(0).cast("long").alias("key_count")
    )


def orphan_key_report(
    customers: DataFrame, products: DataFrame, shop_orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Rows whose references point at nothing, over the tables as stored."""
    return _union_all(
        [
            _dangling(shop_orders, "customerNumber", customers, "order_without_customer"),
            _null_refs(shop_orders, "customerNumber", "order_null_customer"),
            _dangling(order_lines, "orderNumber", shop_orders, "line_without_order"),
            _dangling(order_lines, "productCode", products, "line_without_product"),
            _null_refs(order_lines, "productCode", "line_null_product"),
        ]
    )
