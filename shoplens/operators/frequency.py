"""Group counts and top-k rankings with deterministic tie-breaking.

Ties are broken by the group value ascending with NULL last, so a result never
depends on partitioning.  ``orderBy`` followed by ``limit`` plans as a
``TakeOrderedAndProject``: each task keeps its own k best rows, no full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def frequency(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """``column, count`` per distinct value (NULL a group of its own), largest first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_last())
    )


def top_groups(df: DataFrame, column: str, measure: Column, name: str, k: int) -> DataFrame:
    """The k groups of ``column`` with the highest aggregate ``measure``.

    NULL measures rank below every number; ties go to the smaller group value, NULL last.
    """
    return (
        df.groupBy(column)
        .agg(measure.alias(name))
        .orderBy(F.col(name).desc_nulls_last(), F.col(column).asc_nulls_last())
        .limit(k)
    )


def rank_within(df: DataFrame, group: str, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """Keep rows ranked 1..k within each ``group`` by ``order`` (a total order).

    Planned with a partial per-task group limit before the shuffle, so a hot
    group sends at most k rows per task across the network.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
