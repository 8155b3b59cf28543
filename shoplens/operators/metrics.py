"""Reshaping results into metric rows and uniform report rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metric_rows(one_row: DataFrame, metrics: Sequence[tuple[str, str | Column]]) -> DataFrame:
    """Turn named values of a one-row DataFrame into ``(Metric STRING, Value DOUBLE)`` rows.

    Every value is cast to double so integer counts and money share one column.
    """
    pairs = [
        F.struct(F.lit(label).alias("Metric"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("Value"))
        for label, c in metrics
    ]
    return one_row.select(F.explode(F.array(*pairs)).alias("_m")).select("_m.Metric", "_m.Value")


def report_rows(df: DataFrame, report: str, key_columns: Sequence[str], measure_columns: Sequence[str] | None = None) -> DataFrame:
    """Restate a result as ``(report, key, measure, value)`` rows.

    ``key`` joins the key columns' text with '|' (a NULL part as empty text);
    it is NULL without key columns or when a single key value is NULL.  One row
    per result row and measure column, the value cast to double.
    """
    measures = list(measure_columns) if measure_columns is not None else [c for c in df.columns if c not in key_columns]
    if not key_columns:
        key = F.lit(None).cast("string")
    elif len(key_columns) == 1:
        key = F.col(key_columns[0]).cast("string")
    else:
        key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_columns])
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    return df.select(F.lit(report).alias("report"), key.alias("key"), F.explode(F.array(*pairs)).alias("_m")).select(
        "report", "key", "_m.measure", "_m.value"
    )
