"""Landed order CSV files: reading them as numbered lines, parsing and validating rows.

New orders arrive as small CSV files under ``landing/orders/dt=.../``.  A file is
treated as a sequence of numbered text lines so that bad rows can be reported
with their exact position and text instead of being silently dropped by a CSV
reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_iso_date
from shoplens.operators.orders import ORDER_STATUSES, PAYMENT_METHODS
from shoplens.schemas import LANDING_HEADER, ORDER_COLUMNS

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder`` as ``(file_path, line_number, line)`` rows.

    Each file is read whole (landing files are small), split on line ends and
    numbered from 1; files are spread over tasks, and ``file_path`` is relative
    to ``folder``.  A final line end does not start an extra empty line.
    """
    base = folder.rstrip("/")
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .text(base, wholetext=True)
        .select(F.col("_metadata.file_path").alias("_abs"), F.col("value").alias("_text"))
    )
    prefix_len = F.locate(base.split("://")[-1] + "/", F.col("_abs")) + F.lit(len(base.split("://")[-1]) + 1)
    body = F.regexp_replace(F.col("_text"), r"\r?\n$", "")
    return files.select(
        F.substring(F.col("_abs"), prefix_len, F.lit(1 << 30)).alias("file_path"),
        F.posexplode(F.split(body, r"\r?\n", -1)).alias("_pos", "line"),
    ).select("file_path", (F.col("_pos") + 1).cast("int").alias("line_number"), "line")


def data_lines(landing_lines: DataFrame) -> DataFrame:
    """Non-empty, non-header lines of ``.csv`` files (other files are ignored)."""
    return landing_lines.where(
        F.col("file_path").endswith(".csv") & (F.col("line") != F.lit("")) & (F.col("line") != F.lit(LANDING_HEADER))
    )


def order_dates_parsed(landing_lines: DataFrame) -> DataFrame:
    """The order-date text of each landed data line and its value as a date (NULL if invalid)."""
    fields = F.split(F.col("line"), ",", -1)
    text = F.when(F.size(fields) >= 2, F.trim(fields[1]))
    return (
        data_lines(landing_lines)
        .select("file_path", "line_number", text.alias("orderDate_text"))
        .withColumn("orderDate", parse_iso_date(F.col("orderDate_text")))
    )


def _clean(field: Column) -> Column:
    """Trim spaces, then remove one pair of surrounding double quotes."""
    t = F.trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    return F.when(quoted, F.substring(t, F.lit(2), F.length(t) - F.lit(2))).otherwise(t)


def parse_landed_orders(landing_lines: DataFrame) -> DataFrame:
    """Parse data lines into typed order columns plus ``reason`` (NULL when the row is valid).

    Output: file_path, line_number, line, the seven order columns, reason.
    The first failing check names the reason.
    """
    raw = F.split(F.col("line"), ",", -1)
    rows = data_lines(landing_lines).select("file_path", "line_number", "line", raw.alias("_f"))
    f = [_clean(F.col("_f")[i]) for i in range(7)]
    n = F.size(F.col("_f"))
    order_no = F.when(f[0].rlike(INTEGER_TEXT), f[0].try_cast("long"))
    order_date = parse_iso_date(f[1])
    required = parse_iso_date(f[2])
    status = F.when(f[3].isin(list(ORDER_STATUSES)), f[3])
    customer = F.when(f[4].rlike(INTEGER_TEXT), f[4].try_cast("long"))
    amount = F.when(f[5].rlike(DECIMAL_TEXT), f[5].try_cast("double"))
    payment = F.when(f[6].isin(list(PAYMENT_METHODS)), f[6])
    ok7 = n == 7
    reason = (
        F.when(~ok7, F.concat(F.lit("expected 7 fields, found "), n.cast("string")))
        .when(order_no.isNull(), F.lit("orderNumber is not an integer"))
        .when(order_date.isNull(), F.lit("orderDate is not a yyyy-MM-dd date"))
        .when(required.isNull(), F.lit("requiredDate is not a yyyy-MM-dd date"))
        .when(status.isNull(), F.lit("unknown status"))
        .when(customer.isNull(), F.lit("customerNumber is not an integer"))
        .when(amount.isNull(), F.lit("totalAmount is not a decimal number"))
        .when(payment.isNull(), F.lit("unknown paymentMethod"))
    )
    typed = [
        F.when(ok7, c).alias(name)
        for c, name in zip([order_no, order_date, required, status, customer, amount, payment], ORDER_COLUMNS)
    ]
    return rows.select("file_path", "line_number", "line", *typed, reason.alias("reason"))


def latest_landed_orders(parsed: DataFrame) -> DataFrame:
    """Valid landed rows, one per orderNumber: the greatest file_path, then line_number, wins."""
    w = Window.partitionBy("orderNumber").orderBy(F.col("file_path").desc(), F.col("line_number").desc())
    return (
        parsed.where(F.col("reason").isNull())
        .withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select(*ORDER_COLUMNS)
    )


def infer_csv_columns(landing_lines: DataFrame) -> DataFrame:
    """Name, type and number of filled fields of every column, file by file.

    A file's first line names its columns.  The type is the narrowest of bigint, double
    and date that all filled fields fit, else string.
    """
    lines = landing_lines.where(F.col("file_path").endswith(".csv"))
    first = lines.groupBy("file_path").agg(F.min_by("line", "line_number").alias("_header"))
    columns = first.select("file_path", F.posexplode(F.split("_header", ",", -1)).alias("_at", "_name"))
    data = lines.join(first, "file_path").where((F.col("line") != "") & (F.col("line") != F.col("_header")))
    fields = data.select("file_path", F.posexplode(F.split("line", ",", -1)).alias("_at", "_raw"))
    text = F.col("_text")
    seen = fields.select("file_path", "_at", _clean(F.col("_raw")).alias("_text")).where(text != "").groupBy("file_path", "_at").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(text.rlike(INTEGER_TEXT) & text.try_cast("long").isNotNull()).alias("_whole"),
        F.count_if(text.rlike(r"^-?[0-9]+(\.[0-9]+)?$")).alias("_decimal"),
        F.count_if(parse_iso_date(text).isNotNull()).alias("_days"),
    )
    kind = F.when(F.col("_n") == F.col("_whole"), "bigint").when(F.col("_n") == F.col("_decimal"), "double").when(F.col("_n") == F.col("_days"), "date")
    return columns.join(seen, ["file_path", "_at"], "left").select(
        "file_path", (F.col("_at") + 1).alias("position"), _clean(F.col("_name")).alias("column_name"),
        F.coalesce(kind, F.lit("string")).alias("inferred_type"), F.coalesce("_n", F.lit(0)).alias("value_count"),
    )
