"""Headered CSV files become typed tables, whatever their column order, line ends or packing."""

import datetime as dt
import gzip

from pyspark.sql import functions as F

from shoplens.operators.quality import column_profile
from shoplens.plans import analytics
from shoplens.schemas import PRODUCTS
from shoplens.session import written_table
from shoplens.sources.csv_tables import import_csv_tables, read_headered_csv


def test_columns_are_matched_by_name_in_every_file(spark, tmp_path):
    # Made-up products with quotes, commas, line breaks, outer spaces, and NULL beside empty text.
    folder = tmp_path / "products"
    (folder / "sub").mkdir(parents=True)
    (folder / "a.csv").write_text('productCode,productName,productCategory,quantityInStock,buyPrice,MSRP\nP1," a ""b"",\r\nc ",,5,1.5,2.5\nP2,"",Books,,10.25,\n', newline="")
    (folder / "b.csv").write_bytes("﻿MSRP,colour,productName,buyPrice,productCode\r\n3.5,red, Ünï ,2,P3\r\n".encode())
    with gzip.open(folder / "sub" / "c.csv.gz", "wt") as packed:
        packed.write('"productCode","buyPrice"\nP4,7\n')
    (folder / "empty.csv").write_text("")
    (folder / "notes.txt").write_text("not,a,table\n")
    (folder / "_hidden.csv").write_text("productCode\nP9\n")
    got = read_headered_csv(spark, str(folder), PRODUCTS).orderBy("productCode").collect()
    assert [tuple(r) for r in got] == [
        ("P1", ' a "b",\r\nc ', None, 5, 1.5, 2.5, None), ("P2", "", "Books", None, 10.25, None, None),
        ("P3", " Ünï ", None, None, 2.0, 3.5, None), ("P4", None, None, None, 7.0, None, None),
    ]


def test_rows_that_do_not_fit_are_set_aside_and_missing_tables_left_out(spark, tmp_path):
    for name, text in {
        "shop_orders": "orderNumber,orderDate,ingestedAt,totalAmount\n1,2024-02-29,2024-03-01T10:00:00.123456Z,5\n2,yesterday,,1\n3,2024-01-01,,2,surplus\n",
        "customers": "customerNumber,customerName\n",
    }.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "x.csv").write_text(text)
    loaded = import_csv_tables(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert list(loaded) == ["customers", "shop_orders"]
    (order,) = loaded["shop_orders"].select("orderNumber", "orderDate", F.unix_micros("ingestedAt")).collect()
    assert tuple(order) == (1, dt.date(2024, 2, 29), 1709287200123456)
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected" / "shop_orders")).collect()
    assert sorted(r.line.strip() for r in rejected) == ["2,yesterday,,1", "3,2024-01-01,,2,surplus"]
    assert analytics.order_totals(spark, str(tmp_path / "out")).count() == 1  # other jobs can read the folder
    profile = {r.column_name: tuple(r)[2:] for r in column_profile(loaded).where("table_name = 'customers'").collect()}
    assert profile["customerNumber"] == (0, 0, 0, None) and profile["customerName"] == (0, 0, 0, 0)
    # A second load replaces the first.
    assert import_csv_tables(spark, str(tmp_path / "in"), str(tmp_path / "out"))["shop_orders"].count() == 1


def test_tasks_that_profile_columns_read_a_set_number_of_rows(spark):
    table = written_table(spark, spark.range(300).select("id", F.lit("x").alias("same")), "profiled")
    profile = column_profile({"numbers": table})
    assert {tuple(r) for r in profile.collect()} == {("numbers", "id", 300, 0, 300, None), ("numbers", "same", 300, 0, 1, 300)}
    assert "REPARTITION_BY_NUM" in profile._jdf.queryExecution().executedPlan().toString()
