"""Report and export jobs: written outputs, read back, equal their reference SQL."""

import glob
import os

from pyspark.sql import functions as F

from shoplens.plans import reports
from shoplens.plans.sql import reference_sql
from shoplens.schemas import CUSTOMERS
from shoplens.sources import files
from tests.compare import assert_same_rows

SQL = reference_sql()


def test_exploration_report(spark, sf001, scratch):
    df = reports.exploration_report(spark, sf001, scratch)
    assert_same_rows(df, sf001, SQL["exploration_report"])
    written = glob.glob(os.path.join(scratch, "summary", "*.csv"))
    assert len(written) == 1
    with open(written[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "Metric,Value"


def test_analysis_export(spark, sf001, scratch):
    df = reports.analysis_export(spark, sf001, scratch)
    assert_same_rows(df, sf001, SQL["analysis_export"])
    assert sorted(os.listdir(scratch)) == sorted(
        ["summary", "clients_by_segment", "top_countries", "orders_by_status", "orders_by_payment",
         "products_by_category", "revenue_by_product", "q1_top_country_credit", "q2_most_common_status",
         "q3_category_most_stock", "q4_enterprise_percentage", "q5_orders_by_month"]
    )


def test_analysis_export_without_order_lines(spark, sf001, scratch, tmp_path_factory):
    # A folder holding every shop table except the order lines.
    folder = str(tmp_path_factory.mktemp("no-lines"))
    for name in ("customers", "products", "shop_orders"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    df = reports.analysis_export(spark, folder, scratch)
    assert "revenue_by_product" not in os.listdir(scratch)
    metrics = {r.key for r in df.where("report = 'summary'").collect()}
    assert metrics == {"Total Customers", "Total Products", "Total Orders"}


def test_monthly_orders_summary_export(spark, sf001, scratch):
    df = reports.monthly_orders_summary_export(spark, sf001, scratch)
    assert_same_rows(df, sf001, SQL["monthly_orders_summary_export"])
    assert os.listdir(os.path.join(scratch, "orders_by_month"))


def test_country_export_round_trip(spark, sf001, scratch):
    country = spark.read.parquet(os.path.join(sf001, "customers.parquet")).groupBy("country").count() \
        .orderBy(F.desc("count")).first()["country"]
    df = reports.country_customer_export(spark, sf001, country, scratch)
    sql = SQL["country_customer_export"].replace("'USA'", "'" + country.replace("'", "''") + "'")
    assert_same_rows(df, sf001, sql)
    assert len(glob.glob(os.path.join(scratch, "*.csv"))) == 1


def test_country_export_without_match_writes_header_only(spark, sf001, scratch):
    df = reports.country_customer_export(spark, sf001, "United States of America", scratch)
    assert df.count() == 0
    (only,) = glob.glob(os.path.join(scratch, "*.csv"))
    with open(only, encoding="utf-8") as fh:
        assert fh.read().strip() == ",".join(CUSTOMERS.fieldNames())


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up names exercising commas, quotes, padding, NULL against empty, and line breaks.
    rows = [(1, 'a, "b" & c'), (2, "  doubled  spaces "), (3, ""), (4, None), (5, "Straße"), (6, "two\nlines")]
    df = spark.createDataFrame(rows, "k long, v string")
    files.write_csv(df, scratch, header=True, single_file=True)
    back = files.read_csv(spark, scratch, df.schema, header=True).orderBy("k").collect()
    assert [(r.k, r.v) for r in back] == rows


def test_customers_parquet_export(spark, sf001, scratch):
    df = reports.customers_parquet_export(spark, sf001, scratch)
    assert_same_rows(df, sf001, SQL["customers_parquet_export"])
    assert not [d for d in os.listdir(scratch) if "=" in d]


def test_landing_orders_ingest(spark, sf001, scratch):
    df = reports.landing_orders_ingest(spark, sf001, scratch)
    assert_same_rows(df, sf001, SQL["landing_orders_ingest"])
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert quarantine.count() > 0
    assert quarantine.where("reason IS NULL").count() == 0


def test_landing_orders_ingest_rerun_is_stable(spark, sf001, tmp_path):
    first = reports.landing_orders_ingest(spark, sf001, str(tmp_path / "a")).collect()
    second = reports.landing_orders_ingest(spark, sf001, str(tmp_path / "b")).collect()
    assert sorted(first, key=lambda r: r.orderNumber) == sorted(second, key=lambda r: r.orderNumber)
