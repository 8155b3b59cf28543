"""Daily sales kept up to date in batches, cleaned spellings and masked copies."""

import os
import random
import re

from pyspark.sql import functions as F

from shoplens.operators.cleanup import CATEGORICAL, clean_values, with_clean_values
from shoplens.operators.daily_sales import refresh_daily_sales, sales_by_day
from shoplens.operators.masking import MASKED, number_mask
from shoplens.plans import reports
from shoplens.plans.sql import reference_sql
from shoplens.sources.tables import read_table
from tests.compare import assert_same_rows

SQL = reference_sql()


def test_daily_sales_are_the_same_for_batches_in_any_order(spark, sf001, tmp_path):
    orders, lines, products = (read_table(spark, sf001, t) for t in ("shop_orders", "order_lines", "products"))
    part = lambda rows, i: rows.where(F.pmod(F.xxhash64("ingestedAt"), F.lit(3)) == i)
    table = str(tmp_path / "sales")
    # Lines come before their orders; the first batch is run twice.
    for batch, (o, l) in {0: (2, 0), 1: (0, 1), 2: (1, 2)}.items():
        for _ in range(2 if batch == 0 else 1):
            refresh_daily_sales(spark, table, batch, part(orders, o), part(lines, l), products)
    assert_same_rows(refresh_daily_sales(spark, table, 3, orders.limit(0), lines.limit(0), products), sf001, SQL["daily_sales_refresh"])


def test_a_corrected_order_moves_and_other_days_stay(spark, sf001, tmp_path):
    orders, lines, products = (read_table(spark, sf001, t) for t in ("shop_orders", "order_lines", "products"))
    table = tmp_path / "sales"
    before = {tuple(r) for r in refresh_daily_sales(spark, str(table), 0, orders, lines, products).collect()}
    current = orders.where("orderDate = DATE'2024-01-10'").join(lines.select("orderNumber").distinct(), "orderNumber", "left_semi").limit(1)
    # A made-up correction, dated to a day on which the shop sold nothing.
    moved = current.withColumn("orderDate", F.lit("2031-01-01").cast("date")).withColumn("ingestedAt", F.lit("2031-01-02").cast("timestamp"))
    written = {d: os.stat(table / "daily" / d).st_mtime_ns for d in os.listdir(table / "daily") if d.startswith("orderDate")}
    after = {tuple(r) for r in refresh_daily_sales(spark, str(table), 1, moved, lines.limit(0), products).collect()}
    assert {str(r[0]) for r in before ^ after} == {"2024-01-10", "2031-01-01"}
    changed = {d for d, at in written.items() if os.stat(table / "daily" / d).st_mtime_ns != at}
    assert "orderDate=2024-01-10" in changed and len(changed) <= 2  # an order's earlier versions may lie on another day
    # Moved back, the day that it left has no sales and no row.
    back = current.withColumn("ingestedAt", F.lit("2031-01-03").cast("timestamp"))
    assert {tuple(r) for r in refresh_daily_sales(spark, str(table), 2, back, lines.limit(0), products).collect()} == before


def test_daily_sales_are_not_grouped_by_order(spark, sf001):
    orders, lines, products = (read_table(spark, sf001, t) for t in ("shop_orders", "order_lines", "products"))
    plan = sales_by_day(orders, lines.union(lines), products)._jdf.queryExecution().executedPlan().toString()
    grouped = re.findall(r"HashAggregate\(keys=\[(.*?)\]", plan)
    assert grouped and not any("orderNumber" in keys for keys in grouped)


def test_each_value_gets_one_spelling(spark, sf001, tmp_path):
    assert_same_rows(reports.shop_value_cleanup(spark, sf001, str(tmp_path)), sf001, SQL["shop_value_cleanup"])
    again = reports.shop_value_cleanup(spark, str(tmp_path), str(tmp_path / "again"))
    assert again.where("raw_value <> clean_value").count() == 0
    for name in CATEGORICAL:
        before, after = read_table(spark, sf001, name), read_table(spark, str(tmp_path), name)
        assert before.count() == after.count()
        others = [c for c in before.columns if c not in CATEGORICAL[name]]
        assert before.select(*others).exceptAll(after.select(*others)).count() == 0


def test_spelling_with_most_rows_wins(spark):
    # Made-up values: white space of all kinds, a sharp s, a tie, blank text and NULL.
    values = ["Straße"] * 2 + ["STRASSE", " a\t\n b", "A b", "A  B", "A B", "tie", "Tie", " ", None]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v string")
    columns = {"t": ["v"]}
    found = clean_values({"t": table}, columns)
    assert {r.raw_value: r.clean_value for r in found.collect()} == {
        "Straße": "Straße", "STRASSE": "Straße", " a\t\n b": "A B", "A b": "A B", "A  B": "A B", "A B": "A B", "tie": "Tie", "Tie": "Tie", " ": "",
    }
    assert [r.v for r in with_clean_values(table, "t", found, columns).orderBy("k").collect()][-2:] == ["", None]


def test_masks_keep_every_match_and_count(spark, sf001, tmp_path):
    reports.shop_data_masking(spark, sf001, "one", str(tmp_path / "a"))
    plain, masked = ({t: read_table(spark, folder, t) for t in ("customers", "shop_orders")} for folder in (sf001, str(tmp_path / "a")))
    assert not {r.customerNumber for r in plain["customers"].collect()} & {r.customerNumber for r in masked["customers"].collect()}
    for column in MASKED:
        counts = [sorted(r["count"] for r in t["customers"].groupBy(column).count().where(F.col(column).isNotNull()).collect()) for t in (plain, masked)]
        assert counts[0] == counts[1]
        assert plain["customers"].where(F.col(column).isNull()).count() == masked["customers"].where(F.col(column).isNull()).count()
    keep = ["country", "creditLimit", "customerSegment", "city", "state"]
    assert plain["customers"].select(*keep).exceptAll(masked["customers"].select(*keep)).count() == 0
    joined = [t["shop_orders"].join(t["customers"].distinct(), "customerNumber").groupBy("country").agg(F.count("*"), F.sum(F.round(F.col("totalAmount") * 100))) for t in (plain, masked)]
    assert joined[0].exceptAll(joined[1]).count() == 0
    same, other = reports.shop_data_masking(spark, sf001, "one", str(tmp_path / "b")), reports.shop_data_masking(spark, sf001, "two", str(tmp_path / "c"))
    assert same.exceptAll(masked["customers"]).count() == 0
    assert other.select("customerName").intersect(same.where("customerName IS NOT NULL").select("customerName")).count() == 0


def test_number_masks_differ_for_all_numbers(spark):
    rng = random.Random(1)
    numbers = sorted({0, -1, 1, 2**63 - 1, -(2**63), *range(500), *(rng.getrandbits(63) for _ in range(500))})
    frame = spark.createDataFrame([(n,) for n in numbers] + [(None,)], "n long")
    masks = [r.m for r in frame.select(number_mask(F.col("n"), "s", "n").alias("m"), "n").orderBy("n").collect()]
    assert masks[0] is None and len(set(masks)) == len(numbers) + 1
    assert not any(a == b for a, b in zip(masks[1:], numbers))
