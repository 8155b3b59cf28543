"""Graph, streaming, compaction, landing-file, sketch and model jobs against brute-force answers."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from shoplens.operators import orders as ords
from shoplens.operators.graph import connected_components, customer_duplicate_groups
from shoplens.operators.lines import approx_top_products
from shoplens.schemas import CUSTOMERS, LANDING_HEADER, ORDER_LINES
from shoplens.sources.files import compact_csv_parts
from shoplens.sources.landing import parse_landed_orders, read_landing_lines
from shoplens.sources.tables import read_table
from shoplens.streaming import orders as stream
from tests.compare import assert_same_rows
from shoplens.plans.sql import reference_sql

SQL = reference_sql()
T0 = dt.datetime(2024, 1, 1)


def brute_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        find(node)
        by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_follow_long_chains_and_hot_keys(spark):
    rng = random.Random(5)
    pairs = [(i, f"chain{i}") for i in range(1, 40)] + [(i + 1, f"chain{i}") for i in range(1, 40)]
    pairs += [(n, "hot") for n in range(100, 400)]
    pairs += [(rng.randrange(1000, 1200), f"r{rng.randrange(60)}") for _ in range(150)]
    df = spark.createDataFrame(pairs, "node long, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == brute_components(pairs)


def test_duplicate_customers_link_through_name_city_and_phone(spark):
    # Made-up firms: 1~2 by name and city, 2~3 by phone, 4 alone, 5~6 by phone despite extensions.
    rows = [
        (1, "Acme  Trading", "(555) 100-2000", "Oslo"),
        (2, "ACME TRADING", "+1-555-999-0000", "Oslo"),
        (3, "Other Name", "555.999.0000", "Rome"),
        (4, "Acme Trading", "123", "Paris"),
        (5, "Five", "0044 20 7946 0958 ext. 12", None),
        (6, "Six", "44-20-7946-0958x9", None),
        (6, "Six", "44-20-7946-0958x9", None),
    ]
    full = [(n, name, None, None, phone, None, city, None, None, None, None) for n, name, phone, city in rows]
    got = {r.customerNumber: (r.group_id, r.group_size) for r in customer_duplicate_groups(spark.createDataFrame(full, CUSTOMERS)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 6: (5, 2)}


def _write_feed(spark, folder, out):
    feed = read_table(spark, folder, "shop_orders").withColumn("arrival", F.date_format("ingestedAt", "yyyyQ"))
    feed.repartition("arrival").write.partitionBy("arrival").parquet(out)
    return sorted(os.listdir(out))


def test_stream_daily_revenue_ignores_late_rows(spark, sf001, tmp_path):
    staged = str(tmp_path / "feed")
    _write_feed(spark, sf001, staged)
    got = stream.daily_revenue(spark, staged, str(tmp_path / "work"), files_per_batch=3)
    assert_same_rows(got, sf001, SQL["streaming_daily_revenue"])


def test_compaction_reads_only_part_files(spark, tmp_path):
    src = tmp_path / "src" / "dt=2024-01-01"
    src.mkdir(parents=True)
    (src / "part-0.csv").write_text(f"{LANDING_HEADER}\n1,a\n\n1,a\n", encoding="utf-8")
    (src / "part-1.csv").write_text("", encoding="utf-8")
    (src / "part-2.csv").write_text(f'{LANDING_HEADER}\n#2, "q" ,x \n', encoding="utf-8")
    (src / "summary-0.txt").write_text("not,data\n", encoding="utf-8")
    got = compact_csv_parts(spark, str(tmp_path / "src"), str(tmp_path / "dst"), files=2, header=LANDING_HEADER)
    assert sorted(r.line for r in got.collect()) == sorted(["1,a", "1,a", '#2, "q" ,x '])
    assert len([f for f in os.listdir(tmp_path / "dst") if f.endswith(".csv")]) == 2
    with pytest.raises(ValueError):
        compact_csv_parts(spark, str(tmp_path / "src"), str(tmp_path / "src" / "out"))


def test_landing_files_are_read_as_numbered_lines(spark, tmp_path):
    folder = tmp_path / "landing" / "dt=2024-03-07"
    folder.mkdir(parents=True)
    # Made-up landed rows: valid, quoted and padded, day-first date, N/A amount, short, '#' number.
    text = "\n".join([
        LANDING_HEADER,
        "10,2024-03-01,2024-03-05,Pending,1,10.50,PayPal",
        '11,2024-03-01,2024-03-05,"Shipped",2,20.00, Credit Card ',
        "12,01/03/2024,2024-03-05,Pending,1,10.50,PayPal",
        "13,2024-03-01,2024-03-05,Pending,1,N/A,PayPal",
        "14,2024-03-01,2024-03-05,Pending,1",
        "#15,2024-03-01,2024-03-05,Pending,1,1.00,PayPal",
        "16,2024-02-30,2024-03-05,Pending,1,1.00,PayPal",
        "",
    ]) + "\n"
    (folder / "part-000.csv").write_text(text, encoding="utf-8")
    lines = read_landing_lines(spark, str(tmp_path / "landing"))
    assert lines.where("line_number = 1").first().file_path == "dt=2024-03-07/part-000.csv"
    parsed = {r.line_number: r for r in parse_landed_orders(lines).collect()}
    assert parsed[2].reason is None and parsed[2].totalAmount == 10.5
    assert parsed[3].reason is None and parsed[3].status == "Shipped" and parsed[3].paymentMethod == "Credit Card"
    assert all(parsed[i].reason is not None for i in (4, 5, 6, 7, 8))
    assert 9 not in parsed


def test_heavy_hitters_and_quantiles_within_bounds(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    coded = lines.where("productCode IS NOT NULL")
    n = coded.count()
    exact = {r.productCode: r["count"] for r in coded.groupBy("productCode").count().collect()}
    got = {r.productCode: r.line_count for r in approx_top_products(lines).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)
    orders = read_table(spark, sf001, "shop_orders")
    amounts = sorted(r.totalAmount for r in ords.current_order_records(orders).collect() if r.totalAmount is not None)
    for row in ords.order_amount_quantiles(orders).collect():
        below = sum(1 for a in amounts if a <= row.amount)
        above = sum(1 for a in amounts if a >= row.amount)
        assert below >= (row.p - 0.01) * len(amounts) and above >= (1 - row.p - 0.01) * len(amounts)
