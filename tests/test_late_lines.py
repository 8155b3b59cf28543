"""Orders without lines are reported once, when both feeds have passed their deadline."""

import datetime as dt

import pytest

from shoplens.schemas import ORDER_LINES, ORDERS
from shoplens.streaming.late_lines import late_order_lines, start_late_lines_stream

T0 = dt.datetime(2024, 1, 1)


def at(day, micros=0):
    return T0 + dt.timedelta(days=day, microseconds=micros)


def append(spark, path, schema, rows):
    spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(str(path))


def order(number, day, amount=1.0, micros=0):
    return number, None, None, "Pending", number % 7, amount, None, at(day, micros)


def line(number, day, micros=0):
    return number, 1, "P", 1, 1.0, at(day, micros)


@pytest.mark.parametrize("at_once", [True, False])
def test_each_order_is_reported_once(spark, tmp_path, at_once):
    # Made-up feeds.  1 never has lines, 2 in time, 3 too late, 4 before the order, 5 at the deadline itself,
    # 6 just after it, 7 isn't due yet; 1 and 3 have newer versions, and 1 is repeated.
    orders = [
        [order(1, 0), order(1, 0), order(2, 0), order(3, 1), order(5, 2), order(6, 2)],
        [order(1, 3, 9.0), order(4, 10), order(3, 11, 8.0)],
        [order(1, 30, 7.0), order(7, 30), order(8, 31)],
    ]
    lines = [[line(4, 0), line(2, 5), line(99, 6)], [line(3, 8, 1), line(5, 9), line(6, 9, 1)], [line(99, 40)]]
    if at_once:
        orders, lines = [sum(orders, [])], [sum(lines, [])]
    for part, more in zip(orders, lines):
        append(spark, tmp_path / "orders", ORDERS, part)
        append(spark, tmp_path / "lines", ORDER_LINES, more)
        got = late_order_lines(spark, str(tmp_path / "orders"), str(tmp_path / "lines"), str(tmp_path / "work"))
    want = {(1, at(0), 1, 1.0), (3, at(1), 3, 1.0), (6, at(2), 6, 1.0)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == 3 and {(n, t.replace(tzinfo=None), c, a) for n, t, c, a in rows} == want
    append(spark, tmp_path / "orders", ORDERS, [order(9, 41)])
    assert late_order_lines(spark, str(tmp_path / "orders"), str(tmp_path / "lines"), str(tmp_path / "work")).count() == 5  # now 7 and 8


def test_nothing_is_due_without_lines(spark, tmp_path):
    append(spark, tmp_path / "orders", ORDERS, [order(1, 0), order(2, 100)])
    spark.createDataFrame([], ORDER_LINES).write.parquet(str(tmp_path / "lines"))
    assert late_order_lines(spark, str(tmp_path / "orders"), str(tmp_path / "lines"), str(tmp_path / "work")).collect() == []


def test_lines_are_kept_in_files_not_in_the_memory_of_the_stream(spark, tmp_path):
    append(spark, tmp_path / "orders", ORDERS, [order(n, 0) for n in range(20)] + [order(99, 30)])
    append(spark, tmp_path / "lines", ORDER_LINES, [line(n, 1) for n in range(0, 20, 2)] + [line(98, 30)])
    query = start_late_lines_stream(spark, str(tmp_path / "orders"), str(tmp_path / "lines"), str(tmp_path / "work"))
    query.awaitTermination()
    assert not any(p.stateOperators for p in query.recentProgress)
    got = late_order_lines(spark, str(tmp_path / "orders"), str(tmp_path / "lines"), str(tmp_path / "work"))
    assert sorted(r.orderNumber for r in got.collect()) == list(range(1, 20, 2))
