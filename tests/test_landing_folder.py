"""Files of a landing folder are taken in once each, whatever happens between runs."""

import pytest

from shoplens.schemas import LANDING_HEADER, ORDERS
from shoplens.sources.landing_folder import LandingFolder


def row(number, amount, status="Shipped"):
    return f"{number},2024-01-01,2024-01-05,{status},7,{amount},PayPal"


def amounts(landing):
    return {r.orderNumber: r.totalAmount for r in landing.current_orders.collect()}


def test_files_arrive_over_several_runs_in_any_order(spark, tmp_path, monkeypatch):
    # Made-up files, one with a line that repeats, one with only a header, one with Windows line ends.
    folder = tmp_path / "in +%20 é"
    (folder / "dt=1").mkdir(parents=True)
    feed = spark.createDataFrame([(1, None, None, None, None, 0.5, None, None), (2, None, None, None, None, 0.25, None, None)], ORDERS)
    landing = LandingFolder(spark, str(folder), str(tmp_path / "tables"))
    assert landing.ingest(feed).collect() == [] and amounts(landing) == {1: 0.5, 2: 0.25}

    (folder / "dt=1" / "b.csv").write_text("\n".join([LANDING_HEADER, row(1, 10), row(1, 11), row(1, 11), "", row(3, "N/A"), row(4, 4)]) + "\n")
    (folder / "dt=1" / "header.csv").write_text(LANDING_HEADER)
    (folder / "dt=1" / "summary.txt").write_text(row(9, 9))
    want = {("dt=1/b.csv", 5, 4, 1), ("dt=1/header.csv", 0, 0, 0)}
    assert set(map(tuple, landing.ingest(feed).collect())) == want
    assert amounts(landing) == {1: 11.0, 2: 0.25, 4: 4.0}

    # A run that dies before its files are in the ledger counts for nothing.
    (folder / "a +%20.csv").write_text("\r\n".join([LANDING_HEADER, row(1, 99), row(5, 5)]) + "\r\n", newline="")
    with monkeypatch.context() as cut:
        cut.setattr(type(feed), "groupBy", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            landing.ingest(feed)
    assert amounts(landing) == {1: 11.0, 2: 0.25, 4: 4.0} and landing.ledger.count() == 2

    want.add(("a +%20.csv", 2, 2, 0))
    for _ in range(2):  # the second run finds nothing new
        assert set(map(tuple, landing.ingest(feed).collect())) == want
        assert amounts(landing) == {1: 11.0, 2: 0.25, 4: 4.0, 5: 5.0}  # the greater path wins, though it came first
    assert [(r.file_path, r.line, r.reason) for r in landing.rejected.collect()] == [("dt=1/b.csv", row(3, "N/A"), "totalAmount is not a decimal number")]


def test_lines_of_a_split_file_keep_their_order(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "big.csv").write_text("".join(row(i % 50, i) + "\n" for i in range(20_000)))
    feed = spark.createDataFrame([], ORDERS)
    landing = LandingFolder(spark, str(tmp_path / "in"), str(tmp_path / "tables"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        assert landing.ingest(feed).first().valid_lines == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert amounts(landing) == {i % 50: float(i) for i in range(19_950, 20_000)}
