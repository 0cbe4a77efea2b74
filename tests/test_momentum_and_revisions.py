"""The momentum backtest and the revised report on rows whose results can be worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tests.conftest import data_dir
from tickerlens.operators import momentum
from tickerlens.sources.tables import PRICE_DELIVERIES_SCHEMA, read_table
from tickerlens.streaming import revisions


def test_doubled_closes_change_nothing(spark):
    prices = read_table(spark, data_dir("sf0.01"), "prices")
    found = momentum.momentum_backtest(prices).collect()
    assert found and normalized(momentum.momentum_backtest(prices.withColumn("close", F.col("close") * 2)).collect()) == normalized(found)


def test_winners_are_rounded_up_and_ties_go_to_the_smallest_ticker(spark):
    # Made-up prices: eleven stocks that double in a year, all alike until the last month, in which A and B rise and C to K fall.
    rows = []
    for ticker in "ABCDEFGHIJK":
        last = 3.0 if ticker < "C" else 1.0
        rows += [(ticker, dt.date(2001, 1, 31), 1.0), (ticker, dt.date(2002, 1, 30), 9.0), (ticker, dt.date(2002, 1, 31), 2.0), (ticker, dt.date(2002, 2, 1), last)]
    rows.append(("L", dt.date(2002, 2, 1), 5.0))
    month, = momentum.momentum_backtest(spark.createDataFrame(rows, "ticker string, date date, close double")).collect()
    assert (month.month, month.stocks, month.winners) == (dt.date(2002, 2, 1), 11, 2)
    assert month.winners_return == pytest.approx(0.5) and month.winners_value == pytest.approx(1.5)
    assert month.market_return == pytest.approx((2 * 0.5 - 9 * 0.5) / 11)


def test_corrections_show_from_the_month_end_that_did_not_know_them(spark):
    # Made-up deliveries: a January close corrected in March, and a February close that arrives in March.
    at = lambda *parts: dt.datetime(2018, *parts, tzinfo=dt.timezone.utc)
    bars = [(1, dt.date(2018, 1, 2), 100.0, at(1, 2, 20)), (2, dt.date(2018, 1, 31), 110.0, at(1, 31, 20)), (3, dt.date(2018, 1, 2), 50.0, at(3, 1, 0)),
            (4, dt.date(2018, 2, 28), 120.0, at(3, 5, 20)), (5, dt.date(2018, 3, 1), 130.0, at(3, 1, 20)), (5, dt.date(2018, 3, 1), 130.0, at(3, 1, 20))]
    names = [f.name for f in PRICE_DELIVERIES_SCHEMA]
    rows = [tuple({"delivery_id": i, "ticker": "X", "date": d, "close": c, "received_at": r}.get(n) for n in names) for i, d, c, r in bars]
    stocks = spark.createDataFrame([("X", "A,B"), ("X", "A,B"), ("X", "N/A"), ("X", None), ("Y", "C")], "ticker string, industry string")
    found = revisions.report_revisions(spark.createDataFrame(rows, PRICE_DELIVERIES_SCHEMA), stocks)
    got = [(r.industry, r.month.month, round(r.known_change, 9), round(r.final_change, 9), r.revised_bars) for r in found.orderBy("month").collect()]
    assert got == [("A B", 1, 10.0, 120.0, 1), ("A B", 2, 10.0, 140.0, 2), ("A B", 3, 160.0, 160.0, 0)]
