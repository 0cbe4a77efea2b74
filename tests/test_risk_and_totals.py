"""Correlated pairs, unbeaten stocks, the stored cube and the history of bars beyond plain agreement with SQL."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_rows, normalized
from tests.conftest import data_dir
from tickerlens.operators import cube, reference_sql, risk, skyline
from tickerlens.plans import batch
from tickerlens.sources.tables import read_table
from tickerlens.streaming import bar_history as history


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01", "sf0.1"])
def test_correlated_pairs_are_exact_and_nearly_all_found(spark, folder):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in batch.correlated_stocks(spark, data_dir(folder)).collect()}
    exact = {r[:3]: r[3:] for r in duckdb_rows(reference_sql("correlated_stocks"), data_dir(folder))[1]}
    border = {k for k, (_, c) in {**exact, **found}.items() if abs(c - 0.9) < 1e-9}
    assert found.keys() - border <= exact.keys()
    assert len(found.keys() & exact.keys()) >= 0.95 * len(exact)
    assert all(found[k][0] == exact[k][0] and abs(found[k][1] - exact[k][1]) < 1e-9 for k in found.keys() & exact.keys())


def test_signatures_find_pairs_just_above_the_limit(spark):
    # Made-up prices: 150 pairs of stocks that share most of their daily moves, and 300 stocks on their own.
    rng = random.Random(2)
    rows = []
    for i in range(300):
        common = [rng.gauss(0, 0.01) for _ in range(200)]
        for side in ("A", "B") if i < 150 else ("A",):
            price = 100.0
            for day, move in enumerate(common):
                price *= 1 + move + rng.gauss(0, 0.003)
                rows.append((f"{side}{i:03d}", day, price))
    prices = spark.createDataFrame(pd.DataFrame(rows, columns=["ticker", "day", "close"])).select("ticker", F.date_add(F.lit("2010-01-01").cast("date"), F.col("day").cast("int")).alias("date"), "close")
    found = {(r.ticker_a, r.ticker_b) for r in risk.correlated_stocks(prices).collect()}
    assert found <= {(f"A{i:03d}", f"B{i:03d}") for i in range(150)} and len(found) > 100


def test_unbeaten_rows_in_parts_equal_brute_force(spark):
    rng = random.Random(7)
    rows = pd.DataFrame([[rng.randint(0, 12) for _ in range(3)] for _ in range(400)], columns=skyline.MEASURES)
    values = rows.to_numpy()
    beaten = [any((o >= v).all() and (o > v).any() for o in values) for v in values]
    assert sorted(skyline.unbeaten(rows).index) == [i for i, b in enumerate(beaten) if not b]
    prices = read_table(spark, data_dir("sf0.1"), "prices")
    assert_same(skyline.unbeaten_stocks(prices, part_rows=3), reference_sql("unbeaten_stocks"), data_dir("sf0.1"))


def test_yearly_measures_shuffle_and_sort_the_prices_once(spark):
    # Made-up prices: repeated days, missing tickers, dates and volumes, closes that don't count.
    rows = [("A", "2001-01-02", 10.0, 5), ("A", "2001-01-02", 12.0, None), ("A", "2001-01-02", 12.0, 3), ("A", "2001-01-03", 6.0, 1), ("A", "2001-01-03", 3.0, 9),
            ("A", "2001-01-04", 0.0, 99), ("A", "2001-01-05", None, 99), ("A", "2001-01-06", 18.0, None), ("A", "2002-01-02", 9.0, 2),
            ("B", "2001-01-02", 5.0, None), (None, "2001-01-02", 4.0, 1), (None, "2001-01-03", 5.0, 1), ("C", None, 4.0, 2), ("C", None, 8.0, 7)]
    prices = spark.createDataFrame(rows, "ticker string, date string, close double, volume long").withColumn("date", F.to_date("date"))
    found = skyline.yearly_measures(prices)
    assert {(r.ticker, r.year): tuple(r[m] for m in skyline.MEASURES) for r in found.collect()} == {
        ("A", 2001): (50.0, -50.0, 14), ("A", 2002): (0.0, 0.0, 2), (None, 2001): (25.0, 0.0, 2), ("C", None): (0.0, 0.0, 7)}
    plan = skyline.yearly_measures(read_table(spark, data_dir("sf0.001"), "prices"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count(" Sort [") == 1


def test_quotes_are_added_to_stored_totals(spark, tmp_path):
    quotes = read_table(spark, data_dir("odd"), "quotes")
    for part in range(3):
        cube.add_quotes(quotes.where(F.pmod(F.hash("row_id"), F.lit(3)) == part), f"{tmp_path}/totals")
    found = cube.market_cube(cube.stored_totals(spark, f"{tmp_path}/totals"))
    assert_same(found, reference_sql("market_cube"), data_dir("odd"))
    assert found.groupBy("level").agg(F.sum("quotes").alias("n")).select("n").distinct().count() == 1


def test_bar_history_in_any_order_and_past_states(spark, tmp_path):
    folder = data_dir("odd")
    deliveries = read_table(spark, folder, "price_deliveries")
    for part in (2, 0, 1):  # the stream stops after each part and goes on from its checkpoint
        deliveries.where(F.pmod(F.xxhash64("delivery_id"), F.lit(3)) == part).repartition(2).write.mode("append").parquet(f"{tmp_path}/in")
        versions = history.bar_history(spark, f"{tmp_path}/in", f"{tmp_path}/work", max_files_per_trigger=1)
    assert_same(versions, reference_sql("bar_history"), folder)
    moment = "2018-05-09 12:00:00"
    past = history.as_known_at(versions, F.lit(moment).cast("timestamp")).select("ticker", "date", "delivery_id").collect()
    newest = duckdb_rows(f"""SELECT ticker, date, arg_max(delivery_id, (received_at, delivery_id)) FROM price_deliveries
        WHERE received_at <= TIMESTAMPTZ '{moment}+00' GROUP BY ticker, date""", folder)[1]
    assert past and normalized(past) == normalized(newest)
