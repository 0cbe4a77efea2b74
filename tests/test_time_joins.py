"""Joins on time and the feeds' stored tables agree with DuckDB, whatever the order and cut of the stream."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir
from tickerlens.operators import reference_sql
from tickerlens.plans import batch, feed
from tickerlens.sources.tables import read_table
from tickerlens.streaming import matches, silences, weekly

JOBS = {"last_known_prices": feed, "weekly_bars": feed, "feed_matches": feed, "silent_tickers": feed, "shared_slumps": batch}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, name, folder):
    assert_same(getattr(JOBS[name], name)(spark, data_dir(folder)), reference_sql(name), data_dir(folder))


def write_part(deliveries, path, part):
    """A third of the deliveries, drawn from the whole feed."""
    deliveries.where(F.pmod(F.xxhash64("delivery_id"), F.lit(3)) == part).repartition(2).write.mode("append").parquet(path)


def test_weeks_do_not_depend_on_order_or_batches(spark, tmp_path):
    folder = data_dir("odd")
    deliveries = read_table(spark, folder, "price_deliveries")
    for part in (2, 0, 1):  # the stream stops after each part and goes on from its checkpoint
        write_part(deliveries, f"{tmp_path}/in", part)
        bars, late = weekly.weekly_bars(spark, f"{tmp_path}/in", f"{tmp_path}/work", max_files_per_trigger=1)
    assert_same(bars, reference_sql("weekly_bars"), folder)
    assert_same(late, """SELECT DISTINCT * FROM price_deliveries
        WHERE received_at >= date_trunc('week', date)::TIMESTAMP AT TIME ZONE 'UTC' + INTERVAL 14 DAYS""", folder)


def test_matches_do_not_depend_on_order_or_batches(spark, tmp_path):
    folder = data_dir("odd")
    tables = [read_table(spark, folder, f"{name}_deliveries") for name in ("price", "vendor")]
    for parts in ((2, 0), (0, 2), (1, 1)):
        for table, part, name in zip(tables, parts, ("main", "vendor")):
            write_part(table, f"{tmp_path}/{name}", part)
        found = matches.feed_matches(spark, f"{tmp_path}/main", f"{tmp_path}/vendor", f"{tmp_path}/work", max_files_per_trigger=1)
    assert_same(found, reference_sql("feed_matches"), folder)


def test_silences_do_not_depend_on_order_or_batches(spark, tmp_path):
    folder = data_dir("odd")
    deliveries = read_table(spark, folder, "price_deliveries")
    resumed = F.lit("2018-02-06 21:19:00").cast("timestamp")  # when a ticker has been silent for four days
    deliveries.where(F.col("received_at") < resumed).write.parquet(f"{tmp_path}/in")
    first, alarms = silences.silent_tickers(spark, f"{tmp_path}/in", f"{tmp_path}/work")
    pending = {(r.ticker, r.silent_since) for r in first.where("resumed_at is null").collect()}
    assert pending and pending == {(r.ticker, r.silent_since) for r in alarms.collect()}
    for part in (2, 0, 1):  # the stream stops after each part and goes on from its checkpoint
        write_part(deliveries.where(F.col("received_at") >= resumed), f"{tmp_path}/in", part)
        found, alarms = silences.silent_tickers(spark, f"{tmp_path}/in", f"{tmp_path}/work", max_files_per_trigger=1)
    assert_same(found, reference_sql("silent_tickers"), folder)
    assert pending <= {(r.ticker, r.silent_since) for r in alarms.collect()}
