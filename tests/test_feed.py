"""Feed jobs: DuckDB agreement, and a stream stopped and resumed from its checkpoint."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same, normalized
from tests.conftest import data_dir
from tickerlens.operators import reference_sql
from tickerlens.sources.tables import read_table
from tickerlens.streaming import deliveries as feed
from tickerlens.streaming.feed import run_dedup, run_feed

FEED_QUERIES = ["latest_deliveries", "dedup_deliveries", "delivery_delays", "delivery_corrections",
                "daily_market_volume", "merge_deliveries_into_prices", "latest_close_per_ticker",
                "consolidated_bars", "vendor_scorecard", "validate_deliveries", "stream_annual_stats", "stream_industry_report",
                "report_revisions"]


def test_dedup_stream_resumes_without_duplicates(spark, tmp_path):
    folder = data_dir("odd")
    deliveries = read_table(spark, folder, "price_deliveries")
    ordered = deliveries.withColumn("_n", F.row_number().over(Window.orderBy("received_at", "delivery_id")))
    half = ordered.count() // 2
    src = tmp_path / "src"
    src.mkdir()
    work = str(tmp_path / "work")
    # The second file repeats some of the first file's deliveries, as a re-send would.
    ordered.where(F.col("_n") <= half).drop("_n").coalesce(1).write.parquet(str(src / "a"))
    out = run_dedup(spark, str(src / "*"), work)
    ordered.where(F.col("_n") > half // 2).drop("_n").coalesce(1).write.parquet(str(src / "b"))
    out = run_dedup(spark, str(src / "*"), work)
    stored = spark.read.parquet(out)
    assert stored.count() == deliveries.select("delivery_id").distinct().count()
    assert stored.groupBy("delivery_id").count().where("count > 1").count() == 0


def test_feed_in_reverse_arrival_order_gives_the_same_bars(spark, tmp_path):
    folder = data_dir("odd")
    deliveries = read_table(spark, folder, "price_deliveries")
    ordered = deliveries.withColumn("_n", F.ntile(5).over(Window.orderBy(F.col("received_at").desc(),
                                                                         F.col("delivery_id").desc())))
    src = tmp_path / "src"
    src.mkdir()
    for i in range(1, 6):
        ordered.where(F.col("_n") == i).drop("_n").coalesce(1).write.parquet(str(src / f"part{i}"))
    tables = run_feed(spark, str(src / "*"), str(tmp_path / "work"), views=("daily",), max_files_per_trigger=1,
                      compact_every=2)
    assert normalized(tables.current_bars().select(*feed.CURRENT_BAR_COLUMNS).collect()) == \
        normalized(feed.current_bars(deliveries).collect())
    assert_same(tables.daily_table(), reference_sql("daily_market_volume"), folder)
