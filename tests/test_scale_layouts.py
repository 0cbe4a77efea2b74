"""Inputs stored as folders of part files, hot rows and wide groups give the same results as simple ones."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickerlens.functions import plain_decimal_text
from tickerlens.operators import approx, learning, numbering, prepare
from tickerlens.plans import feed
from tickerlens.sources import lines
from tickerlens.sources.tables import QUOTE_COLUMNS


def test_feed_reads_a_folder_of_part_files(spark, tmp_path):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/price_deliveries.parquet").repartition(3).write.parquet(str(tmp_path / "price_deliveries.parquet"))
    one = {tuple(r) for r in feed.latest_deliveries(spark, source).collect()}
    assert one and one == {tuple(r) for r in feed.latest_deliveries(spark, str(tmp_path)).collect()}


def test_kmeans_keeps_companies_of_any_year(spark):
    rows = [(i, f"T{i % 5}", f"{year}-0{month}-01", float(10 + i % 5 + month)) for i, (year, month) in enumerate(
        (y, m) for y in (2021, 2022) for m in (1, 2, 3, 4) for _ in range(5))]
    quotes = spark.createDataFrame(rows, "row_id long, ticker string, date string, close double").withColumn("date", F.to_date("date"))
    for column, kind in (("name", "string"), ("sector", "string"), ("industry", "string"), ("open", "double"), ("low", "double"), ("high", "double"), ("volume", "long")):
        quotes = quotes.withColumn(column, F.lit(None).cast(kind))
    assert {r.ticker for r in learning.trend_kmeans(quotes, k=2).collect()} == {f"T{i}" for i in range(5)}


def test_large_sector_is_estimated_closely(spark):
    quotes = spark.range(60_000).select(F.lit("S").alias("sector"), F.concat(F.lit("T"), F.col("id") % 20_000).alias("ticker"), F.lit("2010-05-05").cast("date").alias("date"))
    found = approx.approx_tickers_per_sector_year(quotes).first().tickers
    assert abs(found - 20_000) < 20_000 * 0.04


def test_hot_row_is_numbered_densely_and_written_in_order(spark, tmp_path):
    df = spark.range(20_000).select(F.when(F.col("id") % 5 == 0, F.col("id")).otherwise(7).alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbering.number_rows(df, [F.col("v").asc()], name="n").write.parquet(str(tmp_path / "rows"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(f for f in os.listdir(tmp_path / "rows") if f.endswith(".parquet"))
    numbers = [r.n for f in files for r in spark.read.parquet(str(tmp_path / "rows" / f)).collect()]
    assert len(files) > 1 and numbers == list(range(20_000))


def test_yearly_counts_do_not_multiply_rows(spark):
    quotes = spark.read.parquet(f"{data_dir('sf0.001')}/quotes.parquet").select(*QUOTE_COLUMNS)
    assert "Expand" not in prepare.quotes_per_year(quotes)._jdf.queryExecution().optimizedPlan().toString()


def test_number_text_stays_small(spark):
    df = spark.range(1).select(plain_decimal_text(F.col("id").cast("double")).alias("t"))
    assert len(df._jdf.queryExecution().analyzed().toString()) < 20_000


def test_a_second_carriage_return_is_no_number(spark):
    good = "1,A,N,S,I,1.0,1.0,1.0,1.0,5,2010-05-05"  # made up for the test
    rows = [("f", 1, good + "\r"), ("f", 2, good + "\r\r"), ("f", 3, good.replace(",5,", ",5\r,"))]
    table = spark.createDataFrame(rows, "file string, line_no long, value string")
    assert [r.line_no for r in lines.parse_quote_lines(table).collect()] == [1]
    assert {r.line_no for r in lines.quote_line_rejects(table).collect()} == {2, 3}
