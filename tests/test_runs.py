"""Round trips: each job writes its outputs and reading them back gives the computed result."""

import glob
import os

from pyspark.sql import functions as F

from tests.compare import normalized
from tests.conftest import data_dir
from tickerlens.__main__ import main
from tickerlens.operators import industry, quality
from tickerlens.plans import batch, runs
from tickerlens.sources.csv import scan_quotes_csv, scan_raw_csv
from tickerlens.sources.lines import quote_line_rejects
from tickerlens.sources.tables import QUOTE_COLUMNS, read_table
from tickerlens.streaming import deliveries as feed


def test_prepare_quotes_round_trip(spark, tmp_path):
    d = data_dir("odd")
    runs.run_prepare_quotes(spark, d, str(tmp_path))
    expected = normalized(batch.prepare_quotes(spark, d).collect())
    assert normalized(spark.read.parquet(str(tmp_path / "quotes.parquet")).collect()) == expected
    header = open(sorted(glob.glob(str(tmp_path / "quotes_csv" / "part-*.csv")))[0]).readline().rstrip("\n")
    assert header == ",ticker,name,sector,industry,open,close,low,high,volume,date"
    assert normalized(scan_quotes_csv(spark, str(tmp_path / "quotes_csv")).collect()) == expected


def test_raw_csv_reader_keeps_text_as_written(spark, tmp_path):
    # A listing file made up for the test: a quoted name with a comma and the ticker NA.
    path = tmp_path / "stocks.csv"
    path.write_text('ticker,exchange,name,sector,industry\n'
                    'NA,NYSE,"ALPHA, INC.",N/A,N/A\n'
                    'BB,NASDAQ,"SAY ""HI"" CO",TECH,"BANKS, REGIONAL"\n')
    rows = {r.ticker: r for r in scan_raw_csv(spark, str(path), "stocks").collect()}
    assert rows["NA"].name == "ALPHA, INC." and rows["NA"].sector == "N/A"
    assert rows["BB"].name == 'SAY "HI" CO' and rows["BB"].industry == "BANKS, REGIONAL"


def test_industry_job_writes_ordered_csv(spark, tmp_path):
    d = data_dir("sf0.001")
    runs.run_industry_job(spark, d, str(tmp_path))
    parts = sorted(glob.glob(str(tmp_path / "industry_report" / "part-*.csv")))
    lines = [ln for p in parts for ln in open(p).read().splitlines()[1:]]
    assert len(lines) == industry.industry_report(read_table(spark, d, "quotes")).count()


def test_text_jobs_log_rejects(spark, tmp_path):
    d = data_dir("odd")
    runs.run_text_jobs(spark, d, str(tmp_path))
    logged = spark.read.option("header", True).csv(str(tmp_path / "rejected_lines"))
    assert logged.count() == quote_line_rejects(read_table(spark, d, "quote_lines")).count() > 0


def test_validate_prices_splits_every_row(spark, tmp_path):
    d = data_dir("odd")
    runs.run_validate_prices(spark, d, str(tmp_path))
    clean = spark.read.parquet(str(tmp_path / "prices_clean")).count()
    bad = spark.read.parquet(str(tmp_path / "prices_quarantine"))
    assert clean + bad.count() == read_table(spark, d, "prices").count()
    assert bad.where(F.size("reasons") == 0).count() == 0


def test_merge_is_idempotent(spark, tmp_path):
    d = data_dir("odd")
    bars = feed.current_bars(read_table(spark, d, "price_deliveries"))
    once = feed.merge_into_prices(read_table(spark, d, "prices"), bars)
    twice = feed.merge_into_prices(once, bars)
    assert normalized(once.collect()) == normalized(twice.collect())
    runs.run_merge_deliveries(spark, d, str(tmp_path))
    runs.run_merge_deliveries(spark, d, str(tmp_path))
    assert normalized(spark.read.parquet(str(tmp_path / "prices_merged")).collect()) == normalized(once.collect())


def test_command_line_runs_a_job(spark, tmp_path):
    main(["validate_prices", data_dir("sf0.001"), str(tmp_path)])
    assert os.path.isdir(tmp_path / "prices_clean")


def test_sample_files_have_exact_sizes(spark, tmp_path):
    d = data_dir("sf0.001")
    runs.run_sample_quotes(spark, d, str(tmp_path))
    n = read_table(spark, d, "quotes").count()
    from tickerlens.operators.prepare import sample_size
    for pct, f in ((50, 0.5), (20, 0.2), (5, 0.05)):
        back = scan_quotes_csv(spark, str(tmp_path / f"quotes_sample_{pct}pct"))
        assert back.count() == sample_size(f, n)
        assert back.columns == QUOTE_COLUMNS


def test_quality_side_outputs(spark):
    d = data_dir("odd")
    prices = read_table(spark, d, "prices")
    clean, bad = quality.validate_prices(prices)
    assert clean.count() + bad.count() == prices.count()


def test_feed_and_dedup_jobs_resume(spark, tmp_path):
    d = data_dir("sf0.001")
    runs.run_feed_job(spark, d, str(tmp_path / "feed"))
    runs.run_feed_job(spark, d, str(tmp_path / "feed"))
    runs.run_dedup_job(spark, d, str(tmp_path / "dedup"))
    runs.run_dedup_job(spark, d, str(tmp_path / "dedup"))
    stored = spark.read.parquet(str(tmp_path / "dedup" / "deliveries"))
    assert stored.count() == read_table(spark, d, "price_deliveries").select("delivery_id").distinct().count()


def test_continuous_feed_query_can_be_stopped(spark, tmp_path):
    from tickerlens.streaming.feed import start_feed
    tables, query = start_feed(spark, data_dir("sf0.001"), str(tmp_path / "live"),
                               file_pattern="price_deliveries.parquet", processing_time="1 second")
    query.processAllAvailable()
    query.stop()
    bars = feed.current_bars(read_table(spark, data_dir("sf0.001"), "price_deliveries"))
    assert tables.current_bars().count() == bars.count()
