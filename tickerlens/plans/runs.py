"""Complete jobs that read inputs, compute and write their outputs.

Each ``run_*`` function takes the data folder and an output folder and
replaces its own outputs, so it can be rerun after a failure.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import annual, industry, prepare, quality, trends
from tickerlens.plans import batch
from tickerlens.plans.feed import feed_source
from tickerlens.plans.raw_files import import_tables
from tickerlens.sources import lines as text_lines
from tickerlens.sources.sinks import sink_csv, sink_delimited, sink_json, sink_text
from tickerlens.sources.tables import QUOTE_COLUMNS, read_table
from tickerlens.session import materialize
from tickerlens.streaming import deliveries as feed
from tickerlens.streaming.feed import run_dedup, run_feed


def _out(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name) if "://" not in out_dir else f"{out_dir.rstrip('/')}/{name}"


def run_prepare_quotes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Merge listing and prices; store the table as Parquet and as the CSV export."""
    quotes = batch.prepare_quotes(spark, data_dir)
    quotes.write.mode("overwrite").parquet(_out(out_dir, "quotes.parquet"))
    stored = spark.read.parquet(_out(out_dir, "quotes.parquet"))
    sink_csv(stored.select(*QUOTE_COLUMNS), _out(out_dir, "quotes_csv"), index_column="row_id")


def run_sample_quotes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write each seeded sample as a CSV export with an empty first header cell."""
    samples = batch.sample_quotes(spark, data_dir).checkpoint(eager=True)
    for f in prepare.SAMPLE_FRACTIONS:
        part = samples.where(F.col("fraction") == F.lit(float(f))).select(*QUOTE_COLUMNS)
        sink_csv(part, _out(out_dir, f"quotes_sample_{int(round(f * 100))}pct"), index_column="row_id")


def run_annual_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Job 1: flat statistics as CSV, nested history as JSON, the text report and the delimited export."""
    quotes = read_table(spark, data_dir, "quotes")
    stats = annual.sort_stock_stats(annual.annual_stock_stats(quotes))
    sink_csv(stats, _out(out_dir, "annual_stock_stats"))
    history = annual.stock_history(quotes)
    sink_json(history, _out(out_dir, "stock_history"))
    sink_delimited(history, _out(out_dir, "stock_history_delimited"))
    sink_text(annual.stock_report_text(quotes), _out(out_dir, "stock_report_text"))


def run_industry_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Job 2: both report variants as ordered CSV, and the tab-separated text report."""
    sink_csv(batch.industry_report(spark, data_dir), _out(out_dir, "industry_report"))
    sink_csv(batch.industry_report_weighted(spark, data_dir), _out(out_dir, "industry_report_weighted"))
    sink_text(batch.industry_report_text(spark, data_dir), _out(out_dir, "industry_report_text"))


def run_trend_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Job 3: trend groups as JSON and as sentences."""
    groups = batch.trend_groups(spark, data_dir)
    sink_json(groups, _out(out_dir, "trend_groups"))
    sink_text(trends.trend_report_text(groups).orderBy("year1", "pct1", "pct2", "pct3"),
              _out(out_dir, "trend_report_text"))
    sink_json(batch.trend_groups_by_name(spark, data_dir), _out(out_dir, "trend_groups_by_name"))


def run_text_jobs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The three jobs over export text: rejects logged apart, reports written as text."""
    lines = read_table(spark, data_dir, "quote_lines")
    sink_csv(text_lines.quote_line_rejects(lines), _out(out_dir, "rejected_lines"), trim=True)
    quotes = text_lines.quotes_from_lines(lines)
    sink_text(annual.stock_report_text(quotes), _out(out_dir, "annual_stats_text"))
    report = industry.industry_report(quotes)
    sink_text(industry.sort_industry_report(industry.industry_report_text(report), sector_desc=True),
              _out(out_dir, "industry_report_text"))
    sink_text(trends.trend_report_text(trends.trend_groups(quotes)), _out(out_dir, "trend_report_text"))


def run_validate_prices(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write passing price rows to a clean table and failing rows with reasons to quarantine."""
    clean, rejected = quality.validate_prices(read_table(spark, data_dir, "prices"))
    clean.write.mode("overwrite").parquet(_out(out_dir, "prices_clean"))
    rejected.write.mode("overwrite").parquet(_out(out_dir, "prices_quarantine"))


def run_quotes_in_date_order(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write all quotes sorted by ticker, name and date with their positions."""
    batch.quotes_in_date_order(spark, data_dir).write.mode("overwrite").parquet(
        _out(out_dir, "quotes_in_date_order"))


def run_merge_deliveries(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the price table with the feed's current bars merged in, as a new table.

    The output folder is replaced as a whole and never is the input, so a
    rerun after a stop gives the same table.
    """
    bars = materialize(feed.current_bars(read_table(spark, data_dir, "price_deliveries")))
    merged = feed.merge_into_prices(read_table(spark, data_dir, "prices"), bars)
    merged.write.mode("overwrite").parquet(_out(out_dir, "prices_merged"))


def run_feed_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Stream the delivery feed into current bars and the daily, yearly and industry tables.

    ``out_dir`` holds the stream's checkpoint and tables; rerunning resumes
    where the last run stopped.
    """
    run_feed(spark, feed_source(data_dir), out_dir,
             stocks=read_table(spark, data_dir, "stocks"), views=("daily", "annual", "industry"))


def run_dedup_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Stream each new delivery once into a stored table, and failing ones into quarantine."""
    run_dedup(spark, feed_source(data_dir), out_dir)
    run_dedup(spark, feed_source(data_dir), out_dir, failing_only=True)


RUNS = {
    "import": import_tables,
    "feed": run_feed_job,
    "dedup_deliveries": run_dedup_job,
    "prepare_quotes": run_prepare_quotes,
    "sample_quotes": run_sample_quotes,
    "annual": run_annual_job,
    "industry": run_industry_job,
    "trends": run_trend_job,
    "text": run_text_jobs,
    "validate_prices": run_validate_prices,
    "quotes_in_date_order": run_quotes_in_date_order,
    "merge_deliveries": run_merge_deliveries,
}
