"""Feed jobs over a data folder: streaming runs and batch merges of the delivery table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens.operators import time_joins
from tickerlens.session import materialize, new_work_dir
from tickerlens.sources.tables import PRICE_DELIVERIES_SCHEMA, read_table
from tickerlens.streaming import deliveries as feed
from tickerlens.streaming import bar_history as history
from tickerlens.streaming import matches, revisions, silences, vendors, weekly
from tickerlens.streaming.feed import run_dedup, run_feed


def feed_source(data_dir: str, table: str = "price_deliveries") -> str:
    """A delivery table as a stream source, be it one file or a folder of part files.

    The pattern matches only that name; as a pattern, Spark takes a single file too.
    """
    return f"{data_dir}/{table}.parque[t]"


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_deliveries")


def latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = run_feed(spark, feed_source(data_dir), new_work_dir(spark, "latest-deliveries"))
    return tables.current_bars().select(*feed.CURRENT_BAR_COLUMNS)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = run_feed(spark, feed_source(data_dir), new_work_dir(spark, "delivery-delays"))
    return feed.delays_from_state(tables.state_table())


def daily_market_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = run_feed(spark, feed_source(data_dir), new_work_dir(spark, "daily-volume"),
                      views=("daily",))
    return tables.daily_table()


def stream_annual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = run_feed(spark, feed_source(data_dir), new_work_dir(spark, "stream-annual"),
                      stocks=read_table(spark, data_dir, "stocks"), views=("annual",))
    return tables.annual_table()


def stream_industry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = run_feed(spark, feed_source(data_dir), new_work_dir(spark, "stream-industry"),
                      stocks=read_table(spark, data_dir, "stocks"), views=("industry",))
    return tables.report_table()


def dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dedup(spark, feed_source(data_dir), new_work_dir(spark, "dedup-deliveries"))
    return spark.read.schema(PRICE_DELIVERIES_SCHEMA).parquet(out)


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dedup(spark, feed_source(data_dir), new_work_dir(spark, "validate-deliveries"),
                    failing_only=True)
    schema = feed.failing_deliveries(spark.createDataFrame([], PRICE_DELIVERIES_SCHEMA)).schema
    return spark.read.schema(schema).parquet(out)


def delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.delivery_corrections(_deliveries(spark, data_dir))


def _stored_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars computed once and stored, as the merge reads them twice (keys and rows)."""
    return materialize(feed.current_bars(_deliveries(spark, data_dir)))


def merge_deliveries_into_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.merge_into_prices(read_table(spark, data_dir, "prices"), _stored_current_bars(spark, data_dir))


def latest_close_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.latest_close_per_ticker(read_table(spark, data_dir, "prices"), _stored_current_bars(spark, data_dir))


def consolidated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.consolidate_stream(spark, feed_source(data_dir, "vendor_deliveries"),
                                      read_table(spark, data_dir, "vendor_precedence"), new_work_dir(spark, "consolidated-bars"))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.vendor_scorecard(read_table(spark, data_dir, "vendor_deliveries"), read_table(spark, data_dir, "vendor_precedence"))


def last_known_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_joins.last_known_prices(read_table(spark, data_dir, "vendor_deliveries"), _deliveries(spark, data_dir))


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.weekly_bars(spark, feed_source(data_dir), new_work_dir(spark, "weekly-bars"))[0]


def feed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.feed_matches(spark, feed_source(data_dir), feed_source(data_dir, "vendor_deliveries"), new_work_dir(spark, "feed-matches"))


def bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.bar_history(spark, feed_source(data_dir), new_work_dir(spark, "bar-history"))


def silent_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return silences.silent_tickers(spark, feed_source(data_dir), new_work_dir(spark, "silent-tickers"))[0]


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.report_revisions(_deliveries(spark, data_dir), read_table(spark, data_dir, "stocks"))
