"""Data checks on the raw listing and price files.

Exact-copy counting uses two grouped aggregations (rows -> distinct rows ->
key) instead of ``count(DISTINCT ...)``: grouping treats NULLs as equal, and
both steps aggregate partially before their shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of the checks a daily bar can fail, in reporting order.
MISSING_VALUE = "missing_value"
ZERO_CLOSE = "zero_close"
LOW_ABOVE_HIGH = "low_above_high"


def bar_failures(measures: Sequence[str] = ("open", "close", "low", "high", "volume")) -> Column:
    """Array of the checks a bar fails, in order; empty when it passes."""
    missing = F.lit(False)
    for m in measures:
        missing = missing | F.col(m).isNull()
    checks = F.array(
        F.when(missing, F.lit(MISSING_VALUE)),
        F.when(F.col("close") <= 0, F.lit(ZERO_CLOSE)),
        F.when(F.col("low") > F.col("high"), F.lit(LOW_ABOVE_HIGH)))
    return F.filter(checks, lambda x: x.isNotNull())


def with_reasons(bars: DataFrame) -> DataFrame:
    return bars.withColumn("reasons", bar_failures())


def validate_prices(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split price rows into (clean, quarantined-with-reasons); repeats are kept."""
    checked = with_reasons(prices)
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    rejected = checked.where(F.size("reasons") > 0)
    return clean, rejected



def price_conflicts(prices: DataFrame) -> DataFrame:
    """Ticker-days whose rows are not all identical, with their close range."""
    copies = prices.groupBy(*prices.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = (copies.groupBy("ticker", "date")
               .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                    F.min("close").alias("min_close"), F.max("close").alias("max_close")))
    return per_day.where(F.col("n_versions") > 1).select(
        "ticker", "date", "n_rows", "n_versions", "min_close", "max_close")


def listing_conflicts(stocks: DataFrame) -> DataFrame:
    """Tickers with two or more listing rows, their distinct rows and names."""
    copies = stocks.groupBy(*stocks.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_ticker = (copies.groupBy("ticker")
                  .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                       F.sort_array(F.collect_set("name")).alias("names")))
    return per_ticker.where(F.col("n_rows") >= 2).select("ticker", "n_rows", "n_versions", "names")


def unmatched_tickers(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Tickers in only one of listing and prices, with their row count there."""
    listed = stocks.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n_stocks"))
    priced = prices.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n_prices"))
    both = listed.join(priced, "ticker", "full_outer")
    return (both.where(F.col("_n_stocks").isNull() | F.col("_n_prices").isNull())
            .select("ticker",
                    F.when(F.col("_n_stocks").isNull(), F.lit("prices_only")).otherwise(F.lit("stocks_only"))
                    .alias("side"),
                    F.coalesce(F.col("_n_prices"), F.col("_n_stocks")).alias("n_rows")))
