"""Other ways to compute the yearly endpoints and leaders, kept for their users.

The main jobs use one grouped aggregate (``year_summary``).  These operators
give the same answers the way some users write them: joining dated
endpoints back, window functions over daily rows, and joins to group maxima.
They cost more at scale (the window keeps every daily row, the join scans
the quotes twice), so the jobs do not use them; tests check they agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import percent_change
from tickerlens.operators.summary import with_year


def trading_date_bounds(quotes: DataFrame) -> DataFrame:
    """First and last date with a close of each ticker-year."""
    return (with_year(quotes).where(F.col("close").isNotNull()).groupBy("ticker", "year")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def join_endpoint_closes(quotes: DataFrame) -> DataFrame:
    """Closes on each ticker-year's first and last date, by joining the bounds back.

    Daily rows are reduced to one per (ticker, date) first (smallest and
    largest close), so a repeated endpoint date cannot multiply rows.
    """
    daily = (with_year(quotes).where(F.col("close").isNotNull())
             .groupBy("ticker", "year", "date")
             .agg(F.min("close").alias("lo"), F.max("close").alias("hi")))
    bounds = trading_date_bounds(quotes)
    first = daily.select("ticker", "year", F.col("date").alias("first_date"), F.col("lo").alias("first_close"))
    last = daily.select("ticker", "year", F.col("date").alias("last_date"), F.col("hi").alias("last_close"))
    return (bounds.join(first, ["ticker", "year", "first_date"])
            .join(last, ["ticker", "year", "last_date"])
            .select("ticker", "year", "first_close", "last_close"))


def window_first_last_close(quotes: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Every dated daily row with its group-year's first close, last close and change.

    An unbounded frame over ``keys`` + year ordered by date and close gives
    the earliest date's smallest close first and the latest date's largest
    close last.
    """
    w = (Window.partitionBy(*keys, "year")
         .orderBy(F.col("date").asc(), F.col("close").asc())
         .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = with_year(quotes)
    closes = F.when(F.col("close").isNotNull(), F.col("close"))
    out = (rows.withColumn("year_first_close", F.first(closes, ignorenulls=True).over(w))
           .withColumn("year_last_close", F.last(closes, ignorenulls=True).over(w)))
    return out.withColumn("year_pct_change",
                          percent_change(F.col("year_first_close"), F.col("year_last_close"), "null"))


def industry_maxima(ticker_years: DataFrame, keys: Sequence[str] = ("industry", "year")) -> DataFrame:
    """Highest change and highest total volume per group."""
    return ticker_years.groupBy(*keys).agg(F.max("pct_change").alias("max_pct_change"),
                                           F.max("total_volume").alias("max_total_volume"))


def join_group_maximum(ticker_years: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows equal to their group's maximum ``measure``, found by joining to the maxima; ties kept."""
    keys = list(keys)
    maxima = ticker_years.groupBy(*keys).agg(F.max(measure).alias(measure))
    return ticker_years.join(maxima, keys + [measure])
