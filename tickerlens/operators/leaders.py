"""Per-year leader boards and whole-history changes per stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import percent_change
from tickerlens.operators.summary import year_summary


def top_n_per_year(ticker_years: DataFrame, measure: str, n: int = 10) -> DataFrame:
    """The ``n`` best ticker-years of each year by ``measure``, ties to the smaller ticker.

    ``row_number() <= n`` right after the window lets Spark run a partial
    per-year top-n before the shuffle, so a year with many stocks never
    moves whole.
    """
    w = Window.partitionBy("year").orderBy(F.col(measure).desc(), F.col("ticker").asc())
    return (ticker_years.where(F.col(measure).isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def yearly_top_gainers(quotes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stocks with the highest change from first to last close in each year."""
    s = year_summary(quotes, ["ticker"]).withColumn(
        "pct_change", percent_change(F.col("first_close"), F.col("last_close"), "zero"))
    return top_n_per_year(s, "pct_change", n).select("year", "rank", "ticker", "pct_change")


def yearly_most_traded(quotes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stocks with the highest total volume in each year."""
    s = year_summary(quotes, ["ticker"])
    return top_n_per_year(s, "total_volume", n).select("year", "rank", "ticker", "total_volume")


def stock_lifetime_change(quotes: DataFrame) -> DataFrame:
    """Each stock's change from its first to its last close over the whole data.

    Built on the ticker-year summary: the first and last closes of a ticker
    are the min and max of its yearly (date, close) endpoints, and its years
    are its summary rows.
    """
    s = year_summary(quotes, ["ticker"])
    per_ticker = (s.groupBy("ticker")
                  .agg(F.min(F.when(F.col("first_close").isNotNull(),
                                    F.struct(F.col("first_close_date").alias("d"),
                                             F.col("first_close").alias("c")))).alias("_f"),
                       F.max(F.when(F.col("last_close").isNotNull(),
                                    F.struct(F.col("last_close_date").alias("d"),
                                             F.col("last_close").alias("c")))).alias("_l"),
                       F.count(F.lit(1)).cast("int").alias("years")))
    return (per_ticker.where(F.col("_f").isNotNull())
            .select("ticker", F.col("_f.d").alias("first_date"), F.col("_l.d").alias("last_date"),
                    F.col("_f.c").alias("first_close"), F.col("_l.c").alias("last_close"),
                    percent_change(F.col("_f.c"), F.col("_l.c"), "null").alias("pct_change"),
                    "years"))
