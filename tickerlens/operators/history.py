"""What daily prices tell over a stock's whole history: deepest losses, holes, industry indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import listing_category


def daily_closes(prices: DataFrame) -> DataFrame:
    """One close per ticker and date: the largest above zero.

    Repeated bars are merged before the shuffle, and afterwards a ticker has
    at most one row a day, so windows per ticker are bounded by the calendar.
    """
    return prices.where(F.col("close") > 0).groupBy("ticker", "date").agg(F.max("close").alias("close"))


def max_drawdowns(prices: DataFrame) -> DataFrame:
    """Per ticker the largest fall from an earlier highest close, and when it was made up for.

    A spell starts at every close that equals the highest so far and lasts
    until the next one, which is the day of recovery.
    """
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    close, peak = F.col("close"), F.col("peak")
    fall = ((close - peak) / peak * 100).alias("pct")
    spells = (daily_closes(prices)
              .withColumn("peak", F.max("close").over(so_far))
              .withColumn("spell", F.count(F.when(close == peak, 1)).over(so_far))
              .groupBy("ticker", "spell")
              .agg(F.min("date").alias("peak_date"), F.max("peak").alias("peak_close"),
                   F.min(F.struct(fall, "date", "close")).alias("low"))
              .withColumn("recovery_date", F.lead("peak_date").over(Window.partitionBy("ticker").orderBy("spell"))))
    worst = spells.groupBy("ticker").agg(F.min(F.struct("low", "peak_date", "peak_close", "recovery_date")).alias("w"))
    return worst.where("w.low.pct < 0").select(
        "ticker", "w.peak_date", "w.peak_close", F.col("w.low.date").alias("trough_date"),
        F.col("w.low.close").alias("trough_close"), F.col("w.low.pct").alias("drawdown_pct"), "w.recovery_date")


def missing_trading_days(prices: DataFrame) -> DataFrame:
    """Runs of trading days between a ticker's first and last row on which it has none.

    Trading days are the dates on which any ticker has a row.  Each is
    numbered and knows its neighbours, so a hole shows between two successive
    rows of a ticker, and no missing day has to be generated.
    """
    in_order = Window.orderBy("date")  # one row per trading day of the market, which one task sorts at any scale
    calendar = prices.select("date").distinct().select(
        "date", F.row_number().over(in_order).cast("bigint").alias("n"),
        F.lag("date").over(in_order).alias("day_before"), F.lead("date").over(in_order).alias("day_after"))
    by_date = Window.partitionBy("ticker").orderBy("date")
    steps = (prices.select("ticker", "date").distinct().join(F.broadcast(calendar), "date")
             .select("ticker", F.lag("day_after").over(by_date).alias("first_missing"), F.col("day_before").alias("last_missing"),
                     (F.col("n") - F.lag("n").over(by_date) - 1).alias("missing_days")))
    return steps.where("missing_days > 0")


def industry_index(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily index per industry, 100 before its first return, in which every stock weighs the same."""
    by_date = Window.partitionBy("ticker").orderBy("date")
    returns = (daily_closes(prices)
               .select("ticker", "date", (F.col("close") / F.lag("close").over(by_date) - 1).alias("return"))
               .where(F.col("return").isNotNull()))
    members = (stocks.select("ticker", listing_category(F.col("industry")).alias("industry"))
               .where(F.col("industry").isNotNull()).distinct())
    days = returns.join(members, "ticker").groupBy("industry", "date").agg(
        F.count(F.lit(1)).alias("tickers"), F.avg("return").alias("mean"))
    so_far = Window.partitionBy("industry").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("industry", "date", "tickers", (F.product(F.col("mean") + 1).over(so_far) * 100).alias("index_value"))
