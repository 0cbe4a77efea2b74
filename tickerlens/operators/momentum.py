"""Do past winners keep winning: a monthly backtest over the whole price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.operators.numbering import number_rows


def month_end_closes(prices: DataFrame) -> DataFrame:
    """ticker, month (months since year 0) and the close on the ticker's latest date in it.

    Closes that are missing or not above zero are ignored; of several on one date the largest counts.
    """
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    last = F.max(F.struct("date", "close")).alias("last")
    return prices.where(F.col("close") > 0).groupBy("ticker", month).agg(last).select("ticker", "month", "last.close")


def momentum_scores(prices: DataFrame, months: int = 12) -> DataFrame:
    """ticker, month, score and return, where all three month-end closes are known.

    The score is the growth over ``months`` months up to the end of the month
    before, so it is known when the month begins; the return is the month's own.
    """
    by_month = Window.partitionBy("ticker").orderBy("month")
    close_before = lambda n: F.first("close").over(by_month.rangeBetween(-n, -n))
    start = close_before(1)
    scored = month_end_closes(prices).select(
        "ticker", "month", (start / close_before(1 + months)).alias("score"), (F.col("close") / start - 1).alias("return"))
    return scored.where(F.col("score").isNotNull())


def momentum_backtest(prices: DataFrame, months: int = 12, parts: int = 10) -> DataFrame:
    """Per month the mean return of all stocks and of the best ``parts``-th by score, and what both have grown to.

    Stocks are ordered by one distributed sort, so a month may have any
    number of them.  Winners are rounded up to a whole number, ties go to the
    smallest ticker.
    """
    placed = number_rows(momentum_scores(prices, months), [F.col("month"), F.col("score").desc(), F.col("ticker")], "place")
    sizes = placed.groupBy("month").agg(F.min("place").alias("first"), F.count("*").alias("stocks"))
    wins = F.col("place") - F.col("first") < F.ceil(F.col("stocks") / parts)
    results = placed.join(F.broadcast(sizes), "month").groupBy("month").agg(  # one row per calendar month is broadcast
        F.count("*").alias("stocks"), F.count_if(wins).alias("winners"),
        F.avg("return").alias("market_return"), F.avg(F.when(wins, F.col("return"))).alias("winners_return"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # again one row per calendar month
    growth = lambda name: F.product(F.col(name) + 1).over(so_far)
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return results.select(first_day.alias("month"), "stocks", "winners", "market_return", "winners_return",
                          growth("market_return").alias("market_value"), growth("winners_return").alias("winners_value"))
