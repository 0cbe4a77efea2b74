"""The one aggregate behind every job: first and last close per ticker-year.

``year_summary`` is a single grouped aggregation over daily rows.  First and
last close are ``min``/``max`` over ``struct(date, close)``: the earliest
date wins and, on a date that repeats with different closes, the smallest
close is first and the largest is last.  Struct buffers make Spark plan a
sort-based aggregate; it still runs partial aggregation before the shuffle,
so a ticker-year holding a large share of all rows is reduced map-side
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import percent_change


def _dated_close() -> Column:
    return F.when(F.col("close").isNotNull() & F.col("date").isNotNull(),
                  F.struct(F.col("date").alias("d"), F.col("close").alias("c")))


def first_close_agg() -> Column:
    """Close on the earliest date having a non-NULL close; smallest on ties."""
    return F.min(_dated_close())


def last_close_agg() -> Column:
    """Close on the latest date having a non-NULL close; largest on ties."""
    return F.max(_dated_close())


def with_year(quotes: DataFrame) -> DataFrame:
    """Drop rows without a date and add the calendar year."""
    return quotes.where(F.col("date").isNotNull()).withColumn("year", F.year("date"))


def year_summary(quotes: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """One row per ``keys`` + year with every measure the jobs need.

    Columns: keys, year, first_date, last_date, first_close_date,
    last_close_date, first_close, last_close, min_low, max_high,
    total_volume, n_volumes, n_closes, n_quotes.  NULL inputs are ignored;
    repeated rows count each time.
    """
    keys = list(keys)
    agg = (with_year(quotes)
           .groupBy(*keys, "year")
           .agg(F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                first_close_agg().alias("_first"),
                last_close_agg().alias("_last"),
                F.min("low").alias("min_low"),
                F.max("high").alias("max_high"),
                F.sum("volume").alias("total_volume"),
                F.count("volume").alias("n_volumes"),
                F.count("close").alias("n_closes"),
                F.count(F.lit(1)).alias("n_quotes")))
    return agg.select(
        *keys, "year", "first_date", "last_date",
        F.col("_first.d").alias("first_close_date"),
        F.col("_last.d").alias("last_close_date"),
        F.col("_first.c").alias("first_close"),
        F.col("_last.c").alias("last_close"),
        "min_low", "max_high", "total_volume", "n_volumes", "n_closes", "n_quotes")


def ticker_year_summary(quotes: DataFrame) -> DataFrame:
    """Each ticker-year's first and last dates and closes, price range, volume and count."""
    return year_summary(quotes, ["ticker"]).select(
        "ticker", "year", "first_date", "last_date", "first_close", "last_close",
        "min_low", "max_high", "total_volume", "n_quotes")


def with_pct_change(summary: DataFrame, on_zero: str = "zero", name: str = "pct_change") -> DataFrame:
    """Add the yearly change from first to last close."""
    return summary.withColumn(name, percent_change(F.col("first_close"), F.col("last_close"), on_zero))
