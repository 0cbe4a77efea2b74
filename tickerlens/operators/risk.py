"""Risk of single stocks and of pairs: rolling volatility and stocks that move together."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.operators.history import daily_closes
from tickerlens.session import materialize

YEAR_DAYS = 366


def daily_returns(prices: DataFrame) -> DataFrame:
    """ticker, date and return since the ticker's previous date with a close above zero.

    A ticker has at most one row a day, so its window is bounded by the calendar.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    change = F.col("close") / F.lag("close").over(by_date) - 1
    return daily_closes(prices).select("ticker", "date", change.alias("return")).where(F.col("return").isNotNull())


def rolling_volatility(prices: DataFrame, days: int = 30) -> DataFrame:
    """Sample standard deviation of the returns in the calendar days that end with each date."""
    recent = Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    return daily_returns(prices).select(
        "ticker", "date", F.count("return").over(recent).alias("returns"), F.stddev_samp("return").over(recent).alias("volatility")).where("returns >= 2")


def _bands(n_rows: int, correlation: float, recall: float) -> tuple[int, int]:
    """Bits per band and number of bands of a signature.

    Two series agree in a random bit with a probability that grows with their
    correlation.  More rows take more bits, so that unrelated ones seldom
    share a band, and then more bands to keep the recall.
    """
    agree = 1 - math.acos(correlation) / math.pi
    bits = min(max(6, math.ceil(math.log2(max(n_rows, 2)))), 20)
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree**bits))


def _signed_bands(bits: int, bands: int, seed: int):
    """Signs of random projections of a year of returns, packed into one number per band."""

    @F.pandas_udf("array<long>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        directions = np.random.default_rng(seed).normal(size=(YEAR_DAYS, bits * bands))
        weights = 1 << np.arange(bits)
        for years in batches:
            x = np.array(years.tolist(), float).reshape(len(years), YEAR_DAYS)
            known = ~np.isnan(x)
            mean = np.where(known, x, 0).sum(1, keepdims=True) / known.sum(1, keepdims=True)
            signs = np.where(known, x - mean, 0) @ directions > 0
            yield pd.Series(list((signs.reshape(len(x), bands, bits) * weights).sum(2)), dtype=object)

    return signed


def _correlation(left: pd.Series, right: pd.Series) -> pd.DataFrame:
    """Common days and Pearson correlation of two years of returns; none if one side is constant on those days."""
    x, y = (np.array(side.tolist(), float).reshape(len(side), YEAR_DAYS) for side in (left, right))
    both = ~np.isnan(x) & ~np.isnan(y)
    days = both.sum(1)
    out = np.full(len(x), np.nan)
    for i in np.flatnonzero(days > 1):
        a, b = x[i, both[i]], y[i, both[i]]
        if a.min() < a.max() and b.min() < b.max():
            a, b = a - a.mean(), b - b.mean()
            out[i] = (a @ b) / math.sqrt((a @ a) * (b @ b))
    return pd.DataFrame({"common_days": days, "correlation": out})


def correlated_stocks(prices: DataFrame, least: float = 0.9, min_days: int = 60, recall: float = 0.99, seed: int = 1) -> DataFrame:
    """Pairs of tickers whose returns of a year correlate by ``least`` or more over at least ``min_days`` common days.

    Tickers that share a band of their signatures are compared exactly, so
    every returned row is right, and each true pair is found with probability
    ``recall``, or less where the two have many days that are not common.
    """
    day = F.struct(F.dayofyear("date").alias("day"), F.col("return"))
    years = daily_returns(prices).groupBy(F.year("date").alias("year"), "ticker").agg(F.map_from_entries(F.collect_list(day)).alias("returns"), F.count("*").alias("n"))
    dense = F.transform(F.sequence(F.lit(1), F.lit(YEAR_DAYS)), lambda d: F.coalesce(F.element_at("returns", d), F.lit(float("nan"))))
    years = materialize(years.where(F.col("n") >= min_days).select("year", "ticker", dense.alias("returns")))
    largest = years.groupBy("year").count().agg(F.max("count")).first()[0] or 0
    signed = materialize(years.select("year", "ticker", _signed_bands(*_bands(largest, least, recall), seed)("returns").alias("bands")))
    placed = signed.select("year", "ticker", "bands", F.posexplode("bands").alias("band", "value"))
    a, b = placed.alias("a"), placed.alias("b")
    first_shared = F.array_position(F.zip_with("a.bands", "b.bands", lambda x, y: x == y), True) - 1  # so that each pair comes once
    pairs = (a.join(b, ["year", "band", "value"]).where((F.col("a.ticker") < F.col("b.ticker")) & (first_shared == F.col("band")))
             .select("year", F.col("a.ticker").alias("ticker_a"), F.col("b.ticker").alias("ticker_b")))
    for side in ("a", "b"):
        pairs = pairs.join(years.select("year", F.col("ticker").alias(f"ticker_{side}"), F.col("returns").alias(f"returns_{side}")), ["year", f"ticker_{side}"])
    compared = F.pandas_udf(_correlation, "common_days long, correlation double")
    found = pairs.select("year", "ticker_a", "ticker_b", compared("returns_a", "returns_b").alias("c")).select("year", "ticker_a", "ticker_b", "c.*")
    return found.where((F.col("common_days") >= min_days) & ~F.isnan("correlation") & (F.col("correlation") >= least))
