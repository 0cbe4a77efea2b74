"""Totals for every mix of sector, industry and year, made from stored totals of the finest level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators.approx import SKETCH_BITS
from tickerlens.operators.summary import with_year

LEVEL = ["sector", "industry", "year"]
TOTALS_SCHEMA = "sector string, industry string, year int, quotes long, total_volume long, tickers binary"


def finest_totals(quotes: DataFrame) -> DataFrame:
    """Quotes, volume and a mergeable sketch of the tickers per sector, industry and year."""
    return with_year(quotes).groupBy(*LEVEL).agg(
        F.count("*").alias("quotes"), F.sum("volume").alias("total_volume"), F.theta_sketch_agg("ticker", SKETCH_BITS).alias("tickers"))


def add_quotes(quotes: DataFrame, path: str) -> None:
    """Add new quotes to the totals stored at ``path``, without reading what is there."""
    finest_totals(quotes).write.mode("append").parquet(path)


def stored_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals as added so far; a group can have a row from each addition."""
    return spark.read.schema(TOTALS_SCHEMA).parquet(path)


def market_cube(totals: DataFrame) -> DataFrame:
    """One row per combination of values on each of the eight levels, from 'sector+industry+year' to 'all'.

    Sketches are merged upwards, so a ticker counts once in each subtotal:
    exactly up to 2**14 tickers, and within a few percent beyond.
    """
    kept = [F.when(F.grouping(name) == 0, name) for name in LEVEL]
    cube = totals.cube(*LEVEL).agg(
        F.concat_ws("+", *kept).alias("level"), F.theta_sketch_estimate(F.theta_union_agg("tickers", SKETCH_BITS)).cast("long").alias("tickers"),
        F.sum("quotes").alias("quotes"), F.sum("total_volume").alias("total_volume"))
    return cube.select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *LEVEL, "tickers", "quotes", "total_volume")
