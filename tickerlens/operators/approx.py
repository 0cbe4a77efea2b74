"""Approximate aggregates for fast coverage dashboards and price distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.summary import with_year

# Sketches hold up to 2**14 tickers, so smaller groups are counted exactly and
# larger ones with a relative standard deviation of about 0.8%.
SKETCH_BITS = 14


def approx_tickers_per_sector_year(quotes: DataFrame) -> DataFrame:
    """Distinct tickers per (sector, year) from one theta sketch per group, in one pass."""
    sketch = F.theta_sketch_agg("ticker", SKETCH_BITS)
    return (with_year(quotes).groupBy("sector", "year")
            .agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("tickers")))


def approx_close_quantiles(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile close per (ticker, year).

    ``percentile_approx`` returns actual closes with a rank error of about
    n / accuracy and aggregates partially before the shuffle.
    """
    rows = with_year(quotes).where(F.col("close").isNotNull())
    q = (rows.groupBy("ticker", "year")
         .agg(F.count(F.lit(1)).alias("n_closes"),
              F.percentile_approx("close", [0.5, 0.9], accuracy).alias("_q")))
    return q.select("ticker", "year", "n_closes", F.col("_q")[0].alias("median_close"),
                    F.col("_q")[1].alias("p90_close"))
