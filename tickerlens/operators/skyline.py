"""Stocks that no other stock of the year beats in every respect."""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.session import materialize

MEASURES = ["pct_change", "worst_fall_pct", "total_volume"]
PART_ROWS = 50_000      # stocks that one task compares


def yearly_measures(prices: DataFrame) -> DataFrame:
    """Per ticker and year the change, the worst fall from a highest close of that year, and the volume.

    All of it follows from one order by date and close, in which the last row
    of a date has its largest close, so the prices are shuffled and sorted once.
    """
    days = (prices.where(F.col("close") > 0).select("ticker", "date", "close", "volume")
            .repartition("ticker", F.year("date")).withColumn("year", F.year("date")))  # the year is not shuffled
    so_far = Window.partitionBy("ticker", "year").orderBy("date", "close").rowsBetween(Window.unboundedPreceding, 0)
    same_day = Window.partitionBy("ticker", "year", "date").orderBy("close")
    close, peak = F.col("close"), F.col("peak")
    dated = F.struct("date", "close")
    first, last = F.min(dated)["close"], F.max(dated)["close"]
    return (days.withColumn("peak", F.max("close").over(so_far))
            .withColumns({"volume": F.max("volume").over(same_day.rowsBetween(Window.unboundedPreceding, 0)), "higher": F.lead("close").over(same_day)})
            .where("higher is null").groupBy("ticker", "year")
            .agg((((last - first) / first) * 100).alias("pct_change"), F.min((close - peak) / peak * 100).alias("worst_fall_pct"), F.sum("volume").alias("total_volume"))
            .where("total_volume is not null"))


def unbeaten(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows that no other row beats: none of its measures lower and one higher.

    Rows are taken by falling first measure.  What came before can only beat a
    row in the other two, and of those pairs only a staircase matters, in which
    one value rises as the other falls.
    """
    rows = rows.sort_values(MEASURES, ascending=False)
    kept, xs, ys, last = [], [], [], None  # ys fall as xs rise
    for i, (first, x, y) in enumerate(rows[MEASURES].itertuples(index=False)):
        if (first, x, y) == last:
            kept.append(i)
            continue
        at = bisect_left(xs, x)
        if at < len(xs) and ys[at] >= y:
            continue
        kept.append(i)
        last = (first, x, y)
        end = at + (at < len(xs) and xs[at] == x)
        start = at
        while start and ys[start - 1] <= y:
            start -= 1
        xs[start:end], ys[start:end] = [x], [y]
    return rows.iloc[kept]


def unbeaten_stocks(prices: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Each year's unbeaten stocks by change, worst fall and volume.

    A stock that is beaten within a part of its year is out, so parts are
    reduced on their own and their winners meet in ever fewer parts.
    """
    rows = materialize(yearly_measures(prices)).select("year", "ticker", *MEASURES)
    parts = -(-(rows.groupBy("year").count().agg(F.max("count")).first()[0] or 1) // part_rows)
    while parts > 1:
        rows = materialize(rows.groupBy("year", F.pmod(F.xxhash64("ticker"), F.lit(parts)).alias("part")).applyInPandas(lambda key, part: unbeaten(part), rows.schema))
        parts = parts // 8
    return rows.groupBy("year").applyInPandas(unbeaten, rows.schema)
