"""Joins on time: the newest price known at a moment, and slumps that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import listing_category
from tickerlens.operators.history import daily_closes

BUCKET_DAYS = 366   # slumps are compared within spans of this many days


def last_known_prices(vendor_deliveries: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each vendor delivery with the newest price that the main feed had for the ticker by then.

    Both tables are merged in order of receipt.  A ticker's rows are cut by
    day of receipt, and each piece starts with the best price of all days
    before it, so that one ticker's feed is spread over many tasks.
    """
    price = F.when(F.col("close").isNotNull(), F.struct("date", "received_at", "delivery_id", "close"))
    known = deliveries.dropDuplicates(["delivery_id"]).select("ticker", "received_at", price.alias("price"))
    own = vendor_deliveries.dropDuplicates(["delivery_id"]).select("ticker", "received_at", F.struct("delivery_id", "vendor_id", "date", "close").alias("own"))
    merged = known.unionByName(own, allowMissingColumns=True).withColumn("day", F.floor(F.unix_micros("received_at") / 86_400_000_000))
    before = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = merged.groupBy("ticker", "day").agg(F.max("price").alias("best")).select("ticker", "day", F.max("best").over(before).alias("carried"))
    so_far = Window.partitionBy("ticker", "day").orderBy("received_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = merged.withColumn("seen", F.max("price").over(so_far)).where("own is not null")
    best = seen.join(days, ["ticker", "day"]).withColumn("best", F.greatest("seen", "carried"))
    return best.select("own.delivery_id", "own.vendor_id", "ticker", "own.date", "own.close", "received_at",
                       F.col("best.delivery_id").alias("known_delivery_id"), F.col("best.date").alias("known_date"), F.col("best.close").alias("known_close"))


def slumps(prices: DataFrame) -> DataFrame:
    """Runs of a ticker's dates below its highest close so far that reach half of it or less: ticker, start and end."""
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily_closes(prices)
            .withColumn("peak", F.max("close").over(so_far))
            .withColumn("spell", F.count(F.when(F.col("close") == F.col("peak"), 1)).over(so_far))
            .where("close < peak").groupBy("ticker", "spell")
            .agg(F.min("date").alias("start"), F.max("date").alias("end"), F.max(F.col("close") * 2 <= F.col("peak")).alias("deep"))
            .where("deep").select("ticker", "start", "end"))


def shared_slumps(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Pairs of slumps of two tickers of one industry that have a calendar day in common.

    Two slumps overlap when the later one starts within the other.  So each is
    looked up by its start only, among the slumps that reach into the same span
    of days, and every pair is found once.
    """
    members = stocks.select("ticker", listing_category(F.col("industry")).alias("industry")).where("industry is not null").distinct()
    spells = slumps(prices).join(members, "ticker")
    span = lambda day: F.floor(F.unix_date(day) / BUCKET_DAYS)
    running = spells.withColumn("span", F.explode(F.sequence(span("start"), span("end")))).alias("r")
    starting = spells.withColumn("span", span("start")).alias("s")
    first = (F.col("r.start") < F.col("s.start")) | ((F.col("r.start") == F.col("s.start")) & (F.col("r.ticker") < F.col("s.ticker")))
    pairs = running.join(starting, ["industry", "span"]).where(first & (F.col("r.ticker") != F.col("s.ticker")) & (F.col("s.start") <= F.col("r.end")))
    swap = F.col("r.ticker") > F.col("s.ticker")
    pick = lambda name, one, other: F.when(swap, F.col(f"{one}.{name}")).otherwise(F.col(f"{other}.{name}"))
    return pairs.select("industry", pick("ticker", "s", "r").alias("ticker_a"), pick("start", "s", "r").alias("start_a"),
                        pick("ticker", "r", "s").alias("ticker_b"), pick("start", "r", "s").alias("start_b"),
                        F.col("s.start").alias("shared_from"), F.least("r.end", "s.end").alias("shared_to"))
