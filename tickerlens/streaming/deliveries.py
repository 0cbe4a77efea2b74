"""The vendor feed of 2018 bars: current bars, corrections, delays and upserts.

A bar's current version is its latest received delivery (ties to the larger
delivery id); a re-sent delivery repeats its whole row and counts once.  The
batch functions here define every result over a complete feed table; the
streaming job in ``tickerlens.streaming.feed`` keeps the same results current
while deliveries arrive, and its tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.quality import bar_failures

BAR_VALUES = ["open", "close", "adj_close", "low", "high", "volume"]
CURRENT_BAR_COLUMNS = ["ticker", "date", *BAR_VALUES, "delivery_id", "received_at", "versions"]
PRICE_COLUMNS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]


def latest_version() -> Column:
    """Newest delivery of a key with its bar: max over (received_at, delivery_id, bar)."""
    return F.max(F.struct("received_at", "delivery_id", *BAR_VALUES))


def earliest_version() -> Column:
    """Oldest delivery of a key: min over (received_at, delivery_id, close)."""
    return F.min(F.struct("received_at", "delivery_id", "close"))


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per delivery id; re-sent copies are identical, so any one serves."""
    return deliveries.dropDuplicates(["delivery_id"])


def feed_state(deliveries: DataFrame) -> DataFrame:
    """Per (ticker, date): newest and oldest version and the number of distinct deliveries.

    Columns: ticker, date, cur (struct), first (struct), versions.
    """
    return (distinct_deliveries(deliveries).groupBy("ticker", "date")
            .agg(latest_version().alias("cur"), earliest_version().alias("first"),
                 F.count(F.lit(1)).alias("versions")))


def current_bars_from_state(state: DataFrame) -> DataFrame:
    """Flatten feed state into one current bar per (ticker, date)."""
    return state.select("ticker", "date", *[F.col(f"cur.{c}").alias(c) for c in BAR_VALUES],
                        F.col("cur.delivery_id").alias("delivery_id"),
                        F.col("cur.received_at").alias("received_at"), "versions")


def current_bars(deliveries: DataFrame) -> DataFrame:
    """One current bar per (ticker, date) with its delivery and number of versions."""
    return current_bars_from_state(feed_state(deliveries))


def corrections_from_state(state: DataFrame) -> DataFrame:
    """Ticker-days with two or more versions: first and final close and the change."""
    return (state.where(F.col("versions") >= 2)
            .select("ticker", "date", "versions",
                    F.col("first.close").alias("first_close"),
                    F.col("cur.close").alias("final_close"),
                    (F.col("cur.close") - F.col("first.close")).alias("close_change")))


def delivery_corrections(deliveries: DataFrame) -> DataFrame:
    return corrections_from_state(feed_state(deliveries))


def _hours_after_midnight(ts: Column, day: Column) -> Column:
    return (F.unix_micros(ts) - F.unix_date(day).cast("bigint") * F.lit(86_400_000_000)) / F.lit(3.6e9)


def delays_from_state(state: DataFrame) -> DataFrame:
    """Per trading date: distinct deliveries, bars, and shortest and longest delay in hours."""
    return (state.groupBy("date")
            .agg(F.sum("versions").alias("deliveries"),
                 F.count(F.lit(1)).alias("bars"),
                 F.min(_hours_after_midnight(F.col("first.received_at"), F.col("date"))).alias("min_delay_hours"),
                 F.max(_hours_after_midnight(F.col("cur.received_at"), F.col("date"))).alias("max_delay_hours")))


def delivery_delays(deliveries: DataFrame) -> DataFrame:
    return delays_from_state(feed_state(deliveries))


def daily_market_volume(bars: DataFrame) -> DataFrame:
    """Per bar date: summed volume of current bars, bars, and bars with a close."""
    return (bars.groupBy("date")
            .agg(F.sum("volume").alias("total_volume"),
                 F.count(F.lit(1)).alias("tickers"),
                 F.count("close").alias("closes")))


def merge_into_prices(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Prices with every (ticker, date) that has a current bar replaced by that bar.

    Running it again with the same bars changes nothing: replaced keys are
    removed by an anti-join before the bars are added.
    """
    kept = prices.join(bars.select("ticker", "date"), ["ticker", "date"], "left_anti")
    return kept.select(*PRICE_COLUMNS).unionByName(bars.select(*PRICE_COLUMNS))


def latest_close_per_ticker(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Each ticker's latest date with a known close across prices and current bars."""
    candidates = merge_into_prices(prices, bars)
    latest = (candidates.where(F.col("close").isNotNull())
              .groupBy("ticker").agg(F.max(F.struct("date", "close")).alias("_l")))
    return latest.select("ticker", F.col("_l.date").alias("last_date"), F.col("_l.close").alias("last_close"))


def failing_deliveries(deliveries: DataFrame) -> DataFrame:
    """Distinct deliveries that cannot update a bar, with the failed checks in order."""
    checked = deliveries.withColumn("reasons", bar_failures())
    return (checked.where(F.size("reasons") > 0)
            .select("delivery_id", "ticker", "date", "received_at", "reasons"))


def bars_as_quotes(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Current bars joined to the cleaned listing, shaped like merged quotes."""
    from tickerlens.operators.prepare import join_stocks_prices
    return join_stocks_prices(stocks, bars)
