"""Weekly bars from the daily feed, final one week after their week has ended.

Whether a delivery comes too late depends on its own date and time only, so the
result is the same in whatever order the feed is read.  A micro-batch merges
its bars with the stored ones of the tickers and weeks that it touches and
builds those weeks anew; it reads no other week, and nothing is held between
batches but the tables themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.sources.tables import PRICE_DELIVERIES_SCHEMA
from tickerlens.streaming.keyed_table import KeyedTable, process_available

OPEN_DAYS = 14      # a week takes deliveries for so many days from its Monday on
VALUES = ["open", "high", "low", "close", "volume"]


def _monday() -> Column:
    """Days from 1970-01-01, a Thursday, to the Monday of the bar's week."""
    days = F.unix_date("date")
    return days - F.pmod(days + 3, F.lit(7))


def _is_late() -> Column:
    return F.unix_micros("received_at") >= (F.col("week") + OPEN_DAYS).cast("long") * 86_400_000_000


def current_bars(deliveries: DataFrame) -> DataFrame:
    """Per ticker, date and week the delivery received last, with its values."""
    return deliveries.groupBy("ticker", "date", "week").agg(F.max(F.struct("received_at", "delivery_id", *VALUES)).alias("bar"))


def weeks_of(bars: DataFrame) -> DataFrame:
    """One row per ticker and week of current bars; values without any number are NULL."""
    value = lambda name: F.col(f"bar.{name}")
    dated = lambda name: F.when(value(name).isNotNull(), F.struct("date", value(name).alias("value")))
    return (bars.groupBy("ticker", "week")
            .agg(F.min(dated("open")).alias("first"), F.max(value("high")).alias("high"), F.min(value("low")).alias("low"),
                 F.max(dated("close")).alias("last"), F.sum(value("volume")).alias("volume"), F.count(F.lit(1)).alias("days"))
            .select("ticker", F.date_from_unix_date("week").alias("week_start"), F.col("first.value").alias("open"), "high", "low",
                    F.col("last.value").alias("close"), "volume", "days"))


def weekly_bars(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Read the deliveries available at ``source`` as a stream; return the weekly bars and the late deliveries.

    Called again with the same ``work_dir``, it goes on from its checkpoint.
    """
    nothing = spark.createDataFrame([], PRICE_DELIVERIES_SCHEMA).withColumn("week", _monday())
    late = KeyedTable(spark, f"{work_dir}/late_deliveries", nothing.schema, ["delivery_id"], ["week"])
    bars = KeyedTable(spark, f"{work_dir}/current_bars", current_bars(nothing).schema, ["ticker", "date"], ["week"])
    weeks = KeyedTable(spark, f"{work_dir}/weekly_bars", weeks_of(current_bars(nothing)).schema, ["ticker", "week_start"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("week", _monday())
        late.write(batch.where(_is_late()), batch_id)
        fresh = current_bars(batch.where(~_is_late()))
        touched = fresh.select("ticker", "week").distinct()
        numbers = [row.week for row in touched.select("week").distinct().collect()]  # bounded by the calendar
        known = bars.read(F.col("week").isin(numbers), before=batch_id).join(touched, ["ticker", "week"], "left_semi")
        merged = known.unionByName(fresh).groupBy("ticker", "date", "week").agg(F.max("bar").alias("bar"))
        weeks.write(weeks_of(bars.write(merged, batch_id)), batch_id)

    reader = spark.readStream.schema(PRICE_DELIVERIES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    process_available(reader.parquet(source), work_dir, apply)
    return weeks.read(), late.read().drop("week")
