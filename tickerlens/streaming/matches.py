"""Bars of the main feed matched with the vendors' deliveries while both arrive.

Both feeds are read as one stream and logged by the week in which a delivery
was received.  A micro-batch compares its deliveries with those logged for
the weeks within an hour of them, which are all that can match.  So matches
do not depend on which feed is read first or how it is cut into batches, and
a batch reads no more of the logs as they grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.sources.tables import PRICE_DELIVERIES_SCHEMA, VENDOR_DELIVERIES_SCHEMA
from tickerlens.streaming.keyed_table import KeyedTable, process_available

WITHIN_SECONDS = 3600
WEEK_SECONDS = 7 * 86_400


def _week(seconds_later: int = 0) -> Column:
    """Number of the week that holds the moment of receipt, or one so much later."""
    return F.floor((F.unix_micros("received_at") + seconds_later * 1_000_000) / (WEEK_SECONDS * 1_000_000)).cast("int")


def _log_rows(deliveries: DataFrame) -> DataFrame:
    """The columns that matching needs, with the week of receipt as a number."""
    vendor = F.col("vendor_id") if "vendor_id" in deliveries.columns else F.lit(None).cast("long").alias("vendor_id")
    return deliveries.select("delivery_id", vendor, "ticker", "date", "close", "received_at", _week().alias("week"))


def match_deliveries(main: DataFrame, vendors: DataFrame) -> DataFrame:
    """Pairs of the same ticker and date received at most an hour apart.

    Deliveries are compared within the hour of receipt and the hours beside it,
    so that a bar delivered over and over is spread over many tasks.
    """
    slot = F.floor(F.unix_micros("received_at") / (WITHIN_SECONDS * 1_000_000))
    apart = F.unix_micros("v.received_at") - F.unix_micros("m.received_at")
    left = main.withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1))).alias("m")
    pairs = left.join(vendors.withColumn("slot", slot).alias("v"), ["ticker", "date", "slot"])
    return pairs.where(F.abs(apart) <= WITHIN_SECONDS * 1_000_000).select(
        "m.delivery_id", F.col("v.delivery_id").alias("vendor_delivery_id"), "v.vendor_id",
        (apart / 1_000_000).alias("delay_seconds"), (F.col("v.close") - F.col("m.close")).alias("close_difference"))


def feed_matches(spark: SparkSession, main_source: str, vendor_source: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read both feeds as far as they are available; return every delivery of the main feed with its matches.

    A delivery without a match has one row with NULLs.  Called again with the
    same ``work_dir``, it goes on from its checkpoint; a batch that runs twice
    rewrites its own rows.
    """
    empty = [_log_rows(spark.createDataFrame([], s)) for s in (PRICE_DELIVERIES_SCHEMA, VENDOR_DELIVERIES_SCHEMA)]
    logs = [KeyedTable(spark, f"{work_dir}/{name}", rows.schema, ["delivery_id"], ["week"]) for name, rows in zip(("main_log", "vendor_log"), empty)]
    found = KeyedTable(spark, f"{work_dir}/matches", match_deliveries(*empty).schema, ["delivery_id", "vendor_delivery_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        main, vendors = (log.write(batch.where(F.col("from_vendor") == kind).dropDuplicates(["delivery_id"]), batch_id) for log, kind in zip(logs, (False, True)))
        near = batch.select(F.explode(F.array(_week(-WITHIN_SECONDS), _week(WITHIN_SECONDS))).alias("week")).distinct().collect()  # bounded by the calendar
        earlier_main, earlier_vendors = (log.read(F.col("week").isin([row.week for row in near]), before=batch_id) for log in logs)
        pairs = match_deliveries(main, vendors.unionByName(earlier_vendors)).unionByName(match_deliveries(earlier_main, vendors))
        found.write(pairs, batch_id)

    streams = []
    for source, schema, kind in ((main_source, PRICE_DELIVERIES_SCHEMA, False), (vendor_source, VENDOR_DELIVERIES_SCHEMA, True)):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(_log_rows(reader.parquet(source)).withColumn("from_vendor", F.lit(kind)))
    process_available(streams[0].unionByName(streams[1]), work_dir, apply)
    return logs[0].read().select("delivery_id", "ticker", "date").join(found.read(), "delivery_id", "left").select(
        "delivery_id", "vendor_delivery_id", "vendor_id", "ticker", "date", "delay_seconds", "close_difference")
