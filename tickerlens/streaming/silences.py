"""Stocks that stop arriving in the feed: an alarm per silence, and when the stock came back.

Per ticker the job keeps the spans in which deliveries followed each other
without a silence.  A new delivery starts a span, lengthens one or joins two,
in whatever order the feed is read, and the gaps between spans are the
silences.  So what is kept grows with the silences and not with the feed.  The
feed's own clock, its latest delivery of any ticker, tells when an alarm is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.sources.tables import PRICE_DELIVERIES_SCHEMA
from tickerlens.streaming.keyed_table import KeyedTable, process_available

SILENT_HOURS = 84


def _alarm(last: Column) -> Column:
    return last + F.make_dt_interval(hours=F.lit(SILENT_HOURS))


def _hours(deliveries: DataFrame) -> DataFrame:
    """First and last receipt per ticker and hour, as however many deliveries of one hour hold no silence."""
    hour = F.floor(F.unix_micros("received_at") / 3_600_000_000)
    return deliveries.groupBy("ticker", hour.alias("hour")).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).drop("hour")


def joined_spans(pieces: DataFrame) -> DataFrame:
    """Per ticker the spans without a silence, in order, from pieces with first and last receipt."""
    by_time = Window.partitionBy("ticker").orderBy("first", "last")
    reach = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reach.isNull() | (F.col("first") > _alarm(reach)), 1)
    return (pieces.withColumn("starts", starts).withColumn("span", F.count("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("ticker", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))


def silences(spans: DataFrame) -> DataFrame:
    """Gaps between spans, and open ends whose alarm the latest delivery of any ticker has passed."""
    clock = spans.agg(F.max(F.element_at("spans", -1)["last"]).alias("clock"))
    gaps = F.transform("spans", lambda span, i: F.struct(span["last"].alias("silent_since"), F.get("spans", i + 1)["first"].alias("resumed_at")))
    found = spans.select("ticker", F.inline(gaps)).join(F.broadcast(clock)).withColumn("alarm_at", _alarm(F.col("silent_since")))
    return found.where("resumed_at is not null or clock > alarm_at").select("ticker", "silent_since", "alarm_at", "resumed_at")


def silent_tickers(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Read the deliveries available at ``source`` as a stream; return the silences and the alarms as they were raised.

    After each micro-batch every ticker that is silent by then has its alarm in
    the second table, while it is still silent.  An alarm that a delivery read
    later disproves stays there and is gone from the first.  Called again with
    the same ``work_dir``, the job goes on from its checkpoint.
    """
    nothing = joined_spans(_hours(spark.createDataFrame([], PRICE_DELIVERIES_SCHEMA)))
    kept = KeyedTable(spark, f"{work_dir}/spans", nothing.schema, ["ticker"])
    alarms = KeyedTable(spark, f"{work_dir}/alarms", silences(nothing).drop("resumed_at").schema, ["ticker", "silent_since"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = _hours(batch)
        known = kept.read(before=batch_id).join(fresh.select("ticker").distinct(), "ticker", "left_semi").select("ticker", F.inline("spans"))
        kept.write(joined_spans(known.unionByName(fresh)), batch_id)
        alarms.write(silences(kept.read()).where("resumed_at is null"), batch_id)

    reader = spark.readStream.schema(PRICE_DELIVERIES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    process_available(reader.parquet(source), work_dir, apply)
    return silences(kept.read()), alarms.read()
