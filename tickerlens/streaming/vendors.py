"""One price bar per ticker and day from several data vendors, and how the vendors compare.

A vendor's current bar is its latest received delivery, even if that has no
close.  Of the current bars with a close, the one of the most preferred vendor
is used; vendors without a precedence come last, and ties go to the smallest
vendor id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tickerlens.sources.tables import VENDOR_DELIVERIES_SCHEMA
from tickerlens.streaming.keyed_table import prepare_keyed_table, read_keyed_table, write_batch

VENDOR_BAR_KEYS = ["vendor_id", "ticker", "date"]
BAR_VALUES = ["open", "close", "low", "high", "volume"]


def _latest_bar() -> Column:
    return F.max(F.struct("received_at", "delivery_id", *BAR_VALUES)).alias("bar")


def _preferred_bar() -> Column:
    """Of rows with precedence, vendor_id and bar, the one to use; null if no bar has a close."""
    ranked = F.struct(F.col("precedence").isNull().alias("unranked"), "precedence", "vendor_id", "bar")
    return F.min(F.when(F.col("bar.close").isNotNull(), ranked))


def vendor_bars(deliveries: DataFrame) -> DataFrame:
    """Current bar per vendor, ticker and day; works on a table and on a stream."""
    return deliveries.groupBy(*VENDOR_BAR_KEYS).agg(_latest_bar())


def choose_bars(bars: DataFrame, precedence: DataFrame) -> DataFrame:
    """One row per ticker and day of ``bars``; its values are null if no vendor has a close."""
    ranked = bars.join(precedence.select("vendor_id", "precedence"), "vendor_id", "left")
    chosen = ranked.groupBy("ticker", "date").agg(_preferred_bar().alias("best"), F.count("bar.close").alias("candidates"))
    return chosen.select("ticker", "date", "best.vendor_id", "best.bar.delivery_id",
                         *[F.col(f"best.bar.{c}").alias(c) for c in BAR_VALUES], "best.bar.received_at", "candidates")


def consolidate_stream(spark: SparkSession, source: str, precedence: DataFrame, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read all deliveries available at ``source`` as a stream and return the consolidated bars.

    ``work_dir`` holds the checkpoint and two tables: the vendors' current
    bars and the chosen ones.  A micro-batch chooses anew only for the
    tickers and days it touched, so a better vendor or a correction replaces
    what was stored.  A day that loses its last close is stored without values
    and left out of the result.  Called again, it goes on from the checkpoint;
    a batch that runs twice rewrites its own folder.
    """
    current, chosen = f"{work_dir}/vendor_bars", f"{work_dir}/consolidated_bars"
    for path in (current, chosen):
        prepare_keyed_table(path)
    nothing = vendor_bars(spark.createDataFrame([], VENDOR_DELIVERIES_SCHEMA))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("year", F.year("date")), current, batch_id, partition_by=("year",))
        stored = StructType([*nothing.schema.fields, StructField("year", IntegerType())])
        changed = spark.read.schema(stored).parquet(f"{current}/batch_id={batch_id}")
        years = [row["year"] for row in changed.select("year").distinct().collect()]
        bars = read_keyed_table(spark, current, nothing.schema, VENDOR_BAR_KEYS, ("year",), F.col("year").isin(years))
        touched = bars.join(changed.select("ticker", "date").distinct(), ["ticker", "date"], "left_semi")
        write_batch(choose_bars(touched, precedence), chosen, batch_id)

    reader = spark.readStream.schema(VENDOR_DELIVERIES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    (vendor_bars(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(apply)
     .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    schema = choose_bars(nothing, precedence).schema
    return read_keyed_table(spark, chosen, schema, ["ticker", "date"]).where("vendor_id is not null")


def vendor_scorecard(deliveries: DataFrame, precedence: DataFrame) -> DataFrame:
    """Per vendor: deliveries, current bars, and how many are chosen, the only ones, or differ from the chosen close."""
    bars = deliveries.groupBy(*VENDOR_BAR_KEYS).agg(_latest_bar(), F.count_distinct("delivery_id").alias("deliveries"))
    same_day = Window.partitionBy("ticker", "date")  # holds at most one row per vendor
    judged = (bars.join(precedence.select("vendor_id", "precedence"), "vendor_id", "left")
              .select("vendor_id", "deliveries", F.col("bar.close").alias("close"),
                      _preferred_bar().over(same_day).alias("best"), F.count("bar.close").over(same_day).alias("candidates")))
    has_close = F.col("close").isNotNull()
    counts = judged.groupBy("vendor_id").agg(
        F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("best.vendor_id") == F.col("vendor_id")).alias("chosen"),
        F.count_if(has_close & (F.col("candidates") == 1)).alias("sole"),
        F.count_if(has_close & (F.col("close") != F.col("best.bar.close"))).alias("differing"))
    numbers = ["deliveries", "bars", "chosen", "sole", "differing"]
    return counts.join(precedence.select("vendor_id", "name"), "vendor_id", "full_outer").select(
        "vendor_id", "name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers])
