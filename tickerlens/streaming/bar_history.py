"""Every version of a bar with the time span in which it was the known one.

The table has two time axes: the trading day of a bar, and the span from the
receipt of a version to that of the next.  A micro-batch puts its versions
among the stored ones of the same bars and corrects their spans, so a version
that is read after its successor still gets its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.sources.tables import PRICE_DELIVERIES_SCHEMA
from tickerlens.streaming.keyed_table import KeyedTable, process_available

COLUMNS = ["delivery_id", "ticker", "date", "open", "close", "adj_close", "low", "high", "volume", "known_from", "known_to"]


def spans(versions: DataFrame) -> DataFrame:
    """Versions with known_to set to the known_from of the next one of their bar."""
    following = Window.partitionBy("ticker", "date").orderBy("known_from", "delivery_id")
    return versions.withColumn("known_to", F.lead("known_from").over(following))


def as_known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The bars as they were known at a moment: at most one per ticker and date."""
    return history.where((F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment)))


def bar_history(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the deliveries available at ``source`` as a stream and return all versions with their spans.

    Called again with the same ``work_dir``, it goes on from its checkpoint.
    Stored versions are laid out by month of the bar, and a batch reads only
    the months that it touches.
    """
    month = (F.year("date") * 12 + F.month("date")).alias("month")
    versions = lambda rows: rows.withColumnRenamed("received_at", "known_from").select("*", F.lit(None).cast("timestamp").alias("known_to"), month).select(*COLUMNS, "month")
    table = KeyedTable(spark, f"{work_dir}/versions", versions(spark.createDataFrame([], PRICE_DELIVERIES_SCHEMA)).schema, ["delivery_id"], ["month"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = versions(batch).dropDuplicates(["delivery_id"])
        bars = fresh.select("ticker", "date").distinct()
        months = [row.month for row in fresh.select("month").distinct().collect()]  # bounded by the calendar
        known = table.read(F.col("month").isin(months), before=batch_id).join(bars, ["ticker", "date"], "left_semi")
        table.write(spans(known.unionByName(fresh).dropDuplicates(["delivery_id"])), batch_id)

    reader = spark.readStream.schema(PRICE_DELIVERIES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    process_available(reader.parquet(source), work_dir, apply)
    return table.read().select(*COLUMNS)
