"""Export text files as numbered lines, the form that the line parser reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.session import materialize


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file in the folder ``path``: file name, line number from 1, and value.

    Only a newline ends a line.  Spark may read a large file in several
    blocks; a line's number is its place in its block plus the lines of the
    blocks before it, so files need not pass through one task.  The lines are
    stored once, which fixes their places even if an executor is lost.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = materialize(text.select(
        "value", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place")))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return lines.join(blocks, ["path", "block"]).select("file", (F.col("place") + F.col("shift")).alias("line_no"), "value")
