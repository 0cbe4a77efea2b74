"""Dense, gap-free row numbers in a total order, computed without one big task.

A global ``row_number()`` window would pull every row into one partition.
Instead the rows are range-sorted once and checkpointed to the shared folder,
which fixes partitions and their order even if an executor is lost.  A row's
number is then its place in its partition plus the rows of all partitions
before it.  The row's id of arrival is the last sort column, so even a huge
group of identical rows is split between partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def ascending_nulls_first(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_number", start: int = 0) -> DataFrame:
    """Add ``name`` = ``start`` .. ``start + n - 1`` following ``order``.

    ``order`` must decide between any two rows that differ (list every
    column); rows equal in all columns take their numbers in any order.  The
    result's partitions follow one another in that order, so files written
    from it are sorted too.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    arrival = df.withColumn("_arrival", F.monotonically_increasing_id())
    sorted_rows = arrival.orderBy(*order, "_arrival").drop("_arrival").checkpoint(eager=True)
    pid = F.spark_partition_id()
    offsets, running = [], start
    for row in sorted(sorted_rows.groupBy(pid.alias("_pid")).count().collect(), key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["count"]
    offsets_df = spark.createDataFrame(offsets or [(0, start)], "_pid int, _offset bigint")
    place = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _PARTITION_SHIFT)
    placed = sorted_rows.select("*", pid.alias("_pid"), place.alias("_place"))
    # One small row per partition is broadcast.
    return placed.join(F.broadcast(offsets_df), "_pid").select((F.col("_offset") + F.col("_place")).alias(name), *df.columns)
