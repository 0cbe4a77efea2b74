"""SQL ``rank()`` within groups, for groups of any size.

``rank() OVER (PARTITION BY g ORDER BY m DESC)`` puts each group in one task.
Here the rank of a value is computed as 1 plus the number of rows of its
group with a greater value:

1. rows are counted per (group, value), combining equal values map-side;
2. those counts are range-sorted by group and value (descending) and
   checkpointed, so a large group spreads over several sorted partitions;
3. a running sum inside each sorted partition gives the rows before a value
   within that partition, and a second running sum over the per-partition
   totals of each group (at most one row per partition) gives the rows in
   earlier partitions;
4. the ranks join back to the rows on (group, value).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.session import ensure_checkpoint_dir

_PARTITION_SHIFT = 33


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def _ranks(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """The rank, as ``name``, of every distinct non-NULL ``measure`` within its ``keys``."""
    counts = (df.where(F.col(measure).isNotNull()).groupBy(*keys, measure)
              .agg(F.count(F.lit(1)).alias("_c")))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(measure).desc()]
    sorted_counts = counts.orderBy(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    positioned = sorted_counts.select(
        "*", pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _PARTITION_SHIFT)).alias("_pos"))
    within = Window.partitionBy("_pid", *keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    positioned = positioned.withColumn("_before", F.coalesce(F.sum("_c").over(within), F.lit(0)))
    totals = positioned.groupBy("_pid", *keys).agg(F.sum("_c").alias("_t"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(earlier), F.lit(0))).drop("_t")
    return (positioned.alias("p").join(offsets.alias("o"), _null_safe_on(positioned, offsets, ["_pid", *keys]))
            .select(*[F.col(f"p.{k}").alias(k) for k in keys], F.col(f"p.{measure}").alias(measure),
                    (F.lit(1) + F.col("o._off") + F.col("p._before")).cast("int").alias(name)))


def rank_descending(df: DataFrame, keys: Sequence[str], names: dict[str, str]) -> DataFrame:
    """Add a rank per measure: 1 + rows of the same ``keys`` with a greater value; NULL for a NULL value.

    ``names`` maps each measure to the name of its rank.  Ties share a rank
    and leave gaps, as SQL ``rank()`` does.  Every measure is ranked from
    ``df`` itself, so store ``df`` first if it is costly to compute.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranked = df
    for measure, name in names.items():
        columns = [*keys, measure]
        ranks = _ranks(df, keys, measure, name).withColumnsRenamed({c: f"_r_{c}" for c in columns})
        same = [df[c].eqNullSafe(ranks[f"_r_{c}"]) for c in columns]
        ranked = ranked.join(ranks, reduce(Column.__and__, same), "left").drop(*[f"_r_{c}" for c in columns])
    return ranked
