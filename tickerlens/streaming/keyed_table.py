"""An upsert table written by a streaming ``foreachBatch``.

Each micro-batch writes the rows it changed into its own ``batch_id=N``
folder with mode overwrite, so replaying a batch after a failure rewrites the
same folder and never doubles a row.  Reading resolves every key to the row
of its newest batch.  Stream state is cumulative per key, so the newest row
of a key is always its complete current value.

Compaction writes the resolved content through batch N once, to
``_compacted/upto=N``; readers then take the newest compacted copy plus only
the batch folders after N, so the files that a read lists and opens do not
grow with the number of batches.  Folders whose
names start with ``_`` are invisible to plain Parquet reads of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tickerlens.session import make_dirs

BATCH_COLUMN = "batch_id"


def prepare_keyed_table(path: str) -> None:
    """Make sure the table folder exists so an empty table can be read."""
    make_dirs(SparkSession.active(), path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's changed rows; idempotent for a replayed batch.

    ``partition_by`` names integer columns (such as a year) to lay the batch
    out by, so that readers interested in a few values skip the rest.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def _gathered(rows: DataFrame, partition_by: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Rows in ranges of the layout columns and keys, so that few tasks write to each folder.

    A folder with most of the rows is still written by many.
    """
    return rows.repartitionByRange(*dict.fromkeys([*partition_by, *keys])) if partition_by else rows


COMPACTED_DIR = "_compacted"


def _numbered_folders(spark: SparkSession, path: str, prefix: str, above: int = -1) -> list[int]:
    """Numbers N > ``above`` of the complete folders ``prefix=N`` directly in ``path``, from a listing of names."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    numbers = [int(name[len(prefix) + 1:]) for name in names if name.startswith(f"{prefix}=")]
    return [n for n in numbers if n > above and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{prefix}={n}/_SUCCESS"))]


def _latest_compaction(spark: SparkSession, path: str) -> int | None:
    """Batch id of the newest complete compacted copy."""
    return max(_numbered_folders(spark, f"{path.rstrip('/')}/{COMPACTED_DIR}", "upto"), default=None)


def _versions(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]) -> DataFrame:
    """All stored versions with their batch id: newest compacted copy plus later batches."""
    extra = [StructField(c, IntegerType()) for c in partition_by if c not in schema.fieldNames()]
    data = StructType(list(schema.fields) + extra)
    full = StructType(list(data.fields) + [StructField(BATCH_COLUMN, IntegerType())])
    path, upto = path.rstrip("/"), _latest_compaction(spark, path)
    if upto is None:
        return spark.read.schema(full).parquet(path)
    compacted = (spark.read.schema(data).parquet(f"{path.rstrip('/')}/{COMPACTED_DIR}/upto={upto}")
                 .withColumn(BATCH_COLUMN, F.lit(upto)))
    later = [f"{path}/{BATCH_COLUMN}={n}" for n in _numbered_folders(spark, path, BATCH_COLUMN, upto)]
    if not later:
        return compacted
    return spark.read.schema(full).option("basePath", path).parquet(*later).unionByName(compacted)


def compact_keyed_table(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
                        through_batch: int, partition_by: Sequence[str] = ()) -> None:
    """Store the resolved content through ``through_batch`` as one compacted copy.

    A batch that runs again leaves a complete copy as it is: the copy holds the
    same rows, and its own content would be read to rewrite it.
    """
    if _latest_compaction(spark, path) == through_batch:
        return
    extra = [c for c in partition_by if c not in schema.fieldNames()]
    current = read_keyed_table(spark, path, schema, keys, partition_by,
                               where=F.col(BATCH_COLUMN) <= through_batch, keep=extra)
    writer = _gathered(current, partition_by, keys).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/{COMPACTED_DIR}/upto={through_batch}")


def read_keyed_table(spark: SparkSession, path: str, schema: StructType,
                     keys: Sequence[str], partition_by: Sequence[str] = (),
                     where: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Current content: for each key the row from its newest batch.

    ``where`` may only test key columns, ``partition_by`` columns (values
    every version of a key shares) or the batch id; it is applied before
    resolving versions, so a test on a partition column prunes whole
    folders.  ``keep`` names partition columns to return as well.
    """
    keys = list(keys)
    raw = _versions(spark, path, schema, partition_by)
    if where is not None:
        raw = raw.where(where)
    values = [f.name for f in schema.fields if f.name not in keys] + list(keep)
    newest = (raw.groupBy(*keys)
              .agg(F.max(F.struct(F.col(BATCH_COLUMN).alias("_b"),
                                  *[F.col(c) for c in values])).alias("_r")))
    return newest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values]).select(
        *[f.name for f in schema.fields], *keep)


@dataclass
class KeyedTable:
    """One upsert table with its keys and layout, compacted every ``compact_every`` batches.

    ``partition_by`` names integer columns of the schema.  Rows of a batch
    must be complete current values of their keys, as readers take the newest.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    compact_every: int = 50

    def __post_init__(self) -> None:
        make_dirs(self.spark, self.path)

    def read(self, where: Column | None = None, before: int | None = None) -> DataFrame:
        """Current rows, or those stored before a batch; ``where`` may test keys and partition columns."""
        if before is not None:
            earlier = F.col(BATCH_COLUMN) < before
            where = earlier if where is None else where & earlier
        return read_keyed_table(self.spark, self.path, self.schema, self.keys, self.partition_by, where)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's rows and return them as stored."""
        rows = _gathered(rows.select(*self.schema.fieldNames()), self.partition_by, self.keys)
        write_batch(rows, self.path, batch_id, self.partition_by)
        if (batch_id + 1) % self.compact_every == 0:
            compact_keyed_table(self.spark, self.path, self.schema, self.keys, batch_id, self.partition_by)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")


def process_available(stream: DataFrame, work_dir: str, apply: Callable[[DataFrame, int], None]) -> None:
    """Hand all data that a stream has now to ``apply`` in micro-batches, from where the last run stopped."""

    def apply_once_read(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    (stream.writeStream.foreachBatch(apply_once_read).option("checkpointLocation", f"{work_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
