"""Upsert tables after compaction, and consolidated bars over several runs of the stream."""

from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir
from tickerlens.operators import reference_sql
from tickerlens.sources.tables import read_table
from tickerlens.streaming.keyed_table import compact_keyed_table, read_keyed_table, write_batch
from tickerlens.streaming.vendors import consolidate_stream


def test_reads_after_compaction_open_only_later_batches(spark, tmp_path):
    path, rows = f"{tmp_path}/table", lambda *r: spark.createDataFrame(r, "k int, v string")
    schema = rows((1, "")).schema
    current = lambda: read_keyed_table(spark, path, schema, ["k"])
    for n, batch in enumerate([rows((1, "a"), (2, "a")), rows((2, "b"), (3, "b"))]):
        write_batch(batch, path, n)
    for _ in range(2):  # a batch may run again
        compact_keyed_table(spark, path, schema, ["k"], 1)
    assert sorted(map(tuple, current().collect())) == [(1, "a"), (2, "b"), (3, "b")]
    write_batch(rows((3, "c")), path, 2)
    assert sorted(map(tuple, current().collect())) == [(1, "a"), (2, "b"), (3, "c")]
    assert not any("batch_id=0" in f or "batch_id=1" in f for f in current().inputFiles())


def test_corrections_and_better_vendors_replace_stored_bars(spark, tmp_path):
    folder = data_dir("odd")
    deliveries, precedence = (read_table(spark, folder, f"vendor_{name}") for name in ("deliveries", "precedence"))
    for part in (2, 0, 1):  # the stream stops after each part and goes on from its checkpoint
        deliveries.where(F.pmod(F.xxhash64("delivery_id"), F.lit(3)) == part).repartition(2).write.mode("append").parquet(f"{tmp_path}/in")
        bars = consolidate_stream(spark, f"{tmp_path}/in", precedence, f"{tmp_path}/work", max_files_per_trigger=1)
    assert_same(bars, reference_sql("consolidated_bars"), folder)
