"""Intermediate results as Parquet tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.session import checkpoint_root


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs only its own tasks.  The tables lie below
    ``spark.checkpoint.dir`` and can be deleted once the results are written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tickerlens-llm/{purpose}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores added if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drawn_labels(labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of a label table, drawn by a hash of doc_id and marked for broadcast, since their number is bounded."""
    rows = labels.where("doc_id is not null")
    return F.broadcast(rows.orderBy(F.xxhash64("doc_id"), *rows.columns).limit(most))
