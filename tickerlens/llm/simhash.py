"""Near-duplicate documents by 64-bit SimHash, with pigeonring filtering of candidates.

Two fingerprints of four 16-bit segments that differ in at most three bits
have, going round the ring of segments, a start from which the differences
of the first one, two and three segments never exceed their proportional share
of the three: 0, 1 and 2 bits.  The first two shares make a join key (one
segment equal, the next within one bit), the third prunes what the join finds,
and only the rest is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.tables import free_name, stored
from tickerlens.operators.similarity import connected_components

SEGMENTS, SEGMENT_BITS = 4, 16
MAX_DISTANCE = 3


def fingerprint_of(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of the word shingles of a text, A-Z in lower case.

    A bit is set if it is set in more than half of the shingles' XXH64 values,
    repeats counted.  A text with fewer words is one shingle; without words
    the fingerprint is zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest, ends = xxhash.xxh64_intdigest, starts[min(shingle, len(words)):]
    ones, done = np.zeros(64, np.int64), 0
    for at in range(0, len(ends), 1 << 16):
        some = [digest(line[a : b - 1], seed) for a, b in zip(starts[at:], ends[at : at + (1 << 16)])]
        bits = np.unpackbits(np.array(some, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
        done += len(some)
    return int(np.packbits(ones * 2 > done).view(">i8")[0])


def add_fingerprint(documents: DataFrame, column: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """Add the SimHash of each whole text as a long."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return documents.withColumn(column, fingerprints("text"))


def _turned(fingerprint: Column, segment: int) -> Column:
    """The fingerprint rotated so that the given segment comes first."""
    bits = SEGMENT_BITS * segment
    if not bits:
        return fingerprint
    return F.shiftleft(fingerprint, bits).bitwiseOR(F.shiftrightunsigned(fingerprint, 64 - bits))


def near_pairs(fingerprints: DataFrame) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints that differ in at most three bits, each at least once.

    ``fingerprints`` has one distinct long column, fingerprint.  Of two second
    segments one bit apart one has an odd number of ones, so only odd ones are
    also looked up with each bit flipped: nine keys per segment on average.
    """
    turns = F.explode(F.array(*[
        F.struct(F.lit(k).cast("long").alias("segment"), _turned(F.col("fingerprint"), k).alias("turned")) for k in range(SEGMENTS)]))
    rows = fingerprints.select("fingerprint", turns.alias("t")).select("fingerprint", "t.segment", "t.turned")
    head = F.shiftrightunsigned("turned", 2 * SEGMENT_BITS)
    rows = rows.select("turned", "segment", head.alias("head"))
    key = F.shiftleft(F.col("segment"), 2 * SEGMENT_BITS)
    flips = F.array(*[F.lit(0).cast("long")], *[F.lit(1 << b).cast("long") for b in range(SEGMENT_BITS)])
    odd = F.bit_count(F.col("head").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))) % 2 == 1
    looked_up = (rows.select(F.col("turned").alias("a"), "segment", "head",
                             F.explode(F.when(odd, flips).otherwise(F.array(F.lit(0).cast("long")))).alias("flip"))
                 .select("a", "segment", "flip", key.bitwiseOR(F.col("head").bitwiseXOR(F.col("flip"))).alias("key")))
    held = rows.select(F.col("turned").alias("b"), key.bitwiseOR(F.col("head")).alias("key"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    found = looked_up.join(held, (looked_up["key"] == held["key"])
                           & ((F.col("flip") != 0) | (F.col("a") < F.col("b")))
                           & (F.bit_count(F.shiftrightunsigned(differing, SEGMENT_BITS)) <= 2)
                           & (F.bit_count(differing) <= MAX_DISTANCE))
    back = lambda c: F.coalesce(*[F.when(F.col("segment") == k, _turned(F.col(c), (SEGMENTS - k) % SEGMENTS)) for k in range(SEGMENTS)])
    return found.select(back("a").alias("a"), back("b").alias("b"))


def near_duplicates(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id.

    Documents whose fingerprints differ in at most three bits are linked;
    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included.  Null texts count as empty, empty texts share fingerprint
    zero, and repeated rows stay.  Equal fingerprints are merged before any
    comparison, so a large group of copies costs as much as one document.  A
    fingerprint whose rows all have a null doc_id links nothing and keeps a
    null component_id.
    """
    marked = stored(add_fingerprint(documents.select("doc_id", "text"), "fingerprint", shingle).drop("text"), "fingerprints")
    owners = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("owner")).where("owner is not null"), "owners")
    pairs = near_pairs(owners.select("fingerprint"))
    edges = (pairs.join(owners.select(F.col("fingerprint").alias("a"), F.col("owner").alias("u")), "a")
             .join(owners.select(F.col("fingerprint").alias("b"), F.col("owner").alias("v")), "b").select("u", "v"))
    groups = connected_components(edges)
    classes = owners.join(groups, owners["owner"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "owner").alias("component_id"))
    return marked.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """Keep one row of every group, that with the smallest doc_id; rows with a null doc_id all stay.

    Rows are told apart by a number stored with them, not by doc_id.  So of a
    row that the table holds twice one goes, and a text that shares its doc_id
    with a copy of another document stays.
    """
    row = free_name(documents, "row_number")
    numbered = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    named = numbered.where("doc_id is not null")
    groups = near_duplicates(named.select(F.col(row).alias("doc_id"), "text"), shingle).select(F.col("doc_id").alias(row), "component_id")
    members = stored(groups.join(named.select(row, "doc_id"), row), "members")
    kept = members.groupBy("component_id").agg(F.min(F.struct("doc_id", row)).alias("first")).select(F.col(f"first.{row}").alias(row))
    dropped = members.select(row).join(kept, row, "left_anti")
    return numbered.join(dropped, row, "left_anti").select(*documents.columns)
