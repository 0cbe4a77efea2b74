"""Choice of training documents by importance resampling.

Two generative models over hashed word n-grams, one of the target text and one
of all raw text, give each document the ratio of its likelihoods.  Documents
are then drawn without replacement in proportion to it, by adding Gumbel noise
to its logarithm and keeping the largest sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.tables import stored
from tickerlens.llm.words import BETWEEN_WORDS, Words, in_chunks

BUCKETS = 1 << 16
BINS = 2048
FILTER_BITS = 1 << 26   # 8 MB


def _grams(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every word and every pair of words."""
    words = Words(run, BETWEEN_WORDS)
    first, pairs = words.ngrams(2)
    at = np.concatenate([np.arange(len(words.hashes)), first])
    return words.text_of(at), (np.concatenate([words.hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of the one column: every task counts, Spark adds up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, run in in_chunks(None if t is None else t.lower() for t in batch.column(0).to_pylist()):
                total += np.bincount(_grams(run)[1], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    out = np.zeros(BUCKETS)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def matching(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id is among the ``ids``.

    A bitmap of the hashed ids, of at most ``FILTER_BITS``, drops most others
    where they are read, so that the exact join moves little more than the
    texts it keeps.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(FILTER_BITS))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    ids = ids.select("doc_id").where("doc_id is not null").distinct()
    bitmaps = F.broadcast(ids.groupBy(part.alias("part_of_filter")).agg(F.bitmap_construct_agg(bit).alias("bits_of_filter")))
    byte = F.conv(F.hex(F.substring("bits_of_filter", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = documents.join(bitmaps, part == F.col("part_of_filter")).where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    # An inner join, which equals a semi join here: Spark moves the latter before the filter.
    return likely.select(*documents.columns).join(ids.hint("shuffle_hash"), "doc_id").select(*documents.columns)


def importance(documents: DataFrame, target: DataFrame, seed: int = 1, evidence: float = 100) -> DataFrame:
    """doc_id, log_ratio and key of every document.

    ``log_ratio`` is the mean over the text's n-grams of log(target / raw
    likelihood); without words it is 0.  The logarithm of a text's weight is
    ``evidence`` times that mean: every text counts as if it had so many
    n-grams, since with its full likelihood ratio a long text would be drawn
    or left out for certain by its length alone.  ``key`` adds Gumbel noise to
    the logarithm, drawn from a hash of doc_id and text.  Of two documents the
    one with weight a then has the larger key with probability a / (a + b).
    """
    wanted, raw = gram_counts(target.select("text")), gram_counts(documents.select("text"))
    ratio = np.log((wanted + 1) / (wanted.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))

    @F.pandas_udf("double")
    def ratios(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = np.zeros(len(texts))
            for at, run in in_chunks(None if t is None else t.lower() for t in texts):
                text, bucket = _grams(run)
                out[at : at + len(run)] = np.bincount(text, ratio[bucket], len(run)) / np.maximum(np.bincount(text, minlength=len(run)), 1)
            yield pd.Series(out)

    even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12).cast("double") + 0.5) / F.lit(float(1 << 52))
    gumbel = -F.log(-F.log(even))
    return documents.select("doc_id", ratios("text").alias("log_ratio"), gumbel.alias("noise")).select(
        "doc_id", "log_ratio", (evidence * F.col("log_ratio") + F.col("noise")).alias("key"))


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest of the one column, exactly: count in bins, and again within the bin that holds it."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    if low is None or k < 1:
        return float("inf")
    while low < high:
        width = (high - low) / BINS
        bin_ = F.least(F.floor((F.col(name) - low) / width), F.lit(BINS - 1)) if width > 0 else F.lit(0)
        rows = (values.where(F.col(name).between(low, high)).groupBy(bin_.alias("bin"))
                .agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).orderBy(F.desc("bin")).collect())
        for row in rows:
            if row.n >= k:
                break
            k -= row.n
        if len(rows) == 1 and (row.low, row.high) == (low, high):
            return low
        low, high = row.low, row.high
    return low


def resample(documents: DataFrame, target: DataFrame, share: float, seed: int = 1) -> DataFrame:
    """The drawn documents: doc_id, log_ratio and key.

    Draws ``share`` of all rows, rounded.  Only equal rows can tie, and ties
    at the border are all kept.  Null texts count as empty.  An empty
    ``target`` makes all documents alike but for their rare n-grams.
    """
    scored = stored(importance(documents, target, seed), "importance")
    border = kth_largest(scored.select("key"), round(share * scored.count()))
    return scored.where(F.col("key") >= border)
