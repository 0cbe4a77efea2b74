"""Hard negatives for contrastive training: near rows of another label, per anchor and positive.

Scores are packed into keys that sort by anchor, falling score and id.  Spark
deals the keys by anchor and sorts them on the way, so that one pass over an
anchor meets its positives and negatives in order: a positive opens a window,
the negatives that follow go to every open window, and a window closes when it
is full or the scores fall below its border.  No anchor is ever held whole.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.tables import stored

SCALE = 256
MOST = 1 << 17      # rows or anchors that one task compares
AT_ONCE = 64        # anchors that are multiplied together
KEY = struct.Struct(">QQBQ")
TOP = 1 << 63
OPENS, FILLS = 0, 1     # a positive comes before negatives of the same score
LONGS = np.iinfo(np.int64)


def usable_rows(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding of the rows that take part, one per vec_id.

    Left out are rows with a null among these, or with a component that is
    null or not finite.  Of rows that share a vec_id the one with the smallest
    label, then vector, stands for all.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    return (rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row"))
            .select("vec_id", "row.label", "row.embedding"))


def matrix(column: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """floor(256 x) of the components, a row per vector; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), max(sizes.max(initial=0), width)))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * out)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products as longs; those beyond a long are cut to its range."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:  # doubles hold every sum exactly
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, LONGS.min, LONGS.max).astype(np.int64)


def _first(scores: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """The k of the rows ``at`` with the largest scores; ``at`` rises with the id, and ties go to the smaller."""
    if len(at) > k:
        some = scores[at]
        least = np.partition(some, len(at) - k)[len(at) - k]
        above = at[some > least]
        at = np.concatenate([above, at[some == least][: k - len(above)]])
    return at


def _each_pair(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], choose: Callable, k: int) -> DataFrame:
    """anchor, score and id of the rows that ``choose`` takes for each anchor out of each block of rows.

    Rows and anchors are dealt into blocks by a hash of their ids, and every
    block of rows meets every block of anchors in a group of its own.
    """
    many = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows, n_anchors = sizes
    blocks, slots = max(1, -(-n_rows // MOST), min(many, n_rows // 256)), max(1, -(-n_anchors // MOST))
    of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("*", of(blocks).alias("block"), every(slots).alias("slot")).groupBy("block", "slot")
    right = anchors.select("*", of(slots).alias("slot"), every(blocks).alias("block")).groupBy("block", "slot")

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, labels = (rows[c].to_numpy() for c in ("vec_id", "label"))
        names, kinds = (anchors[c].to_numpy() for c in ("vec_id", "label"))
        extra = anchors["positives"].to_pylist() if "positives" in anchors.column_names else [None] * len(names)
        vectors, wanted = matrix(rows["embedding"]), matrix(anchors["embedding"])
        width = max(vectors.shape[1], wanted.shape[1])
        vectors, wanted = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, wanted))
        out = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(names), AT_ONCE):
            for i, scores in enumerate(products(wanted[start : start + AT_ONCE], vectors), start):
                taken = choose(scores, labels == kinds[i], ids != names[i], extra[i], k)
                out.append(np.stack([np.full(len(taken), names[i]), scores[taken], ids[taken]]))
        return pa.table(dict(zip(("anchor", "score", "id"), np.concatenate(out, 1))))

    return left.cogroup(right).applyInArrow(compare, "anchor long, score long, id long")


def _positives(scores: np.ndarray, same: np.ndarray, other: np.ndarray, _: None, k: int) -> np.ndarray:
    return _first(scores, np.flatnonzero(same & other), k)


def _negatives(scores: np.ndarray, same: np.ndarray, other: np.ndarray, positives: list[int], k: int) -> np.ndarray:
    """The first k rows of another label in the window of any positive."""
    taken = [np.zeros(0, np.int64)]
    for top in set(positives):
        taken.append(_first(scores, np.flatnonzero((scores <= top) & (scores >= lowest(top)) & ~same & other), k))
    return np.unique(np.concatenate(taken))


def lowest(positive: int) -> int:
    """The least score of a negative: four fifths of the positive's, rounded up."""
    return -(-4 * int(positive) // 5)


def pack(anchor: int, score: int, kind: int, row: int) -> bytes:
    """A key whose bytes sort by anchor, falling score, kind and id."""
    return KEY.pack(anchor + TOP, TOP - 1 - score, kind, row + TOP)


def unpack(key: bytes) -> tuple[int, int, int, int]:
    anchor, score, kind, row = KEY.unpack(key)
    return anchor - TOP, TOP - 1 - score, kind, row - TOP


def fill_windows(keys: Iterable[bytes], k: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Anchor, positive, rank, negative and both scores, from keys in order."""
    now, windows = None, []  # a window: positive, its score, negatives so far
    for key in keys:
        anchor, score, kind, row = unpack(key)
        if anchor != now:
            now, windows = anchor, []
        if kind == OPENS:
            windows.append([row, score, 0])
            continue
        windows = [w for w in windows if w[2] < k and score >= lowest(w[1])]
        for window in windows:
            window[2] += 1
            yield anchor, window[0], window[2], row, window[1], score


def mine_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``vectors`` has vec_id (integer), label (integer) and embedding (array of
    numbers), whose components count as floor(256 x); ``is_anchor`` may use
    vec_id and label.  Scores are inner products with the anchor, higher ones
    first, ties to the smaller vec_id.  An anchor's positives are its first
    ``n_positives`` other rows of the same label.  A positive's negatives are
    the first ``n_negatives`` rows of another label that score from 80% to
    100% of the positive; a positive below zero has none.  With fewer rows
    there are fewer of either.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score
    and negative_score.  ``usable_rows`` tells which rows take part.
    """
    spark = vectors.sparkSession
    rows = stored(usable_rows(vectors), "vectors")
    anchors = stored(rows.where(is_anchor), "anchors")
    sizes = rows.count(), anchors.count()
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = _each_pair(rows, anchors, sizes, _positives, n_positives)
    positives = stored(near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_positives).drop("rank"), "positives")
    scores = positives.groupBy(F.col("anchor").alias("vec_id")).agg(F.collect_list("score").alias("positives"))
    negatives = _each_pair(rows, anchors.join(scores, "vec_id"), sizes, _negatives, n_negatives)
    pairs = positives.withColumn("kind", F.lit(OPENS)).unionByName(negatives.withColumn("kind", F.lit(FILLS)))
    keys = pairs.select("anchor", "score", "kind", "id").rdd.map(lambda r: (pack(*r), None))
    many = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.repartitionAndSortWithinPartitions(many, lambda key: zlib.crc32(key[:8]))
    mined = ordered.mapPartitions(lambda part: fill_windows((key for key, _ in part), n_negatives))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.createDataFrame(mined, schema, verifySchema=False)
