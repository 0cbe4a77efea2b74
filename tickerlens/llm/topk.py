"""Exact top-k search by inner product, block by block.

Rows are laid in ranges of similar vectors, and each range keeps the largest
and smallest value of every component.  Their products with a query, summed,
bound every score in the range.  A query scores the ranges in order of that
bound and stops at the first below its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 8192      # queries that a task answers together
ROWS_HELD = 1 << 15     # rows that a task lays in ranges together
RANGE = 128             # rows in a range
SCALE = 256


def quantised(vectors: list) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can take part, and floor(256 x) of their components, the shorter ones filled up with zeros.

    Vectors that are null, or hold a null or a value that is not finite, take
    no part.
    """
    rows = [None if v is None or any(x is None for x in v) else np.asarray(v, float) for v in vectors]
    valid = np.array([i for i, v in enumerate(rows) if v is not None and np.isfinite(v).all()], np.int64)
    width = max((len(rows[i]) for i in valid), default=0)
    out = np.zeros((len(valid), width))
    for k, i in enumerate(valid):
        out[k, : len(rows[i])] = rows[i]
    return valid, np.floor(SCALE * out)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T without rounding: doubles hold the sums exactly unless values are huge."""
    reach = (np.abs(a).max(initial=0)) * (np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if reach < 2**53:
        return a @ b.T
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    return whole[0] @ whole[1].T


def _fit(m: np.ndarray, width: int) -> np.ndarray:
    return np.pad(m, ((0, 0), (0, width - m.shape[1])))


class Best:
    """The k best rows of each query so far; equal scores go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.scores = np.full((len(queries), k), -np.inf, object if queries.dtype == object else float)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def add(self, which: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer rows to the queries ``which``; a query is no candidate for itself."""
        if scores.dtype == object and self.scores.dtype != object:
            self.scores = self.scores.astype(object)
        own = self.query_ids[which][:, None] == ids
        scores = np.where(own, -np.inf, scores)
        ids = np.where(own, np.iinfo(np.int64).max, ids)
        all_scores, all_ids = np.hstack([self.scores[which], scores]), np.hstack([self.ids[which], ids])
        if scores.shape[1] > 4 * self.k and all_scores.dtype != object:  # leave out what is below the k-th score
            least = -np.partition(-all_scores, self.k - 1, 1)[:, self.k - 1]
            most = int((all_scores >= least[:, None]).sum(1).max())
            keep = np.argsort(-all_scores, 1, kind="stable")[:, :most]
            all_scores, all_ids = np.take_along_axis(all_scores, keep, 1), np.take_along_axis(all_ids, keep, 1)
        order = np.lexsort((all_ids, -all_scores), 1)[:, : self.k] if all_scores.dtype != object else np.array(
            [sorted(range(len(s)), key=lambda i: (-s[i], x[i]))[: self.k] for s, x in zip(all_scores, all_ids)])
        self.scores[which] = np.take_along_axis(all_scores, order, 1)
        self.ids[which] = np.take_along_axis(all_ids, order, 1)

    def search(self, ids: np.ndarray, rows: np.ndarray, pivots: np.ndarray) -> None:
        """Score rows, range by range; rows are laid beside the pivot that they are most like."""
        width = max(rows.shape[1], self.queries.shape[1])
        rows, queries, pivots = _fit(rows, width), _fit(self.queries, width), _fit(pivots, width)
        near = np.argmax(rows @ pivots.T, 1)
        order = np.lexsort((ids, near))
        ids, rows = ids[order], rows[order]
        starts = np.arange(0, len(rows), RANGE)
        most, least = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
        bounds = _products(np.maximum(queries, 0), most) + _products(np.minimum(queries, 0), least)
        turn = np.argsort(-bounds, 1, kind="stable")
        going = np.arange(len(queries))
        for step in range(len(starts)):
            nth = turn[going, step]
            open_ = bounds[going, nth] >= self.scores[going, -1]
            going, nth = going[open_], nth[open_]
            if not len(going):
                break
            by = np.argsort(nth, kind="stable")
            for part in np.split(by, np.flatnonzero(np.diff(nth[by])) + 1):
                a = starts[nth[part[0]]]
                self.add(going[part], ids[a : a + RANGE], _products(queries[going[part]], rows[a : a + RANGE]))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each row that ``is_query`` holds for, the k other rows with the largest inner product.

    ``vectors`` has vec_id (integer) and embedding (array of numbers), whose
    components count as floor(256 x).  Returns query_id, rank from 1, vec_id
    and score; equal scores go to the smaller vec_id, and with fewer other
    rows there are fewer ranks.  Scores beyond a long are cut to its range.
    Unusable vectors (see ``quantised``) and null ids take no part.

    Queries and rows are dealt into blocks by their ids, and every pair of
    blocks meets in a task of its own, so neither the driver nor a task ever
    holds more than one block of each.
    """
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = max(1, math.ceil(n_rows / ROWS_HELD)), max(1, math.ceil(n_queries / QUERY_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = rows.where("asks").select("vec_id", "embedding", block(query_blocks).alias("query_block"), every(row_blocks).alias("row_block"))
    searched = rows.select("vec_id", "embedding", every(query_blocks).alias("query_block"), block(row_blocks).alias("row_block"))
    pair = ["query_block", "row_block"]
    found = asked.groupBy(*pair).cogroup(searched.groupBy(*pair)).applyInArrow(
        lambda queries, others: _search_block(queries, others, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_block(asked: pa.Table, searched: pa.Table, k: int) -> pa.Table:
    """The best rows of one block for every query of another."""
    (names, queries), (ids, rows) = (_usable(table) for table in (asked, searched))
    best = Best(names, queries, k)
    if len(names) and len(ids):
        best.search(ids, rows, queries[:: max(1, len(queries) // 64)])
    query, place = np.nonzero(best.ids < np.iinfo(np.int64).max)
    limits = np.iinfo(np.int64)
    scores = [min(max(int(s), limits.min), limits.max) for s in best.scores[query, place]]
    return pa.table({"query_id": pa.array(names[query], pa.int64()), "vec_id": pa.array(best.ids[query, place], pa.int64()), "score": pa.array(scores, pa.int64())})


def _usable(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and quantised vectors of the rows that can take part."""
    valid, vectors = quantised(table["embedding"].to_pylist())
    return np.array(table["vec_id"].to_pylist(), np.int64)[valid], vectors
