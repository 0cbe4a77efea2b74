"""Companies with similar multi-year trends: near pairs and linked clusters.

Near pairs are found with a grid band join instead of comparing every pair:
each three-year window is put in a cell of side ``2 * tolerance`` per year,
and each window probes the cells its search box overlaps (one or two per
year).  With a box of the full tolerance every pair within the tolerance
meets in exactly one probed cell, so the join is exact; the probe side grows
about 8x, and no candidate is further than two tolerances away.  The
approximate search probes a smaller box (``reach`` of the tolerance): it
still returns only exact rows, finds every pair whose gaps are all within
the reach, and probes about 5.4 cells instead of 8.  A cell with very many
windows is split into parts, so that its pairs are made by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.trends import consecutive_year_windows, trend_ticker_years, ticker_trend_windows
from tickerlens.session import ensure_checkpoint_dir, materialize

TOLERANCE = 1.0
PART_ROWS = 20_000  # windows of one cell that a task compares a row with
_PCTS = ("pct1", "pct2", "pct3")


def exact_trend_windows(quotes: DataFrame, min_year: int = 2000, min_quotes: int = 3) -> DataFrame:
    """Three-year windows of unrounded yearly changes."""
    return consecutive_year_windows(trend_ticker_years(quotes, min_year, min_quotes, decimals=None))


def _cell(x: Column, width: float) -> Column:
    return F.floor(x / F.lit(width)).cast("bigint")


def _gap_filter(tolerance: float) -> tuple[Column, Column]:
    gaps = [F.abs(F.col(f"a_{p}") - F.col(f"b_{p}")) for p in _PCTS]
    ok = (F.col("ticker_a") < F.col("ticker_b"))
    for g in gaps:
        ok = ok & (g <= F.lit(tolerance))
    return ok, F.greatest(*gaps)


def _pairs_from(probe: DataFrame, build: DataFrame, keys: list[str], tolerance: float) -> DataFrame:
    joined = probe.join(build, keys)
    ok, max_gap = _gap_filter(tolerance)
    return joined.where(ok).select("ticker_a", "ticker_b", "year1", max_gap.alias("max_gap"))


def _side(windows: DataFrame, prefix: str) -> DataFrame:
    return windows.select(F.col("ticker").alias(f"ticker_{prefix}"), "year1",
                          *[F.col(p).alias(f"{prefix}_{p}") for p in _PCTS])


def _split_dense_cells(probe: DataFrame, build: DataFrame, keys: list[str], part_rows: int) -> tuple[DataFrame, DataFrame]:
    """Add ``part`` to both sides: a build row lies in one part of its cell, a probe row meets them all."""
    dense = (build.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("parts"))
             .where(F.col("parts") > 1))
    parts = F.coalesce(F.col("parts"), F.lit(1).cast("bigint"))
    return (probe.join(dense, keys, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("parts"),
            build.join(dense, keys, "left").withColumn("part", F.pmod(F.xxhash64("ticker_b"), parts)).drop("parts"))


def similar_pairs(windows: DataFrame, tolerance: float = TOLERANCE, reach: float = 1.0,
                  part_rows: int = PART_ROWS) -> DataFrame:
    """(ticker_a < ticker_b, year1) whose three changes differ by at most ``tolerance``.

    ``reach`` (at most 1) is the half-width of the search box in tolerances;
    1 gives every such pair, a smaller reach misses some pairs with a gap
    beyond ``reach * tolerance`` and probes fewer cells.  Cells of more than
    ``part_rows`` windows are split.
    """
    if not 0 < reach <= 1:
        raise ValueError("reach must be in (0, 1]")
    width = 2.0 * tolerance
    build = _side(windows, "b").select(
        "*", *[_cell(F.col(f"b_{p}"), width).alias(f"c{i}") for i, p in enumerate(_PCTS)])
    probe = _side(windows, "a")
    box = reach * tolerance
    for i, p in enumerate(_PCTS):
        lo = _cell(F.col(f"a_{p}") - F.lit(box), width)
        hi = _cell(F.col(f"a_{p}") + F.lit(box), width)
        probe = probe.withColumn(f"c{i}", F.explode(F.sequence(lo, hi)))
    cell = ["year1", "c0", "c1", "c2"]
    probe, build = _split_dense_cells(probe, build, cell, part_rows)
    return _pairs_from(probe, build, [*cell, "part"], tolerance)


# Search-box half-width of the approximate search, in tolerances.
APPROX_REACH = 0.95


def approx_similar_pairs(windows: DataFrame, tolerance: float = TOLERANCE,
                         reach: float = APPROX_REACH) -> DataFrame:
    """Most near pairs with fewer probes; every row returned is exact, none repeats.

    A pair is missed only if some year's gap exceeds ``reach * tolerance``
    and a cell border falls between the edge of the search box and the
    other window.  With cells of two tolerances that loses at most 2.5% of
    the pairs per year with the default reach, whatever their gaps.
    """
    return similar_pairs(windows, tolerance, reach)


def similar_trend_pairs(quotes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    return similar_pairs(materialize(exact_trend_windows(quotes)), tolerance)


def approx_similar_trend_pairs(quotes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    return approx_similar_pairs(materialize(exact_trend_windows(quotes)), tolerance)


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u < v) pairs without self loops or repeats."""
    return (edges.where(F.col("u") != F.col("v"))
            .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node's closed neighbourhood."""
    both = _both_ways(edges)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.join(smallest, "u").where(F.col("v") > F.col("u"))
    return _canonical(linked.select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    selves = smallest.select("u", F.col("m").alias("v"))
    return _canonical(linked.unionByName(selves))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node is either a centre or a leaf with exactly one centre."""
    centres = edges.select(F.col("u").alias("node")).distinct()
    leaves = edges.select(F.col("v").alias("node")).distinct()
    if centres.join(leaves, "node").limit(1).count() > 0:
        return False
    return edges.groupBy("v").count().where(F.col("count") > 1).limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as columns u, v.

    Alternates the large-star and small-star steps of Kiveris et al. (2014),
    which need O(log^2 n) rounds whatever the diameter, until every component
    is a star around its smallest node.  Each round's edges are checkpointed
    to the shared folder; the per-node minimum is a grouped aggregation, so a
    node with a huge neighbourhood is combined map-side.  Returns node and
    component (the smallest node of the component) for every node with an
    edge.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = _canonical(edges).checkpoint(eager=True)
    while True:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        if _is_star_forest(current):
            break
    stars = current.select(F.col("v").alias("node"), F.col("u").alias("component"))
    centres = current.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    return stars.unionByName(centres)


def connected_tickers(edges: DataFrame) -> DataFrame:
    """Connected components of tickers linked through shared groups.

    ``edges`` has columns ticker and group (any comparable type).  Each
    group becomes a star of edges to its smallest ticker, so no pairs within
    a group are formed.  Returns ticker and cluster (the smallest ticker of
    its component) for every ticker in a group with another ticker.
    """
    pairs = edges.select("ticker", "group").distinct()
    hubs = pairs.groupBy("group").agg(F.min("ticker").alias("hub"))
    star = pairs.join(hubs, "group").select(F.col("ticker").alias("u"), F.col("hub").alias("v"))
    components = connected_components(star)
    return components.select(F.col("node").alias("ticker"), F.col("component").alias("cluster"))


def trend_clusters(quotes: DataFrame, min_year: int = 2000, min_quotes: int = 3) -> DataFrame:
    """Tickers linked, directly or through others, by an equal three-year trend.

    Only trends held by two or more tickers link anyone, so tickers with no
    link are left out.  ``size`` is the number of tickers in the cluster.
    """
    windows = materialize(ticker_trend_windows(quotes, min_year, min_quotes))
    pattern = F.struct("year1", "pct1", "pct2", "pct3")
    shared = (windows.groupBy("year1", "pct1", "pct2", "pct3").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= 2).drop("n"))
    edges = (windows.join(shared, ["year1", "pct1", "pct2", "pct3"], "left_semi")
             .select("ticker", pattern.alias("group")))
    clusters = connected_tickers(edges)
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return clusters.join(sizes, "cluster").select("ticker", "cluster", "size")
