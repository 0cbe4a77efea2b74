"""k-means with fewer distinct companies than clusters, and with hardly more."""

import datetime as dt

import pytest

from tickerlens.operators import learning
from tickerlens.sources.tables import QUOTES_SCHEMA


def quotes_of(spark, growths):
    """Three quotes in 2010 and 2011 per company, which grows by the given factor each year."""
    rows = []
    for i, growth in enumerate(growths):
        for year in (2010, 2011):
            rows += [(len(rows) + k, f"T{i}", "N", None, None, close, close, close, close, 1, dt.date(year, 1 + k, 1)) for k, close in enumerate((10.0, 10.0, 10.0 * growth))]
    return spark.createDataFrame(rows, QUOTES_SCHEMA)


def test_each_distinct_vector_is_a_cluster_when_there_are_few(spark):
    growths = [1.0, 1.5, 1.5, 2.0, 1.0]
    rows = {r.ticker: r for r in learning.trend_kmeans(quotes_of(spark, growths), k=8).collect()}
    assert {t: r.cluster for t, r in rows.items()} == {"T0": 0, "T1": 1, "T2": 1, "T3": 2, "T4": 0}
    assert all(r.distance == 0 and r.n_years == 2 for r in rows.values())


@pytest.mark.parametrize("seed", range(4))
def test_many_equal_vectors_and_hardly_more_distinct_ones_than_clusters(spark, seed):
    growths = [1.0] * 40 + [1.0 + i / 10 for i in range(1, 9)]
    rows = learning.trend_kmeans(quotes_of(spark, growths), k=8, seed=seed).collect()
    assert len(rows) == len(growths) and {r.cluster for r in rows} <= set(range(8))
