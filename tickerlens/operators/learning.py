"""Learned grouping of companies by their yearly change vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.trends import trend_ticker_years
from tickerlens.session import materialize


def change_vectors(quotes: DataFrame, min_year: int = 2000, min_quotes: int = 3) -> DataFrame:
    """Per ticker: a vector of yearly log returns from ``min_year`` to the last year of any ticker.

    A year without a kept change counts as no change.  Log returns keep one
    very large yearly gain from dominating the distance; a year ending at or
    below zero is floored at a 99.99% loss.
    """
    ty = materialize(trend_ticker_years(quotes, min_year, min_quotes, decimals=None))
    max_year = ty.agg(F.max("year")).first()[0] or min_year
    ty = ty.withColumn(
        "ret", F.log1p(F.greatest(F.col("change") / 100.0, F.lit(-0.9999))))
    per_ticker = (ty.groupBy("ticker")
                  .agg(F.map_from_entries(F.collect_list(F.struct("year", "ret"))).alias("_m"),
                       F.count(F.lit(1)).cast("int").alias("n_years")))
    years = F.sequence(F.lit(min_year), F.lit(max_year))
    dense = F.transform(years, lambda y: F.coalesce(F.element_at(F.col("_m"), y), F.lit(0.0)))
    return per_ticker.select("ticker", "n_years", array_to_vector(dense).alias("features"))


def trend_kmeans(quotes: DataFrame, k: int = 8, seed: int = 1, min_year: int = 2000) -> DataFrame:
    """Cluster companies with k-means on their yearly return vectors.

    Returns ticker, cluster, n_years and distance (Euclidean distance to the
    cluster centre).  With at most ``k`` distinct vectors, each is a cluster of
    its own.  Spark ML trains on the distributed vectors; only the k centres
    reach the driver.
    """
    vectors = materialize(change_vectors(quotes, min_year))
    if vectors.isEmpty():
        return vectors.select("ticker", F.lit(0).alias("cluster"), "n_years",
                              F.lit(0.0).alias("distance")).limit(0)
    distinct = vectors.select(vector_to_array("features").alias("x")).distinct().limit(k + 1).collect()
    if len(distinct) <= k:
        numbers = F.array(*[F.array(*map(F.lit, x)) for x in sorted(row.x for row in distinct)])
        place = F.array_position(numbers, vector_to_array(F.col("features")))
        return vectors.select("ticker", (place - 1).cast("int").alias("cluster"), "n_years", F.lit(0.0).alias("distance"))
    # Each step of the start looks again for vectors far from all centres chosen so far; with
    # few distinct ones, two steps can end with fewer than k centres, which training cannot use.
    model = KMeans(k=k, seed=seed, initSteps=10, featuresCol="features", predictionCol="cluster").fit(vectors)
    centres = model.clusterCenters()
    centre_arrays = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    scored = model.transform(vectors).withColumn("_x", F.col("features"))
    diff = F.zip_with(vector_to_array(F.col("_x")), F.element_at(centre_arrays, F.col("cluster") + 1),
                      lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))
    return scored.select("ticker", F.col("cluster").cast("int").alias("cluster"), "n_years",
                         dist.alias("distance"))
