"""Running the three jobs on seeded samples of the merged quotes."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickerlens.operators.annual import annual_stock_stats
from tickerlens.operators.industry import industry_report
from tickerlens.operators.prepare import SAMPLE_FRACTIONS, SAMPLE_SEED, sample_with_replacement
from tickerlens.operators.trends import trend_groups
from tickerlens.session import ensure_checkpoint_dir
from tickerlens.sources.tables import QUOTE_COLUMNS

JOBS = {
    "annual_stock_stats": annual_stock_stats,
    "industry_report": industry_report,
    "trend_groups": trend_groups,
}


def jobs_on_samples(quotes: DataFrame, fractions=SAMPLE_FRACTIONS, seed: int = SAMPLE_SEED) -> DataFrame:
    """For the full table and each seeded sample: every job's output rows and run time.

    Samples are written once to the shared checkpoint folder so each job is
    timed on stored input, as it would be on a sampled export.  Returns
    fraction (1.0 for the full table), job, input_rows, output_rows, seconds.
    """
    spark = quotes.sparkSession
    ensure_checkpoint_dir(spark)
    drawn = sample_with_replacement(quotes, fractions, seed).checkpoint(eager=True)
    inputs = [(1.0, quotes.select(*QUOTE_COLUMNS))]
    inputs += [(float(f), drawn.where(F.col("fraction") == F.lit(float(f))).select(*QUOTE_COLUMNS))
               for f in fractions]
    rows = []
    for fraction, data in inputs:
        n_in = data.count()
        for name, job in JOBS.items():
            start = time.perf_counter()
            seen = Observation()
            job(data).observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
            n_out = seen.get["n"]
            rows.append((fraction, name, n_in, n_out, time.perf_counter() - start))
    return spark.createDataFrame(
        rows, "fraction double, job string, input_rows bigint, output_rows bigint, seconds double")
