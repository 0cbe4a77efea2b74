"""Alternative formulations agree with the main aggregate path."""

from pyspark.sql import functions as F

from tests.compare import normalized
from tests.conftest import data_dir
from tickerlens.operators import equivalents, industry, prepare
from tickerlens.operators.summary import ticker_year_summary, with_pct_change, year_summary
from tickerlens.sources.tables import query_quotes_sql, read_table


def _quotes(spark):
    return read_table(spark, data_dir("odd"), "quotes")


def test_endpoint_join_equals_the_aggregate(spark):
    q = _quotes(spark)
    joined = equivalents.join_endpoint_closes(q)
    summary = ticker_year_summary(q).where(F.col("first_close").isNotNull()).select(
        "ticker", "year", "first_close", "last_close")
    assert normalized(joined.collect()) == normalized(summary.collect())


def test_window_closes_equal_the_joined_aggregate(spark):
    q = _quotes(spark)
    cols = ["row_id", "ticker", "date", "close", "year", "year_first_close", "year_last_close", "year_pct_change"]
    w = equivalents.window_first_last_close(q).select(*cols)
    assert normalized(w.collect()) == normalized(prepare.daily_year_change(q).collect())


def test_weighted_change_is_the_daily_window_sum(spark):
    q = _quotes(spark).where(F.col("industry").isNotNull())
    daily = equivalents.window_first_last_close(q, ["sector", "industry", "ticker"]).where(F.col("year_first_close").isNotNull())
    by_days = (daily.groupBy("sector", "industry", "year")
               .agg(F.sum("year_first_close").alias("f"), F.sum("year_last_close").alias("l"))
               .select("sector", "industry", "year",
                       F.when(F.col("f") == 0, None).otherwise((F.col("l") - F.col("f")) / F.col("f") * 100)
                       .alias("industry_pct_change")))
    weighted = industry.industry_report_weighted(q).select("sector", "industry", "year",
                                                           "industry_pct_change").distinct()
    got = {(r.sector, r.industry, r.year): r.industry_pct_change for r in weighted.collect()}
    want = {(r.sector, r.industry, r.year): r.industry_pct_change for r in by_days.collect()}
    for k, v in got.items():
        assert (v is None and want[k] is None) or abs(v - want[k]) <= 1e-9 * max(1.0, abs(v))


def test_maximum_join_equals_rank_one(spark):
    q = _quotes(spark).where(F.col("industry").isNotNull())
    ty = with_pct_change(year_summary(q, ["industry", "ticker"]), "null")
    by_join = equivalents.join_group_maximum(ty.where(F.col("pct_change").isNotNull()),
                                             ["industry", "year"], "pct_change")
    by_rank = industry.top_ranked(ty, ["industry", "year"], "pct_change")
    cols = ["industry", "year", "ticker", "pct_change"]
    assert normalized(by_join.select(*cols).collect()) == normalized(by_rank.select(*cols).collect())
    maxima = equivalents.industry_maxima(ty)
    assert maxima.count() == ty.select("industry", "year").distinct().count()


def test_sql_over_the_quotes_view(spark):
    q = _quotes(spark)
    out = query_quotes_sql(q, "WITH y AS (SELECT ticker, year(date) AS year FROM quotes) "
                              "SELECT year, count(*) AS n FROM y GROUP BY year")
    assert out.agg(F.sum("n")).first()[0] == q.where("date IS NOT NULL").count() + \
        q.where("date IS NULL").count()
