"""Batch jobs over a data folder holding the market tables as Parquet.

Every function takes ``(spark, data_dir)``, reads the tables it needs with
their fixed schemas and returns the lazy result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens.operators import (
    annual, approx, cube, history, industry, leaders, learning, momentum, prepare, quality, risk, samples, similarity, skyline, time_joins, trends)
from tickerlens.operators.summary import ticker_year_summary as _ticker_year_summary
from tickerlens.session import new_work_dir
from tickerlens.sources.tables import read_table


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing joined to prices without numbering: the input of the raw-source jobs."""
    return prepare.join_stocks_prices(read_table(spark, data_dir, "stocks"),
                                      read_table(spark, data_dir, "prices"))


def ticker_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ticker_year_summary(_quotes(spark, data_dir))


def annual_stock_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.annual_stock_stats(_quotes(spark, data_dir))


def annual_stock_stats_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.annual_stock_stats(_merged(spark, data_dir))


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.stock_history(_quotes(spark, data_dir))


def stock_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.stock_report_text(_quotes(spark, data_dir))


def stock_history_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.stock_history_delimited(annual.stock_history(_quotes(spark, data_dir)))


def industry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return industry.sort_industry_report(industry.industry_report(_quotes(spark, data_dir)))


def industry_report_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return industry.sort_industry_report(industry.industry_report(_merged(spark, data_dir)))


def industry_report_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return industry.sort_industry_report(industry.industry_report_weighted(_quotes(spark, data_dir)))


def industry_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    report = industry.industry_report(_quotes(spark, data_dir))
    lines = industry.sort_industry_report(industry.industry_report_text(report), sector_desc=True)
    return lines.select("sector", "industry", "year", "value")


def sector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return industry.sector_report(_quotes(spark, data_dir))


def industry_top_gainers_tied(spark: SparkSession, data_dir: str) -> DataFrame:
    return industry.industry_top_gainers_tied(_quotes(spark, data_dir))


def industry_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return industry.industry_rankings(_quotes(spark, data_dir))


def industry_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return industry.industry_year_counts(_quotes(spark, data_dir))


def trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trend_groups(_quotes(spark, data_dir))


def trend_groups_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trend_groups_by_name(_quotes(spark, data_dir))


def trend_groups_from_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trend_groups(read_table(spark, data_dir, "prices"))


def ticker_trend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.ticker_trend_windows(_quotes(spark, data_dir))


def trend_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trend_report_text(trends.trend_groups(_quotes(spark, data_dir)))


def trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trend_runs(_quotes(spark, data_dir))


def yearly_top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.yearly_top_gainers(_quotes(spark, data_dir))


def yearly_most_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.yearly_most_traded(_quotes(spark, data_dir))


def stock_lifetime_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.stock_lifetime_change(_quotes(spark, data_dir))


def prepare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_quotes(read_table(spark, data_dir, "stocks"), read_table(spark, data_dir, "prices"))


def number_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.number_quote_rows(_quotes(spark, data_dir))


def quotes_in_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.quotes_in_date_order(_quotes(spark, data_dir))


def preview_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.preview_quotes(_quotes(spark, data_dir))


def distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.distinct_quotes(_quotes(spark, data_dir))


def profile_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.profile_quotes(_quotes(spark, data_dir))


def quotes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.quotes_per_year(_quotes(spark, data_dir))


def daily_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.daily_year_change(_quotes(spark, data_dir))


def sample_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.sample_with_replacement(_quotes(spark, data_dir))


def validate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_prices(read_table(spark, data_dir, "prices"))[1]


def price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_conflicts(read_table(spark, data_dir, "prices"))


def listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.listing_conflicts(read_table(spark, data_dir, "stocks"))


def unmatched_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_tickers(read_table(spark, data_dir, "stocks"), read_table(spark, data_dir, "prices"))


def similar_trend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_trend_pairs(_quotes(spark, data_dir))


def approx_similar_trend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.approx_similar_trend_pairs(_quotes(spark, data_dir))


def trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.trend_clusters(_quotes(spark, data_dir))


def approx_tickers_per_sector_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_tickers_per_sector_year(_quotes(spark, data_dir))


def approx_close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_close_quantiles(_quotes(spark, data_dir))


def trend_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.trend_kmeans(_quotes(spark, data_dir))


def jobs_on_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.jobs_on_samples(_quotes(spark, data_dir))


def stock_report_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.stock_report_text(_quotes(spark, data_dir), style="tab")


def industry_report_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    report = industry.industry_report(_quotes(spark, data_dir))
    lines = industry.sort_industry_report(industry.industry_report_text(report, style="labelled"))
    return lines.select("sector", "industry", "year", "value")


def trend_report_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trend_report_text(trends.trend_groups_by_name(_quotes(spark, data_dir)), label="Companies")


def sector_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return industry.sector_rankings(_quotes(spark, data_dir))


def trend_groups_four_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trend_groups(_quotes(spark, data_dir), years=4)


def max_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.max_drawdowns(read_table(spark, data_dir, "prices"))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.missing_trading_days(read_table(spark, data_dir, "prices"))


def industry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.industry_index(read_table(spark, data_dir, "stocks"), read_table(spark, data_dir, "prices"))


def shared_slumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_joins.shared_slumps(read_table(spark, data_dir, "stocks"), read_table(spark, data_dir, "prices"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.rolling_volatility(read_table(spark, data_dir, "prices"))


def correlated_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.correlated_stocks(read_table(spark, data_dir, "prices"))


def unbeaten_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return skyline.unbeaten_stocks(read_table(spark, data_dir, "prices"))


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'market-cube')}/totals"
    cube.add_quotes(_quotes(spark, data_dir), path)
    return cube.market_cube(cube.stored_totals(spark, path))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return momentum.momentum_backtest(read_table(spark, data_dir, "prices"))
