"""Job 2: yearly industry (and sector) reports with their leading stocks.

The report runs in two aggregation steps.  Daily rows are first reduced to
one row per ticker-year (the shuffle that moves the most data, with partial
aggregation before it); the group report then aggregates that small summary.
Leaders are arg-max aggregates: ``min(struct(-measure, ticker))`` picks the
highest measure and, among equals, the smallest ticker in binary text order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import percent_change, plain_decimal_text, round_half_even_text
from tickerlens.operators.ranking import rank_descending
from tickerlens.operators.summary import with_pct_change, year_summary
from tickerlens.session import materialize

REPORT_COLUMNS = ["sector", "industry", "year", "industry_pct_change", "top_gainer",
                  "top_gainer_pct", "top_volume_ticker", "top_volume"]


def ratio_of_sums_change(first_total: Column, last_total: Column) -> Column:
    """Group change ``(sum last - sum first) / sum first * 100``; NULL for a zero or empty sum."""
    return F.when(first_total == 0, F.lit(None).cast("double")).otherwise(
        percent_change(first_total, last_total, on_zero="null"))


def _leader(measure: str) -> Column:
    """Arg-max over the group: highest ``measure``, ties to the smallest ticker."""
    return F.min(F.when(F.col(measure).isNotNull(),
                        F.struct((-F.col(measure)).alias("neg"), F.col("ticker").alias("ticker"))))


def group_report(ticker_years: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ticker-year rows (with pct_change) into one row per ``keys`` + year."""
    keys = list(keys)
    agg = (ticker_years.groupBy(*keys, "year")
           .agg(F.sum("first_close").alias("sum_first"),
                F.sum("last_close").alias("sum_last"),
                _leader("pct_change").alias("_gain"),
                _leader("total_volume").alias("_vol")))
    return agg.select(
        *keys, "year",
        ratio_of_sums_change(F.col("sum_first"), F.col("sum_last")).alias("pct"),
        F.col("_gain.ticker").alias("top_gainer"),
        (-F.col("_gain.neg")).alias("top_gainer_pct"),
        F.col("_vol.ticker").alias("top_volume_ticker"),
        (-F.col("_vol.neg")).alias("top_volume"))


def industry_ticker_years(quotes: DataFrame, on_zero: str = "zero") -> DataFrame:
    """Ticker-year summary keyed by sector and industry as well."""
    return with_pct_change(year_summary(quotes, ["sector", "industry", "ticker"]), on_zero)


def industry_report(quotes: DataFrame) -> DataFrame:
    """Per (sector, industry, year): change of the summed closes, top gainer, most traded.

    Each ticker counts once per industry-year.  NULL sector or industry form
    their own groups.  Values are unrounded.
    """
    report = group_report(industry_ticker_years(quotes), ["sector", "industry"])
    return report.withColumnRenamed("pct", "industry_pct_change").select(*REPORT_COLUMNS)


def sort_industry_report(report: DataFrame, sector_desc: bool = False,
                         change_col: str = "industry_pct_change") -> DataFrame:
    """Order by sector, then change descending, then industry and year."""
    sector = F.col("sector").desc_nulls_last() if sector_desc else F.col("sector").asc_nulls_first()
    return report.orderBy(sector, F.col(change_col).desc_nulls_last(),
                          F.col("industry").asc_nulls_first(), F.col("year").asc_nulls_first())


def sector_report(quotes: DataFrame) -> DataFrame:
    """Job 2 one level up: per (sector, year) the change, top gainer and most traded stock."""
    ticker_years = with_pct_change(year_summary(quotes, ["sector", "ticker"]), "zero")
    report = group_report(ticker_years, ["sector"])
    return report.select("sector", "year", F.col("pct").alias("sector_pct_change"),
                         "top_gainer", "top_gainer_pct", "top_volume_ticker", "top_volume")


def rank_within(ticker_years: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """``rank()`` by ``measure`` descending within ``keys``; NULL measures get a NULL rank."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc_nulls_last())
    return ticker_years.withColumn(
        name, F.when(F.col(measure).isNotNull(), F.rank().over(w)).cast("int"))


def top_ranked(ticker_years: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows holding the group's highest non-NULL ``measure``, ties kept.

    Filtering on ``rank() == 1`` right after the window lets Spark insert a
    partial window group limit before the shuffle, so a huge group is cut to
    its leaders map-side.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return (ticker_years.where(F.col(measure).isNotNull())
            .withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def industry_report_weighted(quotes: DataFrame) -> DataFrame:
    """Job 2 with each ticker weighted by its quote count and every tied leader kept.

    Rows with NULL industry are ignored.  The change is per (sector,
    industry, year); leaders are found per (industry, year) across sectors,
    and each change row pairs with every tied gainer and volume leader.
    """
    ty = materialize(industry_ticker_years(quotes.where(F.col("industry").isNotNull()), on_zero="null"))
    change = (ty.groupBy("sector", "industry", "year")
              .agg(F.sum(F.col("first_close") * F.col("n_quotes")).alias("w_first"),
                   F.sum(F.col("last_close") * F.col("n_quotes")).alias("w_last"))
              .select("sector", "industry", "year",
                      ratio_of_sums_change(F.col("w_first"), F.col("w_last")).alias("industry_pct_change")))
    gainers = top_ranked(ty, ["industry", "year"], "pct_change").select(
        "industry", "year", F.col("ticker").alias("top_gainer"), F.col("pct_change").alias("top_gainer_pct"))
    volumes = top_ranked(ty, ["industry", "year"], "total_volume").select(
        "industry", "year", F.col("ticker").alias("top_volume_ticker"), F.col("total_volume").alias("top_volume"))
    return (change.join(gainers, ["industry", "year"]).join(volumes, ["industry", "year"])
            .select(*REPORT_COLUMNS).distinct())


def industry_top_gainers_tied(quotes: DataFrame) -> DataFrame:
    """Per (industry, year) every stock whose change equals the industry-year maximum."""
    ty = with_pct_change(year_summary(quotes.where(F.col("industry").isNotNull()),
                                      ["industry", "ticker"]), on_zero="null")
    return top_ranked(ty, ["industry", "year"], "pct_change").select(
        "industry", "year", "ticker", "pct_change")


def industry_rankings(quotes: DataFrame) -> DataFrame:
    """Rank each stock within its industry-year by change and by total volume.

    Ranks come from ``rank_descending``, which never holds a whole
    industry-year in one task, so one industry with most of the stocks
    still spreads over the cluster.
    """
    ty = materialize(with_pct_change(year_summary(quotes.where(F.col("industry").isNotNull()),
                                                  ["industry", "ticker"]), on_zero="null"))
    ranked = rank_descending(ty, ["industry", "year"], {"pct_change": "change_rank", "total_volume": "volume_rank"})
    return ranked.select("industry", "year", "ticker", "pct_change", "change_rank",
                         "total_volume", "volume_rank")


def sector_rankings(quotes: DataFrame) -> DataFrame:
    """Rank each stock within its sector-year by change and by total volume (NULL sector ignored)."""
    ty = materialize(with_pct_change(year_summary(quotes.where(F.col("sector").isNotNull()),
                                                  ["sector", "ticker"]), on_zero="null"))
    ranked = rank_descending(ty, ["sector", "year"], {"pct_change": "change_rank", "total_volume": "volume_rank"})
    return ranked.select("sector", "year", "ticker", "pct_change", "change_rank",
                         "total_volume", "volume_rank")


def industry_year_counts(quotes: DataFrame) -> DataFrame:
    """Per (sector, industry, year): distinct tickers, quote rows and distinct row ids."""
    return (quotes.where(F.col("date").isNotNull())
            .withColumn("year", F.year("date"))
            .groupBy("sector", "industry", "year", "ticker", "row_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("sector", "industry", "year", "ticker").agg(F.sum("n").alias("n"), F.count("row_id").alias("rows"))
            .groupBy("sector", "industry", "year")
            .agg(F.count("ticker").alias("tickers"), F.sum("n").alias("quotes"), F.sum("rows").alias("distinct_rows")))


def industry_report_text(report: DataFrame, style: str = "tab") -> DataFrame:
    """The report as text lines.

    ``tab``: eight tab-separated fields per row, the industry change at two
    decimals.  ``labelled``: one labelled record per line.
    """
    if style == "labelled":
        value = F.concat(
            F.lit("Sector: "), F.coalesce(F.col("sector"), F.lit("")),
            F.lit(", Industry: "), F.coalesce(F.col("industry"), F.lit("")),
            F.lit(", Year: "), F.col("year").cast("string"),
            F.lit(", Change: "), F.coalesce(round_half_even_text(F.col("industry_pct_change"), 2), F.lit("None")),
            F.lit("%, Top gainer: "), F.coalesce(F.col("top_gainer"), F.lit("None")),
            F.lit(" ("), F.coalesce(plain_decimal_text(F.col("top_gainer_pct")), F.lit("None")),
            F.lit("%), Most traded: "), F.coalesce(F.col("top_volume_ticker"), F.lit("None")),
            F.lit(" ("), F.coalesce(F.col("top_volume").cast("string"), F.lit("None")), F.lit(")"))
        return report.select("sector", "industry", "year", "industry_pct_change", value.alias("value"))
    if style != "tab":
        raise ValueError("style must be 'tab' or 'labelled'")
    value = F.concat_ws(
        "\t",
        F.coalesce(F.col("sector"), F.lit("")),
        F.coalesce(F.col("industry"), F.lit("")),
        F.col("year").cast("string"),
        F.coalesce(round_half_even_text(F.col("industry_pct_change"), 2), F.lit("None")),
        F.coalesce(F.col("top_gainer"), F.lit("None")),
        F.coalesce(plain_decimal_text(F.col("top_gainer_pct")), F.lit("None")),
        F.coalesce(F.col("top_volume_ticker"), F.lit("None")),
        F.coalesce(F.col("top_volume").cast("string"), F.lit("None")))
    return report.select("sector", "industry", "year", "industry_pct_change", value.alias("value"))
