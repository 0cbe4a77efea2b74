"""Hand-worked expected results for the three jobs."""

import math

import pytest

from tests.fixtures import annual_quotes, trend_quotes
from tickerlens.operators import industry, trends


def _r2(x):
    return None if x is None else round(x, 2)


def test_industry_report_in_order(spark):
    report = industry.sort_industry_report(industry.industry_report(annual_quotes(spark)))
    got = [(r.sector, r.industry, r.year, _r2(r.industry_pct_change), r.top_gainer, _r2(r.top_gainer_pct),
            r.top_volume_ticker, r.top_volume) for r in report.collect()]
    assert got == [
        (None, None, 2000, -25.0, "FFF", -25.0, "FFF", 40),
        ("ENERGY", "OIL", 2001, 0.0, "EEE", 0.0, "EEE", 3000000000),
        ("TECH", "CHIPS", 2000, 25.0, "CCC", 25.0, "CCC", 100),
        ("TECH", "SOFTWARE", 2000, -7.27, "AAA", 20.0, "BBB", 3000),
    ]


def test_industry_report_weighted_keeps_every_tied_leader(spark):
    report = industry.industry_report_weighted(annual_quotes(spark))
    got = sorted((r.sector, r.industry, r.year, _r2(r.industry_pct_change), r.top_gainer, _r2(r.top_gainer_pct),
                  r.top_volume_ticker, r.top_volume) for r in report.collect())
    assert got == sorted([
        ("ENERGY", "OIL", 2001, 0.0, "EEE", 0.0, "EEE", 3000000000),
        ("TECH", "CHIPS", 2000, 25.0, "CCC", 25.0, "CCC", 100),
        ("TECH", "CHIPS", 2000, 25.0, "CCC", 25.0, "DDD", 100),
        ("TECH", "CHIPS", 2000, 25.0, "DDD", 25.0, "CCC", 100),
        ("TECH", "CHIPS", 2000, 25.0, "DDD", 25.0, "DDD", 100),
        ("TECH", "SOFTWARE", 2000, -6.09, "AAA", 20.0, "BBB", 3000),
    ])


def test_trend_groups_by_ticker(spark):
    got = sorted((r.year1, r.pct1, r.pct2, r.pct3, tuple(r.members))
                 for r in trends.trend_groups(trend_quotes(spark)).collect())
    assert got == [
        (2000, 0.0, 20.0, 30.0, ("EEE", "FFF")),
        (2000, 10.0, -5.0, 2.0, ("AAA", "BBB")),
        (2001, -5.0, 2.0, 7.0, ("AAA", "BBB")),
    ]
    assert all(math.copysign(1.0, r.pct1) > 0 for r in trends.trend_groups(trend_quotes(spark)).collect()
               if r.pct1 == 0)


def test_trend_groups_by_name(spark):
    got = sorted((r.year1, r.pct1, r.pct2, r.pct3, tuple(r.members))
                 for r in trends.trend_groups_by_name(trend_quotes(spark)).collect())
    assert got == [
        (2000, "10.0", "-5.0", "2.0", ("ALPHA", "BETA", "GAMMA")),
        (2001, "-5.0", "2.0", "7.0", ("ALPHA", "BETA")),
    ]


def test_trend_runs_merge_overlapping_windows(spark):
    got = sorted((r.year1, r.year2, tuple(r.changes), tuple(r.members))
                 for r in trends.trend_runs(trend_quotes(spark)).collect())
    assert got == [
        (2000, 2002, (0.0, 20.0, 30.0), ("EEE", "FFF")),
        (2000, 2003, (10.0, -5.0, 2.0, 7.0), ("AAA", "BBB")),
    ]


def test_trend_report_sentence(spark):
    groups = trends.trend_groups(trend_quotes(spark))
    text = {r.year1: r.value for r in trends.trend_report_text(groups).where("pct1 = 10.0").collect()}
    assert text == {2000: "Tickers ['AAA', 'BBB'] share the same trend [10.0, -5.0, 2.0] in years [2000, 2001, 2002]"}


def test_industry_report_text_line(spark):
    lines = {(r.industry, r.year): r.value for r in
             industry.industry_report_text(industry.industry_report(annual_quotes(spark))).collect()}
    assert lines[("SOFTWARE", 2000)] == "TECH\tSOFTWARE\t2000\t-7.27\tAAA\t20.0\tBBB\t3000"
    assert lines[(None, 2000)] == "\t\t2000\t-25.00\tFFF\t-25.0\tFFF\t40"


@pytest.mark.parametrize("value,decimals,expected", [
    (0.15, 1, 0.1), (0.25, 1, 0.2), (0.35, 1, 0.3), (0.45, 1, 0.5), (2.675, 2, 2.67), (0.125, 2, 0.12),
    (-0.04, 1, -0.0), (1e20 / 3, 2, round(1e20 / 3, 2)),
])
def test_rounding_follows_the_exact_binary_value(spark, value, decimals, expected):
    from pyspark.sql import functions as F

    from tickerlens.functions import round_half_even
    got = spark.range(1).select(round_half_even(F.lit(value), decimals).alias("x")).first().x
    assert got == expected and math.copysign(1, got) == math.copysign(1, expected)


def test_half_up_rounding_option(spark):
    from pyspark.sql import functions as F

    from tickerlens.functions import round_value
    row = spark.range(1).select(round_value(F.lit(2.675), 2, "half_up").alias("u"),
                                round_value(F.lit(2.675), 2, "exact").alias("e")).first()
    assert (row.u, row.e) == (2.68, 2.67)


def test_four_year_trend_windows(spark):
    got = sorted((r.year1, r.pct1, r.pct2, r.pct3, r.pct4, tuple(r.members))
                 for r in trends.trend_groups(trend_quotes(spark), years=4).collect())
    assert got == [(2000, 10.0, -5.0, 2.0, 7.0, ("AAA", "BBB"))]


def test_line_errors_can_fail_the_job(spark):
    from tickerlens.sources.lines import scan_quote_lines
    # Export lines made up for the test; the second has a bad price.
    lines = spark.createDataFrame(
        [("f.csv", 1, ",ticker,name,sector,industry,open,close,low,high,volume,date"),
         ("f.csv", 2, "1,AAA,A,S,I,1.0,x,1.0,1.0,5,2000-01-03"),
         ("f.csv", 3, "2,AAA,A,S,I,1.0,1.0,1.0,1.0,5,2000-01-04")], "file string, line_no bigint, value string")
    assert scan_quote_lines(lines, "drop").count() == 1
    assert scan_quote_lines(lines, "keep").where("close IS NULL").count() == 1
    with pytest.raises(ValueError, match="bad_number"):
        scan_quote_lines(lines, "fail")
