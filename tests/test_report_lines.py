"""Full lines of the text reports over the small hand-worked quotes, and delimited files read back."""

from tests.fixtures import annual_quotes, trend_quotes
from tickerlens.operators import industry, trends


def lines(df):
    return sorted(r.value for r in df.collect())


def test_labelled_industry_report(spark):
    assert lines(industry.industry_report_text(industry.industry_report(annual_quotes(spark)), style="labelled")) == [
        "Sector: , Industry: , Year: 2000, Change: -25.00%, Top gainer: FFF (-25.0%), Most traded: FFF (40)",
        "Sector: ENERGY, Industry: OIL, Year: 2001, Change: 0.00%, Top gainer: EEE (0.0%), Most traded: EEE (3000000000)",
        "Sector: TECH, Industry: CHIPS, Year: 2000, Change: 25.00%, Top gainer: CCC (25.0%), Most traded: CCC (100)",
        "Sector: TECH, Industry: SOFTWARE, Year: 2000, Change: -7.27%, Top gainer: AAA (20.0%), Most traded: BBB (3000)",
    ]


def test_trend_sentences_by_name(spark):
    assert lines(trends.trend_report_text(trends.trend_groups_by_name(trend_quotes(spark)), label="Companies")) == [
        "Companies ['ALPHA', 'BETA', 'GAMMA'] share the same trend [10.0, -5.0, 2.0] in years [2000, 2001, 2002]",
        "Companies ['ALPHA', 'BETA'] share the same trend [-5.0, 2.0, 7.0] in years [2001, 2002, 2003]",
    ]
