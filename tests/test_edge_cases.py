"""Single edge cases of parsing, merging and the yearly statistics.  All rows are made up."""

import datetime as dt

from tickerlens.operators import prepare
from tickerlens.sources import lines as text_lines
from tickerlens.sources.tables import PRICES_SCHEMA, STOCKS_SCHEMA

HEADER = ",ticker,name,sector,industry,open,close,low,high,volume,date"


def _lines(spark, values):
    return spark.createDataFrame([("f.csv", i + 1, v) for i, v in enumerate(values)],
                                 "file string, line_no bigint, value string")


def test_line_classification(spark):
    values = [
        HEADER,
        "3,D,D,S",
        "1,AAA,A,S,I,x,1.0,1.0,1.0,5,2000-01-03",
        "2,AAA,A,S,I,1.0,,1.0,1.0,5,2000-01-03",
        "3,AAA,A,S,I,1.0,1.0,1.0,1.0,5.0,2000-01-03",
        "4,AAA,A,S,I,1.0,1.0,1.0,1.0,5,2000-13-45",
        "5,AAA,A,S,I,1.0,1.0,1.0,1.0,5,2000-01-03,extra",
        "6,AAA,A,S,I,1.0,1.0,1.0,1.0,5,2000-01-04\r",
        "",
        HEADER + "\r",
    ]
    df = _lines(spark, values)
    rejects = {r.line_no: r.reason for r in text_lines.quote_line_rejects(df).collect()}
    assert rejects == {2: "too_few_columns", 3: "bad_number", 4: "bad_number", 5: "bad_number",
                       6: "bad_date", 9: "too_few_columns"}
    good = {r.line_no: r for r in text_lines.parse_quote_lines(df).collect()}
    assert sorted(good) == [7, 8]
    assert good[7].date == dt.date(2000, 1, 3) and good[8].date == dt.date(2000, 1, 4)
    assert len(good) + len(rejects) + 2 == len(values)


def test_merge_cleans_listing_text_and_drops_one_sided_tickers(spark):
    stocks = spark.createDataFrame([("AAA", "NYSE", "ALPHA, INC.", "N/A", "BANKS, REGIONAL"),
                                    ("ZZZ", "NYSE", "ZETA", "TECH", "CHIPS")], STOCKS_SCHEMA)
    prices = spark.createDataFrame([("AAA", 1.0, 2.0, 2.0, 1.0, 3.0, 10, dt.date(2000, 1, 3)),
                                    ("BBB", 1.0, 2.0, 2.0, 1.0, 3.0, 10, dt.date(2000, 1, 3))], PRICES_SCHEMA)
    rows = prepare.prepare_quotes(stocks, prices).collect()
    assert [(r.row_id, r.ticker, r.name, r.sector, r.industry) for r in rows] == \
        [(0, "AAA", "ALPHA  INC.", None, "BANKS  REGIONAL")]


def _quote(row_id, close, day, volume=10):
    return (row_id, "AAA", "A", "S", "I", close, close, close, close, volume, dt.date(2000, 1, day))
