"""Small hand-checked inputs.  All companies, tickers and prices are made up for the tests."""

import datetime as dt

from tickerlens.sources.tables import QUOTES_SCHEMA

ANNUAL_CSV = """\
0,AAA,ALPHA  INC.,TECH,SOFTWARE,11.5,12.0,11.0,12.5,300,2000-12-29
1,AAA,ALPHA  INC.,TECH,SOFTWARE,9.8,10.0,9.5,10.5,100,2000-01-03
2,AAA,ALPHA  INC.,TECH,SOFTWARE,10.5,11.0,10.25,11.25,201,2000-06-01
3,BBB,BETA CORP,TECH,SOFTWARE,99.0,100.0,98.0,101.0,1000,2000-01-03
4,BBB,BETA CORP,TECH,SOFTWARE,91.0,90.0,89.0,92.0,2000,2000-12-29
5,CCC,GAMMA LTD,TECH,CHIPS,20.0,20.0,19.0,21.0,50,2000-01-03
6,CCC,GAMMA LTD,TECH,CHIPS,24.0,25.0,23.0,26.0,50,2000-12-29
7,DDD,DELTA PLC,TECH,CHIPS,40.0,40.0,39.0,41.0,60,2000-01-03
8,DDD,DELTA PLC,TECH,CHIPS,49.0,50.0,48.0,51.0,40,2000-12-29
9,EEE,EPSILON SA,ENERGY,OIL,5.0,5.0,4.5,5.5,3000000000,2001-03-01
10,FFF,PHI FUND,,,8.0,8.0,7.5,8.5,10,2000-01-03
11,FFF,PHI FUND,,,6.5,6.0,5.5,7.0,30,2000-12-29
"""

TRENDS_CSV = """\
AAA,ALPHA,1999,100 101 103
AAA,ALPHA,2000,100 104 110
AAA,ALPHA,2001,100 99 95
AAA,ALPHA,2002,100 101 102
AAA,ALPHA,2003,100 103 107
BBB,BETA,1999,50 51 51.5
BBB,BETA,2000,50 52 55
BBB,BETA,2001,50 49 47.5
BBB,BETA,2002,50 50 51
BBB,BETA,2003,50 51 53.5
CCC,GAMMA,2000,200 220
CCC,GAMMA,2001,200 190
CCC,GAMMA,2002,200 204
DDD,DELTA,2000,100 104 110
DDD,DELTA,2001,100 99 95
DDD,DELTA,2003,100 101 102
EEE,EPSILON,2000,100 100 99.99
EEE,EPSILON,2001,100 100 120
EEE,EPSILON,2002,100 100 130
FFF,PHI,2000,100 100 100.01
FFF,PHI,2001,100 100 120
FFF,PHI,2002,100 100 130
"""


def _opt(text, kind):
    if text == "":
        return None
    return kind(text)


def annual_quotes(spark):
    rows = []
    for line in ANNUAL_CSV.strip().splitlines():
        f = line.split(",")
        rows.append((int(f[0]), f[1], f[2], _opt(f[3], str), _opt(f[4], str), float(f[5]), float(f[6]),
                     float(f[7]), float(f[8]), int(f[9]), dt.date.fromisoformat(f[10])))
    return spark.createDataFrame(rows, QUOTES_SCHEMA)


def trend_quotes(spark):
    rows, row_id = [], 0
    for line in TRENDS_CSV.strip().splitlines():
        ticker, name, year, closes = line.split(",")
        for day, close in enumerate(closes.split(), start=1):
            c = float(close)
            rows.append((row_id, ticker, name, "S", "I", c, c, c, c, 100, dt.date(int(year), 3, day)))
            row_id += 1
    return spark.createDataFrame(rows, QUOTES_SCHEMA)
