"""The line parser agrees with a plain Python reading of the same rules on random lines."""

import datetime as dt
import math
import random
import re

from tickerlens.sources import lines as text_lines

HEADER = ",ticker,name,sector,industry,open,close,low,high,volume,date"
INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _int_ok(x):
    return INT.fullmatch(x) is not None and -2**63 <= int(x) < 2**63


def _dec_ok(x):
    return DEC.fullmatch(x) is not None and math.isfinite(float(x))


def _date_ok(x):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", x) is None:
        return False
    try:
        dt.date.fromisoformat(x)
        return True
    except ValueError:
        return False


def python_reason(value):
    clean = value[:-1] if value.endswith("\r") else value
    clean = clean.strip(" ")
    if clean == HEADER:
        return "header"
    f = clean.split(",")
    if len(f) < 11:
        return "too_few_columns"
    if not (_int_ok(f[0]) and _int_ok(f[9]) and all(_dec_ok(f[i]) for i in range(5, 9))):
        return "bad_number"
    if not _date_ok(f[10]):
        return "bad_date"
    return None


def _random_line(rnd):
    # Made-up export lines with the kinds of damage real exports show.
    fields = [str(rnd.randint(0, 10**6)), rnd.choice(["AAA", "NA", "B C", ""]), rnd.choice(["ALPHA  INC.", "É CO", ""]),
              rnd.choice(["TECH", ""]), rnd.choice(["BANKS  REGIONAL", ""])]
    fields += [rnd.choice(["1.5", "10", "0.0625", "-2.5", "1e3", ".5", "x", "", "N/A", "1,5", "inf", "1e999"])
               for _ in range(4)]
    fields += [rnd.choice(["74293", "74293.0", "-5", "", "99999999999999999999"])]
    fields += [rnd.choice(["2000-01-03", "2000-13-45", "2000/01/03", "", "2000-02-30", "1999-12-31", "20000103"])]
    if rnd.random() < 0.1:
        fields.append("extra")
    line = ",".join(fields)
    r = rnd.random()
    if r < 0.05:
        line = ""
    elif r < 0.1:
        line = HEADER
    elif r < 0.15:
        line = ",".join(fields[:rnd.randint(1, 10)])
    if rnd.random() < 0.1:
        line += "\r"
    if rnd.random() < 0.05:
        line = "  " + line + " "
    return line


def test_parser_matches_python_rules(spark):
    rnd = random.Random(2024)
    values = [_random_line(rnd) for _ in range(3000)]
    df = spark.createDataFrame([("f.csv", i + 1, v) for i, v in enumerate(values)],
                               "file string, line_no bigint, value string")
    got_rejects = {r.line_no: r.reason for r in text_lines.quote_line_rejects(df).collect()}
    got_good = {r.line_no for r in text_lines.parse_quote_lines(df).collect()}
    want = {i + 1: python_reason(v) for i, v in enumerate(values)}
    assert got_rejects == {k: v for k, v in want.items() if v not in (None, "header")}
    assert got_good == {k for k, v in want.items() if v is None}
