"""Hypothesis-generated doubles: rounding and number text agree with Python."""

import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerlens.functions import plain_decimal_text, round_half_even

doubles = st.floats(allow_nan=False, allow_infinity=False, width=64)
moderate = st.floats(allow_nan=False, allow_infinity=False, min_value=-1e15, max_value=1e15, width=64)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(doubles, min_size=1, max_size=300))
def test_number_text_is_the_shortest_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", plain_decimal_text(F.col("x")).alias("s")).collect():
        want = format(decimal.Decimal(repr(r.x)), "f")
        assert r.s == (want if "." in want else want + ".0"), r.x


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(moderate, min_size=1, max_size=300))
def test_rounding_and_text_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select("x", round_half_even(F.col("x"), 2).alias("r2"), round_half_even(F.col("x"), 1).alias("r1"),
                    plain_decimal_text(F.col("x")).alias("s")).collect()
    for r in out:
        assert r.r2 == round(r.x, 2) and r.r1 == round(r.x, 1)
        want = format(decimal.Decimal(repr(r.x)), "f")
        assert r.s == (want if "." in want else want + ".0")
