"""Numeric column expressions: calendar year, percentage change, rounding, text.

Rounding must follow the exact binary value of a double with exact halves
going to the even digit (2.675 -> 2.67, 0.125 -> 0.12), the way Python's
``round`` and C's ``printf`` behave.  Spark's ``round`` and ``bround`` round
the shortest decimal text instead, so they disagree on many values.  The SQL
``format_number`` with a pattern uses ``java.text.DecimalFormat`` in
HALF_EVEN mode on the exact binary value, so it is the JVM-side way to get
the same digits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_year(date: Column | str = "date") -> Column:
    """Calendar year of a date as an int."""
    return F.year(date)


def percent_change(start: Column, end: Column, on_zero: str = "zero") -> Column:
    """``((end - start) / start) * 100`` in that order of operations.

    ``on_zero`` chooses the value for a zero start: ``"zero"`` gives 0.0 and
    ``"null"`` gives NULL.  A NULL start or end gives NULL.
    """
    if on_zero not in ("zero", "null"):
        raise ValueError("on_zero must be 'zero' or 'null'")
    zero_value = F.lit(0.0) if on_zero == "zero" else F.lit(None).cast("double")
    change = F.try_divide(end - start, start) * F.lit(100.0)
    return F.when(start == 0, zero_value).otherwise(change)


def _pattern(decimals: int) -> str:
    if decimals < 0:
        raise ValueError("decimals must be >= 0")
    return "0" if decimals == 0 else "0." + "0" * decimals


def round_half_even_text(x: Column, decimals: int) -> Column:
    """The value written with exactly ``decimals`` digits after the point.

    Rounds the exact binary value with halves to even; keeps a minus sign on
    values that round to zero ("-0.0"), as ``printf`` does.
    """
    return F.call_function("format_number", x, F.lit(_pattern(decimals)))


def round_half_even(x: Column, decimals: int, signed_zero: bool = True) -> Column:
    """Round a double to ``decimals`` places from its exact binary value.

    With ``signed_zero=False`` a rounded -0.0 becomes 0.0 so that equal
    rounded values also compare equal as grouping keys and as text.
    """
    rounded = round_half_even_text(x, decimals).try_cast("double")
    return rounded if signed_zero else rounded + F.lit(0.0)


def round_value(x: Column, decimals: int, rounding: str = "exact") -> Column:
    """Round with the chosen rule: ``exact`` (half-even on the binary value) or ``half_up``.

    ``half_up`` is Spark's ``round``, which rounds the shortest decimal text
    of the value half away from zero (2.675 -> 2.68).
    """
    if rounding == "exact":
        return round_half_even(x, decimals)
    if rounding == "half_up":
        return F.round(x, decimals)
    raise ValueError("rounding must be 'exact' or 'half_up'")


def _digits_and_exponent(text: Column) -> tuple[Column, Column]:
    """Split a positive number's text ("12.5", "1.25E-8") into digits and exponent.

    The value is ``0.<digits> * 10^exponent``; digits carry no leading or
    trailing zeros.
    """
    pattern = r"^([0-9]+)\.([0-9]+)(E(-?[0-9]+))?$"
    whole = F.regexp_extract(text, pattern, 1)
    frac = F.regexp_extract(text, pattern, 2)
    e = F.coalesce(F.regexp_extract(text, pattern, 4).try_cast("int"), F.lit(0))
    raw = F.concat(whole, frac)
    lead = F.length(raw) - F.length(F.regexp_replace(raw, "^0+", ""))
    digits = F.regexp_replace(F.regexp_replace(raw, "^0+", ""), "0+$", "")
    return digits, F.length(whole) + e - lead


def _one_digit_fewer(digits: Column) -> Column:
    """``digits`` rounded half up to one significant digit fewer (may carry into a new digit)."""
    n = F.length(digits)
    head = F.substring(digits, 1, 17).cast("decimal(38,0)")
    rounded = F.round(head / F.lit(10).cast("decimal(38,0)"), 0).cast("decimal(38,0)").cast("string")
    return F.when(n >= 2, rounded)


def plain_decimal_text(x: Column) -> Column:
    """Shortest decimal text that reads back to the same double, no exponent.

    At least one digit follows the point: 12.5, 200.33333333333334,
    3000000000.0, 0.0001.  The JVM's double-to-text gives digits that read
    back exactly but, on older JDKs, sometimes one digit more than needed
    (2^-24 as 5.9604644775390625E-8); so the digits are also rounded to one
    fewer, and the shorter form is kept when it still reads back to the same
    double.  NaN and infinities are written nan, inf and -inf.
    """
    return _let(x, _spelled_out)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _spelled_out(x: Column) -> Column:
    s = x.cast("string")
    negative = F.startswith(s, F.lit("-"))
    digits, exponent = _digits_and_exponent(F.when(negative, F.substring(s, 2, 400)).otherwise(s))
    finite = _let(F.struct(digits.alias("digits"), exponent.alias("exponent")),
                  lambda t: _let(_one_digit_fewer(t["digits"]), lambda shorter: _let(_shortest(x, t, shorter), _placed)))
    signed = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), F.when(x == 0, F.lit("0.0")).otherwise(finite))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(signed)
    )


def _shortest(x: Column, t: Column, shorter: Column) -> Column:
    """Digits and exponent: with one digit fewer if that still reads back to ``x``."""
    digits = F.regexp_replace(shorter, "0+$", "")
    exponent = t["exponent"] + F.when(F.length(shorter) > F.length(t["digits"]) - 1, 1).otherwise(0)
    candidate = F.concat(F.lit("0."), digits, F.lit("E"), exponent.cast("string")).try_cast("double")
    good = shorter.isNotNull() & (digits != "") & (candidate == F.abs(x))
    return F.when(good, F.struct(digits.alias("d"), exponent.alias("p"))).otherwise(
        F.struct(F.when(t["digits"] == "", F.lit("0")).otherwise(t["digits"]).alias("d"), t["exponent"].alias("p")))


def _placed(t: Column) -> Column:
    """The digits with their decimal point."""
    d, p, n = t["d"], t["p"], F.length(t["d"])
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -p), d)
    large = F.concat(d, F.repeat(F.lit("0"), p - n), F.lit(".0"))
    middle = F.concat(F.substring(d, 1, p), F.lit("."), F.substring(d, p + 1, 400))
    return F.when(p <= 0, small).when(p >= n, large).otherwise(middle)
