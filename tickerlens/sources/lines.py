"""Reading merged-quote export text line by line, by field position.

Exports are comma-joined fields with a header line in every file.  Splitting
on every comma (no quoting) is what the export promises; it is done with
``split`` and typed with regular expressions plus ``try_`` casts, so a bad
line never fails the job and every expression stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.sources.tables import QUOTE_COLUMNS

# Header line of every export file.
EXPORT_HEADER = ",ticker,name,sector,industry,open,close,low,high,volume,date"

N_FIELDS = 11

# Reasons a line is rejected, in the order they are checked.
TOO_FEW_COLUMNS = "too_few_columns"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"

_INTEGER = r"^-?[0-9]+\z"
_SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_carriage_return(value: Column) -> Column:
    return F.regexp_replace(value, r"\r\z", "")


def _field(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based) or NULL when the line is shorter."""
    return F.get(fields, position)


def _is_integer(c: Column) -> Column:
    return c.rlike(_INTEGER) & c.try_cast("bigint").isNotNull()


def _is_finite_decimal(c: Column) -> Column:
    d = c.try_cast("double")
    return c.rlike(_DECIMAL) & d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def _is_date(c: Column) -> Column:
    return c.rlike(_ISO_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def _text(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def _split_lines(lines: DataFrame) -> DataFrame:
    """file, line_no, value, the header flag and the split fields of each line.

    The line is cleaned (trailing CR and surrounding spaces removed) and
    split once here.
    """
    clean = F.trim(strip_carriage_return(F.col("value")))
    return (lines.select("file", "line_no", "value", clean.alias("_clean"))
            .select("file", "line_no", "value", (F.col("_clean") == F.lit(EXPORT_HEADER)).alias("is_header"),
                    F.split(F.col("_clean"), ",", -1).alias("fields")))


def _reason(fields: Column) -> Column:
    """Why a line cannot be parsed, or NULL for a good line."""
    numbers_ok = _is_integer(_field(fields, 0)) & _is_integer(_field(fields, 9))
    for i in range(5, 9):
        numbers_ok = numbers_ok & _is_finite_decimal(_field(fields, i))
    return (F.when(F.size(fields) < N_FIELDS, F.lit(TOO_FEW_COLUMNS))
            .when(~numbers_ok, F.lit(BAD_NUMBER))
            .when(~_is_date(_field(fields, 10)), F.lit(BAD_DATE)))


def _keep_as(condition: Column, value: Column) -> Column:
    """A one-element array holding ``value`` when ``condition`` holds, else an empty one.

    Exploding it keeps or drops the row without a Filter.  A Filter would be
    pushed below the projection that splits the line and would repeat the
    split once for every field it checks; a generator reads the split fields
    as they are.
    """
    return F.when(condition, F.array(value)).otherwise(F.array_repeat(value, 0))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with ``is_header``, its split ``fields`` and ``reason`` (NULL when good)."""
    return _split_lines(lines).withColumn(
        "reason", F.when(~F.col("is_header"), _reason(F.col("fields"))))


def _typed_quote(fields: Column) -> list[Column]:
    f = fields
    return [
        _field(f, 0).try_cast("bigint").alias("row_id"),
        _text(_field(f, 1)).alias("ticker"),
        _text(_field(f, 2)).alias("name"),
        _text(_field(f, 3)).alias("sector"),
        _text(_field(f, 4)).alias("industry"),
        _field(f, 5).try_cast("double").alias("open"),
        _field(f, 6).try_cast("double").alias("close"),
        _field(f, 7).try_cast("double").alias("low"),
        _field(f, 8).try_cast("double").alias("high"),
        _field(f, 9).try_cast("bigint").alias("volume"),
        F.try_to_date(_field(f, 10), "yyyy-MM-dd").alias("date"),
    ]


def parse_quote_lines(lines: DataFrame) -> DataFrame:
    """Good export lines as typed quotes with their file and line number.

    Header lines are skipped and lines that do not parse are dropped; see
    ``quote_line_rejects`` for those.
    """
    split = _split_lines(lines)
    f = F.col("fields")
    good = ~F.col("is_header") & _reason(f).isNull()
    return (split.select("file", "line_no", F.explode(_keep_as(good, F.struct(*_typed_quote(f)))).alias("q"))
            .select("file", "line_no", "q.*"))


def quote_line_rejects(lines: DataFrame) -> DataFrame:
    """Every non-header line that cannot be parsed, unchanged, with its reason."""
    split = _split_lines(lines)
    reason = _reason(F.col("fields"))
    rejected = _keep_as(~F.col("is_header") & reason.isNotNull(),
                        F.struct(F.col("value").alias("line"), reason.alias("reason")))
    return (split.select("file", "line_no", F.explode(rejected).alias("r"))
            .select("file", "line_no", "r.line", "r.reason"))


def quotes_from_lines(lines: DataFrame) -> DataFrame:
    """Good lines as a quotes table (the merged-quote schema, nothing else)."""
    return parse_quote_lines(lines).select(*QUOTE_COLUMNS)


def scan_quote_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed quotes from export lines, with a choice for lines that do not parse.

    ``drop`` skips them (see ``quote_line_rejects`` for the log), ``keep``
    keeps every data line with unparsable cells as NULL, and ``fail`` raises
    if any line is rejected (checked with one small job that stops at the
    first reject).
    """
    if on_error == "drop":
        return quotes_from_lines(lines)
    if on_error == "keep":
        return read_quotes_lenient(lines).select(*QUOTE_COLUMNS)
    if on_error == "fail":
        first = quote_line_rejects(lines).limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(f"line {r['line_no']} of {r['file']} rejected: {r['reason']}")
        return quotes_from_lines(lines)
    raise ValueError("on_error must be 'drop', 'keep' or 'fail'")


def _lenient_integer(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(_SIGNED_INTEGER), t.try_cast("bigint"))


def _lenient_decimal(c: Column) -> Column:
    t = F.trim(c)
    return F.when(_is_finite_decimal(t), t.try_cast("double"))


def _lenient_date(c: Column) -> Column:
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def read_quotes_lenient(lines: DataFrame) -> DataFrame:
    """Every data line as a row with the fixed quote schema; bad cells become NULL.

    Only the trailing carriage return is removed.  Header lines and empty
    lines give no row; missing fields are NULL and extra fields are ignored.
    """
    line = strip_carriage_return(F.col("value"))
    df = (lines.withColumn("_line", line)
          .where((F.col("_line") != F.lit(EXPORT_HEADER)) & (F.col("_line") != ""))
          .withColumn("_f", F.split(F.col("_line"), ",", -1)))
    f = F.col("_f")
    return df.select(
        "file", "line_no",
        _lenient_integer(_field(f, 0)).alias("row_id"),
        _text(_field(f, 1)).alias("ticker"),
        _text(_field(f, 2)).alias("name"),
        _text(_field(f, 3)).alias("sector"),
        _text(_field(f, 4)).alias("industry"),
        _lenient_decimal(_field(f, 5)).alias("open"),
        _lenient_decimal(_field(f, 6)).alias("close"),
        _lenient_decimal(_field(f, 7)).alias("low"),
        _lenient_decimal(_field(f, 8)).alias("high"),
        _lenient_integer(_field(f, 9)).alias("volume"),
        _lenient_date(_field(f, 10)).alias("date"))


def split_as_text(lines: DataFrame, value: str = "value") -> DataFrame:
    """Each line split on every comma into the eleven quote columns as text.

    Missing fields are NULL, extra fields are dropped, empty fields stay
    empty text and nothing is trimmed or parsed.
    """
    f = F.split(F.col(value), ",", -1)
    return lines.select(*[_field(f, i).alias(name) for i, name in enumerate(QUOTE_COLUMNS)])
