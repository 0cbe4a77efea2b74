"""A comma-delimited text table of export lines, loaded file by file and queried as text.

The table stores each export line as it arrived (trailing carriage return
removed) in a ``USING text`` table whose location lies under the shared
checkpoint folder; querying it splits every line on commas into the eleven
quote columns as strings.  Appends are plain ``INSERT INTO`` jobs, so a
table can grow by one export file at a time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.sources.lines import split_as_text, strip_carriage_return

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(table: str) -> str:
    if not _NAME.match(table):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


def create_quotes_text_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the line table if it does not exist yet."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_check_name(table)} (value STRING) "
              f"USING text OPTIONS (lineSep '\\n') LOCATION '{location}'")


def append_export_lines(spark: SparkSession, table: str, lines: DataFrame) -> None:
    """Append export lines (columns file, line_no, value) to the table."""
    rows = lines.select(strip_carriage_return(F.col("value")).alias("value"))
    rows.write.insertInto(_check_name(table))


def query_quotes_text_table(spark: SparkSession, table: str) -> DataFrame:
    """The table's lines split into the eleven quote columns, all as text."""
    return split_as_text(spark.table(_check_name(table)))


def drop_quotes_text_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_check_name(table)}")
