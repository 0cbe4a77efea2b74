"""Jobs that read the merged quotes as export text lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickerlens.operators import annual, industry, trends
from tickerlens.session import ensure_checkpoint_dir, new_work_dir
from tickerlens.sources import lines as text_lines
from tickerlens.sources import text_table
from tickerlens.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_lines")


def parse_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_lines.parse_quote_lines(_lines(spark, data_dir))


def quote_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_lines.quote_line_rejects(_lines(spark, data_dir))


def read_quotes_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_lines.read_quotes_lenient(_lines(spark, data_dir))


def annual_stats_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual.annual_stock_stats(text_lines.quotes_from_lines(_lines(spark, data_dir)))


def industry_report_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    report = industry.industry_report(text_lines.quotes_from_lines(_lines(spark, data_dir)))
    return industry.sort_industry_report(report, sector_desc=True)


def trend_groups_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trend_groups(text_lines.quotes_from_lines(_lines(spark, data_dir)))


def load_quotes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a text table, append the export lines, query it as text, drop it.

    The query result is checkpointed to the shared folder before the table
    is dropped, so the returned DataFrame no longer depends on the table.
    """
    ensure_checkpoint_dir(spark)
    location = new_work_dir(spark, "quotes-text-table")
    table = f"quotes_text_{uuid.uuid4().hex[:12]}"
    text_table.create_quotes_text_table(spark, table, location)
    try:
        text_table.append_export_lines(spark, table, _lines(spark, data_dir))
        result = text_table.query_quotes_text_table(spark, table).checkpoint(eager=True)
    finally:
        text_table.drop_quotes_text_table(spark, table)
    return result
