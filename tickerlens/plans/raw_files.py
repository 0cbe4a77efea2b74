"""Jobs that start from raw files: the listing and price CSVs, a merged CSV, export text."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tickerlens.operators import industry, prepare
from tickerlens.session import path_exists
from tickerlens.sources.csv import scan_quotes_csv, scan_raw_csv
from tickerlens.sources.export_files import read_export_files
from tickerlens.sources.sinks import sink_csv
from tickerlens.sources.tables import table_path


def industry_report_from_csv(spark: SparkSession, stocks_path: str, prices_path: str, out_dir: str) -> DataFrame:
    """Merge the two raw CSVs, store the merged CSV, and build the industry report from that.

    Writes ``quotes_csv`` and ``industry_report`` below ``out_dir``, replacing
    them, and returns the report as stored.
    """
    # Numbering goes over its input twice, to find ranges and to sort by them.  Prices parsed once are kept on disk until then.
    prices = prepare.project_quote_columns(scan_raw_csv(spark, prices_path, "prices")).persist(StorageLevel.DISK_ONLY)
    merged = prepare.prepare_quotes(scan_raw_csv(spark, stocks_path, "stocks"), prices)
    prices.unpersist()
    sink_csv(merged, f"{out_dir}/quotes_csv", index_column="row_id")
    report = industry.sort_industry_report(industry.industry_report(scan_quotes_csv(spark, f"{out_dir}/quotes_csv")))
    sink_csv(report, f"{out_dir}/industry_report")
    return spark.read.schema(report.schema).option("header", True).option("escape", '"').option("multiLine", True).csv(f"{out_dir}/industry_report")


def import_tables(spark: SparkSession, raw_dir: str, data_dir: str) -> None:
    """Turn the raw files in ``raw_dir`` into the Parquet tables that all jobs read.

    Takes what is there of ``stocks.csv``, ``prices.csv``, ``quotes.csv`` (the
    merged export) and ``exports`` (a folder of export text files), each CSV a
    file or a folder of part files.
    """
    readers = {
        "stocks": ("stocks.csv", lambda path: scan_raw_csv(spark, path, "stocks")),
        "prices": ("prices.csv", lambda path: scan_raw_csv(spark, path, "prices")),
        "quotes": ("quotes.csv", lambda path: scan_quotes_csv(spark, path)),
        "quote_lines": ("exports", lambda path: read_export_files(spark, path)),
    }
    found = {name: read(f"{raw_dir}/{file}") for name, (file, read) in readers.items() if path_exists(spark, f"{raw_dir}/{file}")}
    if not found:
        raise FileNotFoundError(f"{raw_dir} holds none of {', '.join(file for file, _ in readers.values())}")
    for name, rows in found.items():
        rows.write.mode("overwrite").parquet(table_path(data_dir, name))
