"""Fixed schemas of the market tables and a reader for their Parquet copies.

Schemas are fixed rather than inferred: inference costs a pass over the data
and can read a ticker spelled ``NA`` or a volume above 2^31 wrongly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STOCKS_SCHEMA = StructType([
    StructField("ticker", StringType()),
    StructField("exchange", StringType()),
    StructField("name", StringType()),
    StructField("sector", StringType()),
    StructField("industry", StringType()),
])

PRICES_SCHEMA = StructType([
    StructField("ticker", StringType()),
    StructField("open", DoubleType()),
    StructField("close", DoubleType()),
    StructField("adj_close", DoubleType()),
    StructField("low", DoubleType()),
    StructField("high", DoubleType()),
    StructField("volume", LongType()),
    StructField("date", DateType()),
])

PRICE_DELIVERIES_SCHEMA = StructType([
    StructField("delivery_id", LongType()),
    StructField("ticker", StringType()),
    StructField("date", DateType()),
    StructField("open", DoubleType()),
    StructField("close", DoubleType()),
    StructField("adj_close", DoubleType()),
    StructField("low", DoubleType()),
    StructField("high", DoubleType()),
    StructField("volume", LongType()),
    StructField("received_at", TimestampType()),
])

QUOTES_SCHEMA = StructType([
    StructField("row_id", LongType()),
    StructField("ticker", StringType()),
    StructField("name", StringType()),
    StructField("sector", StringType()),
    StructField("industry", StringType()),
    StructField("open", DoubleType()),
    StructField("close", DoubleType()),
    StructField("low", DoubleType()),
    StructField("high", DoubleType()),
    StructField("volume", LongType()),
    StructField("date", DateType()),
])

QUOTE_COLUMNS = [f.name for f in QUOTES_SCHEMA.fields]

QUOTE_LINES_SCHEMA = StructType([
    StructField("file", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
])

VENDOR_PRECEDENCE_SCHEMA = StructType([
    StructField("vendor_id", LongType()),
    StructField("name", StringType()),
    StructField("precedence", LongType()),
])

VENDOR_DELIVERIES_SCHEMA = StructType([
    StructField("delivery_id", LongType()),
    StructField("vendor_id", LongType()),
    StructField("ticker", StringType()),
    StructField("date", DateType()),
    StructField("open", DoubleType()),
    StructField("close", DoubleType()),
    StructField("low", DoubleType()),
    StructField("high", DoubleType()),
    StructField("volume", LongType()),
    StructField("received_at", TimestampType()),
])

SCHEMAS = {
    "stocks": STOCKS_SCHEMA,
    "prices": PRICES_SCHEMA,
    "price_deliveries": PRICE_DELIVERIES_SCHEMA,
    "quotes": QUOTES_SCHEMA,
    "quote_lines": QUOTE_LINES_SCHEMA,
    "vendor_precedence": VENDOR_PRECEDENCE_SCHEMA,
    "vendor_deliveries": VENDOR_DELIVERIES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table's Parquet data inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one market table with its fixed schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def query_quotes_sql(quotes: DataFrame, sql: str, view: str = "quotes") -> DataFrame:
    """Expose ``quotes`` as a temporary view and run a SQL statement over it.

    The statement may use named steps (``WITH ... AS``) like any Spark SQL
    query; Catalyst plans it exactly as the equivalent DataFrame code.
    """
    quotes.createOrReplaceTempView(view)
    return quotes.sparkSession.sql(sql)
