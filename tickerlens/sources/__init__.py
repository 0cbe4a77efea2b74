"""Readers and writers: Parquet tables, CSV files, export text lines, sinks."""

from tickerlens.sources.tables import (
    PRICE_DELIVERIES_SCHEMA,
    PRICES_SCHEMA,
    QUOTE_COLUMNS,
    QUOTE_LINES_SCHEMA,
    QUOTES_SCHEMA,
    STOCKS_SCHEMA,
    read_table,
    table_path,
)

__all__ = [
    "PRICE_DELIVERIES_SCHEMA",
    "PRICES_SCHEMA",
    "QUOTE_COLUMNS",
    "QUOTE_LINES_SCHEMA",
    "QUOTES_SCHEMA",
    "STOCKS_SCHEMA",
    "read_table",
    "table_path",
]
