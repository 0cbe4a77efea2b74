"""CSV inputs: the raw listing and price files and the merged quote export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickerlens.sources.tables import PRICES_SCHEMA, QUOTES_SCHEMA, STOCKS_SCHEMA


def scan_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the raw listing (``stocks``) or price (``prices``) CSV with its fixed schema.

    Quoted fields may hold commas, doubled quotes and, in the listing, line
    breaks.  Prices have no free text, so large price files are still read in
    pieces.  Empty cells are NULL;
    the text ``N/A`` is kept as written (the merge turns an ``N/A`` sector or
    industry into NULL) and a ticker spelled ``NA`` stays a ticker.
    """
    schema = {"stocks": STOCKS_SCHEMA, "prices": PRICES_SCHEMA}[table]
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", table == "stocks")
            .option("mode", "PERMISSIVE").option("dateFormat", "yyyy-MM-dd").csv(path))


def scan_quotes_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read merged quote CSV files (empty first header cell) with the fixed quote schema.

    Cells that do not parse as their type become NULL.  The first column is
    read as text and cast leniently, since its header cell is empty.  Names may
    hold line breaks, for which each file is read whole by one task; pass
    ``line_breaks=False`` to read one very large file without any in pieces.
    """
    text_schema = StructType([StructField(f.name, StringType()) for f in QUOTES_SCHEMA.fields])
    raw = (spark.read.schema(text_schema).option("header", True).option("escape", '"').option("multiLine", line_breaks)
           .option("mode", "PERMISSIVE").csv(path))
    cols = []
    for f in QUOTES_SCHEMA.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "date":
            cols.append(F.try_to_date(c, "yyyy-MM-dd").alias(f.name))
        elif f.dataType.typeName() == "string":
            cols.append(c)
        else:
            cols.append(F.trim(c).try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)
