"""Writers for job results: JSON lines, CSV, delimited text and plain text.

Every writer replaces its output folder, so a rerun after a failure leaves
exactly one copy of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sink_json(df: DataFrame, path: str) -> None:
    """Nested JSON lines, replacing the folder."""
    df.write.mode("overwrite").json(path)


def sink_csv(df: DataFrame, path: str, index_column: str | None = None, trim: bool = False) -> None:
    """CSV with a header, replacing the folder.

    With ``index_column`` that column is written first under an empty
    header cell, the layout of the merged quote export.  Blanks at the ends
    of a text are part of it and stay, unless ``trim`` is set: raw lines can
    end in a carriage return, which CSV readers take for the end of a row.
    """
    if index_column is not None:
        rest = [c for c in df.columns if c != index_column]
        df = df.select(F.col(index_column).alias(""), *rest)
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", trim).option("ignoreTrailingWhiteSpace", trim)
     .option("nullValue", "").option("emptyValue", "").csv(path))


def sink_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Delimited rows without a header; nested columns are written as JSON text."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("array", "struct", "map"):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    df.select(*cols).write.mode("overwrite").option("sep", sep).option("header", False).csv(path)


def sink_text(df: DataFrame, path: str, column: str = "value") -> None:
    """One text line (or block) per row from a single string column."""
    df.select(column).write.mode("overwrite").text(path)
