"""String column expressions for listing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the listing uses for "not applicable" in sector and industry.
NOT_APPLICABLE = "N/A"


def clean_listing_text(c: Column) -> Column:
    """Turn each comma into one space, without trimming (merged files are comma-separated)."""
    return F.translate(c, ",", " ")


def listing_category(c: Column) -> Column:
    """Sector or industry text: commas become spaces and ``N/A`` becomes NULL."""
    return F.when(c == F.lit(NOT_APPLICABLE), F.lit(None).cast("string")).otherwise(clean_listing_text(c))
