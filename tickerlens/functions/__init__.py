"""Column expressions shared by the jobs; all are built-in Spark SQL functions."""

from tickerlens.functions.numbers import (
    percent_change,
    plain_decimal_text,
    quote_year,
    round_half_even,
    round_half_even_text,
    round_value,
)
from tickerlens.functions.text import clean_listing_text, listing_category

__all__ = [
    "clean_listing_text",
    "listing_category",
    "percent_change",
    "plain_decimal_text",
    "quote_year",
    "round_half_even",
    "round_half_even_text",
    "round_value",
]
