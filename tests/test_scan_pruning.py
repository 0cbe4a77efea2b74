"""Each job reads only the columns it needs from the Parquet scan."""

import re

import pytest

from tests.conftest import data_dir
from tickerlens.plans import batch

EXPECTED_COLUMNS = {
    "annual_stock_stats": {"ticker", "name", "close", "low", "high", "volume", "date"},
    "industry_report": {"ticker", "sector", "industry", "close", "volume", "date"},
    "trend_groups": {"ticker", "close", "date"},
    "yearly_most_traded": {"ticker", "volume", "date"},
    "quotes_per_year": {"row_id", "ticker", "date"},
}


@pytest.mark.parametrize("name", sorted(EXPECTED_COLUMNS))
def test_scan_reads_only_needed_columns(spark, name):
    plan = getattr(batch, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        cols = {field.split(":")[0] for field in schema.split(",")}
        assert cols == EXPECTED_COLUMNS[name], (name, cols)
