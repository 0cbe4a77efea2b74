"""DataFrame -> DataFrame operators for the market jobs."""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """Reference SQL (DuckDB dialect) stating what query ``name`` returns, if there is one.

    The statements read views named after the tables (quotes, stocks,
    prices, quote_lines, price_deliveries); tests run them on DuckDB and
    compare with the Spark result.
    """
    for package in ("tickerlens.operators", "tickerlens.sources", "tickerlens.streaming"):
        path = resources.files(package) / f"{name}.sql"
        if path.is_file():
            return path.read_text()
    return None
