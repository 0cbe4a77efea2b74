"""Building the merged quote table and looking at it.

The merged table joins the company listing to daily prices once, so that
every analysis job reads one flat input.  This module also numbers, samples,
profiles and previews that table.
"""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import clean_listing_text, listing_category
from tickerlens.operators.numbering import ascending_nulls_first, number_rows
from tickerlens.operators.summary import first_close_agg, last_close_agg, with_year
from tickerlens.functions import percent_change
from tickerlens.sources.tables import QUOTE_COLUMNS

# Sampling fractions and seed of the smaller copies of the merged table.
SAMPLE_FRACTIONS = (0.5, 0.2, 0.05)
SAMPLE_SEED = 1


def project_quote_columns(df: DataFrame) -> DataFrame:
    """Keep the merged-quote columns that exist in ``df`` (drops exchange and adj_close)."""
    return df.select(*[c for c in QUOTE_COLUMNS if c in df.columns])


def clean_listing(stocks: DataFrame) -> DataFrame:
    """Listing without exchange; commas become spaces, ``N/A`` categories become NULL."""
    return stocks.select(
        "ticker",
        clean_listing_text(F.col("name")).alias("name"),
        listing_category(F.col("sector")).alias("sector"),
        listing_category(F.col("industry")).alias("industry"))


def join_stocks_prices(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner join on ticker as exact text; every matching pair gives a row.

    The join is left to the planner: the listing is a dimension table, so
    Spark broadcasts it when its measured size is under the broadcast
    threshold and otherwise shuffles both sides, with adaptive execution
    splitting a skewed ticker.
    """
    listing = clean_listing(stocks)
    bars = prices.select("ticker", "open", "close", "low", "high", "volume", "date")
    return bars.join(listing, "ticker", "inner")


MERGE_ORDER = ["ticker", "date", "name", "sector", "industry", "close", "open", "low", "high", "volume"]


def prepare_quotes(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """The merged quote table with ``row_id`` numbered 0..n-1 by ticker, date and the rest."""
    merged = join_stocks_prices(stocks, prices)
    numbered = number_rows(merged, ascending_nulls_first(MERGE_ORDER), name="row_id")
    return numbered.select(*QUOTE_COLUMNS)


NUMBER_ORDER = ["ticker", "date", "row_id", "name", "sector", "industry", "close", "open", "low",
                "high", "volume"]


def number_quote_rows(quotes: DataFrame) -> DataFrame:
    """Every quote row with ``new_row_id`` 0..n-1 by ticker, date, row_id and the rest."""
    return number_rows(quotes.select(*QUOTE_COLUMNS), ascending_nulls_first(NUMBER_ORDER),
                       name="new_row_id")


DATE_ORDER = ["ticker", "name", "date", "row_id", "sector", "industry", "open", "close", "low",
              "high", "volume"]


def quotes_in_date_order(quotes: DataFrame) -> DataFrame:
    """All quotes with ``position`` 1..n so each ticker's quotes run in date order."""
    return number_rows(quotes.select(*QUOTE_COLUMNS), ascending_nulls_first(DATE_ORDER),
                       name="position", start=1)


PREVIEW_ORDER = ["ticker", "date", "row_id", "name", "sector", "industry", "open", "close", "low",
                 "high", "volume"]


def preview_quotes(quotes: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` quotes in ticker and date order, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-n and a merge, so only
    ``n`` rows per partition move.
    """
    order = ascending_nulls_first(PREVIEW_ORDER)
    head = quotes.select(*QUOTE_COLUMNS).orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *QUOTE_COLUMNS)


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """Each distinct quote row once with ``draws``, its number of copies."""
    return quotes.groupBy(*QUOTE_COLUMNS).agg(F.count(F.lit(1)).alias("draws"))


def profile_quotes(df: DataFrame) -> DataFrame:
    """One row per column: its Spark SQL type, non-NULL count and the table's row count."""
    counts = df.agg(F.count(F.lit(1)).alias("_n_rows"),
                    *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(df.schema[c].dataType.simpleString()).alias("type"),
                 F.col(f"_nn_{i}").alias("non_null"))
        for i, c in enumerate(df.columns)])
    return (counts.select(F.explode(entries).alias("e"), "_n_rows")
            .select("e.column", "e.type", "e.non_null", F.col("_n_rows").alias("n_rows")))


def quotes_per_year(quotes: DataFrame) -> DataFrame:
    """Per calendar year: quote rows, distinct row ids, distinct tickers, first and last date."""
    rows = with_year(quotes).groupBy("year", "ticker", "row_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
    tickers = rows.groupBy("year", "ticker").agg(  # equal row ids are copies, so none counts under two tickers
        F.sum("n").alias("n"), F.count("row_id").alias("rows"), F.min("first").alias("first"), F.max("last").alias("last"))
    return tickers.groupBy("year").agg(
        F.sum("n").alias("quotes"), F.sum("rows").alias("distinct_rows"), F.count("ticker").alias("tickers"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"))


def daily_year_change(quotes: DataFrame) -> DataFrame:
    """Each dated quote with its ticker-year's first close, last close and change.

    The ticker-year aggregate (with partial aggregation) is joined back to
    the daily rows instead of running a window over them, so a huge
    ticker-year never has to sit in one task.
    """
    dated = with_year(quotes).select("row_id", "ticker", "date", "close", "year")
    ends = (dated.groupBy("ticker", "year")
            .agg(first_close_agg().alias("_f"), last_close_agg().alias("_l"))
            .select("ticker", "year", F.col("_f.c").alias("year_first_close"),
                    F.col("_l.c").alias("year_last_close")))
    out = dated.join(ends, ["ticker", "year"], "left")
    return out.select("row_id", "ticker", "date", "close", "year", "year_first_close", "year_last_close",
                      percent_change(F.col("year_first_close"), F.col("year_last_close"), "null")
                      .alias("year_pct_change"))


def sample_size(fraction: float, n: int) -> int:
    """``round(fraction * n)`` with halves rounded up, computed exactly."""
    exact = decimal.Decimal(repr(fraction)) * n
    return int(exact.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


def sample_with_replacement(quotes: DataFrame, fractions=SAMPLE_FRACTIONS, seed: int = SAMPLE_SEED,
                            exact: bool = True) -> DataFrame:
    """Seeded samples with replacement, one per fraction, tagged with ``fraction``.

    ``exact=True``: exactly ``round(f * n)`` rows each.  Rows get dense
    numbers in a total order of all columns, so the draws do not depend on
    partitioning or input order.  Each draw ``k`` of fraction ``f`` picks
    row ``xxhash64(seed, f, k) mod n``; the draws are a ``range`` joined to
    the numbered rows on that number.

    ``exact=False``: Spark's Poisson sampler (``df.sample`` with
    replacement), one pass with no sort or join; the size is only about
    ``f * n`` and the rows drawn depend on the partitioning.
    """
    if not exact:
        parts = [quotes.select(*QUOTE_COLUMNS).sample(True, float(f), seed)
                 .select(F.lit(float(f)).alias("fraction"), *QUOTE_COLUMNS) for f in fractions]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    spark = quotes.sparkSession
    rows = number_rows(quotes.select(*QUOTE_COLUMNS), ascending_nulls_first(QUOTE_COLUMNS), name="_k")
    n = rows.count()
    parts = []
    for f in fractions:
        m = sample_size(f, n)
        if m == 0 or n == 0:
            continue
        draws = spark.range(m).select(
            F.lit(float(f)).alias("fraction"),
            F.pmod(F.xxhash64(F.lit(seed), F.lit(float(f)), F.col("id")), F.lit(n)).alias("_k"))
        parts.append(draws)
    schema_cols = ["fraction"] + QUOTE_COLUMNS
    if not parts:
        return rows.select(F.lit(0.0).alias("fraction"), *QUOTE_COLUMNS).limit(0)
    all_draws = parts[0]
    for p in parts[1:]:
        all_draws = all_draws.unionByName(p)
    return all_draws.join(rows, "_k").select(*schema_cols)
