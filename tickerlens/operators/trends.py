"""Job 3: companies whose yearly changes match over consecutive years.

A kept ticker-year is one from ``min_year`` on with at least ``min_quotes``
rows having a close and a non-zero first close.  Its change is rounded to
one decimal (half-even on the exact binary value).  Patterns of three
consecutive kept years come from a ``lead`` window per ticker, so tickers are
never compared pair by pair; grouping by the pattern finds who shares it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import percent_change, round_half_even, round_half_even_text
from tickerlens.operators.summary import first_close_agg, last_close_agg
from tickerlens.session import materialize


def trend_ticker_years(quotes: DataFrame, min_year: int = 2000, min_quotes: int = 3,
                       decimals: int | None = 1, with_label: bool = False,
                       as_text: bool = False) -> DataFrame:
    """Kept ticker-years with their change.

    ``change`` is a double with -0.0 folded into 0.0, or with ``as_text`` the
    one-decimal text where '-0.0' stays distinct.  ``decimals=None`` keeps
    the exact change.  ``with_label`` adds the name on the year's earliest
    row (smallest name on a tied date).
    """
    start = dt.date(min_year, 1, 1)
    rows = quotes.where((F.col("date") >= F.lit(start)) & F.col("close").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_quotes"), first_close_agg().alias("_f"), last_close_agg().alias("_l")]
    if with_label:
        aggs.append(F.min(F.struct(F.col("date").alias("d"), F.col("name").alias("n"))).alias("_label"))
    ty = rows.withColumn("year", F.year("date")).groupBy("ticker", "year").agg(*aggs)
    ty = ty.where((F.col("n_quotes") >= min_quotes) & (F.col("_f.c") != 0))
    exact = percent_change(F.col("_f.c"), F.col("_l.c"), on_zero="null")
    if as_text:
        change = round_half_even_text(exact, decimals if decimals is not None else 1)
    elif decimals is None:
        change = exact
    else:
        change = round_half_even(exact, decimals, signed_zero=False)
    cols = ["ticker", "year", change.alias("change")]
    if with_label:
        cols.append(F.col("_label.n").alias("label"))
    return ty.select(*cols)


def consecutive_year_windows(ticker_years: DataFrame, extra: tuple[str, ...] = (),
                             years: int = 3) -> DataFrame:
    """Each ticker's windows of ``years`` consecutive kept years: year1, pct1..pctN.

    ``extra`` names columns of the first year to carry along.  A missing
    year breaks the run.  The window per ticker holds one row per kept
    year, so it is bounded by the span of the data.
    """
    if years < 1:
        raise ValueError("years must be >= 1")
    w = Window.partitionBy("ticker").orderBy("year")
    out = ticker_years
    keep = F.lit(True)
    for k in range(1, years):
        out = (out.withColumn(f"_y{k + 1}", F.lead("year", k).over(w))
               .withColumn(f"pct{k + 1}", F.lead("change", k).over(w)))
        keep = keep & (F.col(f"_y{k + 1}") == F.col("year") + k)
    out = out.where(keep)
    return out.select("ticker", F.col("year").alias("year1"), F.col("change").alias("pct1"),
                      *[f"pct{k + 1}" for k in range(1, years)], *extra)


def ticker_trend_windows(quotes: DataFrame, min_year: int = 2000, min_quotes: int = 3,
                         years: int = 3, decimals: int = 1) -> DataFrame:
    """Every ticker's windows of ``years`` consecutive one-decimal changes from ``min_year``."""
    return consecutive_year_windows(trend_ticker_years(quotes, min_year, min_quotes, decimals), years=years)


def _pattern_columns(windows: DataFrame) -> list[str]:
    return ["year1"] + sorted((c for c in windows.columns if c.startswith("pct")), key=lambda c: int(c[3:]))


def group_by_pattern(windows: DataFrame, member: str = "ticker", min_members: int = 2) -> DataFrame:
    """One row per (year1, pct1, ..., pctN) shared by at least ``min_members`` windows."""
    return (windows.groupBy(*_pattern_columns(windows))
            .agg(F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list(member)).alias("members"))
            .where(F.col("_n") >= min_members)
            .drop("_n"))


def trend_groups(quotes: DataFrame, min_year: int = 2000, min_quotes: int = 3,
                 min_members: int = 2, years: int = 3, decimals: int = 1) -> DataFrame:
    """Tickers whose rounded yearly changes are equal over the same ``years`` consecutive years."""
    return group_by_pattern(ticker_trend_windows(quotes, min_year, min_quotes, years, decimals),
                            "ticker", min_members)


def trend_groups_by_name(quotes: DataFrame, min_year: int = 2000, min_quotes: int = 2,
                         min_members: int = 2) -> DataFrame:
    """Company names sharing equal one-decimal change texts over three years.

    Changes compare as text, so '-0.0' and '0.0' differ; each window is
    labelled with the name on the ticker's earliest row of its first year,
    and two tickers with one name list it twice.
    """
    ty = trend_ticker_years(quotes, min_year, min_quotes, with_label=True, as_text=True)
    windows = consecutive_year_windows(ty, extra=("label",))
    return group_by_pattern(windows, "label", min_members)


def trend_report_text(groups: DataFrame, label: str = "Tickers") -> DataFrame:
    """One sentence per trend group naming its members, changes and years.

    ``label`` starts the sentence: "Tickers" for ticker groups, "Companies"
    for groups of names.  Changes held as text are written as they are.
    """
    quoted = F.transform(F.col("members"), lambda m: F.coalesce(F.concat(F.lit("'"), m, F.lit("'")), F.lit("None")))
    def change_text(c: str):
        if dict(groups.dtypes)[c] == "string":
            return F.col(c)
        return round_half_even_text(F.col(c), 1)

    value = F.concat(
        F.lit(f"{label} ["), F.array_join(quoted, ", "),
        F.lit("] share the same trend ["),
        F.concat_ws(", ", *[change_text(c) for c in ("pct1", "pct2", "pct3")]),
        F.lit("] in years ["),
        F.concat_ws(", ", *[(F.col("year1") + i).cast("string") for i in range(3)]),
        F.lit("]"))
    return groups.select("year1", "pct1", "pct2", "pct3", value.alias("value"))


def trend_runs(quotes: DataFrame, min_year: int = 2000, min_quotes: int = 3,
               min_length: int = 3, min_members: int = 2) -> DataFrame:
    """Maximal shared runs: tickers with equal changes for ``min_length`` or more years.

    Each ticker's consecutive kept years form islands; every sub-range of at
    least ``min_length`` years of an island is a candidate (year1, year2,
    changes).  Grouping candidates gives each range's full member set.  A
    range is maximal when no one-year extension on either side is shared by
    all of its members, which is an anti-join on member counts because an
    extension's members are always a subset.
    """
    ty = trend_ticker_years(quotes, min_year, min_quotes)
    w = Window.partitionBy("ticker").orderBy("year")
    islands = (ty.withColumn("_island", F.col("year") - F.row_number().over(w))
               .groupBy("ticker", "_island")
               .agg(F.sort_array(F.collect_list(F.struct("year", "change"))).alias("run"))
               .where(F.size("run") >= min_length))
    k = min_length - 1
    spans = F.expr(
        f"flatten(transform(sequence(0, size(run) - {min_length}), i -> "
        f"transform(sequence(i + {k}, size(run) - 1), j -> "
        f"named_struct('year1', run[i].year, 'year2', run[j].year, "
        f"'changes', transform(slice(run, i + 1, j - i + 1), e -> e.change)))))")
    candidates = islands.select("ticker", F.explode(spans).alias("s")).select(
        "ticker", "s.year1", "s.year2", "s.changes")
    groups = materialize(candidates.groupBy("year1", "year2", "changes")
                         .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("ticker")).alias("members"))
                         .where(F.col("n") >= min_members))
    longer = groups.where(F.col("year2") - F.col("year1") >= min_length)
    left_trim = longer.select((F.col("year1") + 1).alias("year1"), "year2",
                              F.slice("changes", 2, F.size("changes") - 1).alias("changes"), "n")
    right_trim = longer.select("year1", (F.col("year2") - 1).alias("year2"),
                               F.slice("changes", 1, F.size("changes") - 1).alias("changes"), "n")
    extendable = left_trim.unionByName(right_trim).distinct()
    return (groups.join(extendable, ["year1", "year2", "changes", "n"], "left_anti")
            .select("year1", "year2", "changes", "members"))
