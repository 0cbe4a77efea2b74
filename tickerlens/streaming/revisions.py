"""How late and corrected deliveries changed the industry report after it was published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import listing_category
from tickerlens.operators.industry import ratio_of_sums_change

AFTER_YEAR = 13  # stands for every moment after the last month-end of a bar's year


def _month_of_arrival() -> Column:
    """Month of the bar's year at whose end the delivery is first known; never before the bar's own month."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    months_on = (F.year(day) - F.year("date")) * 12 + F.month(day)
    return F.least(F.greatest(months_on, F.month("date")), F.lit(AFTER_YEAR))


def known_closes(deliveries: DataFrame) -> DataFrame:
    """What each month-end knew of a bar: ticker, date, close, final_close, and the months ``since`` to before ``until``.

    The spans of a bar run without gaps from its own month to the year's end;
    one before the first delivery has no close.  Copies of a delivery and
    versions of one month are merged before the shuffle.
    """
    newest = F.max(F.struct("received_at", "delivery_id", "close")).alias("newest")
    by_arrival = Window.partitionBy("ticker", "date").orderBy("since")
    versions = deliveries.groupBy("ticker", "date", _month_of_arrival().alias("since")).agg(newest).select(
        "ticker", "date", "since", F.lead("since", 1, AFTER_YEAR).over(by_arrival).alias("until"), F.col("newest.close").alias("close"),
        F.last("newest.close").over(by_arrival.rowsBetween(0, Window.unboundedFollowing)).alias("final_close"),
        (F.row_number().over(by_arrival) == 1).alias("first"))
    span = lambda since, until, close: F.struct(since.alias("since"), until.alias("until"), close.alias("close"))
    before = span(F.month("date"), F.col("since"), F.lit(None).cast("double"))
    own = span(F.col("since"), F.col("until"), F.col("close"))
    spans = F.explode(F.when(F.col("first"), F.array(before, own)).otherwise(F.array(own))).alias("span")
    return versions.select("ticker", "date", "final_close", spans).select("ticker", "date", "span.*", "final_close").where("since < until")


def _first_and_last(close: str) -> list[Column]:
    """Earliest and latest known value of ``close``, each with its date."""
    dated = F.when(F.col(close).isNotNull(), F.struct("date", close))
    return [F.min(dated).alias(f"first_{close}"), F.max(dated).alias(f"last_{close}")]


def report_revisions(deliveries: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per industry and month its change in the year so far, as known at the month's end and as known now.

    ``revised_bars`` counts the bars of the year so far whose close has
    changed since, was missing then or is missing now.  Bars with the same
    span are merged per ticker before the span is spread over its months, so
    no bar is repeated for every later month.
    """
    revised = F.count_if(~F.col("close").eqNullSafe(F.col("final_close"))).alias("revised")
    spans = known_closes(deliveries).groupBy("ticker", F.year("date").alias("year"), "since", "until").agg(
        *_first_and_last("close"), *_first_and_last("final_close"), revised, F.month(F.max("date")).alias("newest_month"))
    ends = [f"{end}_{close}" for close in ("close", "final_close") for end in ("first", "last")]
    merge = lambda name: (F.min if name.startswith("first") else F.max)(name).alias(name)
    months = spans.withColumn("month", F.explode(F.sequence("since", F.col("until") - 1))).groupBy("ticker", "year", "month").agg(
        *[merge(name) for name in ends], F.sum("revised").alias("revised"), (F.max("newest_month") == F.col("month")).alias("has_bar"))
    members = stocks.select("ticker", listing_category(F.col("industry")).alias("industry")).where(F.col("industry").isNotNull()).distinct()
    total = lambda end, close: F.sum(F.col(f"{end}_{close}.{close}"))
    change = lambda close: ratio_of_sums_change(total("first", close), total("last", close))
    report = months.join(members, "ticker").groupBy("industry", "year", "month").agg(
        change("close").alias("known_change"), change("final_close").alias("final_change"), F.sum("revised").alias("revised_bars"), F.bool_or("has_bar").alias("has_bar"))
    return report.where("has_bar").select("industry", F.make_date("year", "month", F.lit(1)).alias("month"), "known_change", "final_change", "revised_bars")
