"""The streaming job that keeps feed results current as deliveries arrive.

One stateful aggregation keyed by (ticker, date) holds each bar's newest and
oldest version and its set of delivery ids (re-sends fall into the set
once).  Its update-mode output goes through ``foreachBatch``: the changed
state rows are upserted into a keyed table, and each derived table (daily
totals, yearly stock statistics, the industry report) is recomputed only for
the dates, ticker-years or industry-years that the micro-batch touched.  All
writes are idempotent per batch id and the query checkpoints its offsets and
state, so a stopped job resumes without losing or double counting a delivery.
Late deliveries are never dropped: no watermark bounds the state.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators.annual import annual_stock_stats
from tickerlens.operators.industry import REPORT_COLUMNS, group_report
from tickerlens.operators.summary import with_pct_change, year_summary
from tickerlens.sources.tables import PRICE_DELIVERIES_SCHEMA
from tickerlens.streaming import deliveries as feed
from tickerlens.streaming.keyed_table import (
    compact_keyed_table,
    prepare_keyed_table,
    read_keyed_table,
    write_batch,
)

STATE_KEYS = ["ticker", "date"]
VIEWS = ("daily", "annual", "industry")


def read_feed_stream(spark: SparkSession, source_dir: str, file_pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries as a stream of Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(PRICE_DELIVERIES_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def streaming_feed_state(stream: DataFrame) -> DataFrame:
    """Stateful per-(ticker, date) aggregate; ``ids`` holds distinct delivery ids."""
    return (stream.groupBy(*STATE_KEYS)
            .agg(feed.latest_version().alias("cur"), feed.earliest_version().alias("first"),
                 F.collect_set("delivery_id").alias("ids")))


def _state_rows(df: DataFrame) -> DataFrame:
    return df.select(*STATE_KEYS, "cur", "first", F.size("ids").cast("bigint").alias("versions"))


def _null_safe_semi(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    k = keys_df.select(*[F.col(c).alias(f"_k_{c}") for c in keys]).distinct()
    cond: Column | None = None
    for c in keys:
        term = df[c].eqNullSafe(k[f"_k_{c}"])
        cond = term if cond is None else cond & term
    return df.join(k, cond, "left_semi")


class FeedTables:
    """Locations and readers of the tables a feed job maintains under ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str, stocks: DataFrame | None = None,
                 compact_every: int | None = None):
        self.spark = spark
        self.compact_every = compact_every
        self.work_dir = work_dir.rstrip("/")
        self.stocks = stocks
        self.checkpoint = f"{self.work_dir}/checkpoint"
        self.state = f"{self.work_dir}/feed_state"
        self.daily = f"{self.work_dir}/daily_market_volume"
        self.annual = f"{self.work_dir}/annual_stock_stats"
        self.summary = f"{self.work_dir}/industry_ticker_years"
        self.report = f"{self.work_dir}/industry_report"
        for p in (self.state, self.daily, self.annual, self.summary, self.report):
            prepare_keyed_table(p)

    def _empty_deliveries(self) -> DataFrame:
        return self.spark.createDataFrame([], PRICE_DELIVERIES_SCHEMA)

    def _empty_stocks(self) -> DataFrame:
        from tickerlens.sources.tables import STOCKS_SCHEMA
        return self.stocks if self.stocks is not None else self.spark.createDataFrame([], STOCKS_SCHEMA)

    # Shapes of the derived tables, from the same code run on an empty feed.
    def _state_schema(self):
        return _state_rows(streaming_feed_state(self._empty_deliveries())).schema

    def _annual_of(self, bars: DataFrame) -> DataFrame:
        return annual_stock_stats(feed.bars_as_quotes(bars, self._empty_stocks()))

    def _summary_of(self, bars: DataFrame) -> DataFrame:
        quotes = feed.bars_as_quotes(bars, self._empty_stocks())
        s = with_pct_change(year_summary(quotes, ["sector", "industry", "ticker"]), "zero")
        return s.select("sector", "industry", "ticker", "year", "first_close", "last_close",
                        "pct_change", "total_volume")

    def _report_of(self, summary: DataFrame) -> DataFrame:
        return group_report(summary, ["sector", "industry"]).withColumnRenamed(
            "pct", "industry_pct_change").select(*REPORT_COLUMNS)

    def state_table(self, years: Sequence[int] | None = None) -> DataFrame:
        """Feed state per (ticker, date); ``years`` limits the read to those bar years."""
        where = None if years is None else F.col("year").isin(list(years))
        return read_keyed_table(self.spark, self.state, self._state_schema(), STATE_KEYS,
                                partition_by=("year",), where=where)

    def current_bars(self, years: Sequence[int] | None = None) -> DataFrame:
        return feed.current_bars_from_state(self.state_table(years))

    def daily_table(self) -> DataFrame:
        schema = feed.daily_market_volume(feed.current_bars(self._empty_deliveries())).schema
        return read_keyed_table(self.spark, self.daily, schema, ["date"])

    def annual_table(self) -> DataFrame:
        schema = self._annual_of(feed.current_bars(self._empty_deliveries())).schema
        return read_keyed_table(self.spark, self.annual, schema, ["ticker", "name", "year"])

    def summary_table(self, years: Sequence[int] | None = None) -> DataFrame:
        schema = self._summary_of(feed.current_bars(self._empty_deliveries())).schema
        where = None if years is None else F.col("year").isin(list(years))
        return read_keyed_table(self.spark, self.summary, schema, ["sector", "industry", "ticker", "year"],
                                partition_by=("year",), where=where)

    def report_table(self) -> DataFrame:
        schema = self._report_of(self._summary_of(feed.current_bars(self._empty_deliveries()))).schema
        return read_keyed_table(self.spark, self.report, schema, ["sector", "industry", "year"])

    def apply_batch(self, batch: DataFrame, batch_id: int, views: Iterable[str]) -> None:
        """Upsert one micro-batch of changed state and refresh the derived tables.

        Derived rows are recomputed only for the dates, ticker-years or
        industry-years the batch touched, and the current bars are read only
        for the bar years it touched (a list bounded by the calendar).
        """
        state = _state_rows(batch).withColumn("year", F.year("date"))
        write_batch(state, self.state, batch_id, partition_by=("year",))
        views = set(views)
        if views:
            changed = self.spark.read.schema(state.schema).parquet(f"{self.state}/batch_id={batch_id}")
            years = sorted(r["year"] for r in changed.select("year").distinct().collect()
                           if r["year"] is not None)
            self._refresh(changed, years, views, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id, views)

    def _refresh(self, changed: DataFrame, years: list[int], views: set[str], batch_id: int) -> None:
        bars = self.current_bars(years)
        if "daily" in views:
            dates = changed.select("date")
            write_batch(feed.daily_market_volume(_null_safe_semi(bars, dates, ["date"])), self.daily, batch_id)
        if views & {"annual", "industry"}:
            ticker_years = changed.select("ticker", F.year("date").alias("year")).distinct()
            touched = _null_safe_semi(bars.withColumn("year", F.year("date")), ticker_years,
                                      ["ticker", "year"]).drop("year")
            if "annual" in views:
                write_batch(self._annual_of(touched), self.annual, batch_id)
            if "industry" in views:
                summary = self._summary_of(touched)
                write_batch(summary, self.summary, batch_id, partition_by=("year",))
                fresh = self.spark.read.schema(summary.schema).parquet(f"{self.summary}/batch_id={batch_id}")
                groups = fresh.select("sector", "industry", "year").distinct()
                summary = _null_safe_semi(self.summary_table(years), groups, ["sector", "industry", "year"])
                write_batch(self._report_of(summary), self.report, batch_id)

    def compact(self, batch_id: int, views: Iterable[str]) -> None:
        """Store each table's resolved content through ``batch_id`` once (see ``keyed_table``)."""
        empty = feed.current_bars(self._empty_deliveries())
        compact_keyed_table(self.spark, self.state, self._state_schema(), STATE_KEYS, batch_id, ("year",))
        views = set(views)
        if "daily" in views:
            compact_keyed_table(self.spark, self.daily, feed.daily_market_volume(empty).schema, ["date"], batch_id)
        if "annual" in views:
            compact_keyed_table(self.spark, self.annual, self._annual_of(empty).schema,
                                ["ticker", "name", "year"], batch_id)
        if "industry" in views:
            summary = self._summary_of(empty)
            compact_keyed_table(self.spark, self.summary, summary.schema,
                                ["sector", "industry", "ticker", "year"], batch_id, ("year",))
            compact_keyed_table(self.spark, self.report, self._report_of(summary).schema,
                                ["sector", "industry", "year"], batch_id)


def start_feed(spark: SparkSession, source_dir: str, work_dir: str, *, file_pattern: str | None = None,
               stocks: DataFrame | None = None, views: Sequence[str] = (),
               max_files_per_trigger: int | None = None, compact_every: int | None = 50,
               processing_time: str | None = None):
    """Start the feed job and return (tables, streaming query).

    With ``processing_time`` (for example ``"1 minute"``) the query keeps
    running and picks up new delivery files at that interval; without it the
    query processes the files available now and stops.  ``views`` must stay
    the same for a ``work_dir``.  Every ``compact_every`` micro-batches the
    tables are compacted so reads do not grow with the number of batches;
    ``None`` turns compaction off.
    """
    unknown = set(views) - set(VIEWS)
    if unknown:
        raise ValueError(f"unknown views {sorted(unknown)}")
    if views and set(views) & {"annual", "industry"} and stocks is None:
        raise ValueError("the annual and industry views need the stocks listing")
    tables = FeedTables(spark, work_dir, stocks, compact_every)
    stream = read_feed_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    writer = (streaming_feed_state(stream).writeStream
              .outputMode("update")
              .foreachBatch(lambda df, bid: tables.apply_batch(df, bid, views))
              .option("checkpointLocation", tables.checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return tables, writer.start()


def run_feed(spark: SparkSession, source_dir: str, work_dir: str, *, file_pattern: str | None = None,
             stocks: DataFrame | None = None, views: Sequence[str] = (),
             max_files_per_trigger: int | None = None, compact_every: int | None = 50) -> FeedTables:
    """Process every delivery available now, then stop; rerun to resume from the checkpoint."""
    tables, query = start_feed(spark, source_dir, work_dir, file_pattern=file_pattern, stocks=stocks,
                               views=views, max_files_per_trigger=max_files_per_trigger,
                               compact_every=compact_every)
    query.awaitTermination()
    return tables


def run_dedup(spark: SparkSession, source_dir: str, work_dir: str, *, file_pattern: str | None = None,
              max_files_per_trigger: int | None = None, failing_only: bool = False) -> str:
    """Append each new delivery once to a Parquet table; with ``failing_only`` keep only rejects.

    ``dropDuplicates`` keeps every seen delivery id in state, so a re-send
    arriving any time later is still recognised.  The file sink commits each
    batch with the checkpoint, which makes the appends exactly-once.
    """
    out = f"{work_dir.rstrip('/')}/{'quarantine' if failing_only else 'deliveries'}"
    stream = read_feed_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    deduped = stream.dropDuplicates(["delivery_id"])
    if failing_only:
        deduped = feed.failing_deliveries(deduped)
    query = (deduped.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out}_checkpoint")
             .trigger(availableNow=True)
             .start(out))
    query.awaitTermination()
    return out
