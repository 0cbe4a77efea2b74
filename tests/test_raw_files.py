"""Raw CSV and text inputs give the same tables and results as their Parquet copies."""

from tests.compare import normalized
from tests.conftest import data_dir
from tickerlens.__main__ import main
from tickerlens.operators import prepare
from tickerlens.plans import batch, raw_files
from tickerlens.sources.csv import scan_quotes_csv
from tickerlens.sources.export_files import read_export_files
from tickerlens.sources.sinks import sink_csv
from tickerlens.sources.tables import read_table


def test_imported_files_give_the_same_report(spark, tmp_path):
    folder = data_dir("odd")
    for name in ("stocks", "prices"):
        sink_csv(read_table(spark, folder, name), f"{tmp_path}/raw/{name}.csv")
    main(["import", f"{tmp_path}/raw", f"{tmp_path}/tables"])
    got = batch.industry_report_raw(spark, f"{tmp_path}/tables").collect()
    assert got and normalized(got) == normalized(batch.industry_report_raw(spark, folder).collect())


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    # Made-up lines with carriage returns, blanks and repeats.
    files = {"a.csv": ["head", "", "x\ry", " z \r", "x\ry"] * 400, "b.csv": ["é"], "c.csv": ["line"] * 1000}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        rows = sorted(tuple(r) for r in read_export_files(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == sorted((name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))


def test_csv_keeps_blanks_at_the_ends_of_texts(spark, tmp_path):
    rows = [(1, "A", " x ", "b ", None)]
    sink_csv(spark.createDataFrame(rows, "row_id long, ticker string, name string, sector string, industry string"), f"{tmp_path}/out", "row_id")
    back = spark.read.option("header", True).csv(f"{tmp_path}/out").collect()
    assert [tuple(r) for r in back] == [("1", "A", " x ", "b ", None)]


def test_listing_names_may_hold_line_breaks(spark, tmp_path):
    # Made-up listing and prices; the quoted names hold a line break, a comma and doubled quotes.
    (tmp_path / "stocks.csv").write_text('ticker,exchange,name,sector,industry\nAAA,NYSE,"ALPHA\nHOLDING, ""A"" INC.",TECH,"CHIPS\nAND MORE"\nBBB,NYSE,BETA,TECH,OIL\n')
    (tmp_path / "prices.csv").write_text("ticker,open,close,adj_close,low,high,volume,date\n" + "".join(
        f"{t},1,{c},1,1,3,5,2001-0{m}-01\n" for t in ("AAA", "BBB") for m, c in ((1, 1.0), (2, 2.0))))
    report = raw_files.industry_report_from_csv(spark, f"{tmp_path}/stocks.csv", f"{tmp_path}/prices.csv", f"{tmp_path}/out").collect()
    assert [(r.top_gainer, r.industry_pct_change) for r in sorted(report, key=lambda r: r.top_gainer)] == [("AAA", 100.0), ("BBB", 100.0)]
    merged = scan_quotes_csv(spark, f"{tmp_path}/out/quotes_csv")
    assert merged.count() == 4 and {r.name for r in merged.collect()} == {'ALPHA\nHOLDING  "A" INC.', "BETA"}


def test_price_file_is_parsed_once_for_the_merged_file(spark, tmp_path, monkeypatch):
    # Made-up prices: a repeated row, a missing close, volume and year, a stock that is not listed, and no ticker.
    (tmp_path / "stocks.csv").write_text("ticker,exchange,name,sector,industry\nAAA,NYSE,ALPHA,TECH,CHIPS\nBBB,NYSE,BETA,N/A,\n")
    (tmp_path / "prices.csv").write_text("ticker,open,close,adj_close,low,high,volume,date\n" + "".join(f"{row}\n" for row in (
        "AAA,1,2,1,1,3,5,2001-01-01", "AAA,1,2,1,1,3,5,2001-01-01", "AAA,1,3,1,1,3,,2001-02-01", "BBB,1,,1,1,3,7,2001-01-01", "CCC,1,2,1,1,3,5,2001-01-01", ",1,2,1,1,3,5,2001-01-01")))
    seen, prepare_quotes = [], prepare.prepare_quotes

    def watched(stocks, prices):
        seen.append((prices, prices.storageLevel))
        return prepare_quotes(stocks, prices)

    monkeypatch.setattr(prepare, "prepare_quotes", watched)
    report = raw_files.industry_report_from_csv(spark, f"{tmp_path}/stocks.csv", f"{tmp_path}/prices.csv", f"{tmp_path}/out").collect()
    assert {tuple(r) for r in report} == {("TECH", "CHIPS", 2001, 50.0, "AAA", 50.0, "AAA", 10), (None, None, 2001, None, None, None, "BBB", 7)}
    (prices, kept), = seen
    assert kept.useDisk and not kept.useMemory and not prices.storageLevel.useDisk
