"""Laws the queries must obey, checked against plain Python on small or given data."""

import decimal
import math
import random
import struct
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tests.conftest import data_dir
from tickerlens.functions import plain_decimal_text, round_half_even
from tickerlens.operators import approx, industry, numbering, prepare, similarity, trends
from tickerlens.sources.tables import read_table


def _random_doubles(n, seed):
    rnd = random.Random(seed)
    vals = [rnd.uniform(-1e4, 1e4) for _ in range(n)]
    vals += [rnd.randint(-10**6, 10**6) / rnd.choice([2, 4, 8, 16, 100, 1000]) for _ in range(n)]
    vals += [struct.unpack("d", struct.pack("Q", rnd.getrandbits(63)))[0] for _ in range(n)]
    return [v for v in vals if math.isfinite(v) and abs(v) < 1e15]


def test_rounding_matches_python_round(spark):
    vals = _random_doubles(3000, 1) + [x / 1000 for x in range(-3000, 3000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = df.select("x", round_half_even(F.col("x"), 1).alias("r1"), round_half_even(F.col("x"), 2).alias("r2"))
    for r in got.collect():
        assert r.r1 == round(r.x, 1) and r.r2 == round(r.x, 2), r


def test_plain_decimal_text_matches_python_repr(spark):
    vals = _random_doubles(3000, 2) + [0.0, -0.0, 1e-5, 3e9, 12.5, 1e7, 123456789.125, 0.001]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for r in df.select("x", plain_decimal_text(F.col("x")).alias("s")).collect():
        want = format(decimal.Decimal(repr(r.x)), "f")
        if "." not in want:
            want += ".0"
        assert float(r.s) == r.x and r.s == want, (r.x, r.s, want)


def test_numbering_is_gap_free_and_ordered(spark):
    quotes = read_table(spark, data_dir("odd"), "quotes").repartition(5)
    numbered = prepare.number_quote_rows(quotes).collect()
    ids = sorted(r.new_row_id for r in numbered)
    assert ids == list(range(len(ids)))
    keyed = sorted(numbered, key=lambda r: r.new_row_id)
    order = [tuple((v is not None, v) for v in (r.ticker, r.date, r.row_id)) for r in keyed]
    assert order == sorted(order)


def test_samples_are_exact_sized_and_reproducible(spark):
    quotes = read_table(spark, data_dir("sf0.001"), "quotes")
    n = quotes.count()
    a = prepare.sample_with_replacement(quotes).collect()
    b = prepare.sample_with_replacement(quotes.repartition(7, F.rand(seed=1))).collect()
    other = prepare.sample_with_replacement(quotes, seed=2).collect()
    assert normalized(a) == normalized(b)
    assert normalized(a) != normalized(other)
    sizes = defaultdict(int)
    for r in a:
        sizes[r.fraction] += 1
    assert sizes == {f: prepare.sample_size(f, n) for f in prepare.SAMPLE_FRACTIONS}
    source = set(normalized(quotes.collect()))
    assert all(row[1:] in source for row in normalized(a))


def _windows_df(spark, rows):
    return spark.createDataFrame(rows, "ticker string, year1 int, pct1 double, pct2 double, pct3 double")


def _brute_pairs(rows, tol):
    out = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] == b[1]:
                gaps = [abs(a[i] - b[i]) for i in (2, 3, 4)]
                if max(gaps) <= tol:
                    out.add((a[0], b[0], a[1], max(gaps)))
    return out


def test_similar_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        year = rnd.choice([2000, 2001])
        base = rnd.choice([0.0, 5.0, -3.5])
        rows.append((f"T{i:03d}", year, *[round(base + rnd.uniform(-2, 2), rnd.choice([1, 2, 6])) for _ in range(3)]))
    # Exact gaps of 1.0, a negative zero and a huge change, made up for the test.
    rows += [("X1", 2000, 1.0, 2.0, 3.0), ("X2", 2000, 2.0, 3.0, 4.0), ("X3", 2000, -0.0, 0.0, 1e9)]
    got = {tuple(r) for r in similarity.similar_pairs(_windows_df(spark, rows)).collect()}
    assert got == _brute_pairs(rows, 1.0)
    split = [tuple(r) for r in similarity.similar_pairs(_windows_df(spark, rows), part_rows=2).collect()]
    assert len(split) == len(got) and set(split) == got


def test_approx_pairs_are_exact_and_recall_most(spark):
    rnd = random.Random(9)
    rows = [(f"T{i:04d}", 2000, *[rnd.uniform(-3, 3) for _ in range(3)]) for i in range(400)]
    exact = _brute_pairs(rows, 1.0)
    got = {tuple(r) for r in similarity.approx_similar_pairs(_windows_df(spark, rows)).collect()}
    assert got <= exact
    assert len(got) >= 0.9 * len(exact)


def _union_find_clusters(windows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for t, y, a, b, c in windows:
        groups[(y, a, b, c)].append(t)
    for members in groups.values():
        if len(members) >= 2:
            for m in members[1:]:
                ra, rb = find(members[0]), find(m)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    linked = {m for ms in groups.values() if len(ms) >= 2 for m in ms}
    comp = defaultdict(list)
    for t in linked:
        comp[find(t)].append(t)
    return {t: (min(ms), len(ms)) for ms in comp.values() for t in ms}


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_trend_clusters_match_union_find(spark, folder):
    quotes = read_table(spark, data_dir(folder), "quotes")
    windows = [tuple(r) for r in trends.ticker_trend_windows(quotes).collect()]
    want = _union_find_clusters(windows)
    got = {r.ticker: (r.cluster, r.size) for r in similarity.trend_clusters(quotes).collect()}
    assert got == want


def test_connected_components_on_a_long_chain(spark):
    # A path graph made up for the test: 40 tickers, each linked to the next.
    edges = [(f"N{i:02d}", i) for i in range(40)] + [(f"N{i + 1:02d}", i) for i in range(40)]
    df = spark.createDataFrame(edges, "ticker string, group int")
    got = {r.ticker: r.cluster for r in similarity.connected_tickers(df).collect()}
    assert set(got.values()) == {"N00"} and len(got) == 41


def _brute_runs(windows_by_ticker):
    out = {}
    kept = defaultdict(dict)
    for (t, y), c in windows_by_ticker.items():
        kept[t][y] = c
    ranges = set()
    for t, years in kept.items():
        for y1 in years:
            y2 = y1
            while y2 + 1 in years:
                y2 += 1
                if y2 - y1 >= 2:
                    ranges.add((t, y1, y2))
    groups = defaultdict(set)
    for t, y1, y2 in ranges:
        groups[(y1, y2, tuple(kept[t][y] for y in range(y1, y2 + 1)))].add(t)
    for (y1, y2, seq), members in groups.items():
        if len(members) < 2:
            continue
        ext = False
        for ny1, ny2 in ((y1 - 1, y2), (y1, y2 + 1)):
            vals = set()
            for m in members:
                y = ny1 if ny1 < y1 else ny2
                vals.add(kept[m].get(y, "missing"))
            if len(vals) == 1 and "missing" not in vals:
                ext = True
        if not ext:
            out[(y1, y2, seq)] = tuple(sorted(members))
    return out


def test_trend_runs_match_brute_force(spark):
    quotes = read_table(spark, data_dir("sf0.1"), "quotes")
    kept = {(r.ticker, r.year): r.change for r in trends.trend_ticker_years(quotes).collect()}
    want = _brute_runs(kept)
    got = {(r.year1, r.year2, tuple(r.changes)): tuple(r.members) for r in trends.trend_runs(quotes).collect()}
    assert got == want


def test_approx_counts_are_within_bounds(spark):
    quotes = read_table(spark, data_dir("sf0.1"), "quotes")
    exact = {(r.sector, r.year): r.n for r in quotes.groupBy("sector", F.year("date").alias("year"))
             .agg(F.count_distinct("ticker").alias("n")).collect()}
    got = {(r.sector, r.year): r.tickers for r in approx.approx_tickers_per_sector_year(quotes).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_are_group_values_near_the_rank(spark):
    quotes = read_table(spark, data_dir("odd"), "quotes")
    closes = defaultdict(list)
    for r in quotes.where("close IS NOT NULL AND date IS NOT NULL").collect():
        closes[(r.ticker, r.date.year)].append(r.close)
    for r in approx.approx_close_quantiles(quotes).collect():
        vals = sorted(closes[(r.ticker, r.year)])
        n = len(vals)
        assert r.n_closes == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.median_close), (0.9, r.p90_close)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_date_filter_reaches_the_scan(spark):
    quotes = read_table(spark, data_dir("sf0.001"), "quotes")
    plan = trends.trend_groups(quotes)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2000-01-01)" in plan


def test_numbering_splits_a_large_group_of_copies(spark):
    # One made-up row copied 50 times among a few distinct rows; chunks of 7 force the spread path.
    rows = [("HOT", 1)] * 50 + [("A", 1), ("B", 2), ("HOT", 0), ("Z", None)]
    df = spark.createDataFrame(rows, "t string, v int").repartition(3)
    out = numbering.number_rows(df, numbering.ascending_nulls_first(["t", "v"]), name="n", start=1).collect()
    assert sorted(r.n for r in out) == list(range(1, len(rows) + 1))
    by_n = [(r.t, r.v) for r in sorted(out, key=lambda r: r.n)]
    assert by_n == [("A", 1), ("B", 2), ("HOT", 0)] + [("HOT", 1)] * 50 + [("Z", None)]


def test_rank_descending_matches_sql_rank(spark):
    from tickerlens.operators.ranking import rank_descending
    rnd = random.Random(3)
    # Made-up groups: one holds most rows; values repeat; some values and one group key are NULL.
    rows = [(rnd.choice(["BIG"] * 8 + ["S1", None]), rnd.choice([1, 2]),
             rnd.choice([None, 0.0, -0.0, 1.5, 2.5, 3.5, float(rnd.randint(0, 30))])) for _ in range(600)]
    df = spark.createDataFrame(rows, "g string, y int, m double").repartition(6)
    got = [(r.g, r.y, r.m, r.rk) for r in rank_descending(df, ["g", "y"], {"m": "rk"}).collect()]
    want = []
    for g, y, m in rows:
        rk = None if m is None else 1 + sum(1 for g2, y2, m2 in rows if g2 == g and y2 == y and m2 is not None and m2 > m)
        want.append((g, y, m, rk))
    key = lambda t: repr(t)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_connected_components_on_random_graphs(spark):
    from tickerlens.operators.similarity import connected_components
    rnd = random.Random(11)
    # Made-up graphs: sparse random edges over 200 nodes, plus a hub and a long path.
    edges = [(f"V{rnd.randrange(200):03d}", f"V{rnd.randrange(200):03d}") for _ in range(150)]
    edges += [("H000", f"V{i:03d}") for i in range(0, 200, 37)] + [(f"P{i:02d}", f"P{i + 1:02d}") for i in range(30)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    want = {n: find(n) for n in nodes}
    comp = {}
    for n in nodes:
        comp.setdefault(want[n], []).append(n)
    want = {n: min(comp[want[n]]) for n in nodes}
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_fast_sample_is_close_in_size(spark):
    quotes = read_table(spark, data_dir("sf0.01"), "quotes")
    n = quotes.count()
    counts = {r.fraction: r["count"] for r in
              prepare.sample_with_replacement(quotes, exact=False).groupBy("fraction").count().collect()}
    for f in prepare.SAMPLE_FRACTIONS:
        assert abs(counts[f] - f * n) <= 5 * math.sqrt(f * n)


def test_kmeans_is_seeded_and_assigns_every_company(spark):
    from tickerlens.operators import learning
    quotes = read_table(spark, data_dir("sf0.1"), "quotes")
    a = {r.ticker: (r.cluster, round(r.distance, 9)) for r in learning.trend_kmeans(quotes, k=4).collect()}
    b = {r.ticker: (r.cluster, round(r.distance, 9)) for r in learning.trend_kmeans(quotes, k=4).collect()}
    vectors = learning.change_vectors(quotes).count()
    assert a == b and len(a) == vectors
    assert all(0 <= c < 4 and d >= 0 for c, d in a.values())
