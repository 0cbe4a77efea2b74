"""Corpus operators against brute force, on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import io
import os
import random
from types import SimpleNamespace

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tickerlens.llm import archives, decontaminate, importance, mixing, queries, simhash, substrings, tokens, topk, toxicity
from tickerlens.llm.main_text import Page, main_text

RNG = random.Random(5)
VOCABULARY = [f"w{i}" for i in range(300)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


def documents(spark, texts):
    """With columns whose names the operators use inside."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, cut_id string, n_removed int").repartition(3)


SHARED = prose(40)
TEXTS = [prose(60), SHARED + " " + prose(30), prose(20) + "\n" + SHARED, None, "", "   ", "one", SHARED, SHARED, "a " * 4000, prose(90) + " é ü", SHARED + " tail"]


def test_repeated_passages(spark):
    found = {r.doc_id: r for r in substrings.remove_repeated_passages(documents(spark, TEXTS)).collect()}
    first = {}
    words = [(t or "").split(" ") if t and "\n" not in t and t.strip() else (t or "").split() for t in TEXTS]
    words = [[w for w in ws if w] for ws in words]
    for i, ws in enumerate(words):
        for k in range(len(ws) - 12):
            first.setdefault(tuple(ws[k : k + 13]), i)
    for i, ws in enumerate(words):
        gone = {j for k in range(len(ws) - 12) if first[tuple(ws[k : k + 13])] < i for j in range(k, k + 13)}
        assert (found[i].n_words, found[i].n_removed) == (len(ws), len(gone))
        assert [w for j, w in enumerate(ws) if j not in gone] == [w for w in (found[i].text or "").replace("\n", " ").split(" ") if w]
    assert found[3].text is None and found[0].text == TEXTS[0]


def test_near_duplicates(spark):
    texts = TEXTS + [SHARED.replace("w1 ", "W1 "), " ".join(reversed(SHARED.split()))] + [prose(400)] * 2
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}

    def plain(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    assert all(found[i].fingerprint & (1 << 64) - 1 == p for i, p in enumerate(prints))
    group = list(range(len(texts)))
    for _ in group:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if bin(a ^ b).count("1") <= 3)
    assert [found[i].component_id for i in range(len(texts))] == group


def test_near_duplicates_are_dropped_by_row(spark):
    first, other, last = prose(60), prose(60), prose(60)
    rows = [(1, first), (1, first), (2, first), (2, other), (3, last), (None, last), (None, last)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (2, other), (3, last), (None, last), (None, last)], key=str)


def test_near_pairs_finds_every_pair_within_three_bits(spark):
    base = [RNG.getrandbits(64) for _ in range(40)]
    values = {b ^ sum(1 << k for k in RNG.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 4)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in simhash.near_pairs(spark.createDataFrame(signed, "fingerprint long")).collect()}
    assert found == {frozenset((a, b)) for a in values for b in values if a < b and bin(a ^ b).count("1") <= 3}


def test_leaks_in_any_order(spark):
    item = prose(30)
    halves = item.split()[15:], item.split()[:15]
    texts = [prose(50), prose(9) + " " + item.upper() + "! " + prose(9), " ".join(halves[0]) + " -- " + " ".join(halves[1]), " ".join(halves[0]), None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id int, text string")
    found = decontaminate.find_leaks(documents(spark, texts), benchmark).select("doc_id", F.inline("leaks")).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(1, 1, 1.0), (2, 1, 1.0)]
    assert {r.doc_id for r in decontaminate.drop_leaking(documents(spark, texts), benchmark).collect()} == {0, 3, 4, 5}


def test_leaks_in_other_punctuation_and_scripts():
    # All passages are made up for this test.
    item = "He said \"stop\" - and then, after a while, \"go on\" - but no one in the room moved..."
    curly = "He said \u201cstop\u201d\u2014and then,\u00a0after a while, \u201cgo\u00a0on\u201d \u2013 but no one in the ro\u00adom moved\u2026"
    chinese = "\u4eca\u5929\u5929\u6c14\u5f88\u597d\uff0c\u6211\u4eec\u4e00\u8d77\u53bb\u516c\u56ed\u6563\u6b65\u3002"
    longer = "\u4ed6\u8bf4" + chinese.replace("\uff0c", "") + "\u7136\u540e\u56de\u5bb6"
    accents = "\u00c9t\u00e9 comme hiver, le caf\u00e9 reste ouvert"
    passages = decontaminate.Passages(["item", "chinese", "accents"], [item, chinese, accents])
    found = [(i, passages.items[k], coverage) for i, k, coverage, _ in passages.leaks([curly, longer, accents.upper(), None, "caf"])]
    assert found == [(0, "item", 1.0), (1, "chinese", 1.0), (2, "accents", 1.0)]


def test_tiles_take_the_longest_match_first():
    a, b = np.arange(1, 21, dtype=np.uint64), np.r_[np.arange(11, 21), np.arange(1, 13)].astype(np.uint64)
    assert sorted(decontaminate.greedy_tiles(a, b, 3)) == [(0, 10, 12), (12, 2, 8)]


def test_toxicity_learns_words_and_stems(spark):
    texts = [prose(60) + (f" {RNG.choice(['grumbly', 'snarkol'])}{RNG.choice(['', 'an', 'ist'])} " if i % 4 == 0 else " ") + prose(20) for i in range(400)]
    labels = np.array([i % 4 == 0 for i in range(400)])
    model = toxicity.fit(texts[:300], labels[:300])
    assert ((model.score(texts[300:]) >= 0.5) == labels[300:]).mean() > 0.95
    long = prose(3000) + " snarkolist " + prose(3000)
    scores = model.score([long, None, "", "grumbly"])
    assert scores[0] >= 0.5 and scores[1] == scores[2] < 0.5 and scores[3] >= 0.5
    assert len(toxicity.score_toxicity(documents(spark, TEXTS), toxicity.fit([], np.array([]))).collect()) == len(TEXTS)


def test_toxicity_depends_on_word_order_and_most_words_have_vectors():
    some = VOCABULARY[:60]

    def text(i):
        words, pair = RNG.choices(some, k=12), ["snarkol", "grumbly"] if i % 2 else ["grumbly", "snarkol"]
        at = RNG.randrange(12)
        return " ".join(words[:at] + pair + words[at:])

    texts, labels = [text(i) for i in range(1000)], np.arange(1000) % 2 == 1
    model = toxicity.fit(texts[:800], labels[:800])
    assert ((model.score(texts[800:]) >= 0.5) == labels[800:]).mean() > 0.9
    assert model._vectors(toxicity._features([" ".join(some).encode()])).any(1).all()


def test_long_labelled_texts_teach_toxicity(spark):
    rows = [(i, " ".join([prose(700), RNG.choice(["grumbly", "snarkol"]) if i % 2 else "w1"] * 12), i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table, table)
    assert model.weights and model.base_rate == 0.5


def test_gradients_match_differences():
    texts = [prose(12) + (" badword" if i % 2 else "") for i in range(60)]
    model = toxicity.fit(texts, np.arange(60) % 2 == 1, toxicity.Settings(steps=20))
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    x, mask, truth = np.random.default_rng(1).normal(0, 1, (5, 3, 12)), np.ones((5, 3)), np.array([0.0, 1, 1])
    mask[3:, 1] = 0
    loss = lambda: float(np.mean(np.log1p(np.exp(-(2 * truth - 1) * model._forward(x, mask)))))
    gradients, _ = model._gradients(x, mask, truth)
    for name in ("Wf", "Ub", "A", "v", "o"):
        at = (0,) * model.weights[name].ndim
        model.weights[name][at] += 1e-3
        up = loss()
        model.weights[name][at] -= 2e-3
        assert (up - loss()) / 2e-3 == pytest.approx(gradients[name][at], abs=2e-4)
        model.weights[name][at] += 1e-3


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counter = tokens.PrefixCounter(path)
    texts = ["It's I'LL x<|endoftext|>y 4.5% naïve 日本語 🙂 a\x1cb", "", None, " internationalisation thnd " * 50, prose(300)]
    expected = [len(counter.tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    rows = {r.doc_id: r for r in tokens.count_tokens(documents(spark, texts), path, 100).collect()}
    assert [rows[i].n_tokens for i in range(len(texts))] == expected
    fits = " ".join(texts[4].split()[: rows[4].n_words_within])
    assert counter.count(fits)[0] <= 100 < counter.count(texts[4])[0]
    word = "unbelievably"
    assert counter.prefix_counts(word) == [len(counter.tokenizer.encode(word[:i]).ids) for i in range(1, len(word) + 1)]


def test_new_words_of_a_text_are_counted_together(monkeypatch):
    counter = tokens.PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library = counter.tokenizer
    calls = []
    counter.tokenizer = SimpleNamespace(normalizer=library.normalizer, pre_tokenizer=SimpleNamespace(
        pre_tokenize_str=lambda text: (calls.append(text), library.pre_tokenizer.pre_tokenize_str(text))[1]))
    text = prose(200) + " İx it's 42 ῾Σ e\u0301 \u0301e hahahaha !!!???"
    assert counter.count(text)[0] == len(library.encode(text, add_special_tokens=False).ids)
    assert len(calls) == 1
    text += " a\xa0b \u3000 x<|endoftext|>y"
    assert counter.count(text)[0] == len(library.encode(text, add_special_tokens=False).ids)
    assert counter.ordered
    assert all(counter._stay_apart(*pair) == fits for pair, fits in counter.fits.items())


def test_running_tokens_answer_any_budget_and_cut(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counter = tokens.PrefixCounter(path)
    texts = ["", None, " internationalisation thnd " * 50, prose(300)]
    kept = tokens.running_tokens(documents(spark, texts), path).select("doc_id", "running_tokens").cache()
    for limit in (0, 7, 100, 10_000):
        found = kept.select("doc_id", tokens.words_within(F.col("running_tokens"), limit), tokens.tokens_of_first(F.col("running_tokens"), limit)).collect()
        assert {i: (within, cut) for i, within, cut in found} == {
            i: (counter.count(t, limit)[1], counter.count(" ".join((t or "").split()[:limit]))[0]) for i, t in enumerate(texts)}


@pytest.mark.parametrize("query_block,rows_held", [(topk.QUERY_BLOCK, topk.ROWS_HELD), (2, 50)])
def test_top_matches(spark, monkeypatch, query_block, rows_held):
    monkeypatch.setattr(topk, "QUERY_BLOCK", query_block)
    monkeypatch.setattr(topk, "ROWS_HELD", rows_held)
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in np.round(rng.normal(0, 1, 8), 1)] for _ in range(300)]
    vectors[7], vectors[8], vectors[9], vectors[50], vectors[51] = None, [1.0, None] + [0.0] * 6, [float("nan")] * 8, vectors[51], vectors[51]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(4)
    found = sorted(tuple(r) for r in topk.top_matches(rows, F.col("vec_id") % 50 == 0).collect())
    good = {i: np.floor(256 * np.array(v)) for i, v in enumerate(vectors) if i not in (7, 8, 9)}
    expected = [(q, n + 1, i, s) for q in good if q % 50 == 0 for n, (s, i) in enumerate(
        sorted(((int(good[q] @ v), i) for i, v in good.items() if i != q), key=lambda p: (-p[0], p[1]))[:5])]
    assert found == sorted(expected)


def test_main_text(spark):
    page = "<html><body><header>Site</header><nav><a href='/'>Home</a></nav><div class='post-1'><h1>Title</h1><p>One &amp; <b>t</b>wo<p>Three\n four.<script>x('</p>')</script></div><div class='comments'><p>nice</div><footer>f</footer>"
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", None), (3, None, "plain text"), (4, "http://a.example/3", "<div")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "Title One & two Three four.", 2: "", 3: "plain text", 4: "<div"}
    assert Page("").proposal() == (None, 0)


def test_main_text_of_unusual_layouts():
    story = "<p>" + "Some running text of an article. " * 5 + "</p>"
    told = Page(story).text(None)
    wrapped = f"<body class='has-sidebar'><form id='all'><div class='menu'>m</div><article>{story}</article></form><form>Mail <input></form></body>"
    beside = f"<div class='page with-sidebar'><div class='content'>{story}</div><div class='sidebar'>s</div></div>"
    replies = f"<div class='post'>{story}</x><ol class='commentlist'><li>nice</ol></div><footer>f</footer>"
    assert [Page(p).text(None) for p in (wrapped, beside, replies)] == [told] * 3
    deep = Page("<div>" * 30000 + "</p>x" * 30000)
    assert len(deep.text(None)) == 59999 and max(map(len, deep.paths)) <= 1000


def test_main_text_keeps_articles_named_like_other_parts():
    story = "<p>" + "Some running text of an article. " * 5 + "</p>"
    told = Page(story).text(None)
    for tag in ("article", "div"):
        assert Page(f"<body><{tag} class='hentry category-social'>{story}</{tag}></body>").text(None) == told
    inner = "<section id='related-work'><p>Others did it too.</p></section><h2 id='share-prices'>Share prices</h2>"
    dropped = "<div class='share-buttons'>Send</div><div id='related'>More</div>"
    assert Page(f"<article>{story}{inner}{dropped}</article>").text(None) == told + " Others did it too. Share prices"


def test_main_text_leaves_out_remarks_adverts_and_notices_within_articles():
    story = "<p>" + "Some running text of an article. " * 5 + "</p>"
    told = Page(story).text(None)
    remark = "<p>I could not agree more with what this article says about it.</p>"
    for name in ("user-comments", "comment-thread", "ad-slot", "notice", "comments"):
        assert Page(f"<article>{story}<div class='{name}'>{remark}</div></article>").text(None) == told
    for name in ("comment", "comment-body", "comment-12"):
        assert Page(f"<main>{story}<article class='{name}'>{remark}</article><article id='{name}'>{remark}</article></main>").text(None) == told
    assert Page(f"<main><article class='post comments-open'>{story}</article></main>").text(None) == told


def test_main_text_of_one_host_with_most_pages(spark, monkeypatch):
    story = "<p>" + "Some running text of an article. " * 5 + "</p>"
    rows = [(i, f"http://{'big.example' if i % 5 else f'small{i}.example'}/{i}", f"<body><div class='a'>{story}</div><div class='b'>{i}</div></body>") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    plain = main_text(pages)
    assert "BroadcastHashJoin" in (plan := plain._jdf.queryExecution().toString()) and "Exchange hashpartitioning" not in plan
    monkeypatch.setattr("tickerlens.llm.main_text.HOSTS", 1)
    both = [sorted(map(tuple, found.collect())) for found in (plain, main_text(pages))]
    assert both[0] == both[1] and len(both[0]) == 60


def test_main_text_keeps_what_stands_beside_the_longest_part(spark):
    long, short = ("<p>" + "Some running text of an article. " * n + "</p>" for n in (30, 5))
    told, tail = Page(long).text(None), Page(short).text(None)
    for tag in ("article", "div"):
        assert Page(f"<body><{tag}><h1>Title</h1><p>lead</p><div class='entry-content'>{long}</div></{tag}></body>").text(None) == f"Title lead {told}"
        assert Page(f"<body><{tag}><section>{long}</section><section>{short}</section></{tag}></body>").text(None) == f"{told} {tail}"
    blurb = "<div class='intro'>We have been writing about everything since the year 2001.</div>"
    assert Page(f"<body>{blurb}<article><h1>Title</h1>{long}</article></body>").text(None) == f"Title {told}"
    usual = f"<body><div class='a'>{long}</div></body>"
    other = f"<body><div class='a'>One line.</div><article><h1>Other</h1>{long}</article></body>"
    argued = f"<body><div class='a'>{long}</div><div class='thread'>{long * 9}</div></body>"
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate([usual] * 3 + [other, argued])]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: told, 1: told, 2: told, 3: f"Other {told}", 4: told}


def test_importance_prefers_text_like_the_target(spark):
    texts = [prose(30) for _ in range(50)] + [" ".join(RNG.choices(["zz1", "zz2", "zz3"], k=30)) for _ in range(50)] + [None, ""]
    rows = documents(spark, texts)
    kept = {r.doc_id for r in importance.resample(rows, rows.where("doc_id < 20"), 0.4).collect()}
    assert len(kept) == 41 and len(kept & set(range(50))) >= 38


def test_documents_are_matched_by_id(spark):
    rows = documents(spark, TEXTS * 30).unionByName(spark.createDataFrame([(None, "t", "x", 1), (3, "again", "x", 1)], "doc_id long, text string, cut_id string, n_removed int"))
    ids = spark.createDataFrame([(i,) for i in (3, 3, 17, 200, 9999, None)], "doc_id int")
    found = importance.matching(rows, ids)
    assert found.columns == rows.columns and sorted(r.doc_id for r in found.collect()) == [3, 3, 17, 200]


def test_documents_are_drawn_in_proportion_to_their_weights(spark):
    rows = documents(spark, [f"n{i % 2} n{i % 2}" for i in range(6000)])
    scored = importance.importance(rows, rows.where("doc_id % 10 < 4 or doc_id % 2 = 0"), evidence=3).toPandas()
    even, odd = (scored[scored.doc_id % 2 == k] for k in (0, 1))
    gap = 3 * (even.log_ratio.iloc[0] - odd.log_ratio.iloc[0])
    assert gap > 0.5 and (even.key.to_numpy() > odd.key.to_numpy()).mean() == pytest.approx(1 / (1 + np.exp(-gap)), abs=0.03)


def test_every_good_document_counts_for_the_target(spark, tmp_path):
    rows = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id") % 7).alias("text"))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    rows.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    ratios = queries.target_sample(spark, str(tmp_path)).agg(F.min("log_ratio"), F.max("log_ratio")).first()
    assert tuple(ratios) == (0, 0)  # the target is the whole table, so no word is more likely in it


def test_mixing_meets_targets(spark):
    kinds = [("up", ["u1", "u2", "u3"]), ("down", ["d1", "d2", "d3"])]
    rows = [(i, " ".join(RNG.choices(kinds[i % 5 == 0][1], k=20 + i)), kinds[i % 5 == 0][0]) for i in range(200)] + [(900, None, "up"), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.train_domains(table.select("doc_id", "text"), table.select("doc_id", "domain"))
    found = mixing.mix_domains(table, model, {"up": 1.0, "down": 1.0}).toPandas()
    tokens_by = {k: sum(d[k] * n * r for d, n, r in zip(found.domains, found.n_tokens, found.rate)) for k in ("up", "down")}
    assert len(found) == 202 and (found.rate >= 0).all()
    assert tokens_by["up"] == pytest.approx(tokens_by["down"], rel=0.02)


def test_mixing_meets_three_targets_and_tells_how_near(spark):
    kinds = {"up": ["u1", "u2", "u3"], "down": ["d1", "d2", "d3"], "side": ["s1", "s2", "s3"]}
    rows = []
    for i in range(600):
        kind = list(kinds)[(i % 10 > 5) + (i % 10 > 8)]
        rows.append((i, " ".join(RNG.choices(kinds[kind] + [RNG.choice(sum(kinds.values(), []))], k=20 + i % 90)), kind, "mine"))
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string, rate string")
    model = mixing.train_domains(table.select("doc_id", "text"), table.select("doc_id", "domain"))
    targets = {"up": 2.0, "down": 1.0, "side": 1.0}
    mixed = mixing.mix_domains(table, model, targets)
    shares = {r.domain: (r.share, r.wanted) for r in mixing.domain_totals(mixed, targets).collect()}
    assert shares.keys() == targets.keys() and all(share == pytest.approx(wanted, rel=0.01) for share, wanted in shares.values())
    kept = mixing.mix_domains(table, model, targets, keep=table.columns)
    assert kept.columns == [*table.columns, "n_tokens", "domains", "rate_"] and kept.where("rate = 'mine'").count() == 600


def test_long_labelled_texts_are_learnt_from(spark):
    rows = [(i, " ".join(RNG.choices(["up1", "up2"] if i % 2 else ["low1", "low2"], k=9000)), str(i % 2)) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.train_domains(table, table)
    assert model.domains == ["0", "1"] and model.read(["up1 up2 up1"])[0][0, 1] > 0.8


def test_archives_round_trip(spark, tmp_path):
    body = b"HTTP/1.1 200 OK\r\nA: 1\r\n\r\n"
    payloads = [b"same", b"", b"same", b"\r\n\r\nWARC/1.0\r\n", bytes(range(256)), b""]
    for version, middle in (("1", ""), ("2", "200 - - 0 f.arc ")):
        about = f"{version} 0 test\n{' '.join(archives.ARC_FIELDS[version])}\n".encode()
        data = f"filedesc://f 0.0.0.0 2001 text/plain {middle}{len(about)}\n".encode() + about + b"\n"
        for i, p in enumerate(payloads):
            data += f"http://h/{i} 1.2.3.4 20010203040506 text/html {middle}{len(body + p)}\n".encode() + body + p + b"\n"
        folder = tmp_path / version
        folder.mkdir()
        (folder / "f.arc").write_bytes(data)
        records = archives.read_arc(spark, str(folder))
        archives.write_warc(archives.mark_revisits(records, F.col("url"), min_bytes=1), str(folder / "warc"))
        back = archives.read_warc(spark, str(folder / "warc"))
        assert {r.url: r.payload for r in back.collect()} == {f"http://h/{i}": None if i == 2 else p for i, p in enumerate(payloads)}
        rows = {r.key: r for r in archives.resolve_revisits(back, F.col("url")).collect()}
        assert (rows["http://h/2"].type, rows["http://h/2"].refers_to, rows["http://h/2"].payload_bytes) == ("revisit", "http://h/0", 4)
    with pytest.raises(ValueError):
        list(archives.arc_records(io.BytesIO(data[:-20])))
    assert archives.warc_date("2001") == "2001-01-01T00:00:00Z" and len(archives.digest(hashlib.sha1().digest())) == 32


def test_revisits_name_the_first_record_with_their_payload(spark):
    payloads = [b"hot" if i % 3 else bytes([i]) * (i % 5) for i in range(90)]
    rows = [(f"r{i:02}", "response", "", f"u{i}", None, None, b"", p, len(p), archives.digest(p)) for i, p in enumerate(payloads)]
    marked = archives.mark_revisits(spark.createDataFrame(rows, archives.RECORDS).repartition(4), F.col("record_id"))
    as_read = marked.withColumn("payload_bytes", F.when(F.col("type") == "response", F.col("payload_bytes")))
    found = {r.key: (r.type, r.payload_bytes, r.payload_digest, r.refers_to) for r in archives.resolve_revisits(as_read, F.col("record_id")).collect()}
    first = {p: f"r{i:02}" for i, p in reversed(list(enumerate(payloads)))}
    again = {f"r{i:02}": first[p] != f"r{i:02}" for i, p in enumerate(payloads)}
    assert found == {k: ("revisit" if again[k] else "response", len(p), archives.digest(p), first[p] if again[k] else None) for k, p in zip(again, payloads)}
    orphans = archives.resolve_revisits(as_read.where("type = 'revisit'"), F.col("record_id")).collect()
    assert len(orphans) == sum(again.values()) and all(r.refers_to is None and r.payload_bytes is None for r in orphans)


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    assert substrings.remove_repeated_passages(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert importance.resample(none, none, 0.5).count() == 0
    assert mixing.mix_domains(none, mixing.DomainModel([], []), {"a": 1.0}).count() == 0
    assert topk.top_matches(none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")), F.lit(True)).count() == 0
