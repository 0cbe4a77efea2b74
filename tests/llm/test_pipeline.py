"""The corpus pipeline follows planted documents through all its stages. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

RNG = random.Random(8)
VOCABULARY = [f"{a}{b}{c}" for a in ("ba", "ko", "li", "mu", "re") for b in ("da", "fe", "so", "tu") for c in ("n", "rt", "x", "")]


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


def test_planted_documents(spark, tmp_path):
    item, passage, near = prose(40), prose(60), prose(300)
    texts = [prose(120) + (" you grumbling snarkol " if i % 5 == 0 else " ") + prose(20) if i % 7 else " ".join(RNG.choices(["buy", "now", "cheap", "win"] + VOCABULARY[:9], k=90)) for i in range(400)]
    planted = {
        1001: near, 1002: near.replace(" ", "  ", 3), 1003: near + " end",      # near copies: the first stays
        1004: prose(90) + " " + passage, 1005: passage + " " + prose(90),       # a passage of both: the second loses it
        1006: prose(50) + " " + item + " " + prose(50),                         # a benchmark passage
        1007: prose(80) + " snarkol grumbling you snarkol " + prose(80),        # toxic
        1008: prose(150), 1009: None, 1010: "",
    }
    rows = [(i, t, len(t or ""), f"s{i}", i, "kept") for i, t in [*enumerate(texts), *planted.items()]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, toxicity string, n_words long, rate string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 7 > 0), int(i % 5 == 0 and i % 7 > 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "n_tokens", "domains", "rate_"]
    found = {r.doc_id: r for r in result.collect()}
    clean = {i for i in range(400) if i % 5 or not i % 7}
    assert len(found.keys() & clean) >= 0.98 * len(clean) and len(found.keys() & (set(range(400)) - clean)) <= 4
    assert found.keys() & planted.keys() == {1001, 1004, 1005, 1008, 1009}  # null and empty texts are near copies of each other
    assert found[1004].text == planted[1004] and found[1005].text == planted[1005][len(passage) + 1 :]
    assert found[1005].n_chars == len(found[1005].text) and all(r.toxicity == f"s{i}" and r.n_words == i and r.rate == "kept" for i, r in found.items())
    assert all(r.rate_ > 0 for i, r in found.items() if r.text and i % 7) and result.where(F.col("n_tokens") > 0).count() > 300


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, n_chars long"), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id int, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
