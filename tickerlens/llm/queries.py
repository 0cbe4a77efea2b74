"""Corpus queries: each reads tables from a folder and applies one operator to all their rows."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import (
    alignment, decontaminate, hard_negatives, importance, main_text, mixing, secret_scan, simhash, substrings, tokens, topk, toxicity)

#: Wanted share of tokens per labelled domain; some toxic text is let in, as shares of it stand in clean texts too.
DOMAIN_TARGETS = {"clean": 0.93, "junk": 0.05, "toxic": 0.02}
#: The same once toxic documents are gone.
CLEAN_TARGETS = {"clean": 0.95, "junk": 0.05}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """One document in five is kept from training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted; held-out labels are never learnt from."""
    documents = table(spark, folder, "documents")
    model = toxicity.train_toxicity(documents, table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents: doc_id, fingerprint in hexadecimal and component_id."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What cutting repeated passages leaves: doc_id, n_words, n_removed and a SHA-256 of the words kept."""
    cut = substrings.remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage: doc_id, item_id, coverage and longest_tile, a row per pair."""
    found = decontaminate.find_leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def domain_model(spark: SparkSession, folder: str, domains: Iterable[str] = DOMAIN_TARGETS) -> mixing.DomainModel:
    """Trained on those rows of the labels table that are of the given domains: a text is toxic, or else clean or junk by its quality."""
    labels = table(spark, folder, "labels").select(
        "doc_id", F.when(F.col("toxic") > 0, "toxic").when(F.col("quality") > 0, "clean").when(F.col("quality") == 0, "junk").alias("domain"))
    return mixing.train_domains(table(spark, folder, "documents"), labels.where(F.col("domain").isin(list(domains))))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rate of every document for the wanted mix of clean, junk and toxic text."""
    return mixing.mix_domains(table(spark, folder, "documents"), domain_model(spark, folder), DOMAIN_TARGETS)


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled good and not toxic, eight in ten."""
    good = table(spark, folder, "labels").where("quality > 0 and not coalesce(toxic, 0) > 0").select("doc_id")
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return importance.resample(documents, importance.matching(documents, good), 0.8)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text and its length in characters."""
    found = main_text.main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and whether they pass 2048: doc_id, n_bytes, n_tokens and over_limit."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = tokens.count_tokens(table(spark, folder, "documents").select("doc_id", "text"), path, 2048)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others: query_id, rank, vec_id and score."""
    return topk.top_matches(table(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document: tokens, groups, links and a SHA-256 of the groups."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align_tokens(table(spark, folder, "documents").select("doc_id", "text"), *paths, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many each rule finds, a SHA-256 of those spans, and all spans with the learned ones."""
    found = secret_scan.scan_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    by_rule = F.filter("spans", lambda s: s.kind != secret_scan.LEARNED)
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    many = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(many, secret_scan.RULES), F.sha2(text(by_rule).cast("binary"), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def hard_negative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with one label in seven set wrong, as noisy labels are."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label")
    return hard_negatives.mine_negatives(table(spark, folder, "embeddings").select("vec_id", label, "embedding"), F.col("vec_id") % 100 == 0)
