"""From raw documents to a weighted training corpus, in stages.

Each stage takes what the one before it kept, stored as a Parquet table, and
returns documents with the same columns.  The last adds to each document its
number of tokens, its domains and the rate at which to sample it.  Columns
besides doc_id, text and n_chars pass through every stage as they are,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import decontaminate, mixing, queries, simhash, substrings, toxicity
from tickerlens.llm.tables import free_name, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.train_toxicity(queries.table(spark, sf_dir, "documents"), queries.table(spark, sf_dir, "labels"))
    score = free_name(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has; one left without any word goes."""
    others = [c for c in docs.columns if c != "text"]
    cut = substrings.remove_repeated_passages(docs.select("doc_id", "text", F.struct(*others).alias("given")))
    left = cut.where("n_removed = 0 or n_removed < n_words")
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("given.n_chars"))
        changed["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return left.select(*[(changed[c] if c in changed else F.col("given")[c]).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.drop_leaking(docs, queries.table(spark, sf_dir, "benchmark"))


def weigh_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with a sampling rate each for the wanted mix of domains."""
    model = queries.domain_model(spark, sf_dir, queries.CLEAN_TARGETS)
    return mixing.mix_domains(docs, model, queries.CLEAN_TARGETS, keep=docs.columns)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("cut_repeated_passages", cut_repeated_passages),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("weigh_domains", weigh_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
