"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, stored as
Parquet, and returns those it keeps with the same columns; the last returns
the pieces of the training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import settings
from strata.llm import decontamination, language_id, near_duplicates, packing, toxicity


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not listed; those without an id stay."""
    return docs.join(near_duplicates.checked(ids.where("doc_id is not null").distinct()), "doc_id", "left_anti").select(docs.columns)


def _once(docs: DataFrame) -> DataFrame:
    """One row per id and text; rows without an id all stay."""
    counts = docs.where("doc_id is not null").groupBy("doc_id", F.xxhash64("text").alias("text")).count()
    repeated = near_duplicates.checked(counts.where("count > 1").select("doc_id").distinct())
    single = docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents written in a language; those without any letter go, and those
    that no language with labelled documents describes."""
    model = language_id.train(docs, F.lit(True))
    found = language_id.identify_texts(docs, model, "__language")
    return found.where("__language.written").drop("__language")


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    model = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet"), F.lit(True))
    return toxicity.score_texts(docs, model, "__toxicity").where(F.col("__toxicity") < toxicity.THRESHOLD).drop("__toxicity")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id, once."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return _without(_once(docs), groups.where("doc_id <> component_id").select("doc_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return _without(docs, leaks.select("doc_id"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; returns the packed pieces."""
    docs, name = spark.read.parquet(f"{root}/documents.parquet"), f"pipeline-{uuid.uuid4().hex[:12]}"
    for step, stage in STAGES:
        docs, _ = settings.materialize(stage(spark, docs, root), name, step)
    return docs
