"""Cleans a table of documents and encodes it for training.

Stages, in order: documents in no known language go, then those of low quality,
then near copies of others, then those that hold benchmark passages; what is
left becomes token ids.  Each stage's result is written and read again, so a
lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import bpe_trie, jobs, language_id, quality_pu, simhash, string_tiling
from orderlake.operators.components import kept
from orderlake.llm.workers import share_package
from orderlake.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that one of the table's languages explains."""
    share_package(spark)
    model = language_id.fit(docs)
    found = docs.withColumn("_found", language_id.identify(F.col("text"), model))
    return found.where("not _found.rejected").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on trusted documents of the table, doesn't reject."""
    share_package(spark)
    model = jobs.quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_pu.quality(F.col("text"), model) >= jobs.GOOD_ENOUGH)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    share_package(spark)
    return simhash.without_copies(docs, shingle=3, distance=2)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    share_package(spark)
    return string_tiling.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids in place of its text."""
    share_package(spark)
    encoded = docs.withColumn("token_ids", bpe_trie.encode(F.col("text"), jobs.tokenizer_file()))
    return encoded.withColumn("n_tokens", F.size("token_ids")).drop("text")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_near_copies),
    ("benchmark", no_benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
