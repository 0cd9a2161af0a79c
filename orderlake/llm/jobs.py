"""Each operator applied to a folder of tables; every function takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    bpe_trie, chat, class_lm, collocations, k2_treap, language_id, quality_pu, sharding, simhash, string_tiling, token_records, voronoi, wordpiece,
)
from orderlake.operators.components import kept
from orderlake.llm.workers import share_package
from orderlake.session import new_run_dir
from orderlake.sources.tables import read_table

SHARDS = 24
# Documents listed for each item of a lexical search.
BEST_DOCUMENTS = 20
END_OF_DOCUMENT = 2
# Least quality score of a document worth keeping.
GOOD_ENOUGH = 0.3


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file of the public tokenizers' folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(share_package(spark), data_dir, "documents")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's BPE ids and of the text decoded from them."""
    both = bpe_trie.with_round_trip(read_documents(spark, data_dir).select("doc_id", "text"), tokenizer_file())
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded, written as binary records in ``doc_id`` order, and read back through the index."""
    folder = new_run_dir(spark, "token-records")
    documents = read_documents(spark, data_dir)
    index = token_records.write_token_records(documents, folder, tokenizer_file(), end_id=END_OF_DOCUMENT, width=2)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = token_records.read_token_records(spark, folder, token_records.by_file(token_records.with_global_start(index), tasks))
    return rows.select(
        F.col("key").alias("doc_id"),
        "start",
        F.size("token_ids").cast("long").alias("n_tokens"),
        token_records.ids_crc32(F.col("token_ids")).alias("ids_crc32"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 24 equal shards by ``doc_id``, and where they go once there are 25."""
    documents = read_documents(spark, data_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.with_slots(documents, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece count of every document, for sizing a training run."""
    documents = read_documents(spark, data_dir)
    return documents.select("doc_id", wordpiece.piece_count(F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_copies(read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for each one whose id is divisible by 50."""
    vectors = voronoi.quantised(read_table(share_package(spark), data_dir, "embeddings"), "vec_id", "embedding")
    return voronoi.top_k(vectors.where("id % 50 = 0"), vectors, 5).withColumnRenamed("id", "vec_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and the share of its words found."""
    leaks = string_tiling.contaminated(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return leaks.drop("text_hash")


def remainder(column: str, by: int) -> Column:
    """A stable fold number of a key column; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % by


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out from learning."""
    documents = read_documents(spark, data_dir).withColumn("held_out", remainder("doc_id", 4) == 2)
    model = language_id.fit(documents.where("not held_out"))
    return documents.select("doc_id", "held_out", language_id.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.entropy", "found.rejected")


def quality_model(documents: DataFrame, labels: DataFrame) -> quality_pu.QualityModel:
    """Fitted on ``documents``, trusting those that ``labels`` marks as good."""
    return quality_pu.fit(documents, labels.where("quality = 1"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the documents is held out from learning."""
    documents = read_documents(spark, data_dir).withColumn("held_out", remainder("doc_id", 5) == 0)
    model = quality_model(documents.where("not held_out"), read_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", "held_out", quality_pu.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document under a class-based and a unigram model; a fifth is held out from learning."""
    held_out = remainder("doc_id", 5) == 1
    documents = read_documents(spark, data_dir)
    training = documents.where(~held_out).select(F.col("text").cast("binary").alias("text"))
    counts = kept(class_lm.word_counts(training), "word-counts")
    model = class_lm.fit(training, counts)
    scored = class_lm.score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best, for a look at what a corpus holds about it."""
    return k2_treap.rank_documents(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), BEST_DOCUMENTS)


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.collocations(read_documents(spark, data_dir))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``turns`` formatted for training; lengths and digests of what the formatted text holds, to prove that nothing is lost."""
    template = chat.ChatTemplate()
    formatted = chat.format_conversations(turns, template).withColumn("formatted", chat.formatted_text(F.col("segments")))
    read = formatted.select(
        "conv_id", "first_error", F.length("formatted").cast("long").alias("formatted_chars"),
        chat.read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(chat.read_trained(F.col("segments"), template), "").alias("trained"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "first_error",
    )
