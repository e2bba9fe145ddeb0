"""The corpus operators applied to the tables of one folder, one function (spark, folder) -> DataFrame each."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import clustering, decontamination, filter_audit, language_id, line_dedup, mixing, quality, sharding, simhash, token_counts, toxicity
from shoplake.llm.common import id_bucket, read_table


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens.

    The tokenizer's definition is read from the folder that TOKENIZER_DIR names.
    """
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return token_counts.count_tokens(read_table(spark, folder, "documents"), definition, limit=2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = id_bucket("doc_id", 5) == 0
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document with its worst sentence, learnt from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = id_bucket("doc_id", 4) == 2
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "worst_sentence", "sentence_score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents takes from each, with sources weighing 1, 2, 3 in turn and at most three repeats."""
    docs = read_table(spark, folder, "documents")
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")), weight_cycle=(1, 2, 3), most_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of three-word shingles link at three or fewer differing bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, most_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What removing the lines that ten or more documents share leaves of every document."""
    left = line_dedup.dedup_lines(read_table(spark, folder, "documents"), least_docs=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark, and the items concerned."""
    leaks = decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    return leaks.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in 24 shards of near equal bytes, equal texts together."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents").select("doc_id", "text"), shards=24)
    return placed.select(
        "doc_id", sharding.stored_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from every language, step by step in each of their 120 orders.

    A: under 200 words. B: under half of the words distinct. C: over 3 % capitals. D: an unwanted
    symbol. E: a copy of an earlier document. Good and toxic documents lost are counted too.
    """
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    counts = filter_audit.count_failures(read_table(spark, folder, "documents"), filter_audit.text_failures, 4, labels)
    return filter_audit.audit(counts, "ABCDE", ["good", "toxic"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = id_bucket("doc_id", 4) == 2
    model = quality.train(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All 64-dimensional embeddings in 16 clusters after three rounds of k-means in whole numbers."""
    return clustering.cluster(read_table(spark, folder, "embeddings"), clusters=16, rounds=3, dimensions=64, scale=64)
