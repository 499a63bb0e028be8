"""Corpus jobs over one folder of tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwise.llm import (bagminhash, language_id, mixing, packing, phrases, search, shards, spelling, spotsigs,
                           token_counts, toxicity, url_filter, warc)
from pitchwise.llm.common import held_out, read_documents


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, data_dir)
    profiles = language_id.learn_profiles(docs.where(~held_out("doc_id")))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        language_id.language(profiles, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources weighted 5, 2, 1."""
    return mixing.mix_sources(spark, read_documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = toxicity.learn_toxicity(docs, labels.where(~held_out("doc_id")))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        toxicity.toxicity(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates of every document: five-word shingles, similarity 0.8 or more."""
    return bagminhash.near_duplicates(spark, read_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_sequences(spark, read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of eight shards of nearly equal bytes."""
    dealt = shards.shard_documents(spark, read_documents(spark, data_dir))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that BM25 ranks highest for every hundredth document."""
    return search.search(spark, read_documents(spark, data_dir), F.col("doc_id") % 100 == 0)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and how well it survives an edit."""
    return spotsigs.fingerprints(read_documents(spark, data_dir))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    model = url_filter.learn_addresses(url_filter.labelled_addresses(spark))
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return url_filter.judge_pages(pages, rules, model).select("page_id", "host", "path", "rule", "verdict")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    docs, text = read_documents(spark, data_dir), F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          token_counts.token_count(tokenizer_file("byte_bpe_50k.json"), text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return phrases.collocations(spark, read_documents(spark, data_dir))


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual form of every longer word that the documents repeat."""
    return spelling.spelling_variants(spark, spelling.word_occurrences(read_documents(spark, data_dir)))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record in web archives that keep each payload once."""
    records = warc.archived_pages(spark, spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
