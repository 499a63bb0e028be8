"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents, so a stage can
be rerun alone and no stage recomputes the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwise.llm import bagminhash, language_id, mixing, packing, toxicity
from pitchwise.llm.common import held_out, materialize, read_documents
from pitchwise.llm.jobs import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = toxicity.learn_toxicity(docs, labels.where(~held_out("doc_id")))
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in one of the learned languages, with a missing ``lang`` filled in.

    A text is rejected when it has no letters or when its n-grams are much
    further from every profile than those of texts known to be in its language.
    """
    profiles = language_id.learn_profiles(docs.where(~held_out("doc_id")))
    least = language_id.least_score(profiles, docs.where(held_out("doc_id")))
    found = docs.select(F.struct("*").alias("doc"), language_id.language(profiles, F.col("text")).alias("found"))
    kept = found.where((F.col("found.lang_pred") != language_id.UNKNOWN) & (F.col("found.score") > least))
    lang = F.coalesce("doc.lang", "found.lang_pred")
    return kept.select(F.col("doc").withField("lang", lang).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return bagminhash.without_near_duplicates(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions of the target mix; a source in demand repeats."""
    return mixing.mixed_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each piece's place in sequences of 2048 tokens."""
    return packing.pack_sequences(spark, docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
