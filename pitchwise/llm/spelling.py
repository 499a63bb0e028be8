"""Group the spelling variants of words that differ by one edit.

Asymmetric q-chunks find the pairs. One word is cut into disjoint chunks and
an edit can touch only one of them; the other word offers its grams at the same
places, or one further on if it is a letter longer. The cut is made twice: the
half that the edit may have touched is halved again, so a pair shares all but a
quarter of its letters and the join key holds them all. Every pair of near words
meets exactly once, and its distance is checked inside the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwise.llm.common import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in the texts (``doc_id``, ``word``), with A to Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    return runs.select("doc_id", F.translate("run", CAPITALS, CAPITALS.lower()).alias("word"))


def frequent_words(occurrences: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """Distinct words (``word``, ``n``) that are long and frequent enough to be compared."""
    return (occurrences.where(F.char_length("word") >= least_letters).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _keys(word: Column, length: Column, longer_by: int) -> Column:
    """The word without one quarter, for each quarter of a word of ``length`` letters.

    ``longer_by`` is 1 for a word with one letter more than that: the letter
    is then looked for in the quarter left out.
    """
    def key(quarter: int) -> Column:
        start, end = (F.floor(length * q / 4).cast("int") for q in (quarter, quarter + 1))
        kept = F.concat(F.substring(word, F.lit(1), start), F.substring(word, end + 1 + longer_by, length))
        return F.struct(length.alias("length"), F.lit(quarter).alias("quarter"), kept.alias("kept"),
                        end.alias("end"))

    return F.explode(F.array(*[key(quarter) for quarter in range(4)]))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, each once: ``word``, ``n`` and ``near_word``, ``near_n``."""
    length = F.char_length("word")
    chunks = words.select("word", "n", _keys(F.col("word"), length, 0).alias("key"))
    grams = chunks.union(words.select("word", "n", _keys(F.col("word"), length - 1, 1).alias("key")))
    grams = grams.select(F.col("word").alias("near_word"), F.col("n").alias("near_n"), F.col("key").alias("near_key"))
    same_key = [F.col(f"key.{part}") == F.col(f"near_key.{part}") for part in ("length", "quarter", "kept")]
    same_length = F.char_length("near_word") == F.char_length("word")
    # a doubled letter can be taken out in several quarters: the last of them counts
    last = (F.col("key.quarter") == 3) | (F.substring("word", F.lit(1), F.col("key.end"))
                                          != F.substring("near_word", F.lit(1), F.col("key.end")))
    edited = (~same_length | (F.col("word") < F.col("near_word"))) & last & (
        F.levenshtein("word", "near_word", 1) == 1)
    return chunks.join(grams, [*same_key, edited]).select("word", "n", "near_word", "near_n")


def spelling_variants(spark: SparkSession, occurrences: DataFrame, least_letters: int = 7, least_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """The usual form of every word of at least ``least_letters`` letters that occurs ``least_count`` times.

    Two words are near if one inserted, deleted or replaced letter makes them
    equal. ``form`` is the near word with most occurrences (``form_n``; of
    equals the first by code point), if it has ``ratio`` times those of the
    word (``n``), else null. ``root`` is where following the forms ends: the
    word itself if it has none. ``n_near`` counts the near words.
    ``occurrences`` has one row per ``word`` met; nulls and further columns
    are passed over, and an empty table gives no rows.
    """
    words = materialize(spark, frequent_words(occurrences, least_letters, least_count), "words")
    pairs = near_words(words)
    both = pairs.union(pairs.select("near_word", "near_n", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct(-F.col("near_n"), "near_word")).alias("best"))
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near_word").alias("form"),
        (-F.col("best.col1")).alias("form_n"))
    usual = F.col("form_n") >= ratio * F.col("n")
    formed = materialize(spark, formed.withColumn("form", F.when(usual, F.col("form")))
                         .withColumn("form_n", F.when(usual, F.col("form_n"))), "forms")
    roots = follow_forms(spark, formed.where("form is not null").select("word", F.col("form").alias("root")))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def follow_forms(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Where each word's chain of forms ends (``word``, ``root``).

    A form occurs more often than its word, so chains are short and have no
    loops; every pass doubles the distance covered.
    """
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        links = materialize(spark, links.join(further, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "roots")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")
