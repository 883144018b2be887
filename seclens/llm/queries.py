"""The corpus operators over a folder of stored tables, each over its whole table.

Every function takes (spark, table_folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclens.llm import (alignment, archives, embeddings, filter_audit, language_id, language_model, lines, mixing, packing, quality,
                         simhash, substrings)
from seclens.llm.common import stored
from seclens.runtime import fresh_path
from seclens.sources.tables import table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "documents")


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to when one is held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 1024 tokens."""
    return packing.pack(documents(spark, root))


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats strings of 50 bytes of earlier documents, and a digest of the rest."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return substrings.remove_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat earlier lines of the corpus, and how many went."""
    return lines.drop_repeated_lines(documents(spark, root)).select("doc_id", "text", "removed_lines")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, root))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and group of every embedding among those with its label."""
    return embeddings.near_vectors(table(spark, root, "embeddings"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs, held_out = documents(spark, root), fold(4) == 2
    predicted = language_id.identify(docs, language_id.train(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix(documents(spark, root))


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    return language_model.score(documents(spark, root), fold(7) != 2).withColumn("learned", ~F.col("learned")).withColumnRenamed(
        "learned", "held_out")


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from every source's documents, in every order of applying them."""
    return filter_audit.audit_filters(documents(spark, root), table(spark, root, "labels"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are in the corpus."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = alignment.align(documents(spark, root)).withColumn("groups_sha256", digest).drop("groups")
    return alignment.score_links(stored(aligned, "aligned"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its web archive gives it back, in the order of the archives' index.

    The table has no capture times. Page ids grow with time, so they stand for seconds.
    """
    folder = fresh_path(spark, "archives")
    archives.write_archives(table(spark, root, "pages"), folder, F.timestamp_seconds("page_id"))
    return archives.capture_index(archives.read_archives(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
