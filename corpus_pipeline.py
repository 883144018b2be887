"""From raw documents to packed training sequences: five stages, each over all that the one before kept.

Every stage takes (spark, docs, table_folder) and returns a DataFrame, which is stored and read again as
the next stage's docs. All stages but the last return the columns of documents, with any others that came along and
whatever these are named. An empty table stays empty through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclens.llm import language_id, lines, mixing, packing, simhash
from seclens.llm.common import stored
from seclens.sources.tables import table

# Below this posterior probability a text is in no single one of the corpus's languages.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those that fit no language of the corpus."""
    digest = F.xxhash64("text")
    known = (language_id.identify(docs.select(digest.alias("doc_id"), "text"), language_id.train(docs))
             .filter(F.col("fits") & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(F.col("doc_id").alias("digest")))
    return docs.select(digest.alias("digest"), F.struct("*").alias("doc")).join(known, "digest", "left_semi").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that repeat earlier ones; n_chars follows the text."""
    return (lines.drop_repeated_lines(docs, count_as=None).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs, simhash.SHINGLE_WORDS, simhash.MAX_BITS).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents from the sources by weight; a document may be taken twice or not at all."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in sequences of fixed length."""
    return packing.pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
