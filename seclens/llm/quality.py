"""Quality rules: a document goes if its distributions are far from those of every language of the corpus.

Running text has a typical mix of letters, capitals, digits, blanks and punctuation, and a typical share
of its language's commonest words. Tables, keyword lists, shouting and symbol noise do not. Each language
gets a reference distribution of both from all its documents, and a document is compared with them by
Jensen-Shannon distance. Short documents say little about a distribution, so each comparison needs a
minimum length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from seclens.llm.common import stored
from seclens.llm.words import count_words, words_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

# Words that make up at least this share of a language: at most one over it.
COMMON_SHARE = 0.003
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.36
# Characters and words that a document needs before its character classes and its common words are compared.
MIN_CHARS_TO_COMPARE = 200
MIN_WORDS_TO_COMPARE = 50

# Character classes by UTF-8 byte: small letters (with the first bytes of all characters beyond ASCII), capitals, digits,
# blanks, sentence punctuation and symbols. The further bytes of a character belong to no class.
CLASSES = ("small", "capital", "digit", "blank", "punctuation", "symbol")


def class_table() -> np.ndarray:
    table = np.full(256, CLASSES.index("symbol"))
    for name, chars in (("small", "abcdefghijklmnopqrstuvwxyz"), ("capital", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                        ("digit", "0123456789"), ("blank", BLANKS), ("punctuation", ".,;:!?'\"()-")):
        table[list(chars.encode())] = CLASSES.index(name)
    table[0xC0:] = CLASSES.index("small")
    table[0x80:0xC0] = len(CLASSES)
    return table


def repeated_words(text: str) -> int:
    """Words that lie in a window of three words which the text holds twice or more."""
    words = text.encode("utf-8", "surrogatepass").split()
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered = Counter(windows), np.zeros(len(words) + 2, bool)
    again = np.array([times[w] > 1 for w in windows])
    for k in range(3):
        covered[k:k + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) along the last axis."""
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        return np.sum(x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), axis=-1)

    return np.sqrt(np.maximum(divergence(p) + divergence(q), 0) / 2)


class CommonWords:
    """Reference shares of each language's common words; word 0 stands for all others."""

    def __init__(self, rows: list[tuple[str, bytes, float]]):
        self.languages = sorted({lang for lang, _, _ in rows})
        self.words = {word: i + 1 for i, word in enumerate(sorted({word for _, word, _ in rows}))}
        self.shares = np.zeros((len(self.languages), len(self.words) + 1))
        for lang, word, share in rows:
            self.shares[self.languages.index(lang), self.words[word]] = share
        self.common = self.shares > 0
        self.shares[:, 0] = 1 - self.shares.sum(axis=1)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language with the smallest distance for each row of word counts, and this distance."""
        found = np.ones((len(counts), max(len(self.languages), 1)))
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for k, common in enumerate(self.common):
            shares = counts * common / total
            shares[:, 0] = 1 - shares.sum(axis=1)
            found[:, k] = distance(shares, self.shares[k])
        return found.argmin(axis=1), found.min(axis=1)


def common_words(docs: DataFrame, min_share: float = COMMON_SHARE) -> CommonWords:
    """Learn the common words of every language from all documents whose lang is not null."""
    counts = stored(count_words(docs.filter("lang is not null"), "lang"), "language-words")
    totals = counts.groupBy("group").agg(F.sum("n").alias("total"))
    common = (counts.join(F.broadcast(totals), "group").filter(F.col("n") >= min_share * F.col("total"))
              .select("group", "word", F.col("n") / F.col("total")))
    return CommonWords([(lang, bytes(word), share) for lang, word, share in common.collect()])


def measures(docs: DataFrame, common: CommonWords) -> DataFrame:
    """What the rules look at, for every whole text: counts, character classes and the nearest language's distance."""
    shared = docs.sparkSession.sparkContext.broadcast(common)
    kinds = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
             "n_repeat_words": "bigint", "classes": "array<bigint>", "nearest": "int", "word_distance": "double"}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, table = shared.value, class_table()
        known, width = common.words.get, len(common.words) + 1
        for batch in batches:
            for part in (batch.slice(a, b - a) for a, b in pairwise([*range(0, batch.num_rows, 1000), batch.num_rows])):
                rows, counts = [], np.zeros((part.num_rows, width))
                for i, text in enumerate(part.column(2).to_pylist()):
                    text = text or ""
                    raw = text.encode("utf-8", "surrogatepass")
                    words = words_of(raw)
                    counts[i] = np.bincount([known(w, 0) for w in words], minlength=width) if words else 0
                    sizes = np.zeros(len(CLASSES), np.int64)
                    for at in range(0, len(raw), 1 << 20):
                        sizes += np.bincount(table[np.frombuffer(raw[at:at + (1 << 20)], np.uint8)],
                                             minlength=len(CLASSES) + 1)[:-1]
                    rows.append((len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
                                 repeated_lines(text), repeated_words(text), sizes.tolist()))
                nearest, apart = common.nearest(counts)
                columns = [pa.array(c, pa.list_(pa.int64()) if k == 5 else pa.int64()) for k, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns, pa.array(nearest.astype(np.int32)),
                                                  pa.array(apart)], ["doc_id", "lang", *kinds])

    return docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(
        measure, "doc_id bigint, lang string, " + ", ".join(f"{k} {v}" for k, v in kinds.items()))


def judge(docs: DataFrame, max_class_distance: float = MAX_CLASS_DISTANCE,
          max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """Measures and verdict for every document, from its whole text.

    base_failed marks texts of fewer than MIN_WORDS words and texts where more than MAX_REPEAT_PERCENT of the words lie
    in repeated windows. kept is false for these, and for texts whose common words or character classes are
    too far from those of the language whose common words are nearest. References are learned from
    the documents' own lang; a document's lang plays no part in its verdict. Null texts hold no words. Without any lang
    there are no references, and only the base rules count. Reads doc_id, text and lang; an empty table gives an
    empty result.
    """
    common = common_words(docs)
    measured = stored(measures(docs, common), "measures")
    sums = {r["lang"]: r["sums"] for r in measured.filter("lang is not null").groupBy("lang").agg(
        F.array(*[F.sum(F.col("classes")[k]) for k in range(len(CLASSES))]).alias("sums")).collect()}
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    marked = measured.withColumn("base_failed", base_failed)
    if not common.languages:
        return marked.withColumn("class_distance", F.lit(None).cast("double")).withColumn("kept", ~base_failed)
    references = np.array([np.array(sums[lang]) / max(sum(sums[lang]), 1) for lang in common.languages])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = batch.column("classes").flatten().to_numpy().reshape(-1, len(CLASSES))
            shares = classes / np.maximum(classes.sum(axis=1, keepdims=True), 1)
            apart = distance(shares, references[batch.column("nearest").to_numpy()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(apart)], [*batch.schema.names, "class_distance"])

    compared = marked.mapInArrow(compare, StructType([*marked.schema, StructField("class_distance", DoubleType())]))
    far = (((F.col("word_chars") >= MIN_CHARS_TO_COMPARE) & (F.col("class_distance") > max_class_distance))
           | ((F.col("n_words") >= MIN_WORDS_TO_COMPARE) & (F.col("word_distance") > max_word_distance)))
    return compared.withColumn("kept", ~F.col("base_failed") & ~far)
