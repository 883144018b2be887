"""Language identification by multinomial naive Bayes over hashed character n-grams.

Each text is lower-cased, everything but letters becomes blank, and its one- to three-character
sequences are hashed to a fixed number of features. Training counts features per language; a
prediction adds up log probabilities, which numpy looks up for a batch of texts at once in a matrix
that every executor gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERS = (1, 2, 3)
FEATURES = 1 << 15
SAMPLE_PER_LANGUAGE = 4_000
UNDETERMINED = "und"
# Characters that are turned into features at once.
CHUNK_CHARS = 500_000
# How far below its language's mean a text's mean log probability may lie, in standard deviations of single features: what
# whole texts of one language differ by, and how many standard errors a short text may add.
TEXT_SPREAD = 0.25
STANDARD_ERRORS = 6


@cache
def letter_table() -> np.ndarray:
    """For each code point: itself if it is a letter, otherwise a blank."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def chunks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Whole texts in runs of bounded size: text numbers, where each begins, and the letters, a zero after each text.

    A very long text is spread over several runs that overlap by what the longest feature needs.
    """
    numbers, parts, held = [], [], 0

    def run():
        codes = np.frombuffer("\0".join([*parts, ""]).encode("utf-32-le", "replace"), np.uint32)
        begins = np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])
        return np.array(numbers), begins, np.where(codes == 0, 0, letter_table()[codes]).astype(np.uint32)

    for number, text in enumerate(texts):
        text = (text or "").lower().replace("\0", " ")
        for at in range(0, max(len(text), 1), CHUNK_CHARS):
            part = text[at:at + CHUNK_CHARS + max(ORDERS) - 1]
            numbers.append(number)
            parts.append(part)
            held += len(part)
            if held >= CHUNK_CHARS:
                yield run()
                numbers, parts, held = [], [], 0
    if parts:
        yield run()


def features(codes: np.ndarray, order: int) -> np.ndarray:
    """Feature of the ``order`` characters that begin at each place; FEATURES where they leave the text."""
    mixed, inside = np.zeros(len(codes), np.uint32), np.ones(len(codes), bool)
    for k in range(order):
        shifted = np.r_[codes[k:], np.zeros(k, np.uint32)]
        mixed = (mixed ^ shifted) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        inside &= shifted != 0
    return np.where(inside, (mixed + np.uint32(order * 7919)) % np.uint32(FEATURES), FEATURES)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log priors, and one row of log probabilities per language (0 for what leaves the text).

    ``means`` and ``spreads`` are the mean and standard deviation of the log probabilities in each language's own texts.
    """

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Best language, its posterior probability, and whether the text is as probable as that language's texts are.

        Texts without a letter are undetermined, with 0, and fit no language. The posterior only compares the languages
        with each other: it is high for most texts in any other language too.
        """
        scores, letters = np.tile(self.priors, (len(texts), 1)), np.zeros(len(texts), np.int64)
        sizes = np.zeros(len(texts), np.int64)
        for numbers, begins, codes in chunks(texts):
            np.add.at(letters, numbers, np.add.reduceat((codes > 32).astype(np.int64), begins))
            for order in ORDERS:
                found = features(codes, order)
                np.add.at(sizes, numbers, np.add.reduceat((found < FEATURES).astype(np.int64), begins))
                for k, weights in enumerate(self.weights):
                    np.add.at(scores[:, k], numbers, np.add.reduceat(weights[found], begins))
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        best = scores.argmax(axis=1)
        odds = np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[b] if n else UNDETERMINED for b, n in zip(best, letters)]
        sizes = np.maximum(sizes, 1)
        mean = (scores[np.arange(len(texts)), best] - self.priors[best]) / sizes
        lowest = self.means[best] - self.spreads[best] * (TEXT_SPREAD + STANDARD_ERRORS / np.sqrt(sizes))
        return names, np.where(letters > 0, 1 / odds, 0.0), (letters > 0) & (mean >= lowest)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns text and lang; rows where either is null are left out.

    Copies of a text count once. Languages with more than ``per_language`` different texts are learned from about that many,
    chosen by a hash of the text. What comes to the driver are feature counts: at most FEATURES for each language.
    """
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    found = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.xxhash64("text")).alias("texts")).collect()
    sizes, texts = ({r["lang"]: r[name] for r in found} for name in ("rows", "texts"))
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((0, FEATURES + 1)), np.zeros(0), np.zeros(0))
    languages = sorted(sizes)
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, per_language / texts[lang])])
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.element_at(shares, F.col("lang")) * 1_000_003).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for numbers, begins, codes in chunks(batch.column(0).to_pylist()):
                ends = np.r_[begins[1:], len(codes)]
                for order in ORDERS:
                    found = features(codes, order)
                    for number, begin, end in zip(numbers, begins, ends):
                        total = totals.setdefault(langs[number], np.zeros(FEATURES + 1, np.int64))
                        total += np.bincount(found[begin:end], minlength=FEATURES + 1)
        for lang, total in totals.items():
            seen = np.flatnonzero(total[:FEATURES])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)),
                                              pa.array(total[seen])], ["lang", "feature", "n"])

    counted = (chosen.mapInArrow(count, "lang string, feature int, n bigint")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    weights = np.ones((len(languages), FEATURES))
    weights[counted["lang"].map(languages.index).astype(int), counted["feature"]] += counted["n"]
    seen = (weights - 1) / np.maximum((weights - 1).sum(axis=1, keepdims=True), 1)
    weights = np.log(weights / weights.sum(axis=1, keepdims=True))
    means = (seen * weights).sum(axis=1)
    spreads = np.sqrt((seen * (weights - means[:, None]) ** 2).sum(axis=1))
    priors = np.log(np.array([sizes[lang] for lang in languages]) / sum(sizes.values()))
    return LanguageModel(languages, priors, np.c_[weights, np.zeros(len(languages))], means, spreads)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and fits (whether the text is likely to be in that language at all) for every row, from its whole text.

    A text that is null or has no letter is ``und`` with score 0 and does not fit, and so is every text if the model knows
    no language. Other columns are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, fits = shared.value.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(fits)], ["doc_id", "lang_pred", "score", "fits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, fits boolean")
