"""What each text filter removes, alone and beside the others, in every order of applying them.

Filters overlap, so what one of them removes depends on those before it. Everything the audit says follows from one
number for each coalition (subset) of filters: how many documents at least one of them removes. A step of an order
removes the difference between two coalitions. A filter's fair share (its Shapley value) comes from the
Hart-Mas-Colell potential of this game: the potential of all filters minus the potential without that one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclens.llm.common import stored

FILTERS = "ABCDE"
COPIES = 1 << FILTERS.index("E")

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Bytes that continue a code point in UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))

STEPS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
         "good_lost bigint, toxic_lost bigint, shapley bigint")


def text_failures(text: bytes) -> int:
    """Which of the filters A to D a UTF-8 text fails, as bits."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    points = len(text.translate(None, CONTINUED))
    return (int(len(words) < MIN_WORDS)
            | int(100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | int(100 * capitals > MAX_CAPITALS_PERCENT * points) << 2
            | int(len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def judge_texts(docs: DataFrame) -> DataFrame:
    """doc_id, part (the source, empty if null), failed (bits of A to D) and the text's digest. A null text is an empty one."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(2).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(text_failures, texts), pa.int32()),
                 pa.array((blake2b(t, digest_size=16).digest() for t in texts), pa.binary())],
                ["doc_id", "part", "failed", "digest"])

    columns = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), "text")
    return columns.mapInArrow(judge, "doc_id bigint, part string, failed int, digest binary")


def potentials(removed: np.ndarray) -> np.ndarray:
    """Hart-Mas-Colell potential of every coalition, times the factorial of its size so that it stays a whole number.

    ``removed`` has a column for each coalition, numbered by the bits of its filters. A potential is the
    coalition's own value plus the potentials without each of its filters, divided by its size.
    """
    found = np.zeros_like(removed)
    for coalition in range(1, removed.shape[1]):
        filters = [1 << i for i in range(coalition.bit_length()) if coalition >> i & 1]
        found[:, coalition] = factorial(len(filters) - 1) * removed[:, coalition] + sum(found[:, coalition ^ f] for f in filters)
    return found


def audit_steps(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of filters and step, from counts of documents by what they fail.

    ``failures`` has part, failed (a bit for each filter), n, good and toxic (documents; rows of a part add up).
    The result has documents of the part after the step (kept), removed by it (removed, good_lost, toxic_lost), failing
    its filter but removed before (redundant), failing no other filter (unique_fails), and shapley: what the filter
    removes, summed over all orders. The table grows with the parts and not with their documents.
    """
    size, everyone = len(filters), (1 << len(filters)) - 1
    orders = list(permutations(range(size)))
    names = np.array(["".join(filters[i] for i in order) for order in orders]).repeat(size)
    bit = np.array([1 << i for order in orders for i in order])
    after = np.array([sum(1 << i for i in order[:step + 1]) for order in orders for step in range(size)])
    before = after ^ bit

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            removed, good, toxic = (np.array(frame[c].tolist(), np.int64).reshape(len(frame), -1) for c in ("n", "good", "toxic"))
            here, potential = removed[:, after] - removed[:, before], potentials(removed)
            yield pd.DataFrame({
                "part": frame["part"].repeat(len(names)), "filter_order": np.tile(names, len(frame)),
                "step": np.tile(np.arange(size) + 1, len(frame) * len(orders)),
                "kept": (frame["documents"].to_numpy()[:, None] - removed[:, after]).ravel(),
                "removed": here.ravel(),
                "redundant": (removed[:, bit] - here).ravel(),
                "unique_fails": (removed[:, [everyone]] - removed[:, everyone ^ bit]).ravel(),
                "good_lost": (good[:, after] - good[:, before]).ravel(),
                "toxic_lost": (toxic[:, after] - toxic[:, before]).ravel(),
                "shapley": (potential[:, [everyone]] - size * potential[:, everyone ^ bit]).ravel()})

    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    coalitions = (failures.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everyone)))).groupBy("part", "coalition")
                  .agg(F.sum("n").alias("documents"), *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("n", "good", "toxic")]))
    # One short list for each part: its number of coalitions is fixed.
    games = (coalitions.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("coalition", "documents", "n", "good", "toxic"))).alias("game"))
             .select("part", F.col("game")[0]["documents"].alias("documents"), "game.n", "game.good", "game.toxic"))
    return games.mapInPandas(expand, STEPS)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five text filters over whole documents, part by part.

    Filters: A: few words; B: few different words; C: many capitals; D: a symbol; E: a copy of another document's text.
    Of equal texts, the one with the smallest doc_id passes E, whichever part it is in; a null doc_id comes last, and
    rows that repeat doc_id and text are copies of the first. Null texts are empty ones and null sources the
    empty part. ``labels`` says by doc_id which documents are good (quality 1) or toxic (1); a document without a label is
    neither, and repeated labels count once. Other columns are ignored; an empty table gives no rows.
    """
    flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    judged = stored(judge_texts(docs).join(flags, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged")
    counts = [F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    # All documents count as copies, then the first of each text moves over to those that pass.
    # So no task ever holds a text's copies, however many there are.
    first = (judged.groupBy("digest")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "failed", "good", "toxic")).alias("first"))
             .select("first.part", "first.failed", "first.good", "first.toxic").groupBy("part", "failed").agg(*counts))
    copies = F.col("failed").bitwiseOR(COPIES).alias("failed")
    moved = first.select("part", copies, *[(-F.col(c)).alias(c) for c in ("n", "good", "toxic")])
    failures = judged.groupBy("part", copies).agg(*counts).unionByName(moved).unionByName(first)
    return audit_steps(failures)
