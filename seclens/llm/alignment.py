"""Align the tokens of two tokenizers over the same texts, and find each token's usual partner.

Both tokenizers cut a text's bytes into tokens. Wherever a token of each ends at the same byte, everything before is
aligned, so these common ends cut both token lists into groups: the shortest stretches that both write as whole tokens.
Tokens of one group are linked. How many documents of the corpus link two ids says how good the pair is.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclens.llm.common import stored
from seclens.llm.packing import LATIN, rank_encoder

# Id pairs whose counts are sent to every executor, the most frequent first; the others are joined.
BROADCAST_PAIRS = 2_000_000
# Different pairs that a task holds before it passes its counts on.
HELD_PAIRS = 4_000_000
# Characters of results that leave a task in one batch.
BATCH_CHARS = 16_000_000
# Links of a group up to which they are written out; larger groups count equal ids first.
PLAIN_LINKS = 4096

ALIGNED = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs binary, times binary"

Encoder = Callable[[str], list[int]]


def byte_level(path: str) -> tuple[Encoder, list[bytes]]:
    """Encoder of a byte-level tokenizer file, special tokens in texts being plain text, and the bytes of each id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    fast = rank_encoder(os.path.splitext(path)[0] + ".tiktoken")

    def encode(text: str) -> list[int]:
        return fast(text) if fast and LATIN.fullmatch(text) else tokenizer.encode(text, add_special_tokens=False).ids

    # Byte-level vocabularies write printable bytes as themselves and the others, in order, as code points from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return encode, [bytes(byte_of.get(c, 0) for c in token) for token in tokens]


def pieces(path: str) -> tuple[Encoder, list[bytes]]:
    """Encoder of a sentence-piece model file and the bytes of each id; the model puts a space before a text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return model.encode, [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
                          for i, name in enumerate(names)]


def common_edges(lengths_a: list[int], lengths_b: list[int]) -> tuple[list[int], list[int]]:
    """Where the groups begin and end in both token lists, from the tokens' byte lengths."""
    after_a = {end: i for i, end in enumerate(accumulate(lengths_a), 1)}
    after_b = {end: i for i, end in enumerate(accumulate(lengths_b), 1)}
    shared = sorted(after_a.keys() & after_b.keys())
    return [0, *map(after_a.__getitem__, shared)], [0, *map(after_b.__getitem__, shared)]


def linked_pairs(a: np.ndarray, b: np.ndarray, edges_a: np.ndarray, edges_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different id pairs linked in a text, as one number each (see :func:`pair_of`) in order, and how often each is."""
    sizes_a, sizes_b = np.diff(edges_a), np.diff(edges_b)
    links = sizes_a * sizes_b
    plain = links <= PLAIN_LINKS
    counts = np.where(plain, links, 0)
    group = np.repeat(np.arange(len(links)), counts)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = [pair_of(a[edges_a[group] + nth // sizes_b[group]], b[edges_b[group] + nth % sizes_b[group]])]
    times = [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(~plain):
        ids_a, n_a = np.unique(a[edges_a[g]:edges_a[g + 1]], return_counts=True)
        ids_b, n_b = np.unique(b[edges_b[g]:edges_b[g + 1]], return_counts=True)
        found.append(pair_of(ids_a[:, None], ids_b[None, :]).ravel())
        times.append((n_a[:, None] * n_b[None, :]).ravel())
    return summed(np.concatenate(found), np.concatenate(times))


def pair_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(values, first) if len(keys) else values


class GroupWriter:
    """Writes groups as text: ids of a kind with commas, a bar between the kinds and semicolons between groups."""

    def __init__(self, ids: int):
        self.texts = [f"{i}{mark}" for i in range(ids) for mark in ",|;"]

    def __call__(self, a: np.ndarray, b: np.ndarray, edges_a: np.ndarray, edges_b: np.ndarray) -> str:
        parts = []
        for ids, edges, mark in ((a, edges_a, 1), (b, edges_b, 2)):
            part = ids * 3
            part[edges[1:] - 1] += mark
            parts.append(part)
        sizes = np.column_stack([np.diff(edges_a), np.diff(edges_b)]).ravel()
        from_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        merged = np.empty(len(from_b), np.int64)
        merged[~from_b], merged[from_b] = parts
        return "".join([self.texts[i] for i in merged.tolist()])[:-1]


def align(docs: DataFrame, byte_tokenizer: str | None = None, piece_model: str | None = None) -> DataFrame:
    """Align a byte-level tokenizer (A) with a sentence-piece model (B) over every whole text.

    The arguments are paths that every executor can open; by default byte_bpe_50k.json and piece_bpe_32k.model in the
    folder that TOKENIZER_DIR names there. Texts are encoded behind a space, as B does by itself. Returns row (a number of its own
    for each row, once the result is stored), doc_id, tokens of both kinds (n_a, n_b), n_groups, n_links, groups (as ``a1,a2|b1;a3|b2,b3``), and for :func:`score_links` the different
    linked id pairs and how often each is (pairs, times). A text that is null or empty, or that either tokenizer does
    not keep byte for byte, has no tokens. Repeated rows are aligned each for itself; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        encode_a, bytes_a = byte_level(byte_tokenizer or os.path.join(folder, "byte_bpe_50k.json"))
        encode_b, bytes_b = pieces(piece_model or os.path.join(folder, "piece_bpe_32k.model"))
        write = GroupWriter(max(len(bytes_a), len(bytes_b)))
        for batch in batches:
            for row, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py()
                if text:
                    ids_a, ids_b = encode_a(" " + text), encode_b(text)
                    tokens_a, tokens_b = [bytes_a[i] for i in ids_a], [bytes_b[i] for i in ids_b]
                    if b"".join(tokens_a) == b"".join(tokens_b) == b" " + text.encode():
                        edges = [np.array(e) for e in common_edges(list(map(len, tokens_a)), list(map(len, tokens_b)))]
                        a, b = np.array(ids_a), np.array(ids_b)
                        pairs, times = linked_pairs(a, b, *edges)
                        yield (row, doc_id, len(a), len(b), len(edges[0]) - 1, int(times.sum()), write(a, b, *edges),
                               pairs.tobytes(), times.tobytes())
                        continue
                yield row, doc_id, 0, 0, 0, 0, "", b"", b""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars = [], 0
        for row in rows(batches):
            held.append(row)
            chars += len(row[6]) + len(row[7]) * 2
            if chars > BATCH_CHARS:
                yield batch_of(held)
                held, chars = [], 0
        yield batch_of(held)

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNED)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.string(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(kinds), kinds)],
                                      ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many documents link each id pair: pair, docs, and best, whether no other pair of its A id is in more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, waiting, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            new = np.concatenate([pairs, *waiting])
            return summed(new, np.concatenate([docs, np.ones(len(new) - len(docs), np.int64)]))

        for batch in batches:
            for found in batch.column(0):
                waiting.append(np.frombuffer(found.as_py(), np.int64))
                size += len(waiting[-1])
                if size > HELD_PAIRS:
                    pairs, docs = merged()
                    waiting, size = [], 0
                    if len(pairs) > HELD_PAIRS:
                        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])
                        pairs, docs = pairs[:0], docs[:0]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in merged()], ["pair", "docs"])

    counts = stored(aligned.select("pairs").mapInArrow(count, "pair bigint, docs bigint").groupBy("pair").agg(F.sum("docs").alias("docs")), "pairs")
    # One row for each id of the vocabulary at most.
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("most"))
    return (counts.join(F.broadcast(most), F.shiftright("pair", 32) == F.col("a"))
            .select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")))


def score_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Add to every document n_best (links to the best partner of their A id) and count_sum (documents that link the same
    ids, summed over its links).

    ``aligned`` is the stored result of :func:`align`, with or without groups. The counts of the most frequent pairs go to
    every executor. The others can be too many for that, but each is rare, so documents join them without a hot key.
    """
    counts = stored(count_pairs(aligned), "pair_counts")
    # Pairs by the binary magnitude of their count: at most 63 rows.
    sizes = counts.groupBy(F.floor(F.log2("docs")).alias("size")).count().orderBy(F.desc("size")).collect()
    known = accumulate(r["count"] for r in sizes)
    least = next((2 ** (r["size"] + 1) for r, n in zip(sizes, known) if n > broadcast_pairs), 1)
    frequent = counts.where(F.col("docs") >= least).toArrow().sort_by("pair")
    table = aligned.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "docs", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, best = table.value
        for batch in batches:
            sums, rare = [], []
            for row, *linked in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                found, times = (np.frombuffer(c.as_py(), np.int64) for c in linked)
                at = np.searchsorted(pairs, found)
                at[at == len(pairs)] = 0
                hit = pairs[at] == found if len(pairs) else np.zeros(len(found), bool)
                at, n = at[hit], times[hit]
                sums.append((row, None, None, int(n @ best[at]), int(n @ docs[at])))
                rare += ((row, pair, n, None, None) for pair, n in zip(found[~hit].tolist(), times[~hit].tolist()))
            for part in (sums, rare):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*part)) or [()] * 5],
                                                 ["row", "pair", "times", "n_best", "count_sum"])

    looked_up = stored(aligned.select("row", "pairs", "times").mapInArrow(
        look_up, "row bigint, pair bigint, times bigint, n_best bigint, count_sum bigint"), "scores")
    rare = looked_up.where("pair IS NOT NULL").select("row", "pair", "times").join(counts.where(F.col("docs") < least), "pair")
    scores = (looked_up.where("pair IS NULL").select("row", "n_best", "count_sum")
              .unionByName(rare.select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                                       (F.col("times") * F.col("docs")).alias("count_sum")))
              .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.drop("pairs", "times").join(scores, "row").drop("row")
