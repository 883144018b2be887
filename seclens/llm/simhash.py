"""Near-duplicate documents by SimHash fingerprints, searched through a Gray-order hierarchical index.

A document's fingerprint has a bit set where most of its shingles' hashes have it set, so texts
that share most shingles differ in few bits. Two fingerprints within the bit distance agree on at
least one of several bit blocks; each such agreement is a bucket. Inside a bucket the fingerprints
are sorted by Gray rank, where neighbours differ in few bits, and every eight neighbours get an
upper node that keeps the bits they share. A search goes down from the top, adding up the
differences on the bits that each level newly fixes, and leaves a group as soon as they exceed the
distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclens.llm.common import components, document_key, stored, tiled

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
TILE_ROWS = 4_096
FAN_OUT = 8
# Shingles whose bits are counted at once, and pairs that a search holds at once.
CHUNK = 65_536
PAIRS_AT_ONCE = 2_000_000


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as an unsigned 64-bit number; 0 if it has no word."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined, size = b" ".join(parts), min(words, len(parts))
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends, digest, ones, n = ends[size - 1:].tolist(), xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(parts) - size + 1
    for at in range(0, n, CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + CHUNK], ends[at:at + CHUNK])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint as a signed 64-bit number. Words are lower-cased in A-Z only."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id bigint, bits bigint")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over fingerprints sorted by bucket and Gray rank."""

    def __init__(self, codes: np.ndarray, buckets: np.ndarray):
        both, either, first = codes, codes, np.arange(len(codes) + 1)
        self.levels = [(np.full(len(codes), ~np.uint64(0)), codes, first)]
        while len(np.unique(buckets)) < len(buckets):
            begins = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
            lengths = np.diff(np.r_[begins, len(buckets)])
            within = np.arange(len(buckets)) - np.repeat(begins, lengths)
            first = np.flatnonzero(within % FAN_OUT == 0)
            both, either = np.bitwise_and.reduceat(both, first), np.bitwise_or.reduceat(either, first)
            shared = ~(both ^ either)
            self.levels.append((shared, both & shared, np.r_[first, len(buckets)]))
            buckets = buckets[first]
        self.top = buckets

    def near(self, queries: np.ndarray, tops: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the queries (in ``queries``) and of the codes within ``max_bits`` of them in their bucket."""
        asked, nodes = np.arange(len(queries)), tops
        known, pattern, _ = self.levels[-1]
        apart = np.bitwise_count((queries ^ pattern[nodes]) & known[nodes]).astype(np.int16)
        for depth in range(len(self.levels) - 1, 0, -1):
            alive = apart <= max_bits
            asked, nodes, apart = asked[alive], nodes[alive], apart[alive]
            above, _, first = self.levels[depth]
            known, pattern, _ = self.levels[depth - 1]
            number = first[nodes + 1] - first[nodes]
            parent = np.repeat(above[nodes], number)
            inner = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            nodes = np.repeat(first[nodes], number) + inner
            asked, apart = np.repeat(asked, number), np.repeat(apart, number)
            fresh = known[nodes] & ~parent
            apart = apart + np.bitwise_count((queries[asked] ^ pattern[nodes]) & fresh)
        alive = apart <= max_bits
        return asked[alive], nodes[alive]


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair (a, b) in ``labels``, which name each position's smallest member."""
    while True:
        la, lb = labels[a], labels[b]
        differ = la != lb
        if not differ.any():
            return labels
        a, b, la, lb = a[differ], b[differ], la[differ], lb[differ]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def bucket_links(codes: np.ndarray, buckets: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes of a bucket which chains of near pairs connect: one for each code but the first."""
    order = np.lexsort((gray_rank(codes), buckets))
    codes, buckets = codes[order], buckets[order]
    index, labels = GrayIndex(codes, buckets), np.arange(len(codes))
    tops = np.searchsorted(index.top, buckets)
    largest = int(np.unique(buckets, return_counts=True)[1].max(initial=1))
    step = max(1, PAIRS_AT_ONCE // largest)
    for at in range(0, len(codes), step):
        asked, found = index.near(codes[at:at + step], tops[at:at + step], max_bits)
        labels = merge(labels, asked + at, found)
    linked = np.flatnonzero(labels != np.arange(len(codes)))
    return order[linked], order[labels[linked]]


def whole_buckets(batches: Iterator[pa.RecordBatch], keys: int, rows: int = CHUNK) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of about ``rows`` rows from batches sorted by their first ``keys`` columns, and each row's bucket number.

    A bucket is never divided between two tables.
    """
    held: list[pa.RecordBatch] = []

    def numbered(table: pa.Table) -> np.ndarray:
        changed = np.zeros(table.num_rows, bool)
        for k in range(keys):
            column = table.column(k).to_numpy()
            changed[1:] |= column[1:] != column[:-1]
        return np.cumsum(changed)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            buckets = numbered(table)
            cut = int(np.searchsorted(buckets, buckets[-1]))
            held = table.slice(cut).to_batches()
            if cut:
                yield table.slice(0, cut), buckets[:cut]
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, numbered(table)


def block_masks(rows: int, max_bits: int, tile_rows: int = TILE_ROWS) -> list[int]:
    """Bit masks so that codes within ``max_bits`` agree on all bits of at least one mask.

    The 64 bits fall into more blocks than bits may differ, and a mask joins as many blocks as are
    sure to agree. The blocks are as few as keep an even spread of ``rows`` codes within a tile.
    """
    blocks = max_bits + 1
    while rows >> (64 // blocks * (blocks - max_bits)) > tile_rows // 4 and blocks < max_bits + 4:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    tile_rows: int = TILE_ROWS) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; component_id is the
    smallest doc_id that links reach, the document's own included. Texts without a word, null ones among
    them, have fingerprint zero and are linked like any other. Equal fingerprints are searched once, and a
    bucket of more than ``tile_rows`` different ones is searched in parts. Reads doc_id and text and
    ignores other columns; an empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    nodes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    masks = block_masks(nodes.count(), max_bits, tile_rows)

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    rows = nodes.withColumn("_key", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(signed(m)).cast("long")).alias("shared"))
        for i, m in enumerate(masks)]))).select("_key.mask", "_key.shared", "node", "bits")
    dealt = tiled(rows, ["mask", "shared"], "node", tile_rows).select("mask", "shared", "tile", "node", "bits")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, buckets in whole_buckets(batches, 3):
            node = table.column("node").to_numpy()
            a, b = bucket_links(table.column("bits").to_numpy().view(np.uint64), buckets, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    keys = ["mask", "shared", "tile"]
    links = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a bigint, b bigint")
    groups = components(links)
    named = stored(nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id")),
                   "fingerprint-groups")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays.

    One without a doc_id stays if no document of its group has one; of several, one does. All columns stay as they are, whatever
    their names. An empty table gives an empty result.
    """
    unnamed = docs.filter("doc_id is null").dropDuplicates(["text"])
    keyed = docs.filter("doc_id is not null").unionByName(unnamed).select(document_key().alias("key"), "text", F.struct("*").alias("doc"))
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"), words, max_bits)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(first, "key", "left_semi").select("doc.*")
