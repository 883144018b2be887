"""Find long byte strings that repeat across documents.

A byte is repeated if it lies in a string of a given width that also starts in a document with a smaller
doc_id. In a suffix array equal strings lie side by side, and the smallest doc_id among them owns the string. One
array over a whole corpus would be one task's work, so stretches of text that may share a string are brought
together first, and each task builds the suffix arrays of its own stretches.

Every window of that width is keyed by the smallest hash among the shorter strings inside it. Equal
windows have equal keys, and neighbouring windows mostly share theirs, so a run of windows with one key
travels as one stretch of text, some tens of bytes long. A first pass finds the keys that occur in
two documents or more, and only stretches with such keys go on. Their keys are passed to the executors as
a bit map of fixed size: where two keys share a bit, a stretch goes on in vain, but none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclens.llm.common import maybe_broadcast, stored
from seclens.llm.simhash import whole_buckets
from seclens.llm.suffixes import suffix_array

WIDTH = 50
# Length of the strings whose hashes key a window: long enough to seldom repeat by chance.
KEY_BYTES = 24
FILTER_BITS = 1 << 28
# Bytes of text that are hashed at once.
CHUNK_BYTES = 1 << 20
# Text whose keys fill one slice of the bit map, and keys that a task holds before it passes them on.
SLICE_TEXT_BYTES = 32_000_000
HELD_KEYS = 8_000_000
# Most windows of one stretch; only text that repeats itself has so long a run with one key.
STRETCH_WINDOWS = 256
# Stretches that share a suffix array, unless more have the same key, and the most that may do so.
ARRAY_STRETCHES = 512
KEY_STRETCHES = 4_096

# Runs of a stretch's windows and the smallest doc_id that holds each of them.
PARTS = "array<struct<begin: bigint, end: bigint, owner: bigint>>"

SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64)


def rolling_hash(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each place on, built from hashes of half the length."""
    block, size, done, found = BYTE_CODES[data], 1, 0, None
    while done < width:
        if width & size:
            found = block if found is None else (
                found[:len(block) - done] * np.uint64(pow(BASE, size, 1 << 64)) + block[done:])
            done += size
        block = block[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + block[size:]
        size *= 2
    found = found[:len(data) - width + 1]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def window_keys(data: np.ndarray, width: int) -> np.ndarray:
    """Smallest hash among the strings of KEY_BYTES bytes in each window."""
    least, size, strings = rolling_hash(data, KEY_BYTES), 1, width - KEY_BYTES + 1
    while size * 2 <= strings:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    windows = len(data) - width + 1
    return np.minimum(least[:windows], least[strings - size:][:windows])


def stretches(texts: pa.Array, width: int) -> Iterator[tuple[int, int, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part of each text: text number, where the part begins, its bytes, and the runs of windows with one key.

    Runs are given by first window, last window and key. Parts of a long text overlap so that each window is in one.
    """
    for number, text in enumerate(texts):
        whole = text.as_py() or b""
        for at in range(0, len(whole) - width + 1, CHUNK_BYTES):
            part = whole[at:at + CHUNK_BYTES + width - 1]
            keys = window_keys(np.frombuffer(part, np.uint8), width)
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            pieces = -(-np.diff(np.r_[first, len(keys)]) // STRETCH_WINDOWS)
            if len(first) < pieces.sum():
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = np.repeat(first, pieces) + STRETCH_WINDOWS * piece
            yield number, at, part, first, np.r_[first[1:], len(keys)] - 1, keys[first]


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted 32-bit numbers in about two bytes each: their steps, byte by byte, compressed."""
    steps = np.diff(values, prepend=np.uint32(0)).astype("<u4")
    return pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack_sorted(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * count, "zstd", asbytes=True), np.uint8).reshape(4, count)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def shared_key_bits(docs: DataFrame, width: int, bits: int, text_bytes: int) -> np.ndarray:
    """Bit map of the keys that occur in more than one document, and of a few that parts of one long text share.

    ``bits`` is a power of two. The map is made in slices, more of them for more text. A key goes to its slice as 32 bits, in which two
    different keys of a slice are seldom equal; where they are, both count as shared. Keys travel sorted and packed.
    """
    slices = min(bits // 8, 1 << (text_bytes // SLICE_TEXT_BYTES).bit_length())
    slice_bits = (bits // slices).bit_length() - 1
    rest = np.uint64(32 - slice_bits)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            found = np.concatenate([np.zeros(0, np.uint64), *held])
            bit = found & np.uint64(bits - 1)
            part = (bit & np.uint64((1 << slice_bits) - 1)) << rest | (found >> np.uint64(bits.bit_length() - 1)) & np.uint64((1 << int(rest)) - 1)
            found = np.sort((bit >> np.uint64(slice_bits)) << np.uint64(32) | part)
            cuts = np.searchsorted(found, np.arange(slices + 1, dtype=np.uint64) << np.uint64(32))
            for k, (a, b) in enumerate(pairwise(cuts.tolist())):
                if a < b:
                    yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int64()), "count": pa.array([b - a], pa.int64()),
                                                      "packed": [pack_sorted(found[a:b].astype(np.uint32))]})

        for batch in batches:
            for *_, found in stretches(batch.column(0).cast(pa.binary()), width):
                held.append(np.unique(found))
                size += len(held[-1])
                if size > HELD_KEYS:
                    yield from packed()
                    held, size = [], 0
        yield from packed()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for k, parts in groupby(rows, key=lambda row: row[0]):
            found = np.sort(np.concatenate([unpack_sorted(packed, count) for _, count, packed in parts]))
            again = np.zeros(1 << slice_bits, bool)
            again[found[1:][found[1:] == found[:-1]].astype(np.uint64) >> rest] = True
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int64()), "map": [pa.compress(np.packbits(again, bitorder="little"), "zstd", asbytes=True)]})

    maps = (docs.select("text").mapInArrow(keys, "slice bigint, count bigint, packed binary").repartition("slice")
            .sortWithinPartitions("slice").mapInArrow(merge, "slice bigint, map binary"))
    found, size = np.zeros(bits // 8, np.uint8), (1 << slice_bits) // 8
    for k, packed in maps.collect():
        found[k * size:(k + 1) * size] = np.frombuffer(pa.decompress(bytes(packed), size, "zstd", asbytes=True), np.uint8)
    return found


def share_windows(table: pa.Table, width: int) -> np.ndarray:
    """Which stretches hold a window that occurs twice in the table. Windows are compared by hash, so a few others may be among them."""
    stretches = table.column("stretch").to_pylist()
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    hashes = rolling_hash(np.frombuffer(b"".join(stretches), np.uint8), width)
    row = np.repeat(np.arange(len(sizes)), sizes - width + 1)
    windows = hashes[np.arange(len(row)) + row * (width - 1)]
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    shared = np.zeros(len(sizes), bool)
    shared[row[order[1:][same]]] = shared[row[order[:-1][same]]] = True
    return shared


def own_parts(table: pa.Table) -> pa.RecordBatch:
    """Stretches whose windows are in no other one belong to their own document from end to end."""
    sizes = pa.compute.binary_length(table.column("stretch")).cast(pa.int64()).combine_chunks()
    parts = pa.StructArray.from_arrays([pa.array(np.zeros(len(sizes), np.int64)), sizes, table.column("owner").combine_chunks()], ["begin", "end", "owner"])
    return pa.RecordBatch.from_arrays([table.column("key").combine_chunks(), table.column("mark").combine_chunks(),
                                       pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32)), parts)], ["key", "mark", "parts"])


def first_owners(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """For each stretch (sorted by key): runs of windows and the smallest doc_id that holds each of them."""
    for table, _ in whole_buckets(batches, 1, ARRAY_STRETCHES):
        # Most stretches with a common key have no whole window in common and need no suffix array.
        shared = share_windows(table, width)
        yield own_parts(table.filter(pa.array(~shared)))
        table = table.filter(pa.array(shared))
        if not len(table):
            continue
        stretches, owner = table.column("stretch").to_pylist(), table.column("owner").to_numpy()
        sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
        data = np.frombuffer(b"".join(stretches), np.uint8)
        begins, windows = np.cumsum(sizes) - sizes, sizes - width + 1
        row = np.repeat(np.arange(len(sizes)), windows)
        inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        window_at = np.full(len(data), -1)
        window_at[begins[row] + inner] = np.arange(len(row))
        order = window_at[suffix_array(data)]
        order = order[order >= 0]
        texts = np.ndarray(len(data) - width + 1, f"V{width}", data, strides=(1,))[(begins[row] + inner)[order]]
        groups = np.flatnonzero(np.r_[True, texts[1:] != texts[:-1]])
        least = np.empty(len(order), np.int64)
        least[order] = np.repeat(np.minimum.reduceat(owner[row][order], groups), np.diff(np.r_[groups, len(order)]))
        runs = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (least[1:] != least[:-1])])
        ends = np.r_[runs[1:], len(row)] - 1
        offsets = np.searchsorted(row[runs], np.arange(len(sizes) + 1)).astype(np.int32)
        parts = pa.StructArray.from_arrays([pa.array(inner[runs]), pa.array(inner[ends] + width), pa.array(least[runs])],
                                           ["begin", "end", "owner"])
        yield pa.RecordBatch.from_arrays([table.column("key").combine_chunks(), table.column("mark").combine_chunks(),
                                          pa.ListArray.from_arrays(offsets, parts)], ["key", "mark", "parts"])


def owners_by_window(stretches: DataFrame, width: int) -> DataFrame:
    """What ``first_owners`` gives, for keys with too many stretches for one task: each window is looked up by itself."""
    windows = (stretches.withColumn("begin", F.explode(F.sequence(F.lit(0), F.length("stretch") - width)))
               .select("key", "mark", "owner", "begin", F.expr(f"substring(stretch, begin + 1, {width})").alias("window")))
    least = windows.groupBy("window").agg(F.min("owner").alias("least"))
    part = F.struct(F.col("begin").cast("long").alias("begin"), (F.col("begin") + width).cast("long").alias("end"),
                    F.col("least").alias("owner"))
    return windows.join(least, "window").groupBy("key", "mark").agg(F.collect_list(part).alias("parts"))


def whole_copies(docs: DataFrame) -> DataFrame:
    """Documents whose text equals that of one with a smaller doc_id: doc_id, digest, size in bytes."""
    texts = stored(docs.select("doc_id", F.xxhash64("text").alias("digest"), F.md5("text").alias("whole"),
                               F.octet_length("text").cast("long").alias("size")), "texts")
    first = texts.groupBy("whole").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return texts.join(first, "whole").filter("doc_id > first").select("doc_id", "digest", "size").distinct()


def repeated_spans(docs: DataFrame, width: int = WIDTH, filter_bits: int = FILTER_BITS,
                   key_stretches: int = KEY_STRETCHES) -> DataFrame:
    """Byte spans of each document that repeat documents with a smaller doc_id: doc_id, digest of the text, spans.

    Spans have begin and end (exclusive), may overlap and come in no order. Documents without any are left out. Texts count
    as UTF-8 bytes, and matches never cross documents. Equal stretches of many documents are resolved once, and the text of a stretch is only
    needed where different stretches have the same key: up to ``key_stretches`` of them meet in a suffix array. A copy of a whole earlier text repeats from end to end, so only
    the first of equal texts is searched.
    """
    copies = stored(whole_copies(docs), "whole-copies")
    text_bytes = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    whole = copies.filter(F.col("size") >= width).select("doc_id", "digest", F.array(
        F.struct(F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"))).alias("spans"))
    docs = (docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
            .join(maybe_broadcast(copies.select("doc_id", "digest"), 16), ["doc_id", "digest"], "left_anti"))
    shared = docs.sparkSession.sparkContext.broadcast(shared_key_bits(docs, width, filter_bits, text_bytes))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            ids, digests = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            rows: tuple[list, ...] = ([], [], [], [], [])
            for number, at, part, first, last, keys in stretches(batch.column(2).cast(pa.binary()), width):
                bit = keys.view(np.int64) % filter_bits
                kept = np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                rows[0].append(keys[kept].view(np.int64))
                rows[1].extend(part[a:b + width] for a, b in zip(first[kept].tolist(), last[kept].tolist()))
                rows[2].append(np.full(len(kept), ids[number]))
                rows[3].append(np.full(len(kept), digests[number]))
                rows[4].append(first[kept] + at)
                if len(rows[1]) > 100_000:
                    yield batch_of(rows)
                    rows = ([], [], [], [], [])
            yield batch_of(rows)

    def batch_of(rows: tuple[list, ...]) -> pa.RecordBatch:
        columns = [pa.array(c, pa.binary()) if k == 1 else pa.array(np.concatenate([np.zeros(0, np.int64), *c]))
                   for k, c in enumerate(rows)]
        return pa.RecordBatch.from_arrays(columns, ["key", "stretch", "doc_id", "digest", "at"])

    found = stored(docs.select("doc_id", "digest", "text").mapInArrow(
        candidates, "key bigint, stretch binary, doc_id bigint, digest bigint, at bigint")
        .withColumns({"mark": F.xxhash64("stretch"), "size": F.length("stretch").cast("long")}), "stretches")
    owned = stored(found.groupBy("key", "mark").agg(F.min("doc_id").alias("owner"), F.min("size").alias("size")), "owned")
    several = stored(owned.groupBy("key").agg(F.count(F.lit(1)).alias("marks")).filter("marks > 1"), "keys-of-several")
    unlike = stored(found.join(maybe_broadcast(several, 24), "key").groupBy("key", "mark").agg(
        F.min("doc_id").alias("owner"), F.min("stretch").alias("stretch"), F.first("marks").alias("marks")), "unlike-stretches")
    few = unlike.filter(F.col("marks") <= key_stretches)
    resolved = (few.repartition("key").sortWithinPartitions("key")
                .mapInArrow(lambda batches: first_owners(batches, width), f"key bigint, mark bigint, parts {PARTS}")
                .unionByName(owners_by_window(unlike.filter(F.col("marks") > key_stretches), width)))
    alone = owned.join(several, "key", "left_anti").select(
        "key", "mark", F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"), "owner")).cast(PARTS)
        .alias("parts"))
    spans = F.transform(F.filter("parts", lambda p: p["owner"] < F.col("doc_id")), lambda p: F.struct(
        (p["begin"] + F.col("at")).alias("begin"), (p["end"] + F.col("at")).alias("end")))
    parts = stored(resolved.unionByName(alone), "resolved-stretches")
    return (found.select("key", "mark", "doc_id", "digest", "at").join(parts, ["key", "mark"])
            .select("doc_id", "digest", spans.alias("spans")).filter(F.size("spans") > 0)
            .groupBy("doc_id", "digest").agg(F.flatten(F.collect_list("spans")).alias("spans")).unionByName(whole))


def merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each row that touch or overlap, and put them in order."""
    for batch in batches:
        rows = []
        for spans in batch.column(2).to_pylist():
            merged: list[dict[str, int]] = []
            for span in sorted(spans, key=lambda s: s["begin"]):
                if merged and span["begin"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(span["end"], merged[-1]["end"])
                else:
                    merged.append(span)
            rows.append(merged)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, SPANS)], ["doc_id", "digest", "spans"])


def remove_repeats(docs: DataFrame, width: int = WIDTH, filter_bits: int = FILTER_BITS,
                   key_stretches: int = KEY_STRETCHES) -> DataFrame:
    """What stays of every document once repeated bytes are removed: doc_id, n_bytes, removed, kept.

    ``removed`` lists the maximal removed spans in order, ``kept`` is the rest as bytes, since a cut may fall inside a
    character. Strings are judged on the documents as they came, so overlapping repeats all count. The document with the
    smallest doc_id keeps its text. A null text is an empty one. Reads doc_id and text and ignores other columns; an
    empty table gives an empty result.
    """
    spans = stored(repeated_spans(docs, width, filter_bits, key_stretches).mapInArrow(
        merge_spans, "doc_id bigint, digest bigint, spans array<struct<begin: bigint, end: bigint>>"), "repeated-spans")
    total = spans.agg(F.coalesce(F.sum(F.size("spans")), F.lit(0))).first()[0]
    small = maybe_broadcast(spans, 32 + 32 * total // max(spans.count(), 1))
    joined = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("digest")).join(
        small, ["doc_id", "digest"], "left").select("doc_id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                whole, rest, at = text.as_py() or b"", [], 0
                for span in found or []:
                    rest.append(whole[at:span["begin"]])
                    at = span["end"]
                sizes.append(len(whole))
                removed.append(found or [])
                kept.append(b"".join([*rest, whole[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, SPANS),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return joined.mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, removed array<struct<begin: bigint, end: bigint>>, kept binary")
