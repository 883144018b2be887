"""Score texts with a weighted backoff automaton over n-grams.

The states are the contexts seen in training. An arc reads the next word and carries its smoothed log
probability; where a state has no arc for it, a failure arc leads to the context without its first word and
carries the backoff weight. A text is read once, from left to right, and its score is the sum of the weights passed.

The automaton of a whole corpus fits no task, so each block of texts gets the part that its texts can pass. The
blocks send the n-grams they hold, each once, with how often the block's own training texts have it. A slice of all n-grams sums
these counts and sends them back. No n-gram is left out, however rare, and none is broadcast.

An n-gram seen n times in a context seen c times has the chance (n + PRIOR * lower) / (c + PRIOR), where
lower is its chance in the shorter context. The backoff weight is therefore PRIOR / (c + PRIOR), and the chances of each context
add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclens.llm.common import stored

ORDER = 3
# Chosen on held-out texts: lower values trust contexts that were seen only a few times too much.
PRIOR = 128.0
# Text that is asked for together, and n-grams that one slice counts, on average.
BLOCK_BYTES = 8_000_000
SLICE_GRAMS = 1_000_000
# Longer n-grams get hashes of so many bits more than it takes to number them all: one in a million shares its hash, at any size.
SPARE_BITS = 20
# Words that one automaton is built for, in whole texts.
RUN_WORDS = 30_000
PIECE_BYTES = 1 << 20

# A factor for every byte: A-Z as a-z, and zero for white space. No UTF-8 text holds the byte 0xFF, which stands for a text's end.
BYTE_VALUES = np.array([0 if bytes([b]).isspace() else xxhash.xxh64_intdigest(bytes([b]).lower()) | 1 for b in range(256)], np.uint64)
END = b" \xff "
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words, with an end token after each text, and how many each text has."""
    data, hashes, starts, begin = END.join([*texts, b""]), [], [], 0
    while begin < len(data):
        end = data.find(b" ", begin + PIECE_BYTES) + 1 or len(data)
        values = BYTE_VALUES[np.frombuffer(data, np.uint8, end - begin, begin)]
        first = np.flatnonzero(np.diff(values != 0, prepend=False) & (values != 0))
        if len(first):
            size = max(len(values), PIECE_BYTES * 2)
            sums = np.add.reduceat(values * powers(BASE, size)[:len(values)], first)
            hashes.append(mixed(sums * powers(pow(BASE, -1, 1 << 64), size)[first]))
            starts.append(first + begin)
        begin = end
    ends = np.cumsum([len(text) + len(END) for text in texts]) - 2
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), ends), prepend=-1)


def pack(values: np.ndarray) -> bytes:
    """Compress numbers: all first bytes, then all second bytes and so on, after the size of the whole."""
    return values.nbytes.to_bytes(8, "little") + pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def to_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Whole texts in blocks of about ``block_bytes``: their different words' hashes in order, and every word as a place in these."""
    ids, learned, texts, held = [], [], [], 0

    def block() -> pa.RecordBatch:
        hashes, lengths = hash_words(texts)
        vocabulary, words = np.unique(hashes, return_inverse=True)
        return pa.RecordBatch.from_pydict({
            "ids": pa.array([ids], pa.list_(pa.int64())), "learned": pa.array([learned], pa.list_(pa.bool_())),
            "lengths": pa.array([lengths], pa.list_(pa.int64())), "vocabulary": [pack_sorted(vocabulary)],
            "words": [pack(words.astype(np.uint32))]})

    for batch in batches:
        for doc_id, text, learn in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2)):
            ids.append(doc_id.as_py())
            learned.append(learn.as_py())
            texts.append(text.as_py() or b"")
            held += len(texts[-1])
            if held > block_bytes:
                yield block()
                ids, learned, texts, held = [], [], [], 0
    if texts:
        yield block()


class Block(NamedTuple):
    """A block's words, where each text begins, and its longer n-grams."""

    ids: list[int | None]
    learned: np.ndarray
    lengths: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray
    places: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Block:
        lengths = np.array(row["lengths"])
        words = unpack(row["words"], np.uint32).astype(np.int64)
        places = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return cls(row["ids"], np.array(row["learned"]), lengths, unpack_sorted(row["vocabulary"]), words, places)

    def grams(self, order: int, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Where the n-grams of two to ``order`` words end, for each length, and the hashes of all of them in this order."""
        found, ends, keys = self.vocabulary[self.words], [], []
        for size in range(2, order + 1):
            found = mixed(found[:-1] * np.uint64(BASE) + (found[1:] ^ (found[1:] >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F))
            inside = np.flatnonzero(self.places[size - 1:] >= size - 1)
            ends.append(inside + size - 1)
            keys.append(found[inside] >> np.uint64(64 - bits))
        return ends, np.concatenate([np.zeros(0, np.uint64), *keys])

    def look_up(self, order: int, bits: int, words: list[np.ndarray], grams: list[np.ndarray]) -> np.ndarray:
        """For each length, the count of the n-gram that ends at each word, from those of all different ones in order."""
        seen = np.zeros((order, len(self.words)), np.int64)
        seen[0] = np.concatenate(words)[self.words]
        ends, keys = self.grams(order, bits)
        if len(keys):
            counts = np.concatenate(grams)[np.unique(keys, return_inverse=True)[1]]
            for size, (places, n) in enumerate(zip(ends, np.split(counts, np.cumsum([len(e) for e in ends])[:-1])), 1):
                seen[size, places] = n
        return seen


def slice_spans(keys: np.ndarray, width: int) -> tuple[np.ndarray, list[slice]]:
    """The slices that sorted hashes fall into, all with equal bits from ``width`` up, and where these stand."""
    numbers = keys >> np.uint64(width)
    begins = np.flatnonzero(np.diff(numbers, prepend=~numbers[:1]))
    return numbers[begins].astype(np.int64), [slice(*span) for span in pairwise([*begins.tolist(), len(keys)])]


def count_everywhere(blocks: DataFrame, order: int, bits: int, slice_bits: int) -> DataFrame:
    """For each block, how often the training texts of all blocks have its words (longer is false) and its longer n-grams.

    Returns block, longer, slice, counts (in the order of the hashes), and once for each slice of words its different ones
    and their occurrences in training.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            block = Block.read(row)
            learned = np.repeat(block.learned, block.lengths)
            ends, keys = block.grams(order, bits)
            # The last bit says whether an occurrence is one in training.
            marked = np.sort(keys << np.uint64(1) | learned[np.concatenate([np.zeros(0, np.int64), *ends])].astype(np.uint64))
            keys = marked >> np.uint64(1)
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            counts = np.add.reduceat((marked & np.uint64(1)).astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
            for longer, width, found, n in ((False, 64, block.vocabulary, np.bincount(block.words, learned).astype(np.int64)),
                                            (True, bits, keys[first], counts)):
                numbers, spans = slice_spans(found, width - slice_bits)
                yield pa.RecordBatch.from_pydict({
                    "block": np.full(len(spans), row["block"]), "longer": np.full(len(spans), longer), "slice": numbers,
                    "keys": pa.array([pack_sorted(found[s]) for s in spans], pa.binary()),
                    "counts": pa.array([pack(n[s]) for s in spans], pa.binary())})

    def add_up(group: pa.Table) -> pa.Table:
        keys = [unpack_sorted(k.as_py()) for k in group.column("keys")]
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(at, np.concatenate([unpack(n.as_py(), np.int64) for n in group.column("counts")])).astype(np.int64)
        answers = np.split(counts[at], np.cumsum([len(k) for k in keys])[:-1])
        once = np.arange(len(keys)) == 0
        return pa.table({"block": group.column("block"), "longer": group.column("longer"), "slice": group.column("slice"),
                         "counts": pa.array([pack(a) for a in answers], pa.binary()),
                         "distinct": once * np.count_nonzero(counts), "total": once * counts.sum()})

    return (blocks.mapInArrow(send, "block bigint, longer boolean, slice bigint, keys binary, counts binary")
            .groupBy("longer", "slice").applyInArrow(
                add_up, "block bigint, longer boolean, slice bigint, counts binary, distinct bigint, total bigint"))


class Automaton:
    """The states and arcs that a run of texts can pass. State 0 has no context; each further state is an n-gram seen in training."""

    def __init__(self, words: np.ndarray, places: np.ndarray, seen: np.ndarray, width: int, total: int):
        """``seen`` tells for each length how often training has the n-gram that ends at each word; ``width`` is above all words."""
        self.width = width
        arcs, chances, targets, failure, contexts = [], [], [], [np.zeros(1, np.int64)], [np.zeros(1)]
        # For the n-grams of the length before that end at each word: their states (0 where training has none) and chances.
        states, chance, count = np.zeros(len(words), np.int64), np.zeros(len(words)), 1
        for size, n in enumerate(seen, 1):
            here = np.flatnonzero((places >= size - 1) & (n > 0)) if size > 1 else np.arange(len(words))
            keys, first, at = np.unique(states[here - 1] * width + words[here], return_index=True, return_inverse=True)
            first, numbers = here[first], count + np.arange(len(keys))
            found = (n[first] + PRIOR * chance[first]) / (seen[size - 2][first - 1] + PRIOR) if size > 1 else (n[first] + 1) / total
            arcs.append(keys)
            chances.append(found)
            if size == len(seen):
                # The longest n-grams are no contexts: their arcs lead to the states of their last words.
                targets.append(states[first])
                break
            targets.append(numbers)
            failure.append(states[first])
            contexts.append(n[first])
            states, chance, count = np.zeros_like(states), np.zeros_like(chance), count + len(keys)
            states[here], chance[here] = numbers[at], found[at]
        self.arcs = dict(zip(np.concatenate(arcs).tolist(), range(sum(map(len, arcs)))))
        self.weights, self.targets = np.log10(np.concatenate(chances)).tolist(), np.concatenate(targets).tolist()
        self.failure = np.concatenate(failure).tolist()
        self.backoff = np.log10(PRIOR / (np.concatenate(contexts) + PRIOR)).tolist()

    def read(self, words: list[int]) -> float:
        """Log10 probability of a text, in one pass from left to right."""
        find, width, weights, targets, failure, backoff = (
            self.arcs.get, self.width, self.weights, self.targets, self.failure, self.backoff)
        state, score = 0, 0.0
        for word in words:
            arc = find(state * width + word)
            while arc is None:
                score += backoff[state]
                state = failure[state]
                arc = find(state * width + word)
            score += weights[arc]
            state = targets[arc]
        return score


def score(docs: DataFrame, learn_from: Column, order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows where ``learn_from`` is true.

    Words are separated by ASCII white space, A-Z in lower case, and each text has one end token after its
    words; a null text is an empty one. Returns doc_id, learned (whether the row was learned from),
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (add-one estimate of each token by
    itself) and score. Reads doc_id and text and what ``learn_from`` reads; repeated rows are scored and counted one by one. Without
    training rows both scores give each token the chance of one. An empty table gives an empty result. A text is never
    split, so a task's memory must hold the n-grams of the longest one.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn_from, F.lit(False)).alias("learned"))
    blocks = stored(rows.mapInArrow(partial(to_blocks, block_bytes=block_bytes),
                                    "ids array<bigint>, learned array<boolean>, lengths array<bigint>, vocabulary binary, words binary")
                    .withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    n_grams = order * (blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0)
    bits, slice_bits = min(63, n_grams.bit_length() + SPARE_BITS), (n_grams // SLICE_GRAMS).bit_length()
    counts = stored(count_everywhere(blocks, order, bits, slice_bits), "counts")
    distinct, tokens = counts.filter("not longer").agg(
        F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()

    total = tokens + distinct + 1

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            block = Block.read(row)
            seen = block.look_up(order, bits, *([unpack(part["counts"], np.int64) for part in row["parts"] if part["longer"] == longer]
                                                for longer in (False, True)))
            ends = np.cumsum(block.lengths)
            begins, scores, first = ends - block.lengths, [], 0
            while first < len(ends):
                last = max(first + 1, int(np.searchsorted(ends, begins[first] + RUN_WORDS)))
                run = slice(begins[first], ends[last - 1])
                automaton = Automaton(block.words[run], block.places[run], seen[:, run], len(block.vocabulary), total)
                scores += [automaton.read(block.words[a:b].tolist()) for a, b in zip(begins[first:last], ends[first:last])]
                first = last
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block.ids, pa.int64()), "learned": block.learned, "n_tokens": block.lengths,
                "n_known": np.add.reduceat((seen[0] > 0).astype(np.int64), begins), "train_tokens": np.full(len(begins), tokens),
                "base_score": np.add.reduceat(np.log10((seen[0] + 1) / total), begins), "score": scores})

    parts = counts.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("longer", "slice", "counts"))).alias("parts"))
    return blocks.join(parts, "block").mapInArrow(
        walk, "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
