"""Pack documents into training sequences of a fixed token capacity, planned on the histogram of lengths.

Best-fit packing puts each piece, longest first, into the fullest sequence that still has room.
How full sequences get depends only on how many pieces there are of each length, so the plan is
made over these counts: at most ``capacity`` numbers, whatever the size of the corpus. The plan
says which sequences the first, second, ... piece of a length goes to, and the pieces take their
slots by joining on length and rank within length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from base64 import b64decode
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclens.llm.common import running_total, stored

CAPACITY = 1024
END_ID = 2

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLAN = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, each bigint, first_offset bigint"

LATIN = re.compile(r"[\t\n\r -~\xA1-\u024F]*")

# How byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextIds:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    Texts in Latin letters go through a faster encoder if the vocabulary also lies beside the
    tokenizer as a .tiktoken file of ranks; it gives the same ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.fast = rank_encoder(os.path.splitext(path)[0] + ".tiktoken")

    def encode(self, text: str) -> bytes:
        if self.fast and LATIN.fullmatch(text) and not any(s in text for s in self.special):
            ids = self.fast(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def rank_encoder(path: str) -> Callable[[str], list[int]] | None:
    """Encoder over a file of base64 tokens and their ranks, or None if there is no such file."""
    if not os.path.exists(path):
        return None
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def cut_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID,
                  with_ids: bool = False) -> DataFrame:
    """Tokenize documents and cut the long ones into pieces.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor can open; by
    default byte_bpe_50k.json in the folder that TOKENIZER_DIR names there. Each document's ids end
    with ``end_id``. Only a document of more than ``capacity`` ids is cut; its first piece takes the
    remainder, all others are full. A null text is an empty one and gives the end id alone. Returns
    doc_id, piece, start (ids of the document before the piece), length, ids_crc32 (checksum of the
    ids as little-endian unsigned 32-bit numbers) and, if ``with_ids``, the ids themselves as binary
    in the same form.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextIds(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    part = ids[4 * a:4 * b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part), *([part] if with_ids else [])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names) if rows else (
                pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names))

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *([pa.binary()] if with_ids else [])]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + (", ids binary" if with_ids else ""))


def plan_best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Sequences with equal contents form one run of consecutive numbers, so a whole run is filled at
    once. Each row of the plan says: pieces of ``length`` with ranks from ``first_rank`` up to
    ``end_rank`` go to sequences from ``first_sequence`` on, ``each`` to a sequence, the first of them
    at ``first_offset``. The number of rows depends on the capacity, not on the counts.
    """
    plan = []
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free room: first sequence, number of sequences
    new = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        room = length
        while left:
            while room <= capacity and not runs[room]:
                room += 1
            if room > capacity:
                each = capacity // length
                first, number, free = new, -(-left // each), capacity
                new += number
            else:
                first, number = runs[room].pop()
                each, free = room // length, room
            full, rest = min(number, left // each), 0
            if full:
                plan.append((length, rank, rank + full * each, first, each, capacity - free))
                runs[free - each * length].append((first, full))
                rank, left = rank + full * each, left - full * each
            if full < number and left:
                rest = left
                plan.append((length, rank, rank + rest, first + full, rest, capacity - free))
                runs[free - rest * length].append((first + full, 1))
                rank, left = rank + rest, 0
            if full + bool(rest) < number:
                runs[free].append((first + full + bool(rest), number - full - bool(rest)))
    return plan


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its sequence_id and its offset there; the pieces of a sequence leave no gap.

    ``pieces`` is a stored table with doc_id, piece and length. Lengths run from 1 to ``capacity``.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(plan_best_fit(counts, capacity), PLAN)
    ranked = running_total(pieces, ["length"], ["doc_id", "piece"], F.lit(1), "_rank")
    nth = F.col("_rank") - F.col("first_rank")
    slots = F.broadcast(plan.withColumnRenamed("length", "_length"))
    return (ranked.join(slots, (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank"))
                        & (F.col("_rank") < F.col("end_rank")))
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("each")))
            .withColumn("offset", F.col("first_offset") + nth % F.col("each") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID,
         with_ids: bool = False) -> DataFrame:
    """Cut and pack whole documents into as few sequences as best-fit decreasing finds.

    Reads doc_id and text and ignores other columns; see :func:`cut_documents` for the pieces and
    :func:`place` for their places. Rows that repeat a doc_id are packed each for itself. An empty
    table gives an empty result.
    """
    return place(stored(cut_documents(docs, tokenizer, capacity, end_id, with_ids), "pieces"), capacity)
