"""Word counts of a corpus, taken task by task before they are shuffled."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Different words that a task holds before it passes its counts on.
HELD_WORDS = 400_000


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A-Z in lower case; bytes split and lower-case by ASCII rules alone."""
    return (text or b"").lower().split()


def count_words(docs: DataFrame, group: str, end: bool = False) -> DataFrame:
    """How often each word occurs in each ``group`` (a string column): group, word (UTF-8 bytes), n.

    With ``end``, every text also counts as one empty word, its end.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for name, found in counts.items():
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found, pa.binary()),
                                                  pa.array(found.values(), pa.int64())], ["group", "word", "n"])
            counts.clear()

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                found = counts[name]
                found.update(words_of(text.as_py()))
                if end:
                    found[b""] += 1
                if len(found) > HELD_WORDS:
                    yield from rows()
        yield from rows()

    return (docs.select(group, "text").mapInArrow(count, "group string, word binary, n bigint")
            .groupBy("group", "word").agg(F.sum("n").alias("n")))
