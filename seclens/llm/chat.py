"""Format conversations for supervised fine-tuning by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only its
text is trained on. Turns are marked by control strings. Where a text itself holds something
that looks like the beginning of one, a backslash is put inside, so that no text can end its turn
or begin another; reading back takes one backslash out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
TRAINED_ROLE = "assistant"
# Characters of examples that leave a task in one batch.
BATCH_CHARS = 4_000_000

EXAMPLES = "conv_id bigint, example int, text string, loss_start bigint, loss_end bigint"
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def head(role: str) -> str:
    """What stands before a turn's text. A line break in a role is written as a control string of its own."""
    return START + escape(role).replace("\n", BREAK) + "\n"


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of an example."""
    turns = [turn.removesuffix(END).split("\n", 1) for turn in text.split(START)[1:]]
    return [(unescape(role.replace(BREAK, "\n")), unescape(said)) for role, said in turns]


def format_conversations(turns: DataFrame) -> DataFrame:
    """One example for every assistant turn: conv_id, example (from 0), text, loss_start and loss_end.

    The loss mask covers the characters from loss_start up to loss_end, the reply as it stands in the text.
    If a conversation ends with other turns, a last example holds it whole and trains on nothing, so
    no turn is lost. Turns are ordered by ``turn``, null first, then by role and text; repeated rows are repeated
    turns. A null text or role is an empty one, and rows without a conv_id form one conversation. Examples of a
    conversation follow each other in one partition. Reads conv_id, turn, role and text and ignores other columns.
    An example holds all turns before its reply, so a conversation must fit a task's memory, as its last example does.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        said = ((conv, role or "", text or "") for b in batches for conv, role, text in zip(*(c.to_pylist() for c in b.columns)))
        for conv, parts in groupby(said, key=lambda x: x[0]):
            text, example, open_end = "", 0, False
            for _, role, reply in parts:
                text += head(role)
                begin = len(text)
                text += escape(reply)
                end, open_end = len(text), role != TRAINED_ROLE
                text += END
                if not open_end:
                    rows.append((conv, example, text, begin, end))
                    example, held = example + 1, held + len(text)
                if held >= BATCH_CHARS:
                    yield batch_of(rows)
                    rows, held = [], 0
            if open_end:
                rows.append((conv, example, text, 0, 0))
                held += len(text)
        yield batch_of(rows)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return ordered.select(F.col("conv_id").cast("long"), "role", "text").mapInArrow(expand, EXAMPLES)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["conv_id", "example", "text", "loss_start", "loss_end"])


def digest_examples(examples: DataFrame) -> DataFrame:
    """Read the examples back and give each conversation's digests, to compare them with the source.

    Turns are read from a conversation's last example, which holds them all. turns_sha256 is over role, line
    break, text and line break of each turn; loss_chars and loss_sha256 are over the text under all its loss masks
    in order, unescaped; formatted_chars counts the characters of all its examples. ``examples`` comes straight from
    :func:`format_conversations`.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        rows = (row for b in batches for row in zip(*(c if c.type == pa.string() else c.to_pylist() for c in b.columns)))
        for conv, examples in groupby(rows, key=lambda x: x[0]):
            loss, loss_chars, chars, text = sha256(), 0, 0, ""
            for _, _, text, begin, end in examples:
                text = text.as_py()
                trained = unescape(text[begin:end])
                loss.update(trained.encode("utf-8", "surrogatepass"))
                loss_chars, chars = loss_chars + len(trained), chars + len(text)
            turns = read_turns(text)
            whole = sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode("utf-8", "surrogatepass"))
            found.append((conv, len(turns), whole.hexdigest(), loss_chars, loss.hexdigest(), chars))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*found)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return examples.mapInArrow(read, DIGESTS)
