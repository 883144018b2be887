"""Remove lines that repeat earlier lines of the corpus, exactly or with one character changed.

Near repeats are found by a deletion-neighbourhood join: two lines are within one edit of each
other exactly if deleting one character from one or both of them gives the same string. So each
line emits its deletion variants as hashed keys, equal variants meet, and the edit distance of
each line to the earliest one it meets is verified. Since all lines that meet with the same
character deleted differ only in that character, the earliest of them decides for all, and no
pairs are formed within a group.

Two steps keep the number of variants down without losing a pair. Equal lines are counted first
and only the earliest goes on. And a single edit leaves the first or the second half of a line
as it was, so only lines that share half of themselves with another line of about their length emit
variants.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclens.llm.common import maybe_broadcast, stored

# Shortest lines, in UTF-8 bytes, that may repeat others with one character changed. Bytes say more about how much a line
# tells than characters do: a Chinese sentence has few characters.
MIN_BYTES = 20
# Halves of long lines are cut at multiples of this many characters.
HALF_STEP = 8

PLACE = ["doc_id", "digest", "line_no"]


def line_table(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, trimmed, with its place and hash."""
    split = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return (split.withColumn("line", F.btrim("line", F.lit(" \t\r")))
            .filter("line <> ''").withColumn("id", F.xxhash64("line")))


def half_keys(line: Column) -> Column:
    """Hashes of the line's first and second half, with its length, as lines one character shorter and longer cut them too."""
    size = F.char_length(line)

    def half(least: Column) -> Column:
        return F.when(least < 2 * HALF_STEP, F.floor(least / 2)).otherwise(F.floor(least / (2 * HALF_STEP)) * HALF_STEP).cast("int")

    return F.array(*[F.xxhash64(F.lit(side), least, part(line, half(least)))
                     for least in (size - 1, size) for side, part in ((0, F.left), (1, F.right))])


def deletion_variants(lines: DataFrame) -> DataFrame:
    """Each line's variants with one character deleted, and the line itself where a longer one may match it.

    Reads id, doc_id, line_no and line, and returns key, position (of the deleted character, -1 for the whole line) and
    the line's place. A line is cut into about as many blocks as a block has characters. What lies before and
    after a block is hashed once for all deletions in it, so that the work for a long line grows far less
    than with the square of its length.
    """
    sized = lines.withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "size", F.char_length("line") + F.col("longer"))
    step = F.ceil(F.sqrt("size")).cast("int")
    blocks = (sized.withColumn("step", step)
              .withColumn("begin", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.col("step"))))
              .withColumn("kept", F.least("step", F.col("size") - F.col("begin")) - F.col("longer"))
              .withColumn("block", F.substring("line", F.col("begin") + 1, F.col("kept")))
              .withColumn("around", F.xxhash64("size", "begin", F.left("line", F.col("begin")),
                                               F.substring("line", F.col("begin") + F.col("kept") + 1, F.col("size")))))
    places = F.when(F.col("longer") == 1, F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("kept") - 1))
    each = blocks.select("id", "doc_id", "line_no", "begin", "block", "around", F.explode(places).alias("at"))
    rest = F.when(F.col("at") < 0, F.col("block")).otherwise(
        F.concat(F.left("block", F.col("at")), F.substring("block", F.col("at") + 2, F.length("block"))))
    return each.select(F.xxhash64("around", rest).alias("key"),
                       F.when(F.col("at") < 0, -1).otherwise(F.col("begin") + F.col("at")).alias("position"),
                       F.struct("doc_id", "line_no", "id").alias("place"))


def near_repeats(lines: DataFrame) -> DataFrame:
    """id of each line that is within one edit of an earlier one. ``lines`` has every line once, with its first place."""
    equal, alike = Window.partitionBy("key"), Window.partitionBy("key", "position")
    # Dealt by key and sorted by position within it first, one shuffle and one sort serve both windows.
    variants = (deletion_variants(lines).repartition("key").withColumn("alike", F.min("place").over(alike))
                .withColumns({"any": F.min("alike").over(equal),
                              "whole": F.min(F.when(F.col("position") < 0, F.col("alike"))).over(equal)}))
    earliest = F.when(F.col("position") < 0, F.col("any")).otherwise(F.least("whole", "alike"))
    met = (variants.withColumn("earliest", earliest).filter("earliest < place")
           .select(F.col("place.id").alias("id"), F.col("earliest.id").alias("earlier")).distinct())
    texts = lines.select("id", "line")
    both = (met.join(texts, "id").withColumnRenamed("line", "later_line")
            .join(texts.select(F.col("id").alias("earlier"), "line"), "earlier"))
    return both.filter(F.levenshtein("later_line", "line", 1).between(0, 1)).select("id").distinct()


def repeated_lines(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Places (doc_id, digest of the text, line_no from 0) of all lines that repeat an earlier line."""
    lines = line_table(docs)
    halves = F.when(F.octet_length("line") >= min_bytes, half_keys(F.col("line")))
    place = F.struct(*PLACE)
    first = stored(lines.groupBy("id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"),
                                           F.min(halves).alias("halves")), "lines")

    halves = first.select("id", F.explode("halves").alias("half"))
    shared = stored(halves.groupBy("half").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                    .filter("least <> most").select("half"), "shared-halves")
    candidates = stored(halves.join(maybe_broadcast(shared, 16), "half", "left_semi").select("id").distinct()
                        .join(first, "id").select("id", "first.*"), "half-sharing-lines")
    texts = stored(lines.join(maybe_broadcast(candidates, 48), ["id", *PLACE], "left_semi"), "half-sharing-texts")
    near = stored(near_repeats(texts), "near-repeated-lines")

    marked = (first.join(near.withColumn("near", F.lit(True)), "id", "left").filter("near or times > 1")
              .select("id", "first", F.coalesce("near", F.lit(False)).alias("near")))
    marked = stored(marked, "repeated-lines")
    return (lines.select("id", place.alias("place")).join(maybe_broadcast(marked, 64), "id")
            .filter("near or place <> first").select("place.*"))


def drop_repeated_lines(docs: DataFrame, min_bytes: int = MIN_BYTES, count_as: str | None = "removed_lines") -> DataFrame:
    """The documents without lines that repeat an earlier line of the corpus, and their number as ``count_as``, if given.

    Earlier means a smaller doc_id, or further up in the same document. Lines are compared
    trimmed; a line repeats another if they differ by one inserted, deleted or replaced character at most.
    Lines of fewer than ``min_bytes`` bytes go only if they repeat one exactly, since one character may be all that
    tells short lines apart; blank lines always stay. The lines left keep their order and wording; a text
    that loses every line becomes empty, and a null text stays null. All columns of ``docs`` stay, but one
    named like the count is replaced. Rows that are equal in doc_id and text are treated alike.
    """
    removed = stored(repeated_lines(docs, min_bytes).groupBy("doc_id", "digest")
                     .agg(F.collect_set("line_no").alias("gone")), "removed-lines")
    lines_gone = removed.agg(F.coalesce(F.sum(F.size("gone")), F.lit(0))).first()[0]
    rows = max(removed.count(), 1)
    small = maybe_broadcast(removed, 48 + 4 * lines_gone // rows)
    whole = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.struct("*").alias("doc"))

    def rest(text: Column) -> Column:
        # The array of one binds the lines once for all steps inside.
        both = F.array(F.struct(F.split(text, "\n").alias("lines"), F.col("gone").alias("gone")))
        return F.transform(both, lambda b: F.array_join(F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(b["lines"]) - 1), b["gone"]),
            lambda i: F.get(b["lines"], i)), "\n"))[0]

    untouched = F.col("gone").isNull()
    text = F.when(untouched, F.col("doc.text")).otherwise(rest(F.col("doc.text")))
    count = F.when(untouched, 0).otherwise(F.size("gone"))
    doc = F.col("doc").withField("text", text)
    return (whole.join(small, ["doc_id", "digest"], "left")
            .select((doc.withField(count_as, count) if count_as else doc).alias("doc")).select("doc.*"))
