"""Mix sources to target weights by a low-discrepancy schedule of equal-token blocks.

Each source's documents are shuffled and laid end to end, and the row of words is cut into
blocks of equal length. A schedule of slots decides which source comes next: slot i falls on
the i-th point of the golden-ratio sequence, and the sources share the unit interval in
proportion to their targets. The r-th slot of a source takes its r-th block, beginning anew
when the blocks run out. Golden-ratio points fill any interval evenly, so every stretch of the
schedule keeps the weights, and no source strays from its target by more than a few blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclens.llm.common import WORD, document_key, running_total, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 65_536
MIN_BLOCKS = 1_000
GOLDEN = 0.6180339887498949
CELLS = 4_096


def word_count(text: Column) -> Column:
    """Words of a text as separated by ASCII white space; null holds none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has source and source_size. Sources in code-point order, null last, get the
    ``weights`` in turn and split ``share`` times all words by weight. A target stops at
    ``max_repeats`` times its source's size, and the excess is split again among the others.
    This is solved in one pass: sources are sorted by the level at which they fill up, and the
    common level is what the unfilled ones share. Works on one row per source. Adds source_no
    (from 1) and target.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("source_no", F.row_number().over(in_order))
              .withColumn("_weight", F.element_at(cycle, ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
              .withColumn("_cap", F.col("source_size") * float(max_repeats))
              .withColumn("_full_at", F.col("_cap") / F.col("_weight")))
    by_level = Window.orderBy("_full_at", "source_no")
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    levels = ranked.withColumn("_level", level)
    # The first source that the level does not fill sets the level for all after it.
    common = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "source_no", "_level"))).over(
        Window.partitionBy())
    return (levels.withColumn("_common", common["_level"])
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_common") * F.col("_weight"), F.col("_cap"))))
            .drop("_weight", "_cap", "_full_at", "_level", "_common"))


def schedule(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Slots of the mix: slot, source_no, and the block that the slot takes.

    ``sources`` has source_no, target, block_words and blocks, one row per source. Slots are
    matched to sources through a grid over the unit interval, so a source with a large share is
    spread over many join keys.
    """
    wanted = sources.filter("target > 0 and blocks > 0").withColumn("_slots", F.col("target") / F.col("block_words"))
    upto = Window.orderBy("source_no")
    placed = (wanted.withColumn("_all", F.sum("_slots").over(Window.partitionBy()))
              .withColumn("_to", F.sum("_slots").over(upto) / F.col("_all"))
              .withColumn("_from", F.lag("_to", 1, 0.0).over(upto)))
    cells = placed.withColumn("_cell", F.explode(F.sequence(
        F.floor(F.col("_from") * CELLS), F.least(F.floor(F.col("_to") * CELLS), F.lit(CELLS - 1)))))
    count = placed.agg(F.coalesce(F.ceil(F.max("_all")), F.lit(0))).first()[0]
    point = (F.col("id") + 0.5) * GOLDEN
    slots = (sources.sparkSession.range(count).withColumn("_point", point - F.floor(point))
             .withColumn("_cell", F.floor(F.col("_point") * CELLS)).withColumnRenamed("id", "slot"))
    dealt = (slots.join(cells, "_cell").filter("_point >= _from and _point < _to")
             .select("slot", "source_no", "blocks"))
    ranked = running_total(dealt, ["source_no"], ["slot"], F.lit(1), "_rank")
    return (ranked.filter(F.col("_rank") < F.col("blocks") * max_repeats)
            .select("slot", "source_no", (F.col("_rank") % F.col("blocks")).alias("block")))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS, min_blocks: int = MIN_BLOCKS) -> DataFrame:
    """How many words the mix takes of each document.

    Reads doc_id, text and source; other columns are ignored. Returns doc_id, size,
    source_size, target and taken, one row per input row. ``taken`` counts repeats and is at most
    ``max_repeats`` times the size; a document on the edge of the last block may be taken in part.
    Texts that are null or hold no word have size 0 and are never taken. Null is a source of its
    own. Rows that repeat a doc_id share its taken words evenly. An empty table gives an empty result.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    length = F.greatest(F.least(F.lit(block_words), F.ceil(F.col("source_size") / min_blocks)), F.lit(1))
    sources = stored(source_targets(per_source, weights, share, max_repeats)
                     .withColumn("block_words", length)
                     .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_words"))), "sources")
    uses = schedule(sources, max_repeats).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("_uses"))

    known = sources.select(F.coalesce("source", F.lit("")).alias("_key"), F.col("source").isNull().alias("_none"),
                           "source_no", "source_size", "target", "block_words")
    numbered = sized.withColumn("_key", F.coalesce("source", F.lit(""))).withColumn(
        "_none", F.col("source").isNull()).join(known, ["_key", "_none"]).drop("_key", "_none", "source")
    ids = numbered.groupBy("doc_id", "source_no", "source_size", "target", "block_words", "size").agg(
        F.count(F.lit(1)).alias("_copies"))
    laid = running_total(ids, ["source_no"], ["doc_id", "size"], F.col("size") * F.col("_copies"), "_start")
    laid = laid.withColumn("_end", F.col("_start") + F.col("size") * F.col("_copies"))
    first = F.floor(F.col("_start") / F.col("block_words"))
    last = F.greatest(F.floor((F.col("_end") - 1) / F.col("block_words")), first)
    parts = laid.withColumn("block", F.explode(F.sequence(first, last)))
    inside = (F.least("_end", (F.col("block") + 1) * F.col("block_words"))
              - F.greatest("_start", F.col("block") * F.col("block_words")))
    taken = (parts.withColumn("_part", inside).join(uses, ["source_no", "block"], "left")
             .groupBy("doc_id", "source_no", "source_size", "target", "size", "_copies")
             .agg(F.sum(F.col("_part") * F.coalesce("_uses", F.lit(0))).alias("_taken")))
    return (taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
            .select("doc_id", "size", "source_size", "target",
                    F.expr("_taken div _copies + if(_copy <= _taken % _copies, 1, 0)").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes it, rounded to whole documents.

    Keeps the columns of ``docs``; options are those of :func:`mix`. Documents without a doc_id are told apart by their texts.
    """
    times = (mix(docs.withColumn("doc_id", document_key()), **options).groupBy("doc_id").agg(
        F.max(F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size")).cast("int")).otherwise(0)).alias("times"))
        .filter("times > 0"))
    whole = docs.select(document_key().alias("doc_id"), F.struct("*").alias("doc")).join(times, "doc_id")
    return whole.withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*")
