"""Shared helpers of the corpus operators: stored intermediates, running totals, hot-bucket tiles and components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclens.runtime import fresh_path

# Sub-groups that a running total deals each group over. Fixed, so that results do not depend on the cluster.
RUNNING_BLOCKS = 1024

# Largest side, in bytes of its rows, that is sent to every executor.
BROADCAST_BYTES = 32_000_000

# ASCII white space: what separates words everywhere in this package.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and go on from the stored copy.

    The result no longer depends on shuffle files or cached blocks, so a lost executor
    costs at most the tasks that read the table.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key() -> Column:
    """The doc_id, or where it is null a number from 2^62 on that the text gives, so that such documents come after the others."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62)))


def maybe_broadcast(df: DataFrame, row_bytes: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if its rows, at ``row_bytes`` each, stay under the bound.

    Beyond the bound the table is returned as it is and Spark plans a shuffle join, which
    adaptive execution splits where a key is skewed.
    """
    return F.broadcast(df) if df.count() * row_bytes <= max_bytes else df


def running_total(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: Column, name: str,
                  blocks: int = RUNNING_BLOCKS) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by a hash block of the ``order`` columns, then by these columns: an
    order that looks shuffled and is the same on every run. Each group is summed block by
    block, so no task holds more than one block of a group, however large the group is.
    ``groups`` must not be null.
    """
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int")).withColumn("_value", value)
    sums = dealt.groupBy(*groups, "_block").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(*groups, "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inside = (Window.partitionBy(*groups, "_block").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.join(bases, [*groups, "_block"])
            .withColumn(name, F.col("_base") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .drop("_block", "_value", "_base"))


def tiled(rows: DataFrame, keys: Sequence[str], node: str, tile_rows: int) -> DataFrame:
    """Split large buckets into pairs of parts, so that every pair of rows still meets in one bounded task group.

    Adds ``tile`` (number of the pair of parts) and ``side`` (the row's part). A bucket of up
    to ``tile_rows`` rows is one tile. A larger one is dealt into parts by a hash of
    ``node``, and each row goes to the tiles that pair its part with every part.
    Rows with equal ``side`` need comparing only in the tile that pairs the part with itself;
    there ``own`` is true.
    """
    parts = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > tile_rows)
             .select(*keys, F.ceil(F.col("_n") / tile_rows).cast("int").alias("_parts")))
    dealt = (rows.join(parts, list(keys), "left")
             .withColumn("_parts", F.coalesce("_parts", F.lit(1)))
             .withColumn("side", F.pmod(F.xxhash64(node, F.lit(7)), F.col("_parts")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))))
    low, high = F.least("side", "_other"), F.greatest("side", "_other")
    return (dealt.withColumn("tile", low.cast("long") * F.col("_parts") + high)
            .withColumn("own", F.col("side") == F.col("_other")).drop("_parts", "_other"))


def components(edges: DataFrame, salts: int = 8) -> DataFrame:
    """Smallest node reachable from each node of the undirected ``edges`` (columns a, b).

    Returns (node, component) for every node that an edge names, by alternating large-star
    and small-star steps: each links a node's neighbours to its smallest neighbour until only
    stars remain. Edges stay distributed and each step's result is stored. A node with very
    many neighbours is spread over ``salts`` join keys.
    """
    stars = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "edges")
    before = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        stars = stored(_small_star(_large_star(stars, salts), salts).distinct(), "edges")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _with_least(links: DataFrame, salts: int) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m")).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return links.withColumn("salt", F.pmod(F.hash("v"), F.lit(salts))).join(least, ["u", "salt"])


def _large_star(edges: DataFrame, salts: int) -> DataFrame:
    both = edges.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                          F.struct(F.col("b").alias("u"), F.col("a").alias("v"))))
                        .alias("e")).select("e.*")
    linked = _with_least(both, salts).filter("v > u")
    return linked.select(F.col("v").alias("a"), F.least("m", "u").alias("b"))


def _small_star(edges: DataFrame, salts: int) -> DataFrame:
    linked = _with_least(edges.select(F.col("a").alias("u"), F.col("b").alias("v")), salts)
    moved = F.array(F.struct(F.col("v").alias("a"), F.col("m").alias("b")),
                    F.struct(F.col("u").alias("a"), F.col("m").alias("b")))
    return linked.select(F.explode(moved).alias("e")).select("e.*").filter("a <> b")
