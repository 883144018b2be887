"""Near-duplicate vectors by Euclidean p-stable hashing and an exact cosine check.

Normalised vectors with a high cosine are close in Euclidean distance, so their projections on a
random direction mostly fall into the same interval. Several such intervals together are a table's
bucket, and several tables catch the pairs that one table parts. Every pair that meets is then
compared by its exact cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from seclens.llm.common import components, stored, tiled
from seclens.llm.simhash import merge, whole_buckets

MIN_COSINE = 0.98
RECALL = 0.999
WIDTH = 5.0
SEED = 11
TILE_ROWS = 4_096
# Vectors read into a task at once, and rows of a bucket that are compared with the bucket at once.
VECTORS_AT_ONCE = 16_384
ROWS_AT_ONCE = 512


def same_interval(ratio: float) -> float:
    """Chance that two points fall into one interval that is ``ratio`` times as wide as they are apart."""
    tail = 0.5 * math.erfc(ratio / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio * ratio / 2))


def hash_plan(vectors: int, min_cosine: float, recall: float, width: float = WIDTH) -> tuple[int, int]:
    """Projections for each table and number of tables.

    Unrelated vectors (a right angle apart) should share a bucket with a few dozen others at most, and a
    pair just at ``min_cosine`` should meet in some table with chance ``recall``; closer pairs meet more often.
    """
    near, far = same_interval(width), same_interval(width * math.sqrt(1 - min_cosine))
    projections = max(4, math.ceil(math.log(max(vectors, 1) / 32) / -math.log(far))) if vectors > 32 else 4
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - near ** projections))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column with equal lengths as a matrix in double precision, scaled to length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL,
                 tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links and group of every vector: vec_id, n_links, component_id, kept.

    Two vectors are linked if their labels are equal and their cosine is at least ``min_cosine``. n_links counts
    the vectors linked directly, component_id is the smallest vec_id that links reach, and kept marks that vector.
    A null label, a null or zero vector, and one with a null or non-finite component link with nothing; so do vectors
    of different lengths. Equal vectors are compared once and counted as often as they occur. A pair that meets in
    several tables counts in the first. Reads vec_id, embedding and label; an empty table gives an empty result.
    """
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
              & F.exists("embedding", lambda x: x != 0))
    marked = vectors.select("vec_id", "embedding", "label").withColumn("_usable", usable)
    classes = stored(marked.filter("_usable").groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
                     .withColumn("dims", F.size("embedding")), "vector-classes")
    projections, tables = hash_plan(classes.count(), min_cosine, recall)
    interval = WIDTH * math.sqrt(2 - 2 * min_cosine)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for size in np.unique(dims):
                part = batch.filter(pa.array(dims == size))
                draw = np.random.default_rng([SEED, int(size)])
                directions = draw.standard_normal((int(size), tables * projections))
                cells = np.floor(matrix(part.column("embedding")) @ directions / interval + draw.random(tables * projections))
                mixed = draw.integers(1, 1 << 62, projections, dtype=np.int64) | 1
                with np.errstate(over="ignore"):
                    codes = (cells.astype(np.int64).reshape(-1, tables, projections) * mixed).sum(axis=2)
                codes = pa.FixedSizeListArray.from_arrays(pa.array(codes.reshape(-1)), tables).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, codes], [*part.schema.names, "codes"])

    schema = classes.select("label", "embedding", "node", "copies", "dims").schema.add("codes", ArrayType(LongType()))
    coded = classes.mapInArrow(hashed, schema)
    rows = coded.select("label", "dims", F.posexplode("codes").alias("number", "code"), "node", "copies", "codes", "embedding")
    keys = ["label", "dims", "number", "code"]
    dealt = tiled(rows, keys, "node", tile_rows).select(*keys, "tile", "side", "own", "node", "copies", "codes", "embedding")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, buckets in whole_buckets(batches, 5, VECTORS_AT_ONCE):
            node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
            side, own, number = (table.column(c).to_numpy() for c in ("side", "own", "number"))
            codes = table.column("codes").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
            labels, counts = np.arange(len(node)), np.zeros(len(node), np.int64)
            begins = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
            for begin, end in zip(begins, np.r_[begins[1:], len(node)]):
                if end - begin < 2:
                    continue
                units = matrix(table.column("embedding").slice(begin, end - begin))
                for at in range(0, end - begin, ROWS_AT_ONCE):
                    a, b = np.nonzero(units[at:at + ROWS_AT_ONCE] @ units.T >= min_cosine)
                    a, b = a + at + begin, b + begin
                    fit = (a != b) & ((side[a] != side[b]) | own[a])
                    a, b = a[fit], b[fit]
                    t = number[begin]
                    if t:
                        fresh = ~(codes[a, :t] == codes[b, :t]).any(axis=1)
                        a, b = a[fresh], b[fresh]
                    np.add.at(counts, a, copies[b])
                    labels = merge(labels, a, b)
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[found]), pa.array(node[labels[found]]), pa.array(counts[found])], ["a", "b", "links"])

    sorted_keys = [*keys, "tile"]
    links = stored(dealt.repartition(*sorted_keys).sortWithinPartitions(*sorted_keys)
                   .mapInArrow(compare, "a bigint, b bigint, links bigint"), "vector-links")
    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("_links"))
    groups = (classes.join(components(links), "node", "left").join(counted, "node", "left")
              .select("label", "embedding", F.coalesce("component", "node").alias("_component"),
                      (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("_links")))
    known = marked.filter("_usable").join(stored(groups, "vector-groups"), ["label", "embedding"])
    alone = marked.filter("not coalesce(_usable, false)").withColumns(
        {"_component": F.col("vec_id"), "_links": F.lit(0).cast("long")})
    return (known.select("vec_id", "_links", "_component").unionByName(alone.select("vec_id", "_links", "_component"))
            .select("vec_id", F.col("_links").alias("n_links"), F.col("_component").alias("component_id"),
                    (F.col("vec_id") == F.col("_component")).alias("kept")))
