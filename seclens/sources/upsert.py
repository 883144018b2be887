"""Keyed upsert of delivered events into a stored table.

The stored table is partitioned by a hash of the key, so an event always lies in the same bucket, whatever its deliveries say.
A merge first finds the batch's changes: per key the row with the latest ``received_at``, unless the table has one as late. Of the table
it needs only keys and times for that. It then rewrites the buckets of these changes, without the rows that they replace. The changes are
staged first, and Spark puts rewritten buckets in place only once all are written, so a merge never reads what it has overwritten.
The choice depends only on the rows, not on their order: re-applying a batch changes nothing and batch boundaries do not matter, so a
batch interrupted half-way is repaired by running it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seclens.runtime import join_lookup
from seclens.sources.storage import _fs, exists

PARTITION = "key_bucket"
BUCKETS = 64
# Files of a bucket, on average, from which a merge joins them into few again.
BUCKET_FILES = 8


def _changes(batch: DataFrame, stored: DataFrame | None, key: str, order: str, buckets: int) -> DataFrame:
    """The latest row of each key in ``batch`` that ``stored`` lacks or has an earlier one for; ``_replaces`` tells which.

    Rows are shuffled once, by bucket, which serves both the choice and the files.
    """
    rows = batch.select(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(PARTITION), F.col(key).alias("_key"),
                        F.col(order).alias("_order"), F.struct(*batch.columns).alias("_row"), F.lit(None).cast(batch.schema[order].dataType).alias("_stored"))
    if stored is not None:
        rows = rows.unionByName(stored.select(PARTITION, F.col(key).alias("_key"), F.col(order).alias("_stored")), allowMissingColumns=True)
    latest = rows.repartition(PARTITION).groupBy(PARTITION, "_key").agg(F.max_by("_row", "_order").alias("_row"), F.max("_stored").alias("_stored"))
    return (latest.where(F.col("_row").isNotNull() & (F.col("_stored").isNull() | (F.col(f"_row.{order}") > F.col("_stored"))))
            .select("_row.*", PARTITION, F.col("_stored").isNotNull().alias("_replaces")))


def merge_batch(table_path: str, batch: DataFrame, key: str = "event_id", order: str = "received_at", buckets: int = BUCKETS) -> None:
    """Merge ``batch`` into the keyed table at ``table_path`` (created if missing).

    ``buckets`` must be the same for all batches of a table; choose it so that a bucket is a small part of the table and still
    fills a few files.
    """
    spark = batch.sparkSession
    stored = read_table(spark, table_path, batch.schema, keep_partition=True) if exists(spark, table_path) else None
    changes = _changes(batch, stored, key, order, buckets)
    if stored is None:
        _write_buckets(changes.drop("_replaces"), table_path)
        return
    staging = f"{table_path}/_staging-{uuid.uuid4().hex}"
    changes.write.mode("errorifexists").option("compression", "zstd").parquet(staging)
    staged = spark.read.schema(changes.schema).parquet(staging)
    touched = [r[0] for r in staged.select(PARTITION).distinct().collect()]
    if touched:
        replaced = staged.where("_replaces").select(F.col(key).alias("_key"))
        old = stored.where(F.col(PARTITION).isin(touched))
        rows = join_lookup(old, replaced, lambda o, r: o[key].eqNullSafe(r["_key"]), "left_anti").unionByName(staged.drop("_replaces"))
        crowded = len(stored.inputFiles()) > BUCKET_FILES * buckets
        _write_buckets(rows.hint("rebalance", PARTITION) if crowded else rows, table_path)
        replaced.unpersist()
    fs, path = _fs(spark, staging)
    fs.delete(path, True)


def _write_buckets(rows: DataFrame, table_path: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(PARTITION).parquet(table_path))


def read_table(spark: SparkSession, table_path: str, schema=None, keep_partition: bool = False) -> DataFrame:
    """The keyed table's rows, without the partition column unless ``keep_partition``. ``schema`` (the batch
    schema) keeps column types exactly as delivered."""
    reader = spark.read
    if schema is not None:
        fields = [f for f in schema.fields if f.name != PARTITION] + [T.StructField(PARTITION, T.IntegerType())]
        reader = reader.schema(T.StructType(fields))
    rows = reader.parquet(table_path)
    return rows if keep_partition else rows.drop(PARTITION)
