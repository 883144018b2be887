"""Session-level helpers: shared working folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension table (in rows) that is shipped to every executor as a broadcast.
# Above it, lookup joins fall back to a salted shuffle join (see join_lookup).
BROADCAST_MAX_ROWS = 2_000_000

# Number of salts a hot join key is spread over when a lookup is too large to broadcast.
JOIN_SALTS = 32


def workspace(spark: SparkSession) -> str:
    """Shared folder for stage tables and stream checkpoints.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local-mode
    session without one gets a fresh folder, since all its tasks share one disk; a
    cluster session without one is an error, because a machine-local folder would not
    be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="seclens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the workspace, unique to this call."""
    return f"{workspace(spark)}/seclens/{label}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count.

    The side is persisted first so that the count and the join read the same
    computed rows instead of building the dimension twice.
    """
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    df = df.persist()
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def fits_broadcast(lookup: DataFrame, max_rows: int | None = None) -> bool:
    """Persist ``lookup`` and check its row count against the broadcast bound."""
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return lookup.persist().count() <= limit


def join_lookup(big: DataFrame, lookup: DataFrame, cond, how: str = "left", max_rows: int | None = None,
                salts: int | None = None, small: bool | None = None) -> DataFrame:
    """Join a large frame to a lookup table on ``cond(big, lookup)``.

    Under the row bound the lookup is broadcast and the join is map-only. Above it
    the join shuffles, and because one key can carry a large share of the big side
    (a hot address or city, or all null keys), each row of the big side gets a salt
    and the lookup is replicated once per salt; the salt joins as an extra
    key, so a hot key is spread over ``salts`` tasks while every row still meets
    every lookup row of its key exactly once. The salt is a hash of the row's values, so a
    retried task computes the same one. ``small`` passes an earlier size check of the
    same lookup (see :func:`fits_broadcast`) so several joins against one table check
    it once.
    """
    n_salts = JOIN_SALTS if salts is None else salts
    if small is None:
        small = fits_broadcast(lookup, max_rows)
    if small:
        small = F.broadcast(lookup)
        return big.join(small, cond(big, small), how)
    salted = big.withColumn("_salt_big", F.pmod(F.xxhash64(*big.columns), F.lit(n_salts)).cast("int"))
    spread = lookup.withColumn("_salt_lookup", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))))
    joined = salted.join(spread, cond(salted, spread) & (salted["_salt_big"] == spread["_salt_lookup"]), how)
    return joined.drop("_salt_big", "_salt_lookup")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and continue from the stored copy.

    Used where one expensive intermediate feeds several branches, so a lost executor
    recomputes from the stored table instead of the whole plan.
    """
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)
