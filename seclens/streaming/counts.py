"""Live daily counts of attacks per type from the delivered-event stream.

Each event counts once, by its first delivery, and only when that delivery has an event
time and an attack type and arrived at most ``lateness`` after the event time. So the first
delivery is chosen before the rules apply: an event whose first delivery breaks one is not
counted by a later one.

Which events are new is told by the query's own state (:mod:`seclens.streaming.deliveries`). Each micro-batch writes the
count of its new events per (event_date, attack_type) as a partition named by its batch id, so a replayed batch rewrites only its
own partition. The running totals are the sum of all counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seclens.functions.times import event_time
from seclens.streaming.deliveries import new_events, tracked_deliveries
from seclens.streaming.sinks import read_batches, write_batch_partition

LATENESS = "72 hours"


def daily_counts(deliveries: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Events per day and type among first deliveries that are complete and on time."""
    on_time = (F.col("attack_type").isNotNull()
               & (F.col("received_at") <= F.col("event_time") + F.expr(f"INTERVAL {lateness}")))
    return (deliveries.where(on_time).groupBy(F.to_date("event_time").alias("event_date"), "attack_type")
            .agg(F.count(F.lit(1)).alias("n")))


def start_daily_counts(lines: DataFrame, deltas_path: str, checkpoint: str, lateness: str = LATENESS,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start maintaining per-day, per-type count deltas under ``deltas_path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(daily_counts(new_events(batch), lateness), deltas_path, batch_id)

    tracked = tracked_deliveries(lines, F.struct(event_time("ts").alias("event_time"), "attack_type"))
    writer = tracked.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_daily_counts(spark: SparkSession, deltas_path: str) -> DataFrame:
    """Current totals: one row per (event_date, attack_type) with a counted event."""
    deltas = read_batches(spark, deltas_path)
    return deltas.groupBy("event_date", "attack_type").agg(F.sum("n").cast("long").alias("n"))
