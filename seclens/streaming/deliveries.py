"""Each event of a stream of delivered lines once, by its first delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tracked_deliveries(lines: DataFrame, row: Column) -> DataFrame:
    """Follow every event_id of the stream, to tell new events from repeated ones.

    A streaming aggregation whose state, kept by Spark in the query's checkpoint, holds each event's earliest delivery. A micro-batch
    reads and writes only the state of its own events, and nothing is ever forgotten. Run it in update mode and pass
    each micro-batch to :func:`new_events`. With very many events, keep the state in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    # The time is the same for all rows of a micro-batch, also if it is run again.
    timed = lines.select("event_id", "received_at", row.alias("row"), F.current_timestamp().alias("seen"))
    return timed.groupBy("event_id").agg(F.min("received_at").alias("received_at"), F.min_by("row", "received_at").alias("row"),
                                         F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))


def new_events(batch: DataFrame) -> DataFrame:
    """The events that a micro-batch holds for the first time: event_id, received_at and the fields of ``row``."""
    return batch.where("first_seen = last_seen").select("event_id", "received_at", "row.*")
