"""Continuous ingest of delivered event lines into the typed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seclens.sources.events import ingest_events, quarantined
from seclens.streaming.sinks import BATCH_COLUMN, read_batches, write_batch_partition


def start_ingest(lines: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start appending typed rows of the ``lines`` stream to ``table_path``.

    Each micro-batch applies the same typing, null-token and event-time rules as the
    batch ingest and writes its rows (and its quarantined rows) as one partition per
    batch id. Progress lives in ``checkpoint``; after a stop the job resumes at the
    first batch that was not committed, and replaying a batch overwrites only its own
    partition, so no line is lost or doubled.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        typed = ingest_events(batch).persist()
        write_batch_partition(typed, table_path, batch_id)
        write_batch_partition(quarantined(typed), quarantine_path, batch_id)
        typed.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed event table written by :func:`start_ingest`."""
    return read_batches(spark, table_path).drop(BATCH_COLUMN)
