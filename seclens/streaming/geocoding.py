"""Live geocoding of delivered events against the static name-and-alias lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seclens.operators.geocode import geocode_with_aliases


def start_geocoding(lines: DataFrame, lookup: DataFrame, table_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Start appending geocoded rows of the ``lines`` stream to ``table_path``.

    A stream-static left join against the (size-checked, broadcast) lookup; every
    delivered row gives one output row. The Parquet file sink commits each batch in
    its log together with the checkpoint, so restarts neither lose nor repeat rows.
    """
    located = geocode_with_aliases(lines, lookup)
    writer = (located.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_geocoded(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows committed by :func:`start_geocoding` (read through the sink's log)."""
    return spark.read.parquet(table_path)
