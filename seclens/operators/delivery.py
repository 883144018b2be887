"""Delivery-level cleanup of the event log: one row per event.

Log collectors deliver some lines twice (exact copies) and redeliver some events
later. Reducing to one row per ``event_id`` is a ``min_by``/``max_by`` aggregation:
each partition keeps one candidate per id before the shuffle, and no group ever
holds more than the deliveries of one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclens.functions.times import event_time, event_time_sql
from seclens.operators.quantiles import grouped_quantiles


def _one_per_key(df: DataFrame, key: str, order: str, pick) -> DataFrame:
    cols = df.columns
    chosen = pick(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_row")
    return df.groupBy(key).agg(chosen).select(*[F.col("_row")[c].alias(c) for c in cols])


def first_delivery(events: DataFrame, key: str = "event_id", order: str = "received_at") -> DataFrame:
    """The earliest-received row of each event; equal rows collapse to one."""
    return _one_per_key(events, key, order, F.min_by)


def latest_delivery(events: DataFrame, key: str = "event_id", order: str = "received_at") -> DataFrame:
    """The latest-received row of each event."""
    return _one_per_key(events, key, order, F.max_by)


def delivery_report(events: DataFrame) -> DataFrame:
    """What every collector delivered on every arrival day, and how late.

    The collector is the first part of ``source_file``. Lines that are equal in event_id and received_at are one delivery; all
    deliveries of an event but its earliest are redeliveries, whichever collector they come from. Delays run from event
    time to arrival, over deliveries with a readable event time. An event's first delivery is counted where it arrived,
    so redeliveries come out as a difference of two counts and need no join of deliveries with their event.
    """
    where = {"collector": F.substring_index("source_file", "/", 1), "arrival_date": F.to_date("received_at")}
    delay = F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(event_time("ts").cast("timestamp"))
    lines = events.select("event_id", "received_at", F.struct(*[c.alias(n) for n, c in where.items()], (delay / 1e6).alias("delay")).alias("line"))
    deliveries = lines.groupBy("event_id", "received_at").agg(F.count(F.lit(1)).alias("lines"), F.min("line").alias("line"))
    firsts = (lines.groupBy("event_id").agg(F.min(F.struct("received_at", "line")).alias("first"))
              .groupBy("first.line.collector", "first.line.arrival_date").agg(F.count(F.lit(1)).alias("firsts")))
    days = deliveries.groupBy("line.collector", "line.arrival_date").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("line.delay").isNull()).alias("no_event_time"),
        F.max("line.delay").alias("max_delay"))
    medians = grouped_quantiles(deliveries, {n: F.col(f"line.{n}") for n in where}, F.col("line.delay"), [0.5])
    return (days.join(firsts, list(where), "left").join(medians, list(where), "left")
            .select(*where, "lines", (F.col("lines") - F.col("deliveries")).alias("copies"),
                    (F.col("deliveries") - F.coalesce("firsts", F.lit(0))).alias("redeliveries"), "no_event_time",
                    F.col("quantiles")[0].alias("median_delay"), "max_delay"))


# Reference SQL (DuckDB, tables as views by name) stating the same result; the tests
# compare the query with it.

FIRST_DELIVERY_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rk FROM attack_events)
WHERE rk = 1"""

LATEST_DELIVERY_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) AS rk FROM attack_events)
WHERE rk = 1"""


DELIVERY_REPORT_SQL = f"""
WITH d AS (SELECT event_id, received_at, count(*) AS lines, min(split_part(source_file, '/', 1)) AS collector,
                  CAST(received_at AS DATE) AS arrival_date, min({event_time_sql()}) AS t
           FROM attack_events GROUP BY event_id, received_at),
r AS (SELECT *, received_at > min(received_at) OVER (PARTITION BY event_id) AS again,
             (epoch_us(received_at) - epoch_us(t)) / 1e6 AS delay FROM d)
SELECT collector, arrival_date, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(lines) - count(*) AS BIGINT) AS copies,
       count(*) FILTER (WHERE again) AS redeliveries, count(*) FILTER (WHERE t IS NULL) AS no_event_time,
       median(delay) AS median_delay, max(delay) AS max_delay
FROM r GROUP BY collector, arrival_date"""
