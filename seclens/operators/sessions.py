"""Sessions: runs of one address's events without a long break.

A very busy address is never ordered as a whole. Its events are first counted by second, the seconds of a time block are
cut into sessions, and sessions that meet at the edge of two blocks are then joined. A block holds at most one row a
second, and an address at most a few sessions a block, whatever the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seclens.functions.times import event_time, event_time_sql
from seclens.operators.delivery import FIRST_DELIVERY_SQL, first_delivery

GAP_SECONDS = 3600
BLOCK_SECONDS = 86_400


def session_events(events: DataFrame) -> DataFrame:
    """Address, time and target of each event's first delivery, where it has an address and a time."""
    rows = first_delivery(events.select("event_id", "received_at", "ts", "src_ip", "dst_ip"))
    return (rows.select("src_ip", event_time("ts").alias("event_time"), "dst_ip")
            .where(F.col("src_ip").isNotNull() & F.col("event_time").isNotNull()))


def _seconds(t: str) -> Column:
    return F.unix_timestamp(F.col(t).cast("timestamp"))


def _with_session_start(rows: DataFrame, keys: list[str], start: str, end: str, name: str, gap: int) -> DataFrame:
    """Add the start of each row's session among the rows with its keys; rows span ``start`` to ``end`` and don't overlap."""
    ordered = Window.partitionBy(*keys).orderBy(start)
    begins = F.coalesce(_seconds(start) - F.lag(_seconds(end)).over(ordered) > gap, F.lit(True))
    return (rows.withColumn("_begin", F.when(begins, F.col(start)))
            .withColumn(name, F.last("_begin", ignorenulls=True).over(ordered)).drop("_begin"))


def sessions(events: DataFrame, gap: int = GAP_SECONDS, block: int = BLOCK_SECONDS) -> DataFrame:
    """One row per session of (src_ip, event_time, dst_ip) rows.

    An event begins a session when it comes more than ``gap`` seconds after its address's last one. Returns src_ip,
    session_start, session_end, events and targets, the number of different non-null dst_ip.
    """
    tallied = events.groupBy("src_ip", "event_time", "dst_ip").agg(F.count(F.lit(1)).alias("n"))
    seconds = events.select("src_ip", "event_time").distinct().withColumn("_block", F.floor(_seconds("event_time") / block))
    parts = _with_session_start(seconds, ["src_ip", "_block"], "event_time", "event_time", "_part", gap)
    whole = _with_session_start(parts.groupBy("src_ip", "_part").agg(F.max("event_time").alias("_part_end")),
                                ["src_ip"], "_part", "_part_end", "session_start", gap)
    started = parts.join(whole.select("src_ip", "_part", "session_start"), ["src_ip", "_part"])
    return (tallied.join(started.select("src_ip", "event_time", "session_start"), ["src_ip", "event_time"])
            .groupBy("src_ip", "session_start")
            .agg(F.max("event_time").alias("session_end"), F.sum("n").alias("events"), F.count_distinct("dst_ip").alias("targets")))


def attack_sessions(events: DataFrame) -> DataFrame:
    """Sessions of every source address over delivered events, each counted once."""
    return sessions(session_events(events))


# Reference SQL (DuckDB, tables as views by name) stating the same result; the tests compare the query with it.

ATTACK_SESSIONS_SQL = f"""
WITH e AS (SELECT src_ip, dst_ip, {event_time_sql()} AS t FROM ({FIRST_DELIVERY_SQL})),
f AS (SELECT *, lag(t) OVER (PARTITION BY src_ip ORDER BY t) AS before FROM e WHERE src_ip IS NOT NULL AND t IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR t - before > INTERVAL 3600 SECOND THEN 1 ELSE 0 END)
                OVER (PARTITION BY src_ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS nth FROM f)
SELECT src_ip, min(t) AS session_start, max(t) AS session_end, count(*) AS events, count(DISTINCT dst_ip) AS targets
FROM s GROUP BY src_ip, nth"""
