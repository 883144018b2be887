"""Live attack sessions of each source address from the delivered-event stream.

Sessions are written as soon as their first events arrive, and corrected when later events extend or join them. Every micro-batch
adds its new events to a table by event month, in order of time and in few files. It then finds the sessions that these events touch,
reads only their months and span of time again, and writes the new sessions together with the withdrawal of those they replace. All of it goes to partitions named by the
batch id, so a replayed batch replaces its own output. The current sessions are the latest statement about each start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seclens.functions.times import event_time
from seclens.operators.sessions import GAP_SECONDS, sessions
from seclens.runtime import cut_lineage
from seclens.sources.storage import exists
from seclens.streaming.deliveries import new_events, tracked_deliveries
from seclens.streaming.sinks import BATCH_COLUMN, read_batches

SESSION_COLUMNS = ["src_ip", "session_start", "session_end", "events", "targets"]
EVENT_SCHEMA = f"src_ip string, event_time timestamp_ntz, dst_ip string, {BATCH_COLUMN} bigint, event_month date"
SESSION_SCHEMA = f"src_ip string, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, targets bigint, {BATCH_COLUMN} bigint"

# Rows that one file of a batch holds.
FILE_ROWS = 1_000_000


def _current(statements: DataFrame) -> DataFrame:
    """The sessions that stand after all statements: a withdrawn session has no events."""
    latest = F.max_by(F.struct(*SESSION_COLUMNS[2:]), BATCH_COLUMN).alias("s")
    return statements.groupBy("src_ip", "session_start").agg(latest).select("src_ip", "session_start", "s.*").where("events > 0")


def start_sessions(lines: DataFrame, path: str, checkpoint: str, gap: int = GAP_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Start maintaining the sessions under ``path``; read them with :func:`read_sessions`."""
    events_path, sessions_path = f"{path}/events", f"{path}/sessions"
    apart = F.expr(f"INTERVAL {gap} SECONDS")

    def save(rows: DataFrame, place: str, batch_id: int, *by: str) -> None:
        (rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN, *by).parquet(place))

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = cut_lineage(new_events(batch).where("src_ip IS NOT NULL AND event_time IS NOT NULL").select("src_ip", "event_time", "dst_ip"))
        # A stream's tasks are as many as its state has partitions, and each would write a file to every month.
        ordered = fresh.repartitionByRange(1 + fresh.count() // FILE_ROWS, "event_time")
        save(ordered.withColumn("event_month", F.trunc("event_time", "month")), events_path, batch_id, "event_month")
        # The stream's own session plans without adaptive execution: each shuffle of a small batch would take as many tasks again.
        spark = lines.sparkSession
        stored = spark.read.schema(EVENT_SCHEMA).parquet(events_path)
        fresh = stored.where(F.col(BATCH_COLUMN) == batch_id).select("src_ip", "event_time", "dst_ip")
        events, replaced = fresh, None
        if exists(spark, sessions_path):
            before = spark.read.schema(SESSION_SCHEMA).parquet(sessions_path).where(F.col(BATCH_COLUMN) < batch_id)
            times = fresh.select("src_ip", F.col("event_time").alias("_t")).distinct()
            touched = cut_lineage(_current(before).join(times, "src_ip").where(
                F.col("_t").between(F.col("session_start") - apart, F.col("session_end") + apart)).select(*SESSION_COLUMNS).distinct())
            months = touched.select(F.explode(F.sequence(F.trunc("session_start", "month"), F.to_date("session_end"), F.expr("INTERVAL 1 MONTH"))))
            # One value a month at most; they prune the partitions that are read, and the span of time prunes the files.
            wanted = [r[0] for r in months.distinct().collect()]
            first, last = touched.select(F.min("session_start").cast("string"), F.max("session_end").cast("string")).first()
            span = F.col("event_time").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
            kept = (stored.where(F.col("event_month").isin(wanted) & span & (F.col(BATCH_COLUMN) < batch_id))
                    .join(touched.select("src_ip", "session_start", "session_end"), "src_ip")
                    .where(F.col("event_time").between(F.col("session_start"), F.col("session_end"))))
            events = fresh.unionByName(kept.select(*fresh.columns)) if wanted else fresh
            replaced = touched.withColumns({"events": F.lit(0).cast("long"), "targets": F.lit(0).cast("long")})
        now = cut_lineage(sessions(events, gap).select(*SESSION_COLUMNS))
        if replaced is not None:
            now = now.unionByName(replaced.join(now, ["src_ip", "session_start"], "left_anti").select(*SESSION_COLUMNS))
        save(now.hint("rebalance"), sessions_path, batch_id)

    tracked = tracked_deliveries(lines, F.struct("src_ip", event_time("ts").alias("event_time"), "dst_ip"))
    writer = tracked.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The sessions as they stand now, as :func:`seclens.operators.sessions.attack_sessions` gives them."""
    return _current(read_batches(spark, f"{path}/sessions", SESSION_SCHEMA))
