"""Streaming jobs on hand-built arrival files, with a restart between deliveries."""

import datetime as dt
from pathlib import Path

from seclens.operators.sessions import attack_sessions
from seclens.streaming import counts, ingest, sessions

SCHEMA = "event_id long, received_at timestamp_ntz, source_file string, ts string, attack_type string"


def deliver(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def run(spark, landing, start):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    start(stream).awaitTermination()


def test_daily_counts_once_per_event_and_lateness(spark, scratch):
    landing, deltas, ckpt = f"{scratch}/in", f"{scratch}/deltas", f"{scratch}/ckpt"
    d = dt.datetime
    first = [
        (1, d(2024, 1, 1, 10), "f1", "2024-01-01 09:00:00", "DDoS"),
        (2, d(2024, 1, 1, 11), "f1", "2024-01-01 08:00:00", "Malware"),
        (3, d(2024, 1, 1, 12), "f1", "not a time", "DDoS"),
        (4, d(2024, 1, 1, 12), "f1", "2024-01-01 07:00:00", None),
        (1, d(2024, 1, 1, 10), "f1", "2024-01-01 09:00:00", "DDoS"),
    ]
    second = [
        (1, d(2024, 1, 2, 10), "f2", "2024-01-01 09:00:00", "DDoS"),
        (5, d(2024, 1, 6, 10), "f2", "2024-01-01 09:00:00", "DDoS"),
        (6, d(2024, 1, 6, 11), "f2", "2024-01-05 09:00:00", "Malware"),
        # Delivered again after more than two months, with times that would count.
        (3, d(2024, 3, 9, 12), "f3", "2024-03-09 11:00:00", "DDoS"),
        (5, d(2024, 3, 9, 12), "f3", "2024-03-09 11:00:00", "DDoS"),
    ]
    deliver(spark, landing, first)
    run(spark, landing, lambda s: counts.start_daily_counts(s, deltas, ckpt))
    deliver(spark, landing, second)
    run(spark, landing, lambda s: counts.start_daily_counts(s, deltas, ckpt))
    got = sorted((str(r[0]), r[1], r[2]) for r in counts.read_daily_counts(spark, deltas).collect())
    assert got == [("2024-01-01", "DDoS", 1), ("2024-01-01", "Malware", 1), ("2024-01-05", "Malware", 1)]


def test_incremental_ingest_restart_keeps_every_line_once(spark, scratch):
    landing, table, quarantine, ckpt = (f"{scratch}/{p}" for p in ("in", "t", "q", "ckpt"))
    d = dt.datetime
    rows = [(i, d(2024, 1, 1, i), "f", "2024-01-01 00:00:00" if i % 3 else "NA?", "DDoS") for i in range(1, 7)]
    deliver(spark, landing, rows[:3] + [rows[0]])
    run(spark, landing, lambda s: ingest.start_ingest(s, table, quarantine, ckpt))
    run(spark, landing, lambda s: ingest.start_ingest(s, table, quarantine, ckpt))
    deliver(spark, landing, rows[3:])
    run(spark, landing, lambda s: ingest.start_ingest(s, table, quarantine, ckpt))
    got = sorted(r["event_id"] for r in ingest.read_ingested(spark, table).collect())
    assert got == [1, 1, 2, 3, 4, 5, 6]
    bad = sorted(r["ts"] for r in spark.read.parquet(quarantine).collect())
    assert bad == ["NA?", "NA?"]


def test_sessions_follow_late_events_and_restarts(spark, scratch):
    """Late events begin, extend and join sessions that were already written."""
    schema = "event_id long, received_at timestamp_ntz, ts string, src_ip string, dst_ip string"
    arrivals = [
        [(1, "10:00:00", "a", "x"), (2, "12:00:00", "a", "y"), (3, "10:00:00", "b", None), (4, "23:30:00", "a", "x")],
        [(5, "11:00:00", "a", "x"), (1, "15:00:00", "a", "z"), (6, "11:00:01", "b", "x"), (7, "no time", "b", "x")],
        [(8, "10:30:00", "b", "y"), (9, "09:10:00", "a", "w"), (10, "22:31:00", "a", "x"), (7, "12:00:00", "b", "x"), (11, "10:00:00", None, "x")],
        [(12, "12:30:00", "b", "y")],
    ]
    landing, path, ckpt = f"{scratch}/in", f"{scratch}/sessions", f"{scratch}/ckpt"
    for day, rows in enumerate(arrivals, 2):
        delivered = [(i, dt.datetime(2024, 1, day), f"2024-01-01 {t}", src, dst) for i, t, src, dst in rows]
        for part in (delivered[:2], delivered[2:]) if day % 2 else (delivered,):
            spark.createDataFrame(part or delivered, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        sessions.start_sessions(stream, path, ckpt).awaitTermination()
        found = sessions.read_sessions(spark, path)
        expected = attack_sessions(spark.read.schema(schema).parquet(landing)).select(found.columns)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_session_batches_are_written_in_few_files(spark, scratch):
    """Events of many days make a file a month, not one for each task and day."""
    schema = "event_id long, received_at timestamp_ntz, ts string, src_ip string, dst_ip string"
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(hours=7 * i + 1), str(start + dt.timedelta(hours=7 * i)), f"s{i % 5}", "x") for i in range(200)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in")
    sessions.start_sessions(spark.readStream.schema(schema).parquet(f"{scratch}/in"), f"{scratch}/sessions", f"{scratch}/ckpt").awaitTermination()
    assert len(list(Path(scratch, "sessions", "events").rglob("*.parquet"))) == 2
    assert sessions.read_sessions(spark, f"{scratch}/sessions").count() == 200
