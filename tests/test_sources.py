"""Readers, writers, stage snapshots and keyed upserts."""

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from seclens.sources import events as event_source
from seclens.sources import gazetteer as gazetteer_source
from seclens.sources import storage
from seclens.sources.upsert import merge_batch, read_table


def test_csv_reader_keeps_quoted_newlines_and_nulls_tokens(spark, scratch):
    path = os.path.join(scratch, "events.csv")
    # Made-up log lines for the test: a payload with a line break and a doubled quote,
    # and an 'NA' field.
    with open(path, "w", encoding="utf-8") as f:
        f.write('Timestamp,Source Port,Payload Data,Attack Type,Log Source\n')
        f.write('2024-01-01 10:00:00,443,"line one\nline ""two""",DDoS,NA\n')
        f.write('2024-01-02 11:00:00,x,plain,Malware,Firewall\n')
    rows = event_source.read_events_csv(spark, path).orderBy("ts").collect()
    assert len(rows) == 2
    assert rows[0]["payload"] == 'line one\nline "two"'
    assert rows[0]["log_source"] is None and rows[0]["src_port"] == 443
    assert rows[1]["src_port"] is None and rows[1]["event_id"] is None


def test_ingest_nulls_tokens_and_quarantine(spark, scratch):
    raw = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "f", "2024-01-01 10:00:00", "NA"),
         (2, dt.datetime(2024, 1, 1), "f", "yesterday", "n/a "),
         (3, dt.datetime(2024, 1, 1), "f", "", "#N/A")],
        "event_id long, received_at timestamp_ntz, source_file string, ts string, protocol string")
    report = event_source.run_ingest(raw, f"{scratch}/t", f"{scratch}/q")
    assert (report.loaded, report.quarantined) == (3, 1)
    rows = {r["event_id"]: r for r in spark.read.parquet(f"{scratch}/t").collect()}
    assert rows[1]["protocol"] is None and rows[2]["protocol"] == "n/a " and rows[3]["ts"] is None
    assert [r["ts"] for r in spark.read.parquet(f"{scratch}/q").collect()] == ["yesterday"]
    assert len(spark.read.parquet(f"{scratch}/t").columns) == len(event_source.EVENT_SCHEMA.fields) + 1


def test_gazetteer_tsv_positions_keep_leading_zeros(spark, scratch):
    path = os.path.join(scratch, "places.tsv")
    fields = ["7", "NA", "x", "x", "18.5", "73.8", "P", "PPL", "IN", "", "02", "", "", "", "3000"]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\t".join(fields) + "\n")
        f.write("\t".join(["8", "", "x", "x", "1", "2", "P", "PPL", "IN", "", "", "", "", "", "0"]) + "\n")
    raw = gazetteer_source.read_tsv(spark, path, gazetteer_source.PLACE_POSITIONS)
    rows = gazetteer_source.typed_places(raw).orderBy("geonameid").collect()
    assert tuple(rows[0]) == (7, "NA", 18.5, 73.8, "02", 3000)
    assert rows[1]["name"] is None and rows[1]["admin1_code"] is None


def test_roundtrip_replaces_earlier_copy(spark, scratch):
    path = f"{scratch}/t"
    storage.roundtrip(spark.range(5), path)
    assert storage.roundtrip(spark.range(3), path).count() == 3


def test_materialize_reuses_complete_and_ignores_incomplete(spark, scratch):
    folder = f"{scratch}/stage"
    calls = []

    def build():
        calls.append(1)
        return spark.range(len(calls) * 10)

    assert storage.materialize(spark, folder, build).count() == 10
    assert storage.materialize(spark, folder, build).count() == 10 and len(calls) == 1
    os.makedirs(f"{folder}/v=99999999999999999999")  # a version without _SUCCESS
    assert storage.materialize(spark, folder, build).count() == 10 and len(calls) == 1
    assert storage.materialize(spark, folder, build, refresh=True).count() == 20 and len(calls) == 2
    assert storage.materialize(spark, folder, build).count() == 20


def test_upsert_is_idempotent_and_boundary_free(spark, scratch):
    schema = "event_id long, received_at timestamp_ntz, ts string, v string"
    rows = [(1, dt.datetime(2024, 1, 1), "2024-01-01 00:00:00", "a"),
            (2, dt.datetime(2024, 1, 2), "2024-01-02 00:00:00", "b"),
            (1, dt.datetime(2024, 1, 5), "2024-01-01 00:00:00", "a2"),
            (3, dt.datetime(2024, 1, 6), "garbled", "c"),
            (3, dt.datetime(2024, 1, 6), "garbled", "c")]
    df = spark.createDataFrame(rows, schema)
    first, second = df.where(F.col("received_at") < "2024-01-03"), df.where(F.col("received_at") >= "2024-01-03")
    merge_batch(f"{scratch}/a", first)
    merge_batch(f"{scratch}/a", second)
    merge_batch(f"{scratch}/a", second)
    merge_batch(f"{scratch}/b", df)
    a = sorted(tuple(r) for r in read_table(spark, f"{scratch}/a").select(*df.columns).collect())
    b = sorted(tuple(r) for r in read_table(spark, f"{scratch}/b").select(*df.columns).collect())
    assert a == b == [(1, dt.datetime(2024, 1, 5), "2024-01-01 00:00:00", "a2"),
                      (2, dt.datetime(2024, 1, 2), "2024-01-02 00:00:00", "b"),
                      (3, dt.datetime(2024, 1, 6), "garbled", "c")]
    assert not [p for p in os.listdir(f"{scratch}/a") if p.startswith("_staging")]


def test_small_batch_leaves_other_buckets_untouched(spark, scratch):
    table = scratch + "/keyed"
    schema = "event_id long, received_at timestamp_ntz, ts string"
    merge_batch(table, spark.createDataFrame([(i, dt.datetime(2024, 1, 1), "a") for i in range(200)], schema))
    before = {p: p.stat().st_mtime_ns for p in Path(table).rglob("*.parquet")}
    merge_batch(table, spark.createDataFrame([(7, dt.datetime(2024, 1, 2), "b"), (7, dt.datetime(2023, 1, 2), "c")], schema))
    kept = [p for p, t in before.items() if p.exists() and p.stat().st_mtime_ns == t]
    assert len({p.parent for p in before}) - len({p.parent for p in kept}) == 1
    found = {r["event_id"]: r["ts"] for r in read_table(spark, table).collect()}
    assert found == {i: "b" if i == 7 else "a" for i in range(200)}


def test_merge_without_news_rewrites_nothing(spark, scratch):
    table = scratch + "/keyed"
    schema = "event_id long, received_at timestamp_ntz, ts string"
    batch = spark.createDataFrame([(i % 90, dt.datetime(2024, 1, 1 + i // 90), str(i)) for i in range(180)], schema)
    merge_batch(table, batch)
    before = {p: p.stat().st_mtime_ns for p in Path(table).rglob("*.parquet")}
    merge_batch(table, batch)
    merge_batch(table, batch.where("received_at < '2024-01-02'"))
    assert {p: p.stat().st_mtime_ns for p in Path(table).rglob("*.parquet")} == before
    assert {r["event_id"]: r["ts"] for r in read_table(spark, table).collect()} == {i: str(i + 90) for i in range(90)}
